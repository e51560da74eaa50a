"""Business definitions shared across metrics."""

from dataclasses import dataclass
from datetime import date

# Defaults from the metric dictionary. Each can be overridden through an operator parameter.
CORE_ACTIONS = (1, 3)
EARLY_CHURN_DAYS = 30
POWER_USER_PERCENTILE = 75
SNAPSHOT_DATE = date(2026, 4, 11)

# Reporting label for a missing channel or product family.
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class MetricDefinitions:
    """Configurable parameters for the published KPI views."""

    core_actions: tuple[int, ...] = CORE_ACTIONS
    early_churn_days: int = EARLY_CHURN_DAYS
    power_user_percentile: int = POWER_USER_PERCENTILE

    def __post_init__(self) -> None:
        if not self.core_actions or len(set(self.core_actions)) < len(
            self.core_actions
        ):
            raise ValueError("core_actions must list one or more different actions")
        if self.early_churn_days < 0:
            raise ValueError("early_churn_days must not be negative")
        if not 0 <= self.power_user_percentile <= 100:
            raise ValueError("power_user_percentile must lie between 0 and 100")


DEFAULT_DEFINITIONS = MetricDefinitions()
