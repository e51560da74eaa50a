"""Onboarding metrics, from timestamped usage ``events`` and cleaned ``customers``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import CORE_ACTIONS, EARLY_CHURN_DAYS, SNAPSHOT_DATE
from growth_metrics.functions.measures import greatest_if_all_present, median_days
from growth_metrics.operators.activity import active_events
from growth_metrics.operators.cleaning import first_signups, subscriptions
from growth_metrics.operators.lift import adopter_count_aggs, with_lift

ONBOARDING_DAYS = 30


def first_core_uses(
    events: DataFrame, core_actions: Sequence[int] = CORE_ACTIONS
) -> DataFrame:
    """Return the first-use timestamp of each core action per customer id.

    ``both_core_ts`` is set once all core actions have been used. ``min`` is insensitive to
    duplicates and ordering, so this also works as a streaming aggregation.
    """
    action = F.col("action_type_id")
    first_use_aggs = {
        f"first_action_{core_id}_ts": F.min(
            F.when(action == core_id, F.col("event_ts"))
        )
        for core_id in core_actions
    }
    return (
        active_events(events)
        .filter(action.isin(list(core_actions)))
        .groupBy("customerid")
        .agg(*(expr.alias(name) for name, expr in first_use_aggs.items()))
        .withColumn(
            "both_core_ts",
            greatest_if_all_present([F.col(name) for name in first_use_aggs]),
        )
    )


def time_to_core_adoption(
    customers: DataFrame,
    events: DataFrame,
    core_actions: Sequence[int] = CORE_ACTIONS,
    target_days: int = ONBOARDING_DAYS,
) -> DataFrame:
    """Count customers who adopt every core action per channel, with the median days from signup.

    Events dated before a customer's signup are ignored.
    """
    action = F.col("action_type_id")
    day = F.datediff("activity_date", "signup_date")
    core_action_days = _distinct_action_days(
        events.filter(action.isin(list(core_actions)))
    )
    first_use_days = [
        F.min(F.when((action == core_id) & (day >= 0), day)) for core_id in core_actions
    ]
    return (
        first_signups(customers, by=["channel"])
        .join(core_action_days, "customerid", "left")
        .groupBy("customerid", "channel")
        .agg(greatest_if_all_present(first_use_days).alias("days"))
        .groupBy("channel")
        .agg(
            F.count("*").alias("customers"),
            F.count("days").alias("reached"),
            F.count_if(F.col("days") <= target_days).alias(
                f"reached_within_{target_days}_days"
            ),
            median_days("days").alias("median_days"),
        )
    )


def early_adoption_lift(
    customers: DataFrame,
    events: DataFrame,
    early_days: int = EARLY_CHURN_DAYS,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute retention lift for the actions used in a subscription's first ``early_days``.

    Only subscriptions that lasted longer than ``early_days`` as of the snapshot are included. All
    had the same time to adopt, and usage precedes the outcome, which snapshot totals can't ensure.
    """
    cutoff = F.lit(snapshot)
    eligible_subscriptions = (
        subscriptions(customers)
        .filter(F.datediff(F.least("end_date", cutoff), "start_date") > early_days)
        .withColumn(
            "churned", (F.col("end_date") <= cutoff).eqNullSafe(True).cast("bigint")
        )
        .withColumn("not_churned", 1 - F.col("churned"))
    )
    adoptions = (
        _distinct_action_days(events.filter("action_type_id IS NOT NULL"))
        .join(eligible_subscriptions, "customerid")
        .filter(F.datediff("activity_date", "start_date").between(0, early_days))
        .select("customerid", "action_type_id", "churned", "not_churned")
        .distinct()
    )
    adopters = adoptions.groupBy("action_type_id").agg(*adopter_count_aggs())
    return with_lift(adopters, eligible_subscriptions).select(*adopters.columns, "lift")


def _distinct_action_days(events: DataFrame) -> DataFrame:
    """Deduplicate active events by id, action and date, which bounds the rows for a hot key."""
    return (
        active_events(events)
        .select("customerid", "action_type_id", "activity_date")
        .distinct()
    )
