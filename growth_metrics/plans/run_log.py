"""Audit log of scheduled runs by UTC run date: validation results, KPI values and definitions.

Earlier dates are always retained. A rerun on the same date overwrites the previous run, but a
passing rerun doesn't remove the notification or rejected files recorded by a failed one.
"""

import hashlib
import logging
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growth_metrics.definitions import DEFAULT_DEFINITIONS, MetricDefinitions
from growth_metrics.functions.measures import FAIL
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.operators.validation import (
    DEFAULT_TOLERANCES,
    REPORT_SCHEMA,
    Summary,
    Tolerances,
    evaluate_summary,
)
from growth_metrics.plans.publishing import view_queries
from growth_metrics.plans.refresh import RefreshResult
from growth_metrics.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from growth_metrics.sources.batch_table import BatchTable, upsert_by_key
from growth_metrics.sources.scratch import discarding_scratch
from growth_metrics.sources.tables import local_table

logger = logging.getLogger(__name__)

OUTCOMES = build_schema(build_schema(run_date=DATE), REPORT_SCHEMA)
NOTIFICATIONS = build_schema(run_date=DATE, failed_checks=BIGINT, message=STRING)
REFUSALS = build_schema(run_date=DATE, source=STRING, file_name=STRING, refusal=STRING)
ENTRIES = build_schema(
    run_date=DATE, section=STRING, metric=STRING, value=DOUBLE, detail=STRING
)


class ValidationLog:
    """Per-run tables of validation ``outcomes``, ``refused_files`` and alert ``notifications``."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        upsert_by_date = upsert_by_key("run_date")
        self.outcomes = BatchTable(
            spark, f"{store}/validation", OUTCOMES, upsert_by_date
        )
        self.notifications = BatchTable(
            spark, f"{store}/notifications", NOTIFICATIONS, upsert_by_date
        )
        self.refused_files = BatchTable(
            spark, f"{store}/refused_files", REFUSALS, upsert_by_date
        )

    def record(
        self,
        report: DataFrame,
        run_date: date | None = None,
        refused: DataFrame | None = None,
    ) -> DataFrame:
        """Write a validation report for ``run_date`` (default: today) and return the stored rows.

        Failed checks create a notification instead of raising, since the data is already loaded
        and needs review. The notification is written first, so a crash can't leave a recorded
        failure without an alert.
        """
        run_date = run_date or _today()
        failed_checks = report.filter(
            (F.col("status") == FAIL) & (F.col("check_name") != "overall")
        )
        failed_names = [
            f"{row.check_name}.{row.metric}" for row in failed_checks.collect()
        ]
        if failed_names:
            message = f"Validation failed on {run_date}: {', '.join(failed_names)}"
            logger.warning(message)
            notification = [(run_date, len(failed_names), message)]
            _append(
                self.notifications,
                local_table(report.sparkSession, notification, NOTIFICATIONS),
            )
        if refused is not None:
            _append(self.refused_files, refused.withColumn("run_date", F.lit(run_date)))
        stored = _append(self.outcomes, report.withColumn("run_date", F.lit(run_date)))
        return stored.drop("run_date")


class RunLog:
    """Refresh history, used to distinguish business changes from metric definition changes."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.validation = ValidationLog(spark, store)
        self.entries = BatchTable(
            spark, f"{store}/runs", ENTRIES, upsert_by_key("run_date")
        )

    @discarding_scratch()
    def record(
        self,
        customers_raw: DataFrame,
        usage_raw: DataFrame,
        run_date: date | None = None,
        definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
        tolerances: Tolerances = DEFAULT_TOLERANCES,
        load: RefreshResult | None = None,
    ) -> None:
        """Log a run for ``run_date`` (default: today) in three sections.

        ``kpi`` has the headline values. ``validation`` has each check metric, with its status as
        the ``detail``. ``definition`` has each setting and a fingerprint of each view's SQL, so
        unannounced formula changes are detectable. If the ``load`` that wrote the tables is
        provided, validation also fails when it rejected files or dropped rows.
        """
        run_date = run_date or _today()
        summary = Summary.of(customers_raw, usage_raw, definitions).stored()
        report = evaluate_summary(summary, tolerances, load and load.source_losses())
        validation_entries = self.validation.record(
            report, run_date, load and load.refused
        ).selectExpr(
            "'validation' AS section",
            "concat(check_name, '.', metric) AS metric",
            "value",
            "status AS detail",
        )
        kpi_entries = (
            summary.headlines()
            .withColumn("section", F.lit("kpi"))
            .unpivot("section", None, "metric", "value")
        )
        settings = {
            **asdict(definitions),
            **asdict(tolerances),
            **_view_fingerprints(definitions),
        }
        definition_entries = local_table(
            customers_raw.sparkSession,
            [("definition", name, str(setting)) for name, setting in settings.items()],
            build_schema(section=STRING, metric=STRING, detail=STRING),
        )
        entries = union_by_name([kpi_entries, validation_entries, definition_entries])
        _append(self.entries, entries.withColumn("run_date", F.lit(run_date)))

    def history(self) -> DataFrame:
        """Return every log entry with its change since the previous run."""
        window = Window.partitionBy("section", "metric").orderBy("run_date")
        previous_detail = F.lag("detail").over(window)
        return (
            self.entries.read()
            .withColumns(
                {
                    "value_change": F.col("value") - F.lag("value").over(window),
                    "previous_detail": previous_detail,
                    "detail_changed": (F.col("detail") != previous_detail).eqNullSafe(
                        True
                    ),
                }
            )
            .orderBy("run_date", "section", "metric")
        )


def _today() -> date:
    return datetime.now(UTC).date()


def _append(table: BatchTable, rows: DataFrame) -> DataFrame:
    batch_id = table.next_batch_id()
    table.append(batch_id, rows)
    return table.read_batch(batch_id)


def _view_fingerprints(definitions: MetricDefinitions) -> dict[str, str]:
    """Return a short hash of each view's SQL, with whitespace and namespace normalized."""
    return {
        name: hashlib.sha256(" ".join(query.split()).encode()).hexdigest()[:12]
        for name, query in view_queries("any", definitions).items()
    }
