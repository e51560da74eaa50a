"""Warehouse refresh: load the two CSV exports, publish the views and run data quality checks.

Each raw table has a ``<table>_files`` report on the files of its last load, accepted or rejected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.definitions import DEFAULT_DEFINITIONS, MetricDefinitions
from growth_metrics.functions.measures import total
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.operators.validation import Summary
from growth_metrics.plans.publishing import publish_views
from growth_metrics.sources.catalog import replace_tables
from growth_metrics.sources.csv_exports import (
    Export,
    read_customers_csv,
    read_usage_csv,
)
from growth_metrics.sources.scratch import discarding_scratch


@dataclass(frozen=True)
class RefreshResult:
    """The loaded tables with their file reports, the view names and the data quality metrics."""

    customers: Export
    usage: Export
    views: list[str]
    checks: DataFrame

    @property
    def files(self) -> DataFrame:
        """The combined file report for both exports, with a ``source`` column."""
        return _file_reports(self.customers, self.usage)

    @property
    def refused(self) -> DataFrame:
        """The file report, filtered to rejected files."""
        return self.files.filter("refusal IS NOT NULL")

    def source_losses(self) -> dict[str, int]:
        """Count each export's rejected files and the source rows missing from its loaded table."""
        losses = {}
        for source, export in (("customers", self.customers), ("usage", self.usage)):
            rejected_count, line_count = export.files.agg(
                F.count("refusal"), total("data_lines")
            ).first()
            losses[f"{source}_refused_files"] = rejected_count
            losses[f"{source}_missing_rows"] = line_count - export.rows.count()
        return losses


class RefreshStopped(RuntimeError):
    """An export was incomplete, so nothing was replaced. ``files`` reports on both exports."""

    def __init__(self, reason: str, files: DataFrame) -> None:
        super().__init__(f"Nothing was replaced: {reason}")
        self.files = files


@discarding_scratch()
def load_customers(spark: SparkSession, path: str, namespace: str) -> Export:
    """Overwrite ``customers_raw`` from the valid files under ``path`` and return the loaded export."""
    return _store_exports(namespace, customers_raw=read_customers_csv(spark, path))[0]


@discarding_scratch()
def load_usage(spark: SparkSession, path: str, namespace: str) -> Export:
    """Overwrite ``usage_raw`` from the valid files under ``path`` and return the loaded export."""
    return _store_exports(namespace, usage_raw=read_usage_csv(spark, path))[0]


@discarding_scratch()
def refresh(
    spark: SparkSession,
    customers_path: str,
    usage_path: str,
    namespace: str,
    definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
    all_or_nothing: bool = False,
) -> RefreshResult:
    """Load both exports into ``namespace``, publish the views and validate the loaded tables.

    A failed step aborts the run, while a failed check is only reported. Both exports are staged
    before either table is replaced, so a missing export leaves the warehouse unchanged. Every
    step fully overwrites its output, so an interrupted run can be recovered by rerunning it.

    Rejected files are skipped and reported. With ``all_or_nothing``, a rejected file or an export
    with no files raises :class:`RefreshStopped` instead, and the report is written to the
    ``stopped_refresh_files`` table.
    """
    customer_export, usage_export = run_concurrently(
        spark,
        lambda: read_customers_csv(spark, customers_path),
        lambda: read_usage_csv(spark, usage_path),
    )
    if all_or_nothing:
        _abort_if_incomplete(_file_reports(customer_export, usage_export), namespace)
    customers, usage = _store_exports(
        namespace, customers_raw=customer_export, usage_raw=usage_export
    )
    views = publish_views(spark, namespace, definitions)
    return RefreshResult(
        customers, usage, views, Summary.of(customers.rows, usage.rows).checks()
    )


def _file_reports(customers: Export, usage: Export) -> DataFrame:
    exports = {"customers": customers, "usage": usage}
    return union_by_name(
        e.files.select(F.lit(name).alias("source"), "*") for name, e in exports.items()
    )


def _abort_if_incomplete(files: DataFrame, namespace: str) -> None:
    rejected_counts = dict(files.groupBy("source").agg(F.count("refusal")).collect())
    errors = [
        f"{name} has no files"
        for name in ("customers", "usage")
        if name not in rejected_counts
    ]
    errors += [
        f"{name} has {n} refused file(s)"
        for name, n in sorted(rejected_counts.items())
        if n
    ]
    if errors:
        (report,) = replace_tables(namespace, {"stopped_refresh_files": files})
        raise RefreshStopped(", ".join(errors), report)


def _store_exports(namespace: str, **exports: Export) -> list[Export]:
    raw_tables = {table: export.rows for table, export in exports.items()}
    reports = {f"{table}_files": export.files for table, export in exports.items()}
    stored = replace_tables(namespace, raw_tables | reports)
    return list(map(Export, stored[: len(raw_tables)], stored[len(raw_tables) :]))
