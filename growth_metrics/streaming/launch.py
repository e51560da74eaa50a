"""Builds each streaming job and its source from a data directory, ready to start or resume."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.plans.publishing import publish_views
from growth_metrics.sources.tables import read_table, stream_table
from growth_metrics.streaming.activity import DailyActiveUsers, InactivityAlerts
from growth_metrics.streaming.adoption import CoreAdoption, LiveNorthStar
from growth_metrics.streaming.churn import LiveChurn
from growth_metrics.streaming.job import StreamingJob
from growth_metrics.streaming.live_tables import LiveCustomers, LiveUsage
from growth_metrics.streaming.usage import (
    UsageFileLoader,
    UsageTotalsStream,
    watch_folder,
)
from growth_metrics.streaming.validation import DeliveryValidation

JobWithSource = tuple[StreamingJob, DataFrame]


def run_live_views(
    spark: SparkSession,
    data_dir: str,
    store: str,
    namespace: str,
    every: str | None = None,
) -> list[str]:
    """Publish the views over the live tables, run both streams and return the view names.

    Without ``every``, returns once all available input is processed. If one stream fails, both stop.
    """
    customers_job = LiveCustomers(spark, f"{store}/customers", namespace)
    usage_job = LiveUsage(spark, f"{store}/usage", namespace)
    customers_job.open(read_table(spark, data_dir, "customers_raw"))
    usage_job.open(read_table(spark, data_dir, "usage_raw"))
    view_names = publish_views(spark, namespace)
    active_queries = []
    try:
        for job, table in (
            (customers_job, "customer_updates"),
            (usage_job, "usage_events"),
        ):
            active_queries.append(
                job.start(stream_table(spark, data_dir, table), every)
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
    return view_names


def _build_usage_files_job(
    spark: SparkSession, csv_folder: str, store: str
) -> JobWithSource:
    return UsageFileLoader(spark, store), watch_folder(spark, csv_folder)


def _build_usage_totals_job(
    spark: SparkSession, data_dir: str, store: str
) -> JobWithSource:
    return UsageTotalsStream(spark, store), stream_table(
        spark, data_dir, "usage_events"
    )


def _build_daily_active_users_job(
    spark: SparkSession, data_dir: str, store: str
) -> JobWithSource:
    return DailyActiveUsers(spark, store), stream_table(spark, data_dir, "usage_events")


def _build_core_adoption_job(
    spark: SparkSession, data_dir: str, store: str
) -> JobWithSource:
    return CoreAdoption(spark, store), stream_table(spark, data_dir, "usage_events")


def _build_north_star_job(
    spark: SparkSession, data_dir: str, store: str
) -> JobWithSource:
    job = LiveNorthStar(spark, store)
    job.open(
        read_table(spark, data_dir, "customers_raw"),
        read_table(spark, data_dir, "usage_raw"),
    )
    return job, stream_table(spark, data_dir, "usage_events")


def _build_delivery_validation_job(
    spark: SparkSession, data_dir: str, store: str
) -> JobWithSource:
    job = DeliveryValidation(spark, store, read_table(spark, data_dir, "customers_raw"))
    return job, stream_table(spark, data_dir, "usage_events")


def _build_churn_job(spark: SparkSession, data_dir: str, store: str) -> JobWithSource:
    job = LiveChurn(spark, store)
    job.open(read_table(spark, data_dir, "customers_raw"))
    return job, stream_table(spark, data_dir, "customer_updates")


def _build_inactivity_alerts_job(
    spark: SparkSession, data_dir: str, store: str
) -> JobWithSource:
    job = InactivityAlerts(spark, store, cutoff=None)
    return job, stream_table(spark, data_dir, "usage_events")


STREAMS = {
    "usage-files": _build_usage_files_job,
    "usage-totals": _build_usage_totals_job,
    "daily-active-users": _build_daily_active_users_job,
    "core-adoption": _build_core_adoption_job,
    "north-star": _build_north_star_job,
    "delivery-validation": _build_delivery_validation_job,
    "churn": _build_churn_job,
    "inactivity-alerts": _build_inactivity_alerts_job,
}
