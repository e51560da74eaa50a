"""Streaming queries. Each starts from fresh state and processes all available input."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.concurrency import run_concurrently
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.plans import publishing
from growth_metrics.plans.incremental import split_into_batches
from growth_metrics.queries import inputs, kpis
from growth_metrics.queries.incremental import MERGE_USAGE_TOTALS_SQL
from growth_metrics.queries.loading import PUBLISH_KPI_VIEWS_SQL
from growth_metrics.queries.north_star import NORTH_STAR_HEADLINE_SQL
from growth_metrics.queries.shared_sql import (
    ACTIVE_EVENTS_CTE,
    ADOPTION_CTE,
    CHANNEL_LABEL_SQL,
    UPDATED_CUSTOMERS_CTE,
    USAGE_FILES_CTE,
    unpivot_metrics_sql,
    substitute_raw_tables,
)
from growth_metrics.sources.catalog import quote_identifier
from growth_metrics.sources.scratch import materialize, scratch_path
from growth_metrics.sources.tables import read_table, stream_table, table_path
from growth_metrics.streaming.activity import DailyActiveUsers, InactivityAlerts
from growth_metrics.streaming.adoption import CoreAdoption, LiveNorthStar
from growth_metrics.streaming.churn import LiveChurn
from growth_metrics.streaming.live_tables import LiveCustomers, LiveUsage
from growth_metrics.streaming.usage import (
    UsageFileLoader,
    UsageTotalsStream,
    watch_folder,
)
from growth_metrics.streaming.validation import DeliveryValidation


def stream_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest usage CSV files from a landing folder and update the per-action metrics."""
    folder = inputs.restore_csv_folder(spark, data_dir, "usage_csv_lines")
    job = UsageFileLoader(spark, scratch_path(spark, "usage-files"))
    return job.catch_up(watch_folder(spark, folder))


STREAM_USAGE_FILES_SQL = f"""
WITH {USAGE_FILES_CTE}
SELECT action_type_id, count(*) AS usage_rows,
       sum(u.total_usage * (u.total_usage > 0)::INT)::BIGINT AS total_usage,
       count(DISTINCT customerid) FILTER (u.total_usage > 0) AS adopting_customers
FROM loaded_usage u GROUP BY action_type_id"""


def stream_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into usage totals per customer and action."""
    job = UsageTotalsStream(spark, scratch_path(spark, "usage-totals"))
    return job.catch_up(stream_table(spark, data_dir, "usage_events"))


STREAM_USAGE_TOTALS_SQL = """
SELECT customerid, action_type_id,
       sum(usage_count * (usage_count > 0)::INT)::BIGINT AS total_usage,
       count(*) AS event_count, max(event_ts) AS last_event_ts
FROM (SELECT DISTINCT * FROM usage_events)
WHERE customerid NOTNULL AND action_type_id NOTNULL GROUP BY ALL"""


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily active users. Events over seven days late count only as late events."""
    job = DailyActiveUsers(spark, scratch_path(spark, "daily-active-users"))
    return job.catch_up(stream_table(spark, data_dir, "usage_events"))


STREAM_DAILY_ACTIVE_USERS_SQL = f"""
WITH {ACTIVE_EVENTS_CTE}
SELECT day AS activity_date, count(DISTINCT customerid) FILTER (NOT is_late) AS active_users,
       sum(if(is_late, 0, usage_count))::BIGINT AS total_usage,
       count(*) FILTER (is_late) AS late_events
FROM (SELECT *, received_ts > event_ts + INTERVAL 168 HOUR AS is_late FROM active) GROUP BY day"""


def stream_core_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each customer first uses each core action and meets the North Star criteria."""
    job = CoreAdoption(spark, scratch_path(spark, "core-adoption"))
    return job.catch_up(stream_table(spark, data_dir, "usage_events"))


STREAM_CORE_ADOPTION_SQL = f"""
WITH {ACTIVE_EVENTS_CTE}
SELECT customerid, min(event_ts) FILTER (action_type_id = 1) AS first_action_1_ts,
       min(event_ts) FILTER (action_type_id = 3) AS first_action_3_ts,
       if(count(DISTINCT action_type_id) = 2, greatest(first_action_1_ts, first_action_3_ts), NULL)
           AS both_core_ts
FROM active WHERE action_type_id IN (1, 3) GROUP BY customerid"""


def stream_north_star_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the North Star metric per channel by adding streamed usage to the initial snapshot."""
    job = LiveNorthStar(spark, scratch_path(spark, "live-north-star"))
    job.open(*inputs.raw_tables(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "usage_events"))


STREAM_NORTH_STAR_BY_CHANNEL_SQL = f"""
WITH {ADOPTION_CTE},
complete AS (
    SELECT customerid FROM (
        SELECT customerid, action_type_id FROM usage_raw WHERE total_usage > 0
        UNION SELECT customerid, action_type_id FROM usage_events WHERE usage_count > 0)
    WHERE action_type_id IN (1, 3) GROUP BY customerid HAVING count(*) = 2)
SELECT channel, count(*) AS subscriber_rows, count(*) FILTER (has_core) AS snapshot_adopters,
       count(complete.customerid) AS adopters, adopters / count(*) AS north_star
FROM detail LEFT JOIN complete ON detail.customerid = complete.customerid GROUP BY channel"""


def stream_validation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check events for nulls, duplicates and unknown customers, and alert on days that fail."""
    customers_raw = read_table(spark, data_dir, "customers_raw")
    job = DeliveryValidation(
        spark, scratch_path(spark, "delivery-validation"), customers_raw
    )
    return job.catch_up(stream_table(spark, data_dir, "usage_events"))


STREAM_VALIDATION_ALERTS_SQL = """
SELECT make_timestamp(epoch_us(received_ts))::DATE AS received_date, count(*) AS total_rows,
       total_rows - count(DISTINCT event_id) AS repeated_rows,
       total_rows - count(e.customerid) AS null_customerid,
       total_rows - count(action_type_id) AS null_action_type_id,
       total_rows - count(usage_count) AS null_usage_count,
       count(e.customerid) - count(c.customerid) AS unmatched_rows,
       if(null_customerid > 0
          OR 100 * greatest(null_action_type_id, null_usage_count, unmatched_rows) > total_rows,
          'FAIL', 'PASS') AS status
FROM usage_events e
LEFT JOIN (SELECT DISTINCT customerid FROM customers_raw) c ON e.customerid = c.customerid
GROUP BY 1"""


def stream_churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update subscriber and churn KPIs per channel from streamed customer upserts and deletes."""
    job = LiveChurn(spark, scratch_path(spark, "live-churn"))
    job.open(read_table(spark, data_dir, "customers_raw"))
    return job.catch_up(stream_table(spark, data_dir, "customer_updates"))


STREAM_CHURN_KPIS_SQL = f"""
WITH {UPDATED_CUSTOMERS_CTE}
SELECT {CHANNEL_LABEL_SQL} AS channel, count(DISTINCT customerid) AS customers,
       count(DISTINCT customerid) FILTER (first_subscription_date NOTNULL) AS total_subscribers,
       count(DISTINCT customerid) FILTER (cancel_date NOTNULL) AS churned_customers,
       churned_customers / nullif(total_subscribers, 0) AS churn_rate
FROM updated
WHERE customerid NOTNULL
  AND (first_subscription_date < signup_date OR cancel_date < first_subscription_date) IS NOT TRUE
GROUP BY 1"""


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an outreach alert whenever a customer is inactive for more than 30 days."""
    job = InactivityAlerts(spark, scratch_path(spark, "inactivity-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "usage_events"))


STREAM_INACTIVITY_ALERTS_SQL = f"""
WITH {ACTIVE_EVENTS_CTE}
SELECT customerid, event_ts AS last_active_ts,
       lead(event_ts) OVER (PARTITION BY customerid ORDER BY event_ts) AS resumed_ts
FROM (SELECT DISTINCT customerid, event_ts FROM active WHERE day < DATE '2026-04-11')
QUALIFY coalesce(resumed_ts, TIMESTAMPTZ '2026-04-11 00:00:00+00') > event_ts + INTERVAL 720 HOUR"""


def live_kpi_views(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Stream updates and events into the published views' base tables, then read the views."""
    namespace = inputs.namespace(spark, data_dir, "live")
    store_path = scratch_path(spark, "live-tables")
    customers_job = LiveCustomers(spark, f"{store_path}/customers", namespace)
    usage_job = LiveUsage(spark, f"{store_path}/usage", namespace)
    customers_raw, usage_raw = inputs.raw_tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: customers_job.open(customers_raw),
        lambda: usage_job.open(usage_raw),
    )
    views = publishing.publish_views(spark, namespace)

    def replay_backlog(
        job: LiveCustomers | LiveUsage, table: str, arrival_col: str
    ) -> None:
        """Write the backlog in batches by arrival time, resuming the stream after each one."""
        for batch_df in split_into_batches(
            read_table(spark, data_dir, table), batches, arrival_col
        ):
            batch_df.write.mode("append").parquet(
                table_path(f"{store_path}/landing", table)
            )
            job.catch_up(stream_table(spark, f"{store_path}/landing", table))

    run_concurrently(
        spark,
        lambda: replay_backlog(customers_job, "customer_updates", "updated_ts"),
        lambda: replay_backlog(usage_job, "usage_events", "received_ts"),
    )
    # Every read of a view re-merges the stored batches, so read each view once in a single plan.
    # A full read of kpi_power_users reuses the other KPIs' usage merge; a count alone would not.
    summary_views = [*_FIGURES, "kpi_power_users"]
    dimensions = ["channel", "action_type_id"]
    detail_views = [
        name
        for name in views
        if name not in (*summary_views, publishing.SUBSCRIBER_VIEW)
    ]
    metrics = publishing.read_view_metrics(
        spark, namespace, summary_views, dimensions, without=["median_days_to_convert"]
    )
    detail_counts = publishing.view_row_counts(spark, namespace, detail_views)
    north_star = spark.table(
        quote_identifier(namespace, publishing.SUBSCRIBER_VIEW)
    ).selectExpr(
        f"'{publishing.SUBSCRIBER_VIEW}' AS view_name",
        "count(*) AS row_count",
        "avg(int(north_star_both_core)) AS north_star",
    )
    all_metrics = materialize(
        union_by_name([metrics, *map(_unpivot_metrics, (detail_counts, north_star))]),
        "live-figures",
    )
    summary_counts = publishing.row_counts_from_metrics(all_metrics, summary_views)
    return union_by_name(
        [
            all_metrics.filter("view_name != 'kpi_power_users'"),
            _unpivot_metrics(summary_counts),
        ]
    )


def _unpivot_metrics(by_view: DataFrame) -> DataFrame:
    return by_view.unpivot("view_name", None, "metric", "value")


_FIGURES = {
    "kpi_signup_channel": kpis.KPI_SIGNUP_CHANNEL_SQL,
    "kpi_conversion": f"SELECT * EXCLUDE median_days_to_convert FROM ({kpis.KPI_CONVERSION_SQL})",
    "kpi_churn": kpis.KPI_CHURN_SQL,
    "kpi_engagement_summary": kpis.KPI_ENGAGEMENT_SUMMARY_SQL,
    "kpi_feature_adoption": kpis.KPI_FEATURE_ADOPTION_SQL,
}
_ALL_FIGURES = f"""
{unpivot_metrics_sql(_FIGURES, "channel, action_type_id")}
UNION ALL SELECT view_name, NULL, NULL, 'row_count', row_count FROM ({PUBLISH_KPI_VIEWS_SQL})
UNION ALL SELECT 'kpi_north_star_subscriber_detail', NULL, NULL, 'north_star', north_star
FROM ({NORTH_STAR_HEADLINE_SQL})"""

LIVE_KPI_VIEWS_SQL = f"""
WITH {UPDATED_CUSTOMERS_CTE}, merged AS ({MERGE_USAGE_TOTALS_SQL})
{substitute_raw_tables(_ALL_FIGURES, "updated", "merged")}"""
