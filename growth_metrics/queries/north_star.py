"""Queries for the North Star metric: the share of subscribers who adopted both core actions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import kpis, north_star
from growth_metrics.operators.cleaning import subscriber_rows
from growth_metrics.plans import publishing
from growth_metrics.plans.dashboard import Dashboard
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import ADOPTION_CTE

# Compare paid search with organic search and unattributed signups.
COMPARED_CHANNELS = ("Ppc", "Seo", "Unknown")

_RATES = """avg(has_core::INT) AS north_star, avg(has_1::INT) AS adopt_action_1,
       avg(has_3::INT) AS adopt_action_3, avg(gone::INT) AS churn_proxy"""


def _aggregated_subscriber_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.north_star_subscriber_detail(
        *inputs.clean_tables(spark, data_dir), folded=True
    )


def core_action_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum usage of each of the two core actions per customer ID."""
    return kpis.core_action_usage(inputs.usage(spark, data_dir))


CORE_ACTION_USAGE_SQL = """
SELECT customerid, sum(as_1)::BIGINT AS usage_action_1, sum(as_3)::BIGINT AS usage_action_3
FROM (SELECT customerid, total_usage * (total_usage > 0)::INT AS uses,
             if(action_type_id = 1, uses, 0) AS as_1, if(action_type_id = 3, uses, 0) AS as_3
      FROM usage_raw)
GROUP BY ALL"""


def kpi_north_star_subscriber_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid subscriber row with its channel, churn flag and core-action adoption."""
    return kpis.north_star_subscriber_detail(*inputs.clean_tables(spark, data_dir))


KPI_NORTH_STAR_SUBSCRIBER_DETAIL_SQL = f"""
WITH {ADOPTION_CTE}
SELECT customerid, channel, gone AS has_cancel_date, has_1 AS adopted_action_1,
       has_3 AS adopted_action_3, has_core AS north_star_both_core
FROM detail"""


def north_star_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard rates, overall and by channel, from the published view."""
    namespace = inputs.namespace(spark, data_dir, "dashboard")
    publishing.attach_raw_tables(spark, namespace, data_dir)
    publishing.publish_views(spark, namespace)
    return Dashboard.read(spark, namespace).figures


NORTH_STAR_DASHBOARD_SQL = f"""
WITH {ADOPTION_CTE}
SELECT channel, if(channel IS NULL, count(*), count(customerid)) AS subscribers, {_RATES},
       avg(has_core::INT) FILTER (gone) AS north_star_churned,
       avg(has_core::INT) FILTER (NOT gone) AS north_star_not_churned
FROM detail GROUP BY ROLLUP (channel)"""


def channel_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the dashboard's channel filter."""
    return north_star.channel_options(
        subscriber_rows(inputs.customers(spark, data_dir))
    )


CHANNEL_OPTIONS_SQL = (
    f"WITH {ADOPTION_CTE} SELECT DISTINCT channel FROM detail ORDER BY channel"
)


def north_star_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the North Star, core-action adoption and churn rates across all subscribers."""
    return north_star.north_star_headline(
        _aggregated_subscriber_detail(spark, data_dir)
    )


NORTH_STAR_HEADLINE_SQL = (
    f"WITH {ADOPTION_CTE} SELECT count(*) AS subscribers, {_RATES} FROM detail"
)


def north_star_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's North Star rate in ascending order, alongside the overall rate."""
    return north_star.north_star_by_channel(
        _aggregated_subscriber_detail(spark, data_dir)
    )


_BY_CHANNEL = f"""
WITH {ADOPTION_CTE}
SELECT channel, count(customerid) AS subscribers, {_RATES},
       sum(sum(has_core::INT)) OVER () / sum(count(*)) OVER () AS overall_north_star
FROM detail"""

NORTH_STAR_BY_CHANNEL_SQL = (
    f"{_BY_CHANNEL} GROUP BY channel ORDER BY north_star, channel"
)


def north_star_selected_channels(
    spark: SparkSession, data_dir: str, channels: Collection[str] = COMPARED_CHANNELS
) -> DataFrame:
    """Return the given channels' North Star rates in ascending order, with their combined rate."""
    detail = _aggregated_subscriber_detail(spark, data_dir)
    return north_star.north_star_by_channel(
        north_star.filter_channels(detail, channels)
    )


NORTH_STAR_SELECTED_CHANNELS_SQL = f"""{_BY_CHANNEL}
WHERE channel IN ('Ppc', 'Seo', 'Unknown') GROUP BY channel ORDER BY north_star, channel"""


def subscriber_volume_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers per channel, in ascending order, to show each rate's sample size."""
    subscribers = subscriber_rows(inputs.customers(spark, data_dir))
    return north_star.subscriber_volume_by_channel(subscribers)


SUBSCRIBER_VOLUME_BY_CHANNEL_SQL = f"""
WITH {ADOPTION_CTE}
SELECT channel, count(customerid) AS subscribers FROM detail
GROUP BY channel ORDER BY subscribers, channel"""


def north_star_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the North Star rates of retained and churned subscribers."""
    return north_star.north_star_by_churn(
        _aggregated_subscriber_detail(spark, data_dir)
    )


NORTH_STAR_BY_CHURN_SQL = f"""
WITH {ADOPTION_CTE}
SELECT count(*) FILTER (NOT gone) AS n_not_churned, count(*) FILTER (gone) AS n_churned,
       avg(has_core::INT) FILTER (NOT gone) AS north_star_not_churned,
       avg(has_core::INT) FILTER (gone) AS north_star_churned, avg(gone::INT) AS churn_proxy
FROM detail"""


def subscriber_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 subscribers by ID with their North Star flag.

    Usage is aggregated only for these subscribers.
    """
    customers, usage = inputs.clean_tables(spark, data_dir)
    preview = north_star.first_by_id(subscriber_rows(customers))
    preview_usage = usage.join(preview, "customerid", "left_semi")
    return north_star.subscriber_preview(
        kpis.north_star_subscriber_detail(preview, preview_usage)
    )


SUBSCRIBER_PREVIEW_SQL = f"""
WITH {ADOPTION_CTE}
SELECT customerid, channel, has_core AS north_star_both_core
FROM detail ORDER BY customerid NULLS LAST, channel LIMIT 200"""
