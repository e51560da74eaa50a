"""Report queries for KPIs by period, channel and product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import kpis, reports
from growth_metrics.plans import publishing
from growth_metrics.queries import inputs
from growth_metrics.queries.kpis import (
    CHURN_MEASURES,
    KPI_CHURN_SQL,
    KPI_CONVERSION_SQL,
    KPI_ENGAGEMENT_SUMMARY_SQL,
    KPI_FEATURE_ADOPTION_SQL,
)
from growth_metrics.queries.north_star import NORTH_STAR_HEADLINE_SQL
from growth_metrics.queries.shared_sql import (
    ADOPTION_CTE,
    CUSTOMERS_CTE,
    SUBSCRIPTIONS_CTE,
    unpivot_metrics_sql,
)
from growth_metrics.sources.tables import read_table

# The last full year, six weeks in autumn of that year, and the 30 days before the snapshot date.
REPORTING_PERIODS = (
    (date(2025, 1, 1), date(2026, 1, 1)),
    (date(2025, 9, 8), date(2025, 10, 20)),
    (date(2026, 3, 12), date(2026, 4, 11)),
)


def executive_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline conversion, churn, engagement and North Star metrics in one row."""
    return reports.executive_kpi_summary(*inputs.clean_tables(spark, data_dir))


EXECUTIVE_KPI_SUMMARY_SQL = f"""
SELECT total_signups, trial_to_paid_conversion_rate, total_subscribers, churn_rate,
       early_churn_rate, net_subscriber_growth, active_users, active_usage_penetration, north_star
FROM ({KPI_CONVERSION_SQL}) POSITIONAL JOIN ({KPI_CHURN_SQL})
POSITIONAL JOIN ({KPI_ENGAGEMENT_SUMMARY_SQL}) POSITIONAL JOIN ({NORTH_STAR_HEADLINE_SQL})"""


def new_signups(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Count customers who signed up in the given date range (all time by default)."""
    return reports.new_signups(inputs.customers(spark, data_dir), start, end)


NEW_SIGNUPS_SQL = "SELECT count(DISTINCT customerid) AS new_signups FROM customers_raw"


def new_signups_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new signups per calendar week, month and quarter."""
    return reports.new_signups_by_period(inputs.customers(spark, data_dir))


NEW_SIGNUPS_BY_PERIOD_SQL = """
SELECT grain, date_trunc(grain, signup_date)::DATE AS period_start,
       (date_trunc(grain, signup_date) + ('1 ' || grain)::INTERVAL)::DATE AS period_end,
       count(DISTINCT customerid) AS new_signups
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM customers_raw)
WHERE customerid NOTNULL AND signup_date NOTNULL GROUP BY ALL"""


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[tuple[date, date]] = REPORTING_PERIODS,
) -> DataFrame:
    """Compute conversion, churn and net subscriber growth for each given reporting period."""
    return reports.period_kpis(inputs.customers(spark, data_dir), periods)


PERIOD_KPIS_SQL = f"WITH {SUBSCRIPTIONS_CTE}" + " UNION ALL ".join(
    f"""
FROM (SELECT DATE '{start}' AS period_start, DATE '{end}' AS period_end,
             count(DISTINCT customerid) AS total_signups,
             count(DISTINCT customerid) FILTER (first_subscription_date NOTNULL)
                 AS converted_customers,
             converted_customers / nullif(total_signups, 0) AS trial_to_paid_conversion_rate
      FROM convertible WHERE signup_date >= '{start}' AND signup_date < '{end}')
POSITIONAL JOIN (
    SELECT count(*) FILTER (opening) AS opening_subscribers,
           count(*) FILTER (starts) AS new_subscribers, count(*) FILTER (ends) AS cancellations,
           new_subscribers - cancellations AS net_subscriber_growth,
           count(*) FILTER (opening AND ends) / nullif(opening_subscribers, 0) AS period_churn_rate,
           count(*) FILTER (starts AND ended <= started + 30) / nullif(new_subscribers, 0)
               AS early_churn_rate
    FROM (SELECT *, started < '{start}' AND (ended < '{start}') IS NOT TRUE AS opening,
                 started >= '{start}' AND started < '{end}' AS starts,
                 ended >= '{start}' AND ended < '{end}' AS ends FROM subscriptions))"""
    for start, end in REPORTING_PERIODS
)


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial-to-paid conversion rate and time to convert per channel."""
    return reports.conversion_by_channel(inputs.customers(spark, data_dir))


CONVERSION_BY_CHANNEL_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT channel, count(DISTINCT customerid) AS total_signups,
       count(DISTINCT customerid) FILTER (first_subscription_date NOTNULL) AS converted_customers,
       count(DISTINCT customerid) FILTER (first_subscription_date = signup_date)
           AS same_day_customers,
       converted_customers / nullif(total_signups, 0) AS trial_to_paid_conversion_rate,
       quantile_disc(first_subscription_date - signup_date, 0.5) AS median_days_to_convert
FROM convertible GROUP BY channel"""


def churn_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn, early churn and net subscriber growth per channel."""
    return kpis.kpi_churn(inputs.customers(spark, data_dir), by=["channel"])


CHURN_BY_CHANNEL_SQL = f"""
WITH {CUSTOMERS_CTE} SELECT channel, {CHURN_MEASURES} FROM valid GROUP BY channel"""


def early_churn_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early churn for 15-, 30- and 45-day windows."""
    return reports.early_churn_sensitivity(inputs.customers(spark, data_dir))


EARLY_CHURN_SENSITIVITY_SQL = f"WITH {CUSTOMERS_CTE}" + " UNION ALL ".join(f"""
SELECT {days} AS window_days,
       count(DISTINCT customerid) FILTER (cancel_date <= first_subscription_date + {days})
           AS early_churn_customers,
       count(DISTINCT customerid) AS total_subscribers,
       early_churn_customers / nullif(total_subscribers, 0) AS early_churn_rate
FROM subscriber_rows""" for days in (15, 30, 45))


def label_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature adoption across all valid customers and join the action labels."""
    adoption = kpis.kpi_feature_adoption(*inputs.clean_tables(spark, data_dir))
    return reports.label_actions(adoption, read_table(spark, data_dir, "action_labels"))


LABEL_ACTIONS_SQL = f"""
FROM ({KPI_FEATURE_ADOPTION_SQL}) LEFT JOIN action_labels USING (action_type_id)"""


def feature_adoption_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's adoption rate per channel and join the action labels."""
    labels = read_table(spark, data_dir, "action_labels")
    return reports.feature_adoption_by_channel(
        *inputs.clean_tables(spark, data_dir), labels
    )


FEATURE_ADOPTION_BY_CHANNEL_SQL = f"""
WITH {CUSTOMERS_CTE},
sized AS (
    SELECT *, count(DISTINCT customerid) OVER (PARTITION BY channel) AS total_customers FROM valid)
SELECT channel, action_type_id, action_label,
       count(DISTINCT customerid) FILTER (total_usage > 0) AS adopting_customers, total_customers,
       adopting_customers / total_customers AS feature_adoption_rate
FROM sized JOIN usage_raw USING (customerid) LEFT JOIN action_labels USING (action_type_id)
GROUP BY channel, action_type_id, action_label, total_customers"""


def publish_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four report pages as views, then query each by name and return its metrics."""
    namespace = inputs.namespace(spark, data_dir, "pages")
    tables = [*publishing.RAW_TABLES, "action_labels"]
    publishing.attach_raw_tables(spark, namespace, data_dir, tables)
    pages = publishing.publish_pages(spark, namespace)
    label_cols = _PAGE_LABELS.split(", ")
    return publishing.read_view_metrics(spark, namespace, pages, label_cols)


_PAGE_LABELS = "channel, action_type_id, action_label"

PUBLISH_REPORT_PAGES_SQL = unpivot_metrics_sql(
    {
        "executive_kpi_summary": EXECUTIVE_KPI_SUMMARY_SQL,
        "conversion_by_channel": CONVERSION_BY_CHANNEL_SQL,
        "churn_by_channel": CHURN_BY_CHANNEL_SQL,
        "feature_adoption_by_channel": FEATURE_ADOPTION_BY_CHANNEL_SQL,
    },
    _PAGE_LABELS,
)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers reaching each funnel stage per channel to show drop-off.

    The stages are signup, activation, subscription, core-action adoption and retention.
    """
    return reports.activation_funnel(*inputs.clean_tables(spark, data_dir))


ACTIVATION_FUNNEL_SQL = f"""
WITH {ADOPTION_CTE},
staged AS (
    SELECT channel, v.customerid, CASE
        WHEN a.customerid IS NULL THEN 1 WHEN first_subscription_date IS NULL THEN 2
        WHEN list_has_all(actions, [1, 3]) IS NOT TRUE THEN 3 WHEN cancel_date NOTNULL THEN 4
        ELSE 5 END AS stage
    FROM valid v LEFT JOIN adoption a ON v.customerid = a.customerid)
SELECT channel, count(DISTINCT customerid) AS signed_up,
       count(DISTINCT customerid) FILTER (stage >= 2) AS activated,
       count(DISTINCT customerid) FILTER (stage >= 3) AS subscribed,
       count(DISTINCT customerid) FILTER (stage >= 4) AS core_adopted,
       count(DISTINCT customerid) FILTER (stage >= 5) AS retained
FROM staged GROUP BY channel"""


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion, churn and North Star rates per product."""
    return reports.product_kpis(
        *inputs.clean_tables(spark, data_dir),
        read_table(spark, data_dir, "customer_products"),
        read_table(spark, data_dir, "products"),
    )


PRODUCT_KPIS_SQL = f"""
WITH {ADOPTION_CTE},
holdings AS (FROM customer_products SEMI JOIN products USING (product_id)),
holders AS (FROM valid LEFT JOIN holdings USING (customerid) LEFT JOIN adoption USING (customerid))
SELECT p.product_id, product_name, count(DISTINCT customerid) AS customers,
       count(DISTINCT customerid) FILTER (first_subscription_date NOTNULL) AS subscribers,
       count(DISTINCT customerid) FILTER (cancel_date NOTNULL) AS churned_customers,
       subscribers / nullif(customers, 0) AS conversion_rate,
       churned_customers / nullif(subscribers, 0) AS churn_rate,
       count(DISTINCT customerid)
           FILTER (first_subscription_date NOTNULL AND list_has_all(actions, [1, 3]))
           / nullif(subscribers, 0) AS north_star
FROM (SELECT product_id, product_name FROM products UNION ALL SELECT NULL, NULL) p
LEFT JOIN holders h ON p.product_id IS NOT DISTINCT FROM h.product_id
GROUP BY p.product_id, product_name"""
