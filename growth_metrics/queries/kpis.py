"""Acquisition, conversion, churn, engagement and power-user KPIs across all customers."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import kpis, power_users
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import CUSTOMERS_CTE, USAGE_TOTALS_CTE


def kpi_signup_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signup count and share of total signups for each marketing channel."""
    return kpis.kpi_signup_channel(inputs.customers(spark, data_dir))


KPI_SIGNUP_CHANNEL_SQL = f"""
WITH {CUSTOMERS_CTE}, members AS (SELECT DISTINCT channel, customerid FROM labelled)
SELECT channel, count(customerid) AS new_signups,
       new_signups / (SELECT nullif(count(customerid), 0) FROM members) AS signup_share
FROM members GROUP BY channel"""


def kpi_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial-to-paid conversion rate and median days from signup to subscription."""
    return kpis.kpi_conversion(inputs.customers(spark, data_dir))


KPI_CONVERSION_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT count(DISTINCT customerid) AS total_signups,
       count(DISTINCT customerid) FILTER (first_subscription_date NOTNULL) AS converted_customers,
       converted_customers / nullif(total_signups, 0) AS trial_to_paid_conversion_rate,
       quantile_disc(first_subscription_date - signup_date, 0.5) AS median_days_to_convert
FROM convertible"""


def kpi_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn, early churn (within 30 days of subscribing) and net subscriber growth."""
    return kpis.kpi_churn(inputs.customers(spark, data_dir))


CHURN_MEASURES = """
    count(DISTINCT customerid) FILTER (first_subscription_date NOTNULL) AS total_subscribers,
    count(DISTINCT customerid) FILTER (cancel_date NOTNULL) AS churned_customers,
    churned_customers / nullif(total_subscribers, 0) AS churn_rate,
    count(DISTINCT customerid) FILTER (cancel_date <= first_subscription_date + 30)
        AS early_churn_customers,
    early_churn_customers / nullif(total_subscribers, 0) AS early_churn_rate,
    total_subscribers - churned_customers AS net_subscriber_growth"""

KPI_CHURN_SQL = f"WITH {CUSTOMERS_CTE} SELECT {CHURN_MEASURES} FROM valid"


def kpi_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of valid customers with usage and the mean of positive usage values."""
    return kpis.kpi_engagement_summary(*inputs.clean_tables(spark, data_dir))


KPI_ENGAGEMENT_SUMMARY_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT active_users, total_customers,
       active_users / nullif(total_customers, 0) AS active_usage_penetration,
       avg_usage_per_active_user
FROM (SELECT count(DISTINCT customerid) AS active_users,
             (SELECT count(DISTINCT customerid) FROM valid) AS total_customers,
             avg(total_usage) AS avg_usage_per_active_user
      FROM valid JOIN usage_raw USING (customerid) WHERE total_usage > 0)"""


def kpi_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's adoption rate across all valid customers."""
    return kpis.kpi_feature_adoption(*inputs.clean_tables(spark, data_dir))


KPI_FEATURE_ADOPTION_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT *, adopting_customers / total_customers AS feature_adoption_rate
FROM (SELECT action_type_id,
             count(DISTINCT customerid) FILTER (total_usage > 0) AS adopting_customers,
             (SELECT count(DISTINCT customerid) FROM valid) AS total_customers
      FROM usage_raw SEMI JOIN valid USING (customerid) GROUP BY action_type_id)"""


def customer_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total usage per valid customer, the metric used to identify power users."""
    return kpis.customer_usage_totals(*inputs.clean_tables(spark, data_dir))


CUSTOMER_USAGE_TOTALS_SQL = f"WITH {USAGE_TOTALS_CTE} FROM totals"


def kpi_power_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers at or above the approximate 75th percentile of total usage."""
    return kpis.kpi_power_users(*inputs.clean_tables(spark, data_dir))


def power_user_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power-user rate at the exact 70th, 75th and 90th percentile thresholds."""
    return power_users.power_user_sensitivity(customer_usage_totals(spark, data_dir))


POWER_USER_SENSITIVITY_SQL = f"""
WITH {USAGE_TOTALS_CTE},
trials AS (SELECT *, unnest([70, 75, 90]) AS percentile FROM totals)
SELECT percentile, threshold, count(*) FILTER (total_usage_sum >= threshold) AS power_users,
       count(*) AS active_usage_customers, power_users / count(*) AS power_user_rate
FROM (SELECT *, (SELECT r.total_usage_sum FROM ranked_totals r
                 WHERE place = (percentile * n + 99) // 100) AS threshold FROM trials)
GROUP BY percentile, threshold"""


def power_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank power users by total usage and compute their cumulative share of all usage."""
    return power_users.power_user_list(customer_usage_totals(spark, data_dir))


POWER_USER_LIST_SQL = f"""
WITH {USAGE_TOTALS_CTE}
SELECT customerid, total_usage_sum, rank() OVER heaviest AS usage_rank,
       sum(total_usage_sum) OVER heaviest / nullif(sum(total_usage_sum) OVER (), 0)
           AS cumulative_usage_share
FROM ranked_totals
WINDOW heaviest AS (ORDER BY total_usage_sum DESC)
QUALIFY total_usage_sum >= max(total_usage_sum) FILTER (place = (75 * n + 99) // 100) OVER ()"""


def usage_quantiles_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate usage percentiles (0 to 100) per action to help identify outliers."""
    return power_users.usage_quantiles_by_action(inputs.usage(spark, data_dir))
