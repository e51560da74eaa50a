"""Active user and onboarding metrics over time, computed from timestamped usage events."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import activity, onboarding
from growth_metrics.plans.incremental import ActivitySketches
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import (
    ACTIVE_EVENTS_CTE,
    CUSTOMERS_CTE,
    SUBSCRIPTIONS_CTE,
)
from growth_metrics.sources.scratch import scratch_path
from growth_metrics.sources.tables import read_table


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts and usage."""
    customers = inputs.customers(spark, data_dir)
    return activity.active_users_by_period(inputs.events(spark, data_dir), customers)


ACTIVE_USERS_BY_PERIOD_SQL = f"""
WITH {CUSTOMERS_CTE}, {ACTIVE_EVENTS_CTE}
SELECT grain, date_trunc(grain, day)::DATE AS period_start,
       count(DISTINCT customerid) AS active_users,
       count(DISTINCT customerid) FILTER (is_valid) AS valid_active_users,
       sum(usage_count)::BIGINT AS total_usage, total_usage / active_users AS usage_per_active_user
FROM (SELECT *, customerid IN (SELECT customerid FROM valid) AS is_valid,
             unnest(['day', 'week', 'month']) AS grain FROM active)
GROUP BY 1, 2"""


def active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate weekly, monthly and quarterly active users."""
    sketches = ActivitySketches(spark, scratch_path(spark, "activity-sketches"))
    sketches.add(inputs.events(spark, data_dir))
    return sketches.estimate()


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day active users and stickiness (DAU/MAU) for each day."""
    return activity.rolling_active_users(inputs.events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {ACTIVE_EVENTS_CTE},
visits AS (SELECT DISTINCT customerid, day FROM active),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d FROM visits)
SELECT d AS activity_date, count(DISTINCT customerid) FILTER (day = d) AS dau,
       count(DISTINCT customerid) FILTER (day >= d - 6) AS wau, count(DISTINCT customerid) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM days LEFT JOIN visits ON day BETWEEN d - 29 AND d GROUP BY d"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in active users into new, retained, returning and lapsed."""
    return activity.growth_accounting(inputs.events(spark, data_dir))


GROWTH_ACCOUNTING_SQL = f"""
WITH {ACTIVE_EVENTS_CTE},
users AS (SELECT list(DISTINCT month) AS seen, min(month) AS debut FROM active GROUP BY customerid),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS m
    FROM active)
SELECT m AS month_start, count(*) FILTER (present) AS active_users,
       count(*) FILTER (debut = m) AS new_users,
       count(*) FILTER (present AND was_present) AS retained_users,
       count(*) FILTER (present AND NOT was_present AND debut < m) AS returning_users,
       count(*) FILTER (was_present AND NOT present) AS lapsed_users
FROM (SELECT *, m IN seen AS present, (m - INTERVAL 1 MONTH)::DATE IN seen AS was_present
      FROM months JOIN users ON debut <= m)
GROUP BY m"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that is active in each month since signup."""
    customers = inputs.customers(spark, data_dir)
    return activity.cohort_retention(customers, inputs.events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {CUSTOMERS_CTE}, {ACTIVE_EVENTS_CTE},
members AS (
    SELECT customerid, date_trunc('month', min(signup_date))::DATE AS cohort_month FROM valid
    WHERE customerid NOTNULL GROUP BY customerid),
member_months AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
                  AS month
    FROM members)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset,
       count(*) AS cohort_size, count(seen) AS active_customers,
       active_customers / cohort_size AS retention_rate
FROM member_months
LEFT JOIN (SELECT DISTINCT customerid, month, true AS seen FROM active) USING (customerid, month)
GROUP BY 1, 2"""


def north_star_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's subscribers who used both core actions in that month."""
    customers = inputs.customers(spark, data_dir)
    return activity.north_star_monthly_trend(customers, inputs.events(spark, data_dir))


NORTH_STAR_MONTHLY_TREND_SQL = f"""
WITH {SUBSCRIPTIONS_CTE}, {ACTIVE_EVENTS_CTE},
used AS (
    SELECT customerid, month, list(DISTINCT action_type_id) AS actions FROM active GROUP BY ALL)
SELECT month AS month_start, count(customerid) AS subscribers,
       count(*) FILTER (list_contains(actions, 1)) AS used_action_1,
       count(*) FILTER (list_contains(actions, 3)) AS used_action_3,
       count(*) FILTER (list_has_all(actions, [1, 3])) AS used_both,
       used_both / nullif(subscribers, 0) AS north_star
FROM (SELECT DISTINCT month FROM active)
LEFT JOIN subscriptions ON started <= last_day(month) AND (ended IS NULL OR ended >= month)
LEFT JOIN used USING (customerid, month)
GROUP BY month"""


def time_to_core_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many customers per channel adopt both core actions, and how soon after signup."""
    customers = inputs.customers(spark, data_dir)
    return onboarding.time_to_core_adoption(customers, inputs.events(spark, data_dir))


TIME_TO_CORE_ADOPTION_SQL = f"""
WITH {CUSTOMERS_CTE}, {ACTIVE_EVENTS_CTE},
starts AS (
    SELECT channel, customerid AS id, min(signup_date) AS joined FROM valid
    WHERE customerid NOTNULL AND signup_date NOTNULL GROUP BY ALL),
waits AS (
    SELECT channel, (
        SELECT if(count(*) = 2, max(first_day), NULL) FROM (
            SELECT min(day) AS first_day FROM active
            WHERE customerid = id AND day >= joined AND action_type_id IN (1, 3)
            GROUP BY action_type_id)) - joined AS days
    FROM starts)
SELECT channel, count(*) AS customers, count(days) AS reached,
       count(*) FILTER (days <= 30) AS reached_within_30_days,
       list_sort(list(days))[(reached + 1) // 2] AS median_days
FROM waits GROUP BY channel"""


def early_adoption_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the actions used in a subscription's first 30 days relate to later churn."""
    customers = inputs.customers(spark, data_dir)
    return onboarding.early_adoption_lift(customers, inputs.events(spark, data_dir))


EARLY_ADOPTION_LIFT_SQL = f"""
WITH {SUBSCRIPTIONS_CTE}, {ACTIVE_EVENTS_CTE},
kept AS (
    SELECT *, (ended <= DATE '2026-04-11') IS TRUE AS gone FROM subscriptions
    WHERE started + 30 < DATE '2026-04-11' AND (ended <= started + 30) IS NOT TRUE)
SELECT action_type_id, count(DISTINCT customerid) FILTER (gone) AS adopters_churned,
       count(DISTINCT customerid) FILTER (NOT gone) AS adopters_not_churned,
       adopters_not_churned / (SELECT nullif(count(*), 0) FROM kept WHERE NOT gone)
           - adopters_churned / (SELECT nullif(count(*), 0) FROM kept WHERE gone) AS lift
FROM kept JOIN active USING (customerid)
WHERE day BETWEEN started AND started + 30 AND action_type_id NOTNULL GROUP BY action_type_id"""


def product_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly active users and usage by product, by product family and overall."""
    products = read_table(spark, data_dir, "products")
    return activity.product_usage_rollup(inputs.events(spark, data_dir), products)


PRODUCT_USAGE_ROLLUP_SQL = f"""
WITH {ACTIVE_EVENTS_CTE}
SELECT month AS month_start,
       ['product', 'family', NULL, 'all'][grouping(family, product_id) + 1] AS rollup_level,
       family AS product_family, product_id, count(DISTINCT customerid) AS active_users,
       sum(usage_count)::BIGINT AS total_usage
FROM (SELECT *, coalesce(product_family, 'Unknown') AS family
      FROM active LEFT JOIN products USING (product_id))
GROUP BY month, ROLLUP (family, product_id)"""
