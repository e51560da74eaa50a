"""Subscription lifecycle, acquisition cost and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import lifecycle, marketing
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import (
    CHANNEL_LABEL_SQL,
    CUSTOMERS_CTE,
    SUBSCRIPTIONS_CTE,
)
from growth_metrics.sources.tables import read_table

_BOOKINGS = f"""
bookings AS (SELECT DISTINCT * REPLACE ({CHANNEL_LABEL_SQL} AS channel) FROM marketing_spend)"""


def monthly_subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly new subscribers, cancellations, churn and running subscriber totals."""
    return lifecycle.monthly_subscriber_movement(inputs.customers(spark, data_dir))


MONTHLY_SUBSCRIBER_MOVEMENT_SQL = f"""
WITH {SUBSCRIPTIONS_CTE},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(started)), max(greatest(started, ended)),
                                  INTERVAL 1 MONTH))::DATE AS m
    FROM subscriptions)
SELECT m AS month_start,
       count(*) FILTER (started < m AND (ended IS NULL OR ended >= m)) AS opening_subscribers,
       count(*) FILTER (started >= m) AS new_subscribers,
       count(*) FILTER (ended BETWEEN m AND last_day(m)) AS cancellations,
       new_subscribers - cancellations AS net_subscriber_growth,
       count(*) FILTER (ended IS NULL OR ended > last_day(m)) AS closing_subscribers,
       count(*) FILTER (started < m AND ended BETWEEN m AND last_day(m))
           / nullif(opening_subscribers, 0) AS period_churn_rate
FROM months JOIN subscriptions ON started <= last_day(m) GROUP BY m"""


def signup_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30- and 90-day conversion rates for each monthly signup cohort.

    Each rate includes only customers observed for the full window.
    """
    return lifecycle.signup_cohort_conversion(inputs.customers(spark, data_dir))


SIGNUP_COHORT_CONVERSION_SQL = f"""
WITH {CUSTOMERS_CTE},
people AS (
    SELECT min(signup_date) AS joined, min(first_subscription_date) AS paid FROM convertible
    WHERE customerid NOTNULL AND signup_date NOTNULL GROUP BY customerid)
SELECT date_trunc('month', joined)::DATE AS cohort_month, window_days, count(*) AS cohort_size,
       count(*) FILTER (joined + window_days <= DATE '2026-04-11') AS observed_customers,
       count(*) FILTER (joined + window_days BETWEEN paid AND DATE '2026-04-11')
           AS converted_customers,
       converted_customers / nullif(observed_customers, 0) AS conversion_rate
FROM (SELECT *, unnest([7, 30, 90]) AS window_days FROM people) GROUP BY 1, 2"""


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier subscription survival by channel and duration in days."""
    return lifecycle.subscription_survival(inputs.customers(spark, data_dir))


SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH {SUBSCRIPTIONS_CTE},
lives AS (
    SELECT channel, ended <= DATE '2026-04-11' AS is_over,
           if(is_over, ended, DATE '2026-04-11') - started AS days
    FROM channel_subscriptions WHERE started <= DATE '2026-04-11'),
steps AS (
    SELECT channel, duration_days, count(*) FILTER (days >= duration_days) AS at_risk,
           count(*) FILTER (is_over AND days = duration_days) AS cancelled
    FROM (SELECT DISTINCT channel, days AS duration_days FROM lives WHERE is_over)
    JOIN lives USING (channel) GROUP BY ALL)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY channel ORDER BY duration_days)
              AS survival
FROM steps"""


def channel_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketing spend per signup and per new subscriber, by channel and month."""
    spend = read_table(spark, data_dir, "marketing_spend")
    return marketing.channel_acquisition_cost(inputs.customers(spark, data_dir), spend)


CHANNEL_ACQUISITION_COST_SQL = f"""
WITH {CUSTOMERS_CTE}, {_BOOKINGS},
entries AS (
    SELECT channel, spend_date AS day, amount_cents FROM bookings
    UNION ALL BY NAME SELECT channel, signup_date AS day, customerid AS signup
        FROM valid WHERE customerid NOTNULL AND day NOTNULL
    UNION ALL BY NAME SELECT channel, first_subscription_date AS day, customerid AS subscriber
        FROM valid WHERE customerid NOTNULL AND day NOTNULL)
SELECT channel, date_trunc('month', day)::DATE AS month_start,
       coalesce(sum(amount_cents), 0)::BIGINT AS spend_cents,
       count(DISTINCT signup) AS new_signups, count(DISTINCT subscriber) AS new_subscribers,
       spend_cents / nullif(new_signups, 0) AS cents_per_signup,
       spend_cents / nullif(new_subscribers, 0) AS cents_per_subscriber
FROM entries GROUP BY 1, 2"""


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's ROI from list-price subscription revenue and marketing spend."""
    return marketing.channel_return_on_spend(
        inputs.customers(spark, data_dir),
        read_table(spark, data_dir, "customer_products"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "marketing_spend"),
    )


CHANNEL_RETURN_ON_SPEND_SQL = f"""
WITH {SUBSCRIPTIONS_CTE}, {_BOOKINGS},
entries AS (
    SELECT channel, monthly_price_cents * len(generate_series(
               started, least(ended, DATE '2026-04-11'), INTERVAL 30 DAY)) AS earned
    FROM channel_subscriptions
    LEFT JOIN (SELECT DISTINCT * FROM customer_products) USING (customerid)
    LEFT JOIN products USING (product_id)
    UNION ALL BY NAME SELECT channel, amount_cents FROM bookings)
SELECT channel, coalesce(sum(earned), 0)::BIGINT AS revenue_cents,
       coalesce(sum(amount_cents), 0)::BIGINT AS spend_cents,
       if(spend_cents > 0, (revenue_cents - spend_cents) / spend_cents, NULL) AS roi
FROM entries GROUP BY channel"""
