"""Lifecycle metrics from the cleaned ``customers``: subscriber movement, cohorts and survival.

Customers are pre-aggregated by month or by tenure in days. Windows and date ranges then operate on
those aggregates, whose row count is bounded by the date range of the data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growth_metrics.definitions import SNAPSHOT_DATE
from growth_metrics.functions.dates import month_range, month_start
from growth_metrics.functions.measures import total
from growth_metrics.operators.cleaning import subscriptions, valid_customers

CONVERSION_WINDOWS = (7, 30, 90)


def subscription_spans(customers: DataFrame) -> DataFrame:
    """Count ``subscriptions`` per ``start_month`` and ``end_month`` (null while active)."""
    return (
        subscriptions(customers)
        .groupBy(
            month_start("start_date").alias("start_month"),
            month_start("end_date").alias("end_month"),
        )
        .agg(F.count("*").alias("subscriptions"))
    )


def monthly_subscriber_movement(customers: DataFrame) -> DataFrame:
    """Compute new subscriptions, cancellations and the running subscriber base per month.

    Months with no activity are included. ``period_churn_rate`` is the share of the month's opening
    subscriptions that end during the month.
    """
    spans = subscription_spans(customers)
    start = F.col("start_month")
    end = F.col("end_month")
    month = F.col("month_start")
    opening = total("subscriptions", (start < month) & (end.isNull() | (end >= month)))
    started = total("subscriptions", start == month)
    ended = total("subscriptions", end == month)
    churned_from_opening = total("subscriptions", (start < month) & (end == month))
    return (
        spans.withColumn(
            "last_month", spans.agg(F.max(F.greatest(start, end))).scalar()
        )
        .withColumn("month_start", F.explode(month_range(start, "last_month")))
        .groupBy("month_start")
        .agg(
            opening.alias("opening_subscribers"),
            started.alias("new_subscribers"),
            ended.alias("cancellations"),
            (started - ended).alias("net_subscriber_growth"),
            (opening + started - ended).alias("closing_subscribers"),
            F.try_divide(churned_from_opening, opening).alias("period_churn_rate"),
        )
    )


def signup_cohort_conversion(
    customers: DataFrame,
    windows: Sequence[int] = CONVERSION_WINDOWS,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute conversion per monthly signup cohort and conversion window (in days).

    The rate only includes customers whose window has elapsed by the snapshot date; otherwise
    it would be understated for recent cohorts.
    """
    signup_date = F.min("signup_date")
    window_days = F.col("window_days")
    is_observed = F.col("age") >= window_days
    return (
        valid_customers(
            customers, ["dq_subscription_before_signup", "dq_missing_signup_date"]
        )
        .filter("customerid IS NOT NULL")
        .groupBy("customerid")
        .agg(
            month_start(signup_date).alias("cohort_month"),
            F.datediff(F.lit(snapshot), signup_date).alias("age"),
            F.datediff(F.min("first_subscription_date"), signup_date).alias("wait"),
        )
        .withColumn("window_days", F.explode(F.lit(sorted(set(windows)))))
        .groupBy("cohort_month", "window_days")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_observed).alias("observed_customers"),
            F.count_if(is_observed & (F.col("wait") <= window_days)).alias(
                "converted_customers"
            ),
        )
        .withColumn(
            "conversion_rate", F.try_divide("converted_customers", "observed_customers")
        )
    )


def subscription_survival(
    customers: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute Kaplan-Meier curves per channel, with one row per duration that has a cancellation.

    Subscriptions still active at the snapshot are right-censored: they are at risk until then and
    do not count as cancelled.
    """
    cutoff = F.lit(snapshot)
    duration = F.datediff(F.least("end_date", cutoff), "start_date").cast("bigint")
    by_channel = Window.partitionBy("channel")
    conditional_survival = 1 - F.col("cancelled") / F.col("at_risk")
    return (
        subscriptions(customers, by=["channel"])
        .filter(F.col("start_date") <= cutoff)
        .groupBy("channel", duration.alias("duration_days"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("end_date") <= cutoff).alias("cancelled"),
        )
        .withColumn(
            "at_risk",
            F.sum("leaving").over(by_channel.orderBy(F.desc("duration_days"))),
        )
        .filter("cancelled > 0")
        .select("channel", "duration_days", "at_risk", "cancelled")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(by_channel.orderBy("duration_days")),
        )
    )
