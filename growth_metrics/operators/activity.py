"""Active users over time, from timestamped usage ``events`` and cleaned ``customers``.

An event is active if it has a customer id, a timestamp and a positive usage count. Dates are UTC.

To limit skew, events are aggregated to one row per customer and day or month before any join or
window. An account's row count is then bounded by the number of periods, not by its event volume.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growth_metrics.definitions import CORE_ACTIONS, SNAPSHOT_DATE, UNKNOWN
from growth_metrics.functions.dates import (
    day_range,
    month_range,
    month_start,
    calendar_periods,
    to_utc_date,
)
from growth_metrics.functions.measures import total
from growth_metrics.operators.cleaning import (
    first_signups,
    subscriptions,
    valid_customers,
)
from growth_metrics.operators.hot_keys import plan_shuffle
from growth_metrics.operators.joins import known_ids, look_up
from growth_metrics.operators.lifecycle import subscription_spans
from growth_metrics.sources.scratch import materialize

TRAILING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

# 2^14 registers keep a daily sketch under 17 kB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# Deduplicating redelivered events requires a task to hold all of its events in memory.
EVENTS_PER_TASK = 500_000
# A hot customer's salt buckets are hash-partitioned, so many are needed to balance the tasks.
SLICES_PER_TASK = 32


def active_events(events: DataFrame) -> DataFrame:
    """Filter to active events and add ``activity_date`` and ``month_start``. Keeps duplicates."""
    activity_date = to_utc_date("event_ts")
    return events.filter(
        "customerid IS NOT NULL AND event_ts IS NOT NULL AND usage_count > 0"
    ).withColumns(
        {"activity_date": activity_date, "month_start": month_start(activity_date)}
    )


def active_users_by_period(
    events: DataFrame,
    customers: DataFrame,
    grains: Sequence[str] = ("day", "week", "month"),
) -> DataFrame:
    """Compute exact active users, active valid customers and usage per calendar period.

    Each user is counted on their first active day of a period, so no task has to hold the period's
    distinct user ids.
    """
    previous_day = F.lag("activity_date").over(
        Window.partitionBy("customerid").orderBy("activity_date")
    )
    is_first_in_period = F.expr("previous_day IS NULL OR previous_day < period_start")
    return (
        _sum_usage_by(events, "customerid", "activity_date")
        .withColumn("previous_day", previous_day)
        .join(known_ids(valid_customers(customers)), "customerid", "left")
        .select("*", F.inline(calendar_periods("activity_date", grains)))
        .groupBy("grain", "period_start")
        .agg(
            F.count_if(is_first_in_period).alias("active_users"),
            F.count_if(is_first_in_period & F.col("known")).alias("valid_active_users"),
            F.sum("uses").alias("total_usage"),
        )
        .withColumn(
            "usage_per_active_user", F.try_divide("total_usage", "active_users")
        )
    )


def trailing_active_users(events: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Count exact active users per day for each trailing window, given as ``{column: days}``.

    Each active day covers the dates up to the user's next active day, so a user is counted at most
    once per date. Active days can therefore be pre-aggregated by date and gap before being exploded
    over the window, which avoids one row per user per day of the window.
    """
    max_window_days = max(windows.values())
    next_day = F.lead("day").over(Window.partitionBy("customerid").orderBy("day"))
    gap_counts = (
        active_events(events)
        .select("customerid", F.col("activity_date").alias("day"))
        .distinct()
        .withColumn(
            "reach", F.least(F.datediff(next_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "reach")
        .agg(F.count("*").alias("users"))
    )
    gap_counts = materialize(gap_counts, "active-days")
    window_counts = (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                total("users", F.col("age") < days).alias(name)
                for name, days in windows.items()
            )
        )
    )
    date_range = gap_counts.agg(day_range(F.min("day"), F.max("day")).alias("days"))
    date_spine = date_range.select(F.explode("days").alias("activity_date"))
    return date_spine.join(window_counts, "activity_date", "left").fillna(0)


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute DAU, trailing 7-day WAU, trailing 30-day MAU and stickiness (``dau / mau``)."""
    counts = trailing_active_users(events, TRAILING_WINDOWS)
    return counts.withColumn("stickiness", F.try_divide("dau", "mau"))


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count each month's active users (new, retained or returning) and its lapsed users."""
    user_window = Window.partitionBy("customerid").orderBy("month_start")
    month = F.col("month_start")
    previous_active_month = F.lag(month).over(user_window)
    user_status = (
        F.when(previous_active_month.isNull(), "new")
        .when(previous_active_month == F.add_months(month, -1), "retained")
        .otherwise("returning")
    )
    is_active_next_month = (
        F.lead(month).over(user_window).eqNullSafe(F.add_months(month, 1))
    )
    status_counts = (
        active_events(events)
        .select("customerid", "month_start")
        .distinct()
        .select(
            month.alias("active_month"),
            user_status.alias("arrival"),
            is_active_next_month.alias("stays"),
        )
        .groupBy("active_month", "arrival", "stays")
        .agg(F.count("*").alias("users"))
    )
    status_counts = materialize(status_counts, "active-months")

    is_active = F.col("active_month") == month
    is_lapsed = (F.add_months("active_month", 1) == month) & ~F.col("stays")
    return (
        status_counts.withColumn(
            "last_month", status_counts.agg(F.max("active_month")).scalar()
        )
        .withColumn("month_start", F.explode(month_range("active_month", "last_month")))
        .groupBy("month_start")
        .agg(
            total("users", is_active).alias("active_users"),
            *(
                total("users", is_active & (F.col("arrival") == status)).alias(
                    f"{status}_users"
                )
                for status in ("new", "retained", "returning")
            ),
            total("users", is_lapsed).alias("lapsed_users"),
        )
    )


def cohort_retention(
    customers: DataFrame, events: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the share of each signup cohort's valid customers active per month to ``snapshot``."""
    cohort_members = first_signups(customers).withColumn(
        "cohort_month", month_start("signup_date")
    )
    active_counts = (
        active_events(events)
        .select("customerid", "month_start")
        .distinct()
        .join(cohort_members, "customerid")
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("active_customers"))
    )
    months = F.posexplode(month_range("cohort_month", F.lit(snapshot)))
    return (
        cohort_members.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .select("*", months.alias("month_offset", "month_start"))
        .join(active_counts, ["cohort_month", "month_start"], "left")
        .select("cohort_month", "month_offset", "cohort_size", "active_customers")
        .fillna(0, "active_customers")
        .withColumn("retention_rate", F.try_divide("active_customers", "cohort_size"))
    )


def north_star_monthly_trend(
    customers: DataFrame, events: DataFrame, core_actions: Sequence[int] = CORE_ACTIONS
) -> DataFrame:
    """Compute the share of subscribers who used every core action, for each month with activity."""
    flags = {f"used_action_{action}": action for action in core_actions}
    month = F.col("month_start")
    is_subscribed = (month_start("start_date") <= month) & (
        F.coalesce("end_date", month) >= month
    )
    core_usage = (
        active_events(events)
        .groupBy("customerid", "month_start")
        .agg(
            *(
                F.bool_or(F.col("action_type_id") == a).alias(flag)
                for flag, a in flags.items()
            )
        )
        .join(subscriptions(customers), "customerid", "left")
        .groupBy("month_start")
        .agg(
            *(F.count_if(is_subscribed & F.col(flag)).alias(flag) for flag in flags),
            F.count_if(reduce(operator.and_, map(F.col, flags), is_subscribed)).alias(
                "used_both"
            ),
        )
    )
    core_usage = materialize(core_usage, "core-usage-by-month")
    subscribed_months = month_range("start_month", F.least("end_month", "last_month"))
    subscriber_counts = (
        subscription_spans(customers)
        .withColumn("last_month", core_usage.agg(F.max(month)).scalar())
        .withColumn("month_start", F.explode(subscribed_months))
        .groupBy("month_start")
        .agg(F.sum("subscriptions").alias("subscribers"))
    )
    return core_usage.join(subscriber_counts, "month_start", "left").select(
        "month_start",
        F.zeroifnull("subscribers").alias("subscribers"),
        *flags,
        "used_both",
        F.try_divide("used_both", "subscribers").alias("north_star"),
    )


def product_usage_rollup(events: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up monthly active users and usage per product, per product family and overall.

    Products that are missing from ``products`` or have no family are assigned to ``Unknown``.
    Each user's monthly rows are sorted by family and product, and the user is counted on the first
    row of each group. These counts are additive, so user rows aren't duplicated per rollup level.
    """
    usage = _sum_usage_by(
        events, "customerid", "month_start", "product_id", sliced=True
    )
    # Repartition by user and month before the lookup to keep the family names out of the shuffle.
    usage = usage.repartition("customerid", "month_start")
    keys = ["month_start", "product_family", "product_id"]
    user_month_window = Window.partitionBy("customerid", "month_start").orderBy(
        *keys[1:]
    )

    def differs_from_previous(column: str) -> Column:
        return ~F.lag(column).over(user_month_window).eqNullSafe(F.col(column))

    first_row_flags = {
        "all": F.lag("product_family").over(user_month_window).isNull(),
        "family": differs_from_previous("product_family"),
        "product": differs_from_previous("product_family")
        | differs_from_previous("product_id"),
    }
    product_totals = (
        look_up(usage, products.select("product_id", "product_family"), "product_id")
        .fillna({"product_family": UNKNOWN})
        .withColumns(first_row_flags)
        .groupBy(*keys)
        .agg(
            *(F.count_if(name).alias(name) for name in first_row_flags),
            F.sum("uses").alias("uses"),
        )
    )
    level = (
        F.when(F.grouping("product_family") == 1, "all")
        .when(F.grouping("product_id") == 1, "family")
        .otherwise("product")
    )
    active_users = F.coalesce(
        *(F.when(level == name, F.sum(name)) for name in first_row_flags)
    )
    return (
        product_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("rollup_level"),
            active_users.alias("active_users"),
            F.sum("uses").alias("total_usage"),
        )
        .select("month_start", "rollup_level", *keys[1:], "active_users", "total_usage")
    )


def daily_user_sketches(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build one bounded-size HyperLogLog sketch of the active ``users`` per day."""
    sketch = F.hll_sketch_agg("customerid", precision).alias("users")
    return active_events(events).groupBy("activity_date").agg(sketch)


def estimate_active_users(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Estimate active users per calendar period by merging :func:`daily_user_sketches`."""
    return (
        sketches.select("users", F.inline(calendar_periods("activity_date", grains)))
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("estimated_users"),
        )
    )


def _sum_usage_by(events: DataFrame, *key: str, sliced: bool = False) -> DataFrame:
    """Deduplicate the active events and sum their usage per key as ``uses``.

    The partition count is based on the number of events. Adaptive query execution (AQE) would use
    their compressed size, which greatly underestimates their memory footprint.

    ``sliced`` saves a shuffle by partitioning by key once for both deduplication and aggregation.
    A hot customer's keys are then salted, and the result has one row per key and salt bucket.
    """
    columns = ["event_id", *key, "usage_count"]
    active = active_events(events).select(*columns)
    if sliced:
        num_partitions, is_hot_key = plan_shuffle(
            events, ["customerid"], EVENTS_PER_TASK
        )
        num_salt_buckets = F.when(
            is_hot_key, SLICES_PER_TASK * num_partitions
        ).otherwise(1)
        dedup_window = Window.partitionBy(*key, "event_id_slice").orderBy(
            "event_id", "usage_count"
        )
        key = ("event_id_slice", *key)
        deduplicated = (
            active.withColumn(
                "event_id_slice", F.pmod(F.xxhash64("event_id"), num_salt_buckets)
            )
            .repartition(num_partitions, *key)
            .withColumn(
                "is_first_copy",
                F.rank().over(dedup_window) == F.row_number().over(dedup_window),
            )
            .filter("is_first_copy")
        )
    else:
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(events.count() / EVENTS_PER_TASK))
        deduplicated = active.repartition(num_partitions, *columns).distinct()
    return (
        deduplicated.groupBy(*key)
        .agg(F.sum("usage_count").alias("uses"))
        .drop("event_id_slice")
    )
