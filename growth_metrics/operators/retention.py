"""Retention analysis tables: subscribers, feature usage and churn labels.

The analysis runs on raw data. Labels aren't normalized, no data quality filters are applied, and
negative usage can offset positive usage: an action is adopted if its net usage is above 0.
:func:`cleaning_impact` shows how the results differ from the dashboard.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import SNAPSHOT_DATE, UNKNOWN
from growth_metrics.functions.measures import total
from growth_metrics.operators.cleaning import customer_dq_flags, no_dq_flags_sql
from growth_metrics.operators.copies import collapse_duplicates, expand_duplicates
from growth_metrics.operators.joins import customer_ids, look_up
from growth_metrics.operators.lift import (
    adopter_count_aggs,
    count_by_churn_class,
    with_lift,
)
from growth_metrics.sources.scratch import materialize

TENURE = "tenure_days_since_signup"
USAGE_PREFIX = "action_usage_"
ADOPTION_PREFIX = "action_adopt_"


def label_subscribers(customers_raw: DataFrame) -> DataFrame:
    """Filter to subscribers, fill null channels and add ``churn_proxy`` (1 if cancelled)."""
    return (
        customers_raw.filter("first_subscription_date IS NOT NULL")
        .fillna({"channel": UNKNOWN})
        .withColumn("churn_proxy", F.col("cancel_date").isNotNull().cast("int"))
    )


def tenure(snapshot: date = SNAPSHOT_DATE) -> Column:
    """Return the days from signup to the snapshot date, negative if the signup is later."""
    return F.datediff(F.lit(snapshot), "signup_date").cast("bigint")


def net_usage(usage_raw: DataFrame) -> DataFrame:
    """Sum usage as ``uses`` per non-null customer ID and action, or 0 if all counts are null."""
    return (
        usage_raw.filter("customerid IS NOT NULL AND action_type_id IS NOT NULL")
        .groupBy("customerid", "action_type_id")
        .agg(F.zeroifnull(F.sum("total_usage")).alias("uses"))
    )


def usage_pivot(
    subscribers: DataFrame, usage_raw: DataFrame, actions: Sequence[int] | None = None
) -> DataFrame:
    """Pivot to one row per subscriber with usage and one zero-filled column per action.

    If ``actions`` is omitted, all actions found in the subscribers' usage are included.
    """
    usage = net_usage(usage_raw).join(
        customer_ids(subscribers), "customerid", "left_semi"
    )
    entries = F.collect_list(F.struct("action_type_id", "uses"))
    usage_by_customer = usage.groupBy("customerid").agg(
        F.map_from_entries(entries).alias("uses")
    )
    if actions is None:
        usage_by_customer = materialize(usage_by_customer, "subscriber-usage")
        distinct_actions = usage_by_customer.select(
            F.explode(F.map_keys("uses"))
        ).distinct()
        actions = sorted(action for (action,) in distinct_actions.collect())
    exprs = (
        f"zeroifnull(uses[{action:d}]) AS `{USAGE_PREFIX}{action}`"
        for action in actions
    )
    return usage_by_customer.selectExpr("customerid", *exprs)


def fixed_usage_pivot(
    subscribers: DataFrame, usage_raw: DataFrame, actions: Sequence[int]
) -> DataFrame:
    """Pivot on ``actions`` like :func:`usage_pivot`, adding one column for all other actions."""
    action = F.col("action_type_id")
    filters = {
        **{value: action == value for value in actions},
        "other": ~action.isin([*actions]),
    }
    return (
        usage_raw.filter("customerid IS NOT NULL AND action_type_id IS NOT NULL")
        .groupBy("customerid")
        .agg(
            *(
                total("total_usage", f).alias(f"{USAGE_PREFIX}{k}")
                for k, f in filters.items()
            )
        )
        .join(customer_ids(subscribers), "customerid", "left_semi")
    )


def adoption_features(
    subscribers: DataFrame, pivot: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Add tenure, per-action usage and per-action 0/1 adoption flags to every subscriber row."""
    cols = columns_by_action(pivot, USAGE_PREFIX)
    flags = (
        f"int(`{name}` > 0) AS `{ADOPTION_PREFIX}{action}`"
        for action, name in cols.items()
    )
    return (
        expand_duplicates(
            look_up(collapse_duplicates(subscribers), pivot, "customerid")
        )
        .fillna(0, list(cols.values()))
        .selectExpr("*", *flags)
        .withColumn(TENURE, tenure(snapshot))
    )


def list_adopted_actions(
    subscribers: DataFrame, usage_raw: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build a fixed-schema feature table, with an ``adopted_actions`` string instead of flags."""
    adopted = (
        net_usage(usage_raw)
        .filter("uses > 0")
        .groupBy("customerid")
        .agg(
            F.sort_array(F.collect_list("action_type_id"))
            .cast("array<string>")
            .alias("adopted")
        )
    )
    features = subscribers.select(
        "customerid", "channel", "churn_proxy", tenure(snapshot).alias(TENURE)
    )
    return expand_duplicates(
        look_up(collapse_duplicates(features), adopted, "customerid")
    ).select(*features.columns, F.concat_ws(",", "adopted").alias("adopted_actions"))


def columns_by_action(df: DataFrame, prefix: str) -> dict[int, str]:
    """Map each action ID to its column name in a wide table, in ascending ID order."""
    suffixes = (
        name.removeprefix(prefix) for name in df.columns if name.startswith(prefix)
    )
    return {action: f"{prefix}{action}" for action in sorted(map(int, suffixes))}


def retention_summary(subscribers: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Return one row with subscriber and churn counts and the comma-separated observed actions."""
    actions = (
        usage_raw.groupBy("customerid")
        .agg(F.collect_set("action_type_id").alias("actions"))
        .join(customer_ids(subscribers), "customerid", "left_semi")
        .select(F.explode("actions").alias("action"))
        .agg(
            F.array_join(
                F.sort_array(F.collect_set("action")).cast("array<string>"), ","
            )
        )
    )
    return subscribers.agg(
        F.count("*").alias("subscribers"),
        F.count("cancel_date").alias("churned"),
        F.count_if(F.col("cancel_date").isNull()).alias("not_churned"),
    ).withColumn("actions_observed", actions.scalar())


def adoption_lift(subscribers: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Rank the actions in subscribers' usage by adoption lift, retained versus churned."""
    population = count_by_churn_class(subscribers)
    adopters = (
        net_usage(usage_raw)
        .join(population, "customerid")
        .groupBy("action_type_id")
        .agg(*adopter_count_aggs(F.col("uses") > 0))
    )
    ranked = with_lift(adopters, population).orderBy(F.desc("lift"), "action_type_id")
    return ranked.drop("churned", "not_churned")


def cleaning_impact(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Count adopters per action under the raw rule, the dashboard rule, and only one of the two."""
    subscribers = (
        customer_dq_flags(customers_raw)
        .filter("first_subscription_date IS NOT NULL")
        .groupBy("customerid")
        .agg(F.bool_or(F.expr(no_dq_flags_sql())).alias("valid"))
    )
    is_raw_adopter = (F.col("valid").isNotNull() & (F.col("net") > 0)).eqNullSafe(True)
    is_clean_adopter = (F.col("valid") & (F.col("peak") > 0)).eqNullSafe(True)
    return (
        usage_raw.filter("action_type_id IS NOT NULL")
        .groupBy("customerid", "action_type_id")
        .agg(F.sum("total_usage").alias("net"), F.max("total_usage").alias("peak"))
        .join(subscribers, "customerid", "left")
        .groupBy("action_type_id")
        .agg(
            F.count_if(is_raw_adopter).alias("raw_adopters"),
            F.count_if(is_clean_adopter).alias("clean_adopters"),
            F.count_if(is_raw_adopter & ~is_clean_adopter).alias("only_raw"),
            F.count_if(is_clean_adopter & ~is_raw_adopter).alias("only_clean"),
        )
    )
