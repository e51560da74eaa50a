"""Usage distribution: exact power-user thresholds, rankings and percentiles per action.

``totals`` is the output of ``kpis.customer_usage_totals``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.definitions import POWER_USER_PERCENTILE
from growth_metrics.functions.measures import total
from growth_metrics.operators.joins import look_up
from growth_metrics.operators.ranking import running_totals
from growth_metrics.operators.view_sql import PERCENTILE_ACCURACY
from growth_metrics.sources.scratch import materialize

# Percentiles compared in the sensitivity analysis of the power-user definition.
SENSITIVITY_PERCENTILES = (70, 75, 90)


def power_user_sensitivity(
    totals: DataFrame, percentiles: Sequence[int] = SENSITIVITY_PERCENTILES
) -> DataFrame:
    """Compute the power-user rate at each exact percentile.

    The threshold is the total at rank ``ceil(p * n / 100)``. Customers with a null total count in
    the rate's denominator, but not in ``n``.
    """
    is_power_user = _meets_percentile(F.col("percentile"))
    return (
        _cumulative_usage_distribution(totals)
        .withColumn("percentile", F.explode(F.lit(sorted(set(percentiles)))))
        .groupBy("percentile")
        .agg(
            F.min(F.when(is_power_user, F.col("total_usage_sum"))).alias("threshold"),
            total("customers", is_power_user).alias("power_users"),
            total("customers").alias("active_usage_customers"),
        )
        .withColumn(
            "power_user_rate", F.try_divide("power_users", "active_usage_customers")
        )
    )


def power_user_list(
    totals: DataFrame, percentile: int = POWER_USER_PERCENTILE
) -> DataFrame:
    """Rank customers at or above the exact percentile by descending usage; ties share a rank.

    ``cumulative_usage_share`` is the share of all usage from customers with equal or higher usage.
    """
    totals = materialize(totals, "usage-totals")
    group_usage = F.col("total_usage_sum").cast("decimal(19,0)") * F.col("customers")
    usage_at_or_above = F.col("all_uses") - F.col("uses") + group_usage
    upper_tail = _cumulative_usage_distribution(totals, uses=group_usage).filter(
        _meets_percentile(percentile)
    )
    ranks = upper_tail.select(
        "total_usage_sum",
        (F.col("all_ranked") - F.col("ranked") + 1).alias("usage_rank"),
        F.try_divide(usage_at_or_above.cast("double"), "all_uses").alias(
            "cumulative_usage_share"
        ),
    )
    threshold = upper_tail.agg(F.min("total_usage_sum")).scalar()
    power_users = totals.filter(F.col("total_usage_sum") >= threshold)
    return look_up(power_users, ranks, "total_usage_sum", "inner")


def usage_quantiles_by_action(
    usage: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Compute percentiles 0 to 100 of each action's positive usage rows, using mergeable sketches.

    The minimum and maximum are exact; the rest have a relative rank error up to ``1 / accuracy``.
    """
    fractions = F.expr(
        f"array({', '.join(f'{percentile}e-2' for percentile in range(1, 100))})"
    )
    action_stats = (
        usage.filter("total_usage > 0")
        .groupBy("action_type_id")
        .agg(
            F.min("total_usage").alias("lowest"),
            F.percentile_approx("total_usage", fractions, accuracy).alias("inner"),
            F.max("total_usage").alias("highest"),
            F.count("*").alias("usage_rows"),
        )
    )
    values = F.concat(F.array("lowest"), "inner", F.array("highest"))
    percentiles = action_stats.select(
        "*", F.posexplode(values).alias("percentile", "value")
    )

    # The sketch stores doubles, which lose precision from 2^53 up. Map those back to actual counts.
    large_counts = (
        usage.filter(F.col("total_usage") >= 2**53)
        .groupBy("action_type_id", F.col("total_usage").cast("double"))
        .agg(F.min("total_usage"))
        .toDF("action", "rounded", "real")
    )
    join_condition = F.expr(
        "action_type_id <=> action AND value = rounded AND percentile < 100"
    )
    usage_value = F.coalesce("real", "value").alias("usage_value")
    return percentiles.join(large_counts, join_condition, "left").select(
        "action_type_id", "percentile", usage_value, "usage_rows"
    )


def _cumulative_usage_distribution(totals: DataFrame, **measures: Column) -> DataFrame:
    """Return each distinct total with its ``customers`` count and cumulative count ``ranked``."""
    histogram = totals.groupBy("total_usage_sum").agg(F.count("*").alias("customers"))
    non_null_count = F.when(F.col("total_usage_sum").isNotNull(), F.col("customers"))
    return running_totals(
        histogram, ["total_usage_sum"], {"ranked": non_null_count, **measures}
    )


def _meets_percentile(percentile: Column | int) -> Column:
    """Check if a total is at or above a percentile, using integers to avoid rounding errors."""
    meets_rank = F.col("ranked") * 100 >= F.col("all_ranked") * percentile
    return F.col("total_usage_sum").isNotNull() & meets_rank
