"""Retention lift: the adoption rate of retained subscribers minus that of churned subscribers.

Lift is a difference of rates, not a ratio, and it shows association, not causation. These functions
operate on DataFrames whose ``churned`` and ``not_churned`` columns hold subscriber row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.functions.measures import total

CHURN_CLASSES = ("churned", "not_churned")


def count_by_churn_class(subscribers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows with and without a cancellation per customer id and ``by`` group."""
    churned = F.count("cancel_date")
    return subscribers.groupBy("customerid", *by).agg(
        churned.alias("churned"), (F.count("*") - churned).alias("not_churned")
    )


def class_size_aggs() -> list[Column]:
    """Build a sum aggregate for each churn class, aliased to the class name."""
    return [total(name).alias(name) for name in CHURN_CLASSES]


def adopter_count_aggs(is_adopter: Column | None = None) -> list[Column]:
    """Build the ``adopters_churned`` and ``adopters_not_churned`` aggregates over adopter rows."""
    return [total(name, is_adopter).alias(f"adopters_{name}") for name in CHURN_CLASSES]


def adoption_shares() -> dict[str, Column]:
    """Build columns for each class's adoption rate and the ``lift``; null if a class is empty."""
    churned, retained = (
        F.try_divide(f"adopters_{name}", name) for name in CHURN_CLASSES
    )
    return {
        "p_adopt_given_churned": churned,
        "p_adopt_given_not_churned": retained,
        "lift": retained - churned,
    }


def with_lift(adopters: DataFrame, population: DataFrame) -> DataFrame:
    """Add the ``population`` class sizes and :func:`adoption_shares` to the adopter counts."""
    class_sizes = population.agg(F.struct(*class_size_aggs())).scalar()
    with_sizes = adopters.withColumn("sizes", class_sizes).select(
        *adopters.columns, "sizes.*"
    )
    return with_sizes.withColumns(adoption_shares())
