"""Aggregations and column helpers shared across metrics."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"


def total(amount: Column | str, where: Column | str | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``; return 0 if there are no non-null values."""
    values = (
        _to_column(amount)
        if where is None
        else F.when(_to_column(where), _to_column(amount))
    )
    return F.coalesce(F.sum(values), F.lit(0))


def count_customers_where(condition: Column | str) -> Column:
    """Count non-null customer ids matching a condition. Assumes ids are unique per group."""
    return F.count(F.when(_to_column(condition), F.col("customerid")))


def median_days(column: str) -> Column:
    """Return the exact lower median of a duration in days, or null if there are no values.

    Spark keeps one counter per distinct value, so the aggregation state is bounded by the date
    range regardless of group size. This doesn't apply to unbounded measures such as usage.
    """
    return F.expr(median_days_sql(column))


def median_days_sql(column: str) -> str:
    """Return the SQL expression for :func:`median_days`, for use in view definitions."""
    return f"bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY {column}))"


def clamp_non_negative(count: Column | str) -> Column:
    """Clamp a negative count to 0. Unlike ``greatest``, this preserves nulls."""
    count = _to_column(count)
    return F.when(count < 0, 0).otherwise(count)


def greatest_if_all_present(columns: Sequence[Column]) -> Column:
    """Return the greatest value across ``columns``, or null if any of them is null."""
    values = F.array(*columns)
    return F.when(F.forall(values, F.isnotnull), F.array_max(values))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as one literal; ``lit`` builds an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def status(passed: Column) -> Column:
    """Return ``PASS`` if the condition is true and ``FAIL`` if it is false or null."""
    return F.when(passed, PASS).otherwise(FAIL)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
