"""Skew-tolerant joins.

Most metrics avoid skew by aggregating both sides to one row per customer before joining.
These helpers are for results that must keep every input row. If those rows can contain duplicates,
they are collapsed first, as described in ``copies``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOOKUP_KEY = "_lookup_key"


def look_up(df: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``df`` to ``lookup``, which has at most one row per ``key``. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    of the join come directly from a shuffle. If one side was just aggregated by the join key,
    Spark reuses its partitioning and the hot key stays in one task. A null-safe comparison uses
    different shuffle keys, which forces a shuffle on that side and enables the split.
    """
    lookup_df = lookup.filter(F.col(key).isNotNull()).withColumnRenamed(
        key, _LOOKUP_KEY
    )
    return df.join(lookup_df, F.col(key).eqNullSafe(F.col(_LOOKUP_KEY)), how).drop(
        _LOOKUP_KEY
    )


def customer_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``customerid`` values."""
    return df.select("customerid").filter("customerid IS NOT NULL").distinct()


def known_ids(customers: DataFrame) -> DataFrame:
    """Return :func:`customer_ids` with a ``known`` flag, null for ids unmatched in a left join."""
    return customer_ids(customers).withColumn("known", F.lit(True))
