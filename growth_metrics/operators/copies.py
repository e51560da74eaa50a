"""Collapse duplicate customer rows into one row with a ``row_count`` to avoid join skew.

Adaptive query execution (AQE) detects skew from compressed partition sizes. Identical rows compress
so well that AQE would leave any number of them in a single task, so they are collapsed before the
shuffle. Outputs that need every row expand them again afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Expand n duplicates as about sqrt(n) chunks of sqrt(n) rows, so both exploded arrays stay small.
_CHUNK_SIZE_SQL = "ceil(sqrt(row_count))"
_EXPLODE_CHUNKS_SQL = (
    f"explode(sequence(0L, row_count - 1, {_CHUNK_SIZE_SQL})) AS piece"
)
_EXPLODE_DUPLICATES_SQL = f"explode(array_repeat(true, int(least({_CHUNK_SIZE_SQL}, row_count - piece)))) AS copy"


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences as ``row_count``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))


def expand_duplicates(collapsed: DataFrame) -> DataFrame:
    """Repeat each row ``row_count`` times, distributing a large group's chunks across partitions."""
    chunks = collapsed.selectExpr("*", _EXPLODE_CHUNKS_SQL).repartition(
        "customerid", "piece"
    )
    return chunks.selectExpr("*", _EXPLODE_DUPLICATES_SQL).drop(
        "row_count", "piece", "copy"
    )


def expand_duplicates_sql(query: str) -> str:
    """Return the SQL equivalent of :func:`expand_duplicates`, for use in view definitions."""
    chunks_sql = f"SELECT /*+ REPARTITION(customerid, piece) */ *, {_EXPLODE_CHUNKS_SQL} FROM ({query})"
    return f"SELECT * EXCEPT (row_count, piece, copy) FROM (SELECT *, {_EXPLODE_DUPLICATES_SQL} FROM ({chunks_sql}))"
