"""Shared DataFrame helpers for the corpus operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.operators.joins import look_up
from growth_metrics.schemas import STRING, build_schema
from growth_metrics.sources.scratch import materialize
from growth_metrics.sources.tables import local_table, table_path

MAX_BROADCAST_BYTES = 256_000_000
# Size estimate that covers a row with a key and a few numbers or hashes.
NARROW_ROW_BYTES = 64

# Parquet options for rows that can reach many megabytes. By default the writer only checks its
# buffer size after 100 rows, which would produce row groups too large to fit in a reader's memory.
LARGE_ROWS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parameters(spark: SparkSession, path: str, **parameters: object) -> None:
    """Write model parameters, including NumPy arrays, as one JSON line to a new ``path``."""
    line = json.dumps(parameters, default=lambda array: array.tolist())
    local_table(spark, [(line,)], build_schema(value=STRING)).write.text(path)


def read_parameters(spark: SparkSession, path: str) -> dict:
    """Read the parameters saved by :func:`write_parameters`, with arrays as nested lists."""
    return json.loads(spark.read.text(path).first().value)


def column(name: str) -> Column:
    """Return a column reference with the name escaped, so dots are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    return (
        name
        if exclude_column_names([name], df.columns)
        else unique_column_name(df, f"_{name}")
    )


def filter_by_derived_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    condition: str,
    input_cols: Iterable[str],
) -> DataFrame:
    """Filter ``docs`` by a ``condition`` on columns added by ``transform``, leaving rows unchanged.

    Columns outside ``input_cols`` are temporarily renamed so ``transform`` can't overwrite them.
    """
    passthrough_cols = exclude_column_names(docs.columns, input_cols)
    aliases = [
        f"_carried_{i}" if name in passthrough_cols else name
        for i, name in enumerate(docs.columns)
    ]
    return (
        transform(docs.toDF(*aliases))
        .filter(condition)
        .select(*map(column, aliases))
        .toDF(*docs.columns)
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join wide ``rows``, such as texts, to a lookup table of at most ``row_bytes`` per row.

    The lookup is materialized and counted. If it fits in ``MAX_BROADCAST_BYTES``, it is broadcast
    to avoid shuffling the wide rows; otherwise both sides are shuffled. Null join keys never match.
    """
    materialized_df = materialize(lookup_df, "lookup")
    if materialized_df.count() * row_bytes > MAX_BROADCAST_BYTES:
        return look_up(rows, materialized_df, key, how)
    joined_df = rows.join(F.broadcast(materialized_df), key, how)
    return joined_df.select(
        *map(
            column,
            [*rows.columns, *exclude_column_names(joined_df.columns, rows.columns)],
        )
    )


def get_consistent_labels(labels_df: DataFrame, name: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for ids whose non-null labels are all 0 or all 1."""
    label = column(name).cast("int")
    return (
        labels_df.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label")
    )
