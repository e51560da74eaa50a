"""Helpers for reshaping DataFrames into report rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a report's catch-all row is always present."""
    return union_by_name([df, df.sparkSession.range(0, 1, numPartitions=1).select()])


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even for empty input."""
    return df.agg(F.array(*agg_structs).alias("lines")).select(F.inline("lines"))
