"""Change detection between consecutive export snapshots.

A snapshot table holds a full export per ``run_date``. Values are compared without normalization,
and all comparisons are null-safe, including those on keys.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.functions.measures import nested_literal, total
from growth_metrics.operators.changes import USAGE_KEY
from growth_metrics.operators.hot_keys import plan_shuffle
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.schemas import CUSTOMERS_SCHEMA, DATE, STRING, build_schema
from growth_metrics.sources.tables import local_table

SOURCES = ("customers", "usage")
CHANGES = ("added", "removed", "unchanged", "changed")

# A task holds each of its rows in memory for two runs, grouped both by row and by key.
ROWS_PER_TASK = 100_000


def run_dates(customer_snapshots: DataFrame, usage_snapshots: DataFrame) -> list[date]:
    """Return the sorted, distinct run dates found in either snapshot table."""
    dates = customer_snapshots.select("run_date").union(
        usage_snapshots.select("run_date")
    )
    return sorted(run_date for (run_date,) in dates.dropna().distinct().collect())


def compare_snapshots(
    customer_snapshots: DataFrame, usage_snapshots: DataFrame, runs: Sequence[date]
) -> DataFrame:
    """Diff consecutive runs, returning one row per ``source`` and key present in either run.

    The first run serves only as a baseline. ``change`` is one of ``CHANGES``; a key is unchanged
    if it has the same rows with the same duplicate counts. ``is_restated`` flags changed keys
    whose history was revised: a value disappeared from one of a customer's columns, or the usage
    of an action decreased.
    """

    def has_removed_value(name: str) -> Column:
        old, new = (
            F.collect_set(F.when(F.col(c) > 0, F.col(name)))
            for c in ("before", "after")
        )
        return F.size(F.array_except(old, new)) > 0

    usage_delta = F.col("total_usage").cast("decimal(19,0)") * (
        F.col("after") - F.col("before")
    )
    is_customer_restated = F.greatest(
        *map(has_removed_value, CUSTOMERS_SCHEMA.names[1:])
    )
    diffs = (
        _compare_partitioned_by_key(
            customer_snapshots, ["customerid"], runs, is_customer_restated
        ),
        _compare_partitioned_by_key(
            usage_snapshots, USAGE_KEY, runs, total(usage_delta) < 0
        ),
    )
    source_diffs = zip(SOURCES, diffs, strict=True)
    return union_by_name(
        diff.withColumn("source", F.lit(source)) for source, diff in source_diffs
    )


def count_changes(diff: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Count rows and keys from :func:`compare_snapshots` by run and source, including zeros."""
    run_sources = [(run, source) for run in runs[1:] for source in SOURCES]
    spine = local_table(
        diff.sparkSession, run_sources, build_schema(run_date=DATE, source=STRING)
    )
    return (
        union_by_name([spine, diff])
        .groupBy("run_date", "source")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
            *(
                F.count_if(F.col("change") == kind).alias(f"{kind}_keys")
                for kind in CHANGES
            ),
            F.count_if("is_restated").alias("restated_keys"),
        )
    )


def _compare_partitioned_by_key(
    snapshots: DataFrame, keys: Sequence[str], runs: Sequence[date], is_restated: Column
) -> DataFrame:
    """Repartition by key and compare all of a key's runs in one task, with a single shuffle.

    Hot keys skip the repartition and use the ``groupBy`` shuffles, where map-side partial
    aggregation reduces their rows first.
    """
    num_partitions, is_hot = plan_shuffle(snapshots, keys, ROWS_PER_TASK)
    subsets = snapshots.filter(~is_hot).repartition(
        num_partitions, *keys
    ), snapshots.filter(is_hot)
    return union_by_name(
        _compare_consecutive_runs(df, keys, runs, is_restated) for df in subsets
    )


def _compare_consecutive_runs(
    snapshots: DataFrame, keys: Sequence[str], runs: Sequence[date], is_restated: Column
) -> DataFrame:
    """Classify each key's change between consecutive runs without a self-join.

    Each row counts as ``after`` in its own run and ``before`` in the next. Duplicate rows are
    aggregated first, which reduces skew from hot keys before grouping by key.
    """
    next_run = nested_literal(dict(pairwise(map(str, runs))), "map<string,date>")
    run_date = F.col("run_date")
    comparison_sides = F.array(
        F.struct(run_date.alias("run"), F.lit(True).alias("is_after")),
        F.struct(
            next_run[run_date.cast("string")].alias("run"),
            F.lit(False).alias("is_after"),
        ),
    )
    data_cols = snapshots.drop("run_date").columns
    rows_before = F.sum("before")
    rows_after = F.sum("after")
    change_type = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .when(F.bool_and(F.col("before") == F.col("after")), "unchanged")
        .otherwise("changed")
    )
    return (
        snapshots.select(F.inline(comparison_sides), *data_cols)
        .filter(F.col("run") > min(runs, default=date.max))
        .groupBy(F.col("run").alias("run_date"), *data_cols)
        .agg(
            F.count_if(~F.col("is_after")).alias("before"),
            F.count_if("is_after").alias("after"),
        )
        .groupBy("run_date", *keys)
        .agg(
            change_type.alias("change"),
            ((change_type == "changed") & is_restated).alias("is_restated"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
        )
    )
