"""Global running totals, for exact ranks and percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growth_metrics.schemas import build_schema
from growth_metrics.sources.scratch import materialize
from growth_metrics.sources.tables import local_table


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its grand total as ``all_<name>``.

    An unpartitioned window would process all rows in one task. Instead, rows are range-partitioned
    on ``order_by`` and summed in parallel, and each partition is offset by the sum of the preceding
    ones. Only one subtotal per partition is collected to the driver. Rows that tie on ``order_by``
    share a partition and a running total, so aggregate them first.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(measure).alias(f"_before_{name}") for name, measure in measures.items())
    )
    offset_rows, running_sums = [], [0] * len(measures)
    for range_id, *sums in sorted(subtotals.collect()):
        offset_rows.append((range_id, *running_sums))
        running_sums = [
            acc + (x or 0) for acc, x in zip(running_sums, sums, strict=True)
        ]
    total_fields = {
        f"all_{name}": subtotals.schema[f"_before_{name}"].dataType for name in measures
    }
    offsets = local_table(
        df.sparkSession,
        [(*row, *running_sums) for row in offset_rows],
        build_schema(subtotals.schema, **total_fields),
    )

    range_window = Window.partitionBy("_range").orderBy(*order_by)
    running_cols = (
        (
            F.col(f"_before_{name}") + F.zeroifnull(F.sum(measure).over(range_window))
        ).alias(name)
        for name, measure in measures.items()
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, *running_cols, *total_fields
    )
