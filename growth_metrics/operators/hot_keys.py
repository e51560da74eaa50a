"""Choose the partition count for a shuffle by key, and detect hot keys that would skew it.

One repartition by a key is reused by every later grouping that includes the key. However, it does
no map-side aggregation, so the rows of a hot key need different partitioning, such as salting.
"""

import math
from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are counted per hash bucket, so the collected result is bounded regardless of key cardinality.
COUNTED_BUCKETS = 4096
HOT_KEY_ROWS = 50_000


def plan_shuffle(
    rows: DataFrame, key: Sequence[str], rows_per_task: int
) -> tuple[int, Column]:
    """Return the partition count for ``rows`` and a predicate that is true when ``key`` is hot.

    A key is hot if its bucket's row count exceeds the median by more than ``HOT_KEY_ROWS``, so other
    keys in that bucket are flagged too. The predicate is constant per key and never null.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(COUNTED_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = (
        median(bucket_sizes.get(n, 0) for n in range(COUNTED_BUCKETS)) + HOT_KEY_ROWS
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(sum(bucket_sizes.values()) / rows_per_task)
    )
    return num_partitions, bucket.isin(
        [n for n, size in bucket_sizes.items() if size > threshold]
    )
