"""Append-only Parquet tables written in numbered batches, for incremental and streaming jobs.

Each batch is written to its own folder and committed by Spark's ``_SUCCESS`` marker. Data is never
overwritten or deleted: a partial write has no marker and is ignored, and rewriting a committed
batch is a no-op. A table supports one writer at a time and any number of readers.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growth_metrics.functions.measures import total
from growth_metrics.operators.joins import look_up
from growth_metrics.schemas import BIGINT, INT, conform_schema, build_schema
from growth_metrics.sources.file_system import find_paths
from growth_metrics.sources.tables import local_table

# ID of the batch that holds a table's initial snapshot, before a stream's batch 0.
INITIAL_BATCH_ID = -1
BATCHES_PER_COMPACTION = 8
KEY_BUCKETS = 4096
# Parquet skips pages using min/max statistics, so small pages make lookups cheap.
ROWS_PER_PAGE = 1024

Transform = Callable[[DataFrame], DataFrame]

_COMMIT_PATTERN = re.compile(
    r"(?P<path>.*/batch_id=(?P<last>-?\d+)/write=(changes|since(?P<first>-?\d+))-\w+)/_SUCCESS"
)


class _BatchFolder(NamedTuple):
    """A folder containing batches ``first`` through ``last``, inclusive."""

    last: int
    first: int
    path: str


def upsert_by_key(*key: str) -> Transform:
    """Return an upsert merge function that keeps each key's rows from its latest batch."""

    def merge(df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
        return df.withColumn("recency", F.rank().over(newest_first)).filter(
            "recency = 1"
        )

    return merge


def sum_by_key(schema: StructType, *key: str) -> Transform:
    """Return a merge function that sums every non-key column of ``schema`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(total(n).alias(n) for n in schema.names if n not in key)
        )

    return merge


class BatchTable:
    """A Parquet table in which each batch appends only its own changes.

    Without ``merge``, the table is the union of its batches. With it, batches are merged on read;
    a single batch must not need merging itself. Compaction is tiered: every ``compact_every``
    batches are compacted into one folder, every ``compact_every`` of those into a larger one, and
    so on. Read and write amplification therefore grow only logarithmically with the number of
    batches.

    Rows are sorted by ``cluster_by``, or by a hash bucket of ``key``, which enables data skipping
    for reads that filter on a few of those values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Transform | None = None,
        key: str | None = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        compact_every: int = BATCHES_PER_COMPACTION,
    ) -> None:
        if compact_every < 2:
            raise ValueError("A compaction needs at least two batches")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.merge = merge
        self.key = key
        self.partition_by = list(partition_by)
        self.cluster_by = ["key_bucket"] if key else list(cluster_by)
        self.compact_every = compact_every
        self._known: list[_BatchFolder] = []

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({folder.last for folder in self._committed()})

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, starting from 0."""
        return max(self.batch_ids(), default=INITIAL_BATCH_ID) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed, on its own or in a compacted folder."""
        return any(
            folder.first <= batch_id <= folder.last for folder in self._committed()
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Commit ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if self.has_batch(batch_id):
            return
        self._write(batch_id, "changes", df)
        batches_to_compact = 1
        while (
            batch_id > 0
            and (batch_id + 1) % (batches_to_compact * self.compact_every) == 0
        ):
            batches_to_compact *= self.compact_every
        if batches_to_compact > 1:
            self.compact(since=batch_id + 1 - batches_to_compact)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``.

        With ``keys_of``, return only rows with a matching ``key``, scanning only their buckets.
        """
        return self._merged(self._current(before), keys_of)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._merged(
            [f for f in self._committed() if f.first == f.last == batch_id]
        )

    def compact(self, since: int = INITIAL_BATCH_ID) -> None:
        """Compact batches from ``since`` onward into one folder, which later reads use instead."""
        folders = [folder for folder in self._current() if folder.last >= since]
        if len(folders) > 1:
            self._write(
                folders[-1].last, f"since{folders[0].first}", self._merged(folders)
            )

    def folders(self) -> list[str]:
        """Return the folders that hold the table's current, unmerged rows."""
        return [folder.path for folder in self._current()]

    def superseded(self) -> list[str]:
        """Return folders that a retention job may delete because no read or restart needs them."""
        latest_id = self.next_batch_id() - 1
        required_folders = self._current(before=latest_id)
        return [
            f.path
            for f in self._committed()
            if f.last < latest_id and f not in required_folders
        ]

    def _committed(self) -> list[_BatchFolder]:
        """Return the committed folders in batch order.

        Batch IDs are consecutive, so the full listing is cached and then updated incrementally.
        """
        if not self._known:
            self._known = self._list("*")
        while self._known:
            latest_id = self._known[-1].last
            recent_folders = self._list(f"{{{latest_id},{latest_id + 1}}}")
            if not recent_folders:
                self._known = self._list("*")
                break
            self._known = [
                folder for folder in self._known if folder.last < latest_id
            ] + recent_folders
            if recent_folders[-1].last == latest_id:
                break
        return self._known

    def _list(self, batch_id_glob: str) -> list[_BatchFolder]:
        """List one committed folder per batch range, even if multiple write attempts succeeded."""
        markers = find_paths(
            self.spark, self.path, f"batch_id={batch_id_glob}/write=*/_SUCCESS"
        )
        matches = filter(None, map(_COMMIT_PATTERN.fullmatch, sorted(markers)))
        paths = {
            (int(m["last"]), int(m["first"] or m["last"])): m["path"] for m in matches
        }
        return sorted(
            _BatchFolder(*batch_range, path) for batch_range, path in paths.items()
        )

    def _current(self, before: int | None = None) -> list[_BatchFolder]:
        """Return the fewest folders that cover each batch exactly once, oldest first."""
        selected = []
        for folder in sorted(self._committed(), key=lambda f: (-f.last, f.first)):
            if before is None or folder.last < before:
                selected.append(folder)
                before = folder.first
        return selected[::-1]

    def _merged(
        self, folders: list[_BatchFolder], keys_of: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return local_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            build_schema(self.schema, key_bucket=INT, batch_id=BIGINT)
        )
        df = reader.option("basePath", self.path).parquet(
            *(folder.path for folder in folders)
        )
        if keys_of is not None:
            buckets = (
                keys_of.select(self._key_bucket().cast("string")).distinct().collect()
            )
            df = df.filter(
                f"key_bucket IN ({', '.join(bucket for (bucket,) in buckets) or 'NULL'})"
            )
            df = look_up(df, keys_of.select(self.key).distinct(), self.key, "left_semi")
        if self.merge and len(folders) > 1:
            df = self.merge(df)
        return df.select(*self.schema.names)

    def _key_bucket(self) -> Column:
        key = F.col(self.key).cast(self.schema[self.key].dataType)
        return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")

    def _write(self, batch_id: int, write_type: str, df: DataFrame) -> None:
        df = conform_schema(df, self.schema)
        if self.key:
            df = df.withColumn("key_bucket", self._key_bucket())
        if sort_cols := self.partition_by + self.cluster_by:
            df = df.hint("rebalance", *sort_cols).sortWithinPartitions(*sort_cols)
        (
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            .partitionBy(self.partition_by)
            .parquet(
                f"{self.path}/batch_id={batch_id}/write={write_type}-{uuid.uuid4().hex}"
            )
        )
        other_folders = [folder for folder in self._known if folder.last != batch_id]
        self._known = sorted(other_folders + self._list(str(batch_id)))
