"""Balanced, consistent assignment of rows to shards using a permutation-based lookup table.

This is Maglev hashing (Eisenbud et al., 2016). Each shard derives a preference order over the
slots of a prime-sized table from its name, and shards claim their next free slot in round-robin
order. Slot counts therefore differ by at most one, and few slots are reassigned when shards are
added or removed.
"""

import functools
import hashlib
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.frames import column, exclude_column_names

DEFAULT_SLOTS = 65_537
# Limit the size of the lookup table, since it is broadcast.
MAX_SLOTS = 2**21


class ShardTable:
    """A slot-to-shard lookup table. It depends only on the set of shard names, not their order.

    ``slots`` must be prime. With at least 100 slots per shard, shards are balanced to within 1%.
    """

    def __init__(self, shards: Iterable[str], slots: int = DEFAULT_SLOTS):
        self.shards = sorted(set(shards))
        self.slots = slots
        if not 1 <= len(self.shards) <= slots <= MAX_SLOTS:
            raise ValueError(f"Need 1 <= shards <= slots <= {MAX_SLOTS}")
        if slots < 2 or any(
            slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
        ):
            raise ValueError(
                "The number of slots must be a prime, so that each stride visits all"
            )

    @classmethod
    def numbered(cls, num_shards: int, slots: int = DEFAULT_SLOTS) -> "ShardTable":
        """Create a table with shards named ``shard-00000``, ``shard-00001`` and so on."""
        return cls((f"shard-{index:05}" for index in range(num_shards)), slots)

    @functools.cached_property
    def owners(self) -> list[str]:
        """The name of the shard assigned to each slot."""
        next_slots, strides = map(
            list, zip(*map(self._preference, self.shards), strict=True)
        )
        owners = [None] * self.slots
        for step in range(self.slots):
            shard_index = step % len(self.shards)
            while owners[next_slots[shard_index]] is not None:
                next_slots[shard_index] = (
                    next_slots[shard_index] + strides[shard_index]
                ) % self.slots
            owners[next_slots[shard_index]] = self.shards[shard_index]
        return owners

    def _preference(self, shard: str) -> tuple[int, int]:
        """Return the offset and stride that define a shard's slot permutation."""
        digest = hashlib.sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:16])
        stride = int.from_bytes(digest[16:])
        return offset % self.slots, stride % (self.slots - 1) + 1


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Rows with equal keys share a shard, as do all rows with a null key. No rows are dropped or
    merged, and only the key column is read.
    """
    return _with_shard_columns(df, key, shard=table)


def plan_moves(
    df: DataFrame, old_table: ShardTable, new_table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose shard changes, with ``slot``, ``old_shard`` and ``shard`` columns."""
    if old_table.slots != new_table.slots:
        raise ValueError("Tables of different sizes have no slots in common")
    return _with_shard_columns(df, key, old_shard=old_table, shard=new_table).filter(
        "old_shard != shard"
    )


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet partition ``shard=<name>`` per shard to a new ``path`` and read it back.

    A large shard, or one with a hot key, is written by several tasks. Files are sorted by slot,
    which scatters consecutive ids.
    """
    sharded_df = assign_shards(df, table, key)
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _with_shard_columns(df: DataFrame, key: str, **tables: ShardTable) -> DataFrame:
    (num_slots,) = {table.slots for table in tables.values()}
    owners = {name: table.owners for name, table in tables.items()}
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(num_slots), **owners})
    )

    # Hash the key as a string so that widening the id column's type doesn't reassign rows.
    slot = F.pmod(F.xxhash64(column(key).cast("string")), F.lit(num_slots))
    passthrough_cols = [
        column(name) for name in exclude_column_names(df.columns, lookup_df.columns)
    ]
    slotted_df = df.select(*passthrough_cols, slot.alias("slot"))
    return slotted_df.join(F.broadcast(lookup_df), "slot").select(
        *passthrough_cols, *lookup_df.columns
    )
