"""An inverted index from trigrams to documents, built and queried with SQL functions only.

Postings are bitmaps: a row (``trigram``, ``block``, ``members``) covers 64 consecutive ids.
Boolean queries are evaluated per block with bitwise operations. Grouping by block also avoids
skew, because a frequent trigram is spread across one group per block.
"""

import functools
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.trigram_queries import AllOf, Query, trigrams_of

# Process long texts in chunks to bound the size of the positions array.
_POSITIONS_PER_STEP = 2**16


def doc_block_id(doc_id: Column) -> Column:
    """Return the id of the block that contains ``doc_id``."""
    return F.shiftright(doc_id.cast("long"), 6)


def doc_bitmask(doc_id: Column) -> Column:
    """Return the single-bit mask for ``doc_id`` within its block."""
    bit_index = doc_id.cast("long").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings for the lowercased texts, optionally restricted to ``trigrams``.

    Persist a full index to run new rules later without scanning most texts. Rows with a null id
    aren't indexed, and postings for duplicate ids are merged.
    """
    text_bytes = F.lower("text").cast("binary").alias("data")
    doc_id = F.col("doc_id")
    texts = docs.filter(doc_id.isNotNull()).select(
        doc_block_id(doc_id).alias("block"),
        doc_bitmask(doc_id).alias("bit"),
        text_bytes,
    )
    last_start = F.greatest(F.length("data") - 2, F.lit(1))
    chunk_starts = F.sequence(F.lit(1), last_start, F.lit(_POSITIONS_PER_STEP))
    positions = F.sequence(
        "step", F.least(F.col("step") + (_POSITIONS_PER_STEP - 1), last_start)
    )
    occurrences = (
        texts.withColumn("step", F.explode(chunk_starts))
        .withColumn("position", F.explode(positions))
        .withColumn("trigram", F.substring("data", F.col("position"), 3).cast("string"))
    )
    if trigrams is not None:
        occurrences = occurrences.filter(F.col("trigram").isin(sorted(trigrams)))
    return occurrences.groupBy("trigram", "block").agg(F.bit_or("bit").alias("members"))


def candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``block`` and ``bitmaps`` (one per query) for blocks that match at least one query."""
    trigrams = sorted(set().union(*map(trigrams_of, queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    blocks = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings.alias("of"))
    )

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.zeroifnull(F.try_element_at("of", F.lit(query)))
        bitwise_op = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
        return functools.reduce(
            bitwise_op, map(build_bitmap, sorted(query.parts, key=str))
        )

    block_bitmaps = blocks.select(
        "block", F.array(*map(build_bitmap, queries)).alias("bitmaps")
    )
    return block_bitmaps.filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))
