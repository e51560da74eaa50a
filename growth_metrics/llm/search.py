"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so document text is never shuffled. Shards store raw term
frequencies and are scored at query time using corpus-wide statistics. Scores are therefore
independent of sharding, and merging the per-shard results gives the exact global top-k.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from growth_metrics.llm.arrays import lengths_to_offsets, row_indices, to_lists
from growth_metrics.llm.frames import LARGE_ROWS
from growth_metrics.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    text_slices,
    with_texts,
)
from growth_metrics.llm.wand import ScoredShard, TopK
from growth_metrics.llm.words import split_terms
from growth_metrics.schemas import BIGINT, BINARY, INT, STRING, build_schema
from growth_metrics.sources.scratch import discarding_scratch, materialize, scratch_path

SCORE_UNIT = 2**24
# ``docs`` and ``frequencies`` hold the concatenated posting lists, as little-endian uint32.
SHARDS_SCHEMA = build_schema(
    doc_ids=ArrayType(BIGINT),
    doc_lengths=ArrayType(BIGINT),
    terms=ArrayType(STRING),
    list_sizes=ArrayType(INT),
    docs=BINARY,
    frequencies=BINARY,
)
_HITS_SCHEMA = build_schema(
    query_id=BIGINT, minus_score=ArrayType(BIGINT), doc_id=ArrayType(BIGINT)
)
# Pre-merge results in groups of this many tasks to bound the hits collected at once per query.
_MERGE_FAN_IN = 1024


@dataclass(frozen=True)
class Bm25:
    """BM25 ranking parameters. The IDF is ln(1 + (N - df + 0.5) / (df + 0.5))."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if not (0 <= self.k1 <= 3 and 0 <= self.b <= 1):
            raise ValueError("Need 0 <= k1 <= 3 and 0 <= b <= 1")


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. Query ``i`` has terms ``vocabulary[terms[offsets[i]:offsets[i + 1]]]``."""

    query_ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array
    idf: np.ndarray
    mean_length: float


def build_index(
    docs: DataFrame, path: str, postings_per_shard: int = 2_000_000
) -> DataFrame:
    """Write an inverted index to a new ``path``, one row per shard, and read it back.

    Terms are lowercased alphanumeric sequences. Null or empty text is indexed as a zero-length
    document that never matches. Rows are not deduplicated. Rows with a null id are dropped because
    they can't be identified in results.
    """

    def index_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for doc_ids, texts in text_slices(batches):
            buffer.append((doc_ids.to_numpy().copy(), *_postings(texts)))
            buffer_size += len(buffer[-1][-1]) + len(texts)
            if buffer_size >= postings_per_shard:
                yield _build_shard(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield _build_shard(buffer)

    shards = map_batches(
        with_texts(docs.filter("doc_id IS NOT NULL"), ["doc_id"]),
        index_partition,
        SHARDS_SCHEMA,
    )
    shards.write.options(**LARGE_ROWS).parquet(path)
    return docs.sparkSession.read.schema(SHARDS_SCHEMA).parquet(path)


@discarding_scratch()
def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    terms_per_block: int = 2_000_000,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` must have ``query_id`` and ``text`` columns. Rows with the same id form one query,
    its terms are deduplicated, and rows with a null id are dropped. Documents must match at least
    one term, so a null or empty query returns no rows. Ties are broken by ascending ``doc_id``.

    Queries are broadcast in blocks of about ``terms_per_block`` terms, with one index scan each.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    terms = materialize(_extract_query_terms(queries), "query-terms")
    doc_freqs = materialize(_document_frequencies(index), "document-frequencies")
    lengths = index.select(F.explode("doc_lengths").alias("length"))
    n_docs, mean_length = lengths.agg(F.count("*"), F.avg("length")).first()
    n_blocks = math.ceil(
        (terms.agg(F.sum(F.size("terms"))).first()[0] or 1) / terms_per_block
    )

    path = scratch_path(spark, "hits")
    for block_idx in range(n_blocks):
        block_terms = terms.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block_idx
        )
        block = spark.sparkContext.broadcast(
            _build_query_block(block_terms, doc_freqs, n_docs, mean_length)
        )
        hits = map_batches(
            index, functools.partial(_search_shards, block, k, ranking), _HITS_SCHEMA
        )
        hits.withColumn("task", F.spark_partition_id()).write.mode("append").parquet(
            path
        )
        block.destroy()
    return _merge_top_k(
        spark.read.schema(build_schema(_HITS_SCHEMA, task=INT)).parquet(path), k
    )


def _postings(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return text lengths, the vocabulary, and each posting's text index, term id and frequency."""
    words = split_terms(texts)
    pairs, counts = np.unique(
        row_indices(words.offsets) << 32 | words.ids, return_counts=True
    )
    postings = (values.astype(np.uint32) for values in (pairs >> 32, pairs, counts))
    return np.diff(words.offsets), words.vocabulary, *postings


def _build_shard(slices: list[tuple]) -> Columns:
    doc_ids, lengths, vocabularies, docs, terms, term_freqs = zip(*slices, strict=True)

    def concat_indices(indices: tuple[np.ndarray, ...], arrays: tuple) -> np.ndarray:
        starts = lengths_to_offsets(np.array(list(map(len, arrays)))).tolist()
        return np.concatenate(
            [part + start for part, start in zip(indices, starts, strict=False)]
        )

    vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
    terms = vocabulary.indices.to_numpy()[concat_indices(terms, vocabularies)]
    # Documents of similar length score similarly, so sorting by length tightens block-max bounds.
    length_order = np.argsort(np.concatenate(lengths), kind="stable")
    docs = np.argsort(length_order).astype("<u4")[concat_indices(docs, doc_ids)]
    posting_order = np.argsort(terms.astype(np.int64) << 32 | docs)
    return (
        [np.concatenate(doc_ids)[length_order]],
        [np.concatenate(lengths)[length_order]],
        to_lists(vocabulary.dictionary, np.array([0, len(vocabulary.dictionary)])),
        [np.bincount(terms).astype(np.int32)],
        [docs[posting_order].tobytes()],
        [np.concatenate(term_freqs)[posting_order].astype("<u4", copy=False).tobytes()],
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(batches: Batches) -> Iterator[Columns]:
        for query_ids, texts in text_slices(batches):
            _, vocabulary, rows, terms, _ = _postings(texts)
            yield query_ids.take(rows), vocabulary.take(terms)

    valid_queries = with_texts(queries.filter("query_id IS NOT NULL"), ["query_id"])
    terms = map_batches(
        valid_queries, tokenize, build_schema(query_id=BIGINT, term=STRING)
    )
    return terms.groupBy("query_id").agg(F.collect_set("term").alias("terms"))


def _document_frequencies(index: DataFrame) -> DataFrame:
    list_sizes = index.select(F.inline(F.arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    return list_sizes.groupBy("term").agg(F.sum("size").alias("frequency"))


def _build_query_block(
    queries: DataFrame, doc_freqs: DataFrame, n_docs: int, mean_length: float | None
) -> _QueryBlock:
    query_terms = queries.select(F.explode("terms").alias("term")).distinct()
    term_stats = doc_freqs.join(query_terms, "term").toArrow()
    block = queries.toArrow()
    vocabulary = term_stats["term"].combine_chunks()
    doc_freq = term_stats["frequency"].to_numpy()
    term_lists = block["terms"].combine_chunks()
    term_ids = pc.index_in(term_lists.flatten(), vocabulary)
    query_indices = (
        pc.list_parent_indices(term_lists).filter(term_ids.is_valid()).to_numpy()
    )
    return _QueryBlock(
        block["query_id"].to_numpy(),
        np.searchsorted(query_indices, np.arange(len(term_lists) + 1)),
        term_ids.drop_null().to_numpy(),
        vocabulary,
        np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)),
        mean_length or 1.0,
    )


def _search_shards(
    queries: Broadcast, k: int, ranking: Bm25, shards: Batches
) -> Iterator[Columns]:
    """Search a partition's shards sequentially, carrying over each query's top-k threshold."""
    block = queries.value
    collectors = [TopK(k) for _ in block.query_ids]
    for batch in shards:
        for row in range(batch.num_rows):
            shard, term_to_list = _load_scored_shard(
                [values[row] for values in batch.columns], block, ranking
            )
            list_ids = term_to_list[block.terms]
            for top_k, (start, stop) in zip(
                collectors, pairwise(block.offsets.tolist()), strict=True
            ):
                query_list_ids = list_ids[start:stop]
                shard.search(query_list_ids[query_list_ids >= 0], top_k)
    if matched := [i for i, top_k in enumerate(collectors) if len(top_k.scores)]:
        neg_scores = [-collectors[i].scores for i in matched]
        doc_ids = [collectors[i].doc_ids for i in matched]
        yield block.query_ids[matched], neg_scores, doc_ids


def _load_scored_shard(
    row: list[pa.Scalar], block: _QueryBlock, ranking: Bm25
) -> tuple[ScoredShard, np.ndarray]:
    """Score a shard's posting lists for the terms in ``block``.

    Return the scored shard and each block term's posting list index, or -1 if the term is absent.
    """
    doc_ids, lengths, terms, sizes = (value.values for value in row[:4])
    term_ids = pc.index_in(terms, block.vocabulary).fill_null(-1).to_numpy()
    posting_mask = np.repeat(term_ids >= 0, sizes.to_numpy())
    docs, term_freqs = (
        np.frombuffer(value.as_buffer(), "<u4")[posting_mask] for value in row[4:]
    )
    term_ids, sizes = term_ids[term_ids >= 0], sizes.to_numpy()[term_ids >= 0]

    length_norm = ranking.k1 * (
        1 - ranking.b + ranking.b * lengths.to_numpy() / block.mean_length
    )
    scores = term_freqs / (term_freqs + length_norm[docs])
    scores *= np.repeat(block.idf[term_ids] * (ranking.k1 + 1) * SCORE_UNIT, sizes)
    scores = np.rint(scores, out=scores).astype(np.int32).clip(min=1)

    term_to_list = np.full(len(block.vocabulary), -1, np.int32)
    term_to_list[term_ids] = np.arange(len(term_ids))
    return (
        ScoredShard(doc_ids.to_numpy(), lengths_to_offsets(sizes), docs, scores),
        term_to_list,
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    def collect_top_k(hit_lists: Column | str) -> Column:
        return F.slice(F.sort_array(F.flatten(F.collect_list(hit_lists))), 1, k).alias(
            "best"
        )

    return (
        hits.groupBy("query_id", F.floor(F.col("task") / _MERGE_FAN_IN))
        .agg(collect_top_k(F.arrays_zip("minus_score", "doc_id")))
        .groupBy("query_id")
        .agg(collect_top_k("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.doc_id",
            (F.negate("hit.minus_score") / SCORE_UNIT).alias("score"),
        )
    )
