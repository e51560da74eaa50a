"""Learn lexicons from labelled documents, for languages and slang that the seed lexicons miss."""

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.arrays import row_indices
from growth_metrics.llm.frames import join_lookup
from growth_metrics.llm.minhash import Similarity, compute_shingle_sets
from growth_metrics.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    text_slices,
    with_texts,
)
from growth_metrics.llm.toxicity_voters import VOTING_DENSITY, candidate_lexicon_entries
from growth_metrics.llm.words import split_terms
from growth_metrics.schemas import BIGINT, STRING, build_schema
from growth_metrics.sources.scratch import materialize

# An entry is selected if its log-likelihood ratio against label independence reaches this threshold
# (about p = 0.0001) and it is at least MIN_LIFT times as common in toxic as in non-toxic documents.
MIN_LOG_LIKELIHOOD_RATIO = 7.0
MIN_LIFT = 8.0

# Per-label counts of documents that contain an entry (holding_*) or use it frequently (dwelling_*).
_COUNTS_SCHEMA = build_schema(
    entry=STRING,
    holding_0=BIGINT,
    holding_1=BIGINT,
    dwelling_0=BIGINT,
    dwelling_1=BIGINT,
)


def learn_lexicons(
    docs: DataFrame, labels: DataFrame, lexicons: int, max_entries: int
) -> dict[str, list[str]]:
    """Select the words and stems most associated with ``label`` 1 and hash them into lexicons.

    Using several lexicons lets their votes be cross-checked. All labelled documents are counted
    after deduplicating by minimum shingle hash and label, since a heavily duplicated text would
    otherwise make all of its words look predictive.

    Long non-toxic texts can contain almost any word once, so an entry is also scored on the
    documents that use it frequently: more than once, and densely enough to trigger a lexicon vote.
    """
    labelled_df = join_lookup(docs, labels, "doc_id", "inner")
    keyed_df = map_texts(
        labelled_df, _min_shingle_hashes, build_schema(key=BIGINT), ["doc_id", "label"]
    )
    deduplicated_df = keyed_df.groupBy("key", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_df = materialize(
        deduplicated_df.select("doc_id", "label"), "distinct-labels"
    )
    class_sizes = dict(deduplicated_df.groupBy("label").count().collect())
    if len(class_sizes) < 2 or not lexicons:
        return {}

    counts_df = _document_counts(join_lookup(docs, deduplicated_df, "doc_id", "inner"))
    max_llr = F.greatest(
        _log_likelihood_ratio("holding", class_sizes),
        _log_likelihood_ratio("dwelling", class_sizes),
    )
    significant_df = counts_df.withColumn("evidence", max_llr).filter(
        F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
    )
    top_entries_df = significant_df.orderBy(F.desc("evidence"), "entry").limit(
        max_entries
    )

    learned_lexicons = {f"learned_{index}": [] for index in range(lexicons)}
    for (entry,) in top_entries_df.select("entry").collect():
        learned_lexicons[f"learned_{zlib.crc32(entry.encode()) % lexicons}"].append(
            entry
        )
    return learned_lexicons


def _min_shingle_hashes(texts: pa.Array) -> Columns:
    shingles, offsets = compute_shingle_sets(texts, Similarity.shingle_words)
    min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return [np.where(np.diff(offsets) > 0, min_hashes, 0)]


def _document_counts(labelled_df: DataFrame) -> DataFrame:
    """Count documents per entry (``_COUNTS_SCHEMA``), pre-aggregating slices before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for labels, texts in text_slices(batches):
            words = split_terms(texts)
            is_toxic = labels.to_numpy() == 1
            rows, term_ids, term_counts = _count_pairs(
                row_indices(words.offsets), words.ids
            )
            min_counts = np.maximum(VOTING_DENSITY * np.diff(words.offsets), 2)
            for candidates in candidate_lexicon_entries(words.vocabulary):
                candidates = candidates.dictionary_encode(null_encoding="encode")
                doc_indices, entry_ids, entry_counts = _count_pairs(
                    rows, candidates.indices.to_numpy()[term_ids], term_counts
                )
                toxic_mask = is_toxic[doc_indices]
                frequent_mask = entry_counts >= min_counts[doc_indices]
                masks = (
                    ~toxic_mask,
                    toxic_mask,
                    frequent_mask & ~toxic_mask,
                    frequent_mask & toxic_mask,
                )
                num_entries = len(candidates.dictionary)
                yield candidates.dictionary, *(
                    np.bincount(entry_ids[mask], minlength=num_entries)
                    for mask in masks
                )

    partial_counts_df = map_batches(
        with_texts(labelled_df, ["label"]), count_partition, _COUNTS_SCHEMA
    ).dropna(subset="entry")
    return (
        partial_counts_df.groupBy("entry")
        .sum(*_COUNTS_SCHEMA.names[1:])
        .toDF(*_COUNTS_SCHEMA.names)
    )


def _count_pairs(
    rows: np.ndarray, ids: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, id) pairs and the count or total weight of each."""
    encoded = pc.dictionary_encode(rows << 32 | ids)
    pairs = encoded.dictionary.to_numpy()
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(encoded.indices.to_numpy(), weights),
    )


def _log_likelihood_ratio(column_prefix: str, class_sizes: Mapping[int, int]) -> Column:
    """Return the log-likelihood ratio against label independence, or null below ``MIN_LIFT``."""
    nontoxic, toxic = (
        F.least(f"{column_prefix}_{label}", F.lit(class_sizes[label]))
        for label in (0, 1)
    )
    llr = (
        _log_likelihood(toxic, class_sizes[1])
        + _log_likelihood(nontoxic, class_sizes[0])
        - _log_likelihood(toxic + nontoxic, class_sizes[0] + class_sizes[1])
    )
    return F.when(toxic / class_sizes[1] >= MIN_LIFT * nontoxic / class_sizes[0], llr)


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood at the observed rate ``successes / trials``."""
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )
