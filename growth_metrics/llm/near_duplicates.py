"""Near-duplicate document detection using MinHash and an LSH forest.

1. Compute a MinHash sketch of every text and collapse identical shingle sets into one node.
2. Generate candidate pairs (``lsh_forest``) and verify each against the full shingle sets.
3. Run an exact search on dense regions that still span multiple components (``crowds``).

There are no false positives, barring 64-bit shingle hash collisions. A match is missed only if its
texts share no region in any tree. By default that probability is 1e-7 at the similarity threshold,
and lower above it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm import crowds, minhash
from growth_metrics.llm.arrays import to_binary
from growth_metrics.llm.components import EDGES_SCHEMA, connected_components, with_roots
from growth_metrics.llm.frames import LARGE_ROWS, column, join_lookup
from growth_metrics.llm.lsh_forest import Forest, search_forest
from growth_metrics.llm.minhash import Similarity
from growth_metrics.llm.tasks import Batches, Columns, map_batches, map_texts
from growth_metrics.operators.joins import look_up
from growth_metrics.schemas import BIGINT, BINARY, build_schema
from growth_metrics.sources.scratch import discarding_scratch, materialize, scratch_path


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), forest: Forest | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    that is the row's own id. Rows with no words or a null id never match and are always kept.
    Rows that share an id are each evaluated on their own text.
    """
    results_df = _compute_dedup_results(
        docs, similarity, forest or Forest.reaching(similarity)
    )
    return results_df.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving the input columns.

    If several rows in a group have that id, as duplicate rows do, ties are broken by content hash.
    Rows with a null id are all kept. Rows with no words are deduplicated by id and text.
    """
    results_df = _compute_dedup_results(
        docs, similarity, Forest.reaching(similarity)
    ).filter("doc_id IS NOT NULL")
    id_stats_df = results_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")
    )
    affected_ids_df = materialize(
        id_stats_df.filter("rows > 1 OR NOT kept"), "affected-ids"
    )
    unaffected_df = join_lookup(
        docs, affected_ids_df.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids_df = affected_ids_df.filter("kept").select("doc_id")
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    tied_df = look_up(
        results_df.filter("kept"), duplicate_ids_df, "doc_id", "left_semi"
    )
    return unaffected_df.union(_break_ties(docs, tied_df))


def _compute_dedup_results(
    docs: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    """Materialize per-row results, including the ``content`` hash and the component's ``root``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = scratch_path(docs.sparkSession, "near-duplicates")
    with discarding_scratch():
        sketches_df = materialize(
            _compute_sketches(docs, similarity, forest), "sketches"
        )
        nodes_df = _deduplicate_sketches(sketches_df)
        node_roots_df = with_roots(
            nodes_df.drop("signature"),
            _find_components(docs, nodes_df, similarity, forest),
        )
        min_ids_df = node_roots_df.groupBy("root").agg(
            F.min("doc_id").alias("smallest")
        )
        groups_df = look_up(node_roots_df, min_ids_df, "root").select(
            "fingerprint", "smallest", "root"
        )

        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")
        )
        results_df = look_up(sketches_df, groups_df, "fingerprint").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            "content",
            "root",
        )
        results_df.write.parquet(path)
    return docs.sparkSession.read.schema(results_df.schema).parquet(path)


def _content_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows that share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("content")


def _break_ties(docs: DataFrame, tied_df: DataFrame) -> DataFrame:
    """Select one row of ``docs`` for each group in ``tied_df``.

    Map-side partial aggregation collapses any number of duplicates before the shuffle.
    """
    grouped = tied_df.groupBy(
        "root", F.when(F.col("root").isNull(), F.col("content")).alias("own")
    )
    selected_hashes_df = grouped.agg(F.min("content").alias("content")).select(
        "content"
    )
    hashed_df = docs.select(
        "doc_id", _content_hash(), F.struct(*map(column, docs.columns)).alias("row")
    )
    duplicate_groups = join_lookup(
        hashed_df, selected_hashes_df, "content", "left_semi"
    ).groupBy("doc_id", "content")
    return duplicate_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    ).select("row.*")


def _compute_sketches(
    docs: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> Columns:
        shingles, offsets = minhash.compute_shingle_sets(
            texts, similarity.shingle_words
        )
        minhashes = minhash.compute_signatures(
            shingles, offsets, forest.signature_length
        )
        signatures = to_binary(
            minhashes.ravel(), np.arange(len(offsets)) * forest.signature_length
        )
        return (
            np.diff(offsets),
            minhash.compute_fingerprints(shingles, offsets),
            signatures,
        )

    schema = build_schema(n_shingles=BIGINT, fingerprint=BINARY, signature=BINARY)
    return map_texts(
        docs.select("*", _content_hash()), sketch_texts, schema, ["doc_id", "content"]
    )


def _deduplicate_sketches(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a unique ``node`` and its smallest ``doc_id``."""
    first_value_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature")
    )
    distinct_df = (
        sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), *first_value_aggs)
    )
    return materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "texts"
    )


def _find_components(
    docs: DataFrame, nodes_df: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    pairs_df, members_df = search_forest(nodes_df, forest, similarity)
    pairs_df = materialize(pairs_df, "candidates")
    candidate_ids_df = pairs_df.select(F.explode(F.array("node", "other"))).union(
        members_df.select("node")
    )
    candidate_nodes_df = nodes_df.join(
        candidate_ids_df.toDF("node").distinct(), "node", "left_semi"
    )
    shingles_df = materialize(
        _recompute_shingle_sets(docs, candidate_nodes_df, similarity),
        "sets",
        LARGE_ROWS,
    )

    components_df = connected_components(
        _verify_candidate_pairs(pairs_df, shingles_df, similarity)
    )
    members_df = materialize(
        crowds.unsettled(with_roots(members_df, components_df)), "unsettled"
    )
    if members_df.isEmpty():
        return components_df
    return connected_components(
        crowds.find_remaining_edges(members_df, shingles_df, similarity).union(
            components_df
        )
    )


def _recompute_shingle_sets(
    docs: DataFrame, nodes_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute shingle sets for ``nodes_df``, which is cheaper than storing them for every text."""

    def shingle_texts(texts: pa.Array) -> Columns:
        shingles, offsets = minhash.compute_shingle_sets(
            texts, similarity.shingle_words
        )
        fingerprints = minhash.compute_fingerprints(shingles, offsets)
        return fingerprints, np.diff(offsets), to_binary(shingles, offsets)

    lookup_df = nodes_df.select(
        "doc_id", "node", F.col("fingerprint").alias("expected")
    )
    schema = build_schema(fingerprint=BINARY, n_shingles=BIGINT, shingles=BINARY)
    matched_df = join_lookup(docs, lookup_df, "doc_id", "inner")
    shingles_df = map_texts(
        matched_df, shingle_texts, schema, ["node", "expected"]
    ).filter("fingerprint = expected")
    return shingles_df.select("node", "n_shingles", "shingles").dropDuplicates(["node"])


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, similarity: Similarity
) -> DataFrame:
    def is_similar(*packed_sets: pa.Scalar) -> bool:
        left, right = (
            np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in packed_sets
        )
        return similarity.links(
            minhash.intersection_size(left, right), len(left), len(right)
        )

    def filter_similar_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["shingles"], batch["other_shingles"]), pa.bool_()
            )
            yield batch.select(EDGES_SCHEMA.names).filter(mask).columns

    shingles_df = shingles_df.select("node", "shingles")
    joined_df = look_up(
        pairs_df, shingles_df.toDF("other", "other_shingles"), "other", "inner"
    )
    return map_batches(
        look_up(joined_df, shingles_df, "node", "inner"),
        filter_similar_pairs,
        EDGES_SCHEMA,
    )
