"""Exact similarity search for edges that the LSH forest may have missed in dense regions.

Most dense regions need no comparisons. Near-duplicates already form a single component, and
documents that share only boilerplate have too many exclusive shingles to reach the threshold.
The remaining candidates are compared on full shingle sets in block pairs of bounded size, skipping
pairs within the largest component. Tasks emit only spanning edges.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.arrays import from_binary, row_indices, run_offsets, to_binary
from growth_metrics.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    compute_star_edges,
    with_roots,
)
from growth_metrics.llm.minhash import Similarity
from growth_metrics.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    text_slices,
)
from growth_metrics.operators.joins import look_up
from growth_metrics.schemas import BIGINT, BINARY, build_schema
from growth_metrics.sources.scratch import materialize

SHINGLES_PER_BUCKET = 1_000_000
SHINGLES_PER_BLOCK = 500_000
TEXTS_PER_BLOCK = 1_000

_OCCURRENCE = np.dtype([("shingle", "<u8"), ("root", "<i8"), ("node", "<i8")])
_SHARED = -1
# Shingles exceeding this count in one slice are emitted once, marked as shared, to avoid hot keys.
_MOST_OCCURRENCES = 16


def unsettled(members: DataFrame) -> DataFrame:
    """Filter ``members`` (``node``, ``region``, ``root``) to regions with multiple components.

    Adds ``anchor``, the region's smallest node.
    """
    regions = members.groupBy("region").agg(
        F.min("node").alias("anchor"), (F.min("root") != F.max("root")).alias("mixed")
    )
    return look_up(members, regions.filter("mixed").drop("mixed"), "region", "inner")


def find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find root-to-root edges that connect components with similar ``members`` in one region.

    ``shingle_sets`` has ``node``, ``n_shingles`` and ``shingles`` for every member.
    """
    nodes = members.select("node", "root").distinct()
    candidates = materialize(nodes.join(shingle_sets, "node"), "suspects")
    eligible = look_up(
        candidates.select("node", "n_shingles"),
        _count_exclusive_shingles(candidates),
        "node",
    ).filter(
        100 * F.zeroifnull("own") <= (100 - similarity.percent) * F.col("n_shingles")
    )
    members = look_up(
        members.drop("anchor"), eligible.select("node"), "node", "left_semi"
    )
    members = materialize(unsettled(members), "hopefuls")

    # A dense cluster appears in many trees. Merge overlapping regions to compare each pair once.
    clusters = connected_components(
        members.select("node", F.col("anchor").alias("other")).distinct()
    )
    clustered = with_roots(members.select("node").distinct(), clusters, "crowd").join(
        candidates, "node"
    )

    def compare_blocks(block_pair: pa.Table) -> Iterator[Columns]:
        left, right = (
            block_pair.filter(pc.field("is_left") == side) for side in (True, False)
        )
        yield _find_edges_between_blocks(left, right, similarity)

    return map_groups(
        _build_block_pairs(clustered),
        ["crowd", "left_block", "right_block"],
        compare_blocks,
        EDGES_SCHEMA,
    )


def _count_exclusive_shingles(candidates: DataFrame) -> DataFrame:
    """Compute ``own``, a lower bound on how many of a node's shingles no other component has."""
    total_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 1
    n_buckets = math.ceil(total_shingles / SHINGLES_PER_BUCKET)

    def bucket_shingles(batches: Batches) -> Iterator[Columns]:
        for nodes, roots, packed in text_slices(batches):
            shingles, offsets = from_binary(packed, np.uint64)
            rows = row_indices(offsets)
            occurrences = np.empty(len(rows), _OCCURRENCE)
            occurrences["shingle"] = shingles
            occurrences["root"], occurrences["node"] = (
                roots.to_numpy()[rows],
                nodes.to_numpy()[rows],
            )
            occurrences = _collapse_shared_shingles(occurrences, _MOST_OCCURRENCES)
            bucket = ((occurrences["shingle"] >> 32) * n_buckets >> 32).view(np.int64)
            offsets = run_offsets(bucket)
            yield bucket[offsets[:-1]], to_binary(
                occurrences.view(np.uint8), offsets * occurrences.itemsize
            )

    def count_exclusive(bucket: pa.Table) -> Iterator[Columns]:
        occurrences = from_binary(bucket["found"].combine_chunks(), _OCCURRENCE)[0]
        occurrences = _collapse_shared_shingles(occurrences, len(occurrences))
        yield np.unique(
            occurrences["node"][occurrences["root"] != _SHARED], return_counts=True
        )

    shingle_sets = candidates.select("node", "root", "shingles")
    bucketed = map_batches(
        shingle_sets, bucket_shingles, build_schema(bucket=BIGINT, found=BINARY)
    )
    counts = map_groups(
        bucketed, ["bucket"], count_exclusive, build_schema(node=BIGINT, own=BIGINT)
    )
    return counts.groupBy("node").agg(F.sum("own").alias("own"))


def _collapse_shared_shingles(found: np.ndarray, max_occurrences: int) -> np.ndarray:
    """Sort by shingle and collapse each shared or overly frequent one to a ``_SHARED`` entry."""
    found = found[np.argsort(found["shingle"])]
    offsets = run_offsets(found["shingle"])
    starts = offsets[:-1]
    counts = np.diff(offsets)
    roots = found["root"]
    is_shared = np.minimum.reduceat(roots, starts) != np.maximum.reduceat(roots, starts)
    is_shared |= counts > max_occurrences
    roots[starts[is_shared]] = _SHARED
    keep_mask = np.repeat(~is_shared, counts)
    keep_mask[starts] = True
    return found[keep_mask]


def _build_block_pairs(clustered: DataFrame) -> DataFrame:
    """Pair blocks of documents outside a cluster's largest component with all cluster blocks."""
    weight = F.greatest(
        F.col("n_shingles"), F.lit(SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK)
    )
    component_weights = clustered.groupBy("crowd", "root").agg(
        F.sum(weight).alias("load")
    )
    block_counts = component_weights.groupBy("crowd").agg(
        F.max(F.struct("load", "root"))["root"].alias("main"),
        F.ceil((F.sum("load") - F.max("load")) / SHINGLES_PER_BLOCK).alias(
            "left_blocks"
        ),
        F.ceil(F.sum("load") / SHINGLES_PER_BLOCK).alias("right_blocks"),
    )

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def list_blocks(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    def make_pair(is_left: bool, left: Column, right: Column) -> Column:
        blocks = left.alias("left_block"), right.alias("right_block")
        return F.struct(F.lit(is_left).alias("is_left"), *blocks)

    as_left = F.transform(
        list_blocks("right_blocks"),
        lambda j: make_pair(True, assign_block("left_blocks"), j),
    )
    as_right = F.transform(
        list_blocks("left_blocks"),
        lambda i: make_pair(False, i, assign_block("right_blocks")),
    )
    pairs = F.when(F.col("root") == F.col("main"), as_right).otherwise(
        F.concat(as_left, as_right)
    )
    # Repartition before replicating rows to avoid skew, as one cluster may dominate the join.
    joined = look_up(clustered, block_counts, "crowd", "inner").repartition("node")
    return joined.select("crowd", F.inline(pairs), "root", "shingles")


def _find_edges_between_blocks(
    left: pa.Table, right: pa.Table, similarity: Similarity
) -> Columns:
    """Find edges between two blocks, counting intersections by chunked 0/1 matrix products."""
    sides = [
        from_binary(side["shingles"].combine_chunks(), np.uint64)
        for side in (left, right)
    ]
    common = np.intersect1d(sides[0][0], sides[1][0])
    chunks = (
        _iter_indicator_chunks(shingles, offsets, common) for shingles, offsets in sides
    )
    intersections = np.zeros((left.num_rows, right.num_rows), np.int64)
    for left_chunk, right_chunk in zip(*chunks, strict=True):
        intersections += (left_chunk @ right_chunk.T).astype(np.int64)
    left_sizes, right_sizes = (np.diff(offsets) for _, offsets in sides)
    rows, columns = np.nonzero(
        similarity.links(intersections, left_sizes[:, None], right_sizes)
    )
    return compute_star_edges(
        left["root"].to_numpy()[rows], right["root"].to_numpy()[columns]
    )


def _iter_indicator_chunks(
    shingles: np.ndarray, offsets: np.ndarray, common: np.ndarray
) -> Iterator[np.ndarray]:
    chunk_width = 4096
    indices = np.flatnonzero(np.isin(shingles, common))
    indices = indices[np.argsort(shingles[indices])]
    rows = row_indices(offsets)[indices]
    columns = np.searchsorted(common, shingles[indices])
    for start in range(0, len(common), chunk_width):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        chunk = np.zeros(
            (len(offsets) - 1, min(chunk_width, len(common) - start)), np.float32
        )
        chunk[rows[chunk_slice], columns[chunk_slice] - start] = 1
        yield chunk
