"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the signatures starting from a different offset, so texts with a long common prefix
are adjacent. A region is an LSH bucket: a run of entries sharing their first ``min_depth`` hashes.
If a region fits in a leaf, all of its pairs are candidates. In a larger (dense) region, each text
is paired with a neighbour in the deepest subtree it shares with other texts, so the candidate count
grows linearly with region size rather than quadratically.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.arrays import from_binary, row_indices, run_offsets
from growth_metrics.llm.minhash import Similarity, mix64
from growth_metrics.llm.tasks import Batches, Columns, map_batches, rebatch
from growth_metrics.schemas import BIGINT, INT, build_schema
from growth_metrics.sources.scratch import materialize

# A path packs four bits from each of the MinHash values (labels) after the region's prefix.
PATH_LABELS = 15
ENTRIES_PER_WINDOW = 500_000

_ENTRIES_SCHEMA = build_schema(
    region=BIGINT, path=BIGINT, node=BIGINT, n_shingles=BIGINT
)
_SEARCH_RESULTS_SCHEMA = build_schema(kind=INT, node=BIGINT, other=BIGINT, depth=INT)
_LEAF_PAIR, _CROWD_PAIR, _CROWD_MEMBER = range(3)


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. Each text keeps its ``partners`` deepest pairs from dense regions."""

    trees: int
    min_depth: int = 5
    leaf_size: int = 4
    partners: int = 3

    @classmethod
    def reaching(
        cls,
        similarity: Similarity,
        false_negative_rate: float = 1e-7,
        min_depth: int = 5,
    ) -> "Forest":
        """Size a forest to meet ``false_negative_rate`` for pairs at the similarity threshold."""
        tree_miss_prob = 1 - (similarity.percent / 100) ** min_depth
        return cls(
            math.ceil(
                math.log(false_negative_rate)
                / math.log(max(tree_miss_prob, false_negative_rate))
            ),
            min_depth,
        )

    @property
    def signature_length(self) -> int:
        """Hashes per signature. Trees use disjoint prefixes, so they miss pairs independently."""
        return self.trees * self.min_depth


def search_forest(
    nodes_df: DataFrame, forest: Forest, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``node``, ``other``) and dense region members (``node``, ``region``).

    ``nodes_df`` needs a unique ``node``, plus ``n_shingles`` and ``signature``. Any two texts in a
    region are a candidate pair, differ too much in size to match, or are both listed as its members.
    """

    def find_candidates(batches: Batches) -> Iterator[Columns]:
        for window in rebatch(batches, ENTRIES_PER_WINDOW):
            regions, paths, nodes, sizes = (
                values.to_numpy() for values in window.columns
            )
            is_dense = _dense_region_mask(regions, forest.leaf_size)
            yield _build_result_columns(
                _CROWD_MEMBER, nodes[is_dense], regions[is_dense], 0
            )
            for kind, depth, left, right in _iter_neighbour_pairs(
                regions, paths, nodes, is_dense, forest
            ):
                left_size, right_size = sizes[left], sizes[right]
                can_match = similarity.links(
                    np.minimum(left_size, right_size), left_size, right_size
                )
                pairs = np.sort(
                    [nodes[left[can_match]], nodes[right[can_match]]], axis=0
                )
                yield _build_result_columns(kind, pairs[1], pairs[0], depth)

    # Range-partition on the full sort key so that even one skewed region is split across tasks.
    sort_cols = ["region", "path", "node"]
    entries_df = (
        _build_forest_entries(nodes_df, forest)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    results_df = materialize(
        map_batches(entries_df, find_candidates, _SEARCH_RESULTS_SCHEMA), "forest"
    )

    # A node has fewer than leaf_size pairs per tree, which bounds the size of the collected arrays.
    kind = F.col("kind")
    deepest_first = F.struct((-F.col("depth")).alias("shallowness"), "other")
    neighbours_df = (
        results_df.filter(kind != _CROWD_MEMBER)
        .groupBy("node")
        .agg(
            F.collect_set(F.when(kind == _LEAF_PAIR, F.col("other"))).alias(
                "in_leaves"
            ),
            F.sort_array(
                F.collect_set(F.when(kind == _CROWD_PAIR, deepest_first))
            ).alias("ranked"),
        )
    )
    nearest = F.slice(F.array_distinct("ranked.other"), 1, forest.partners)
    pairs_df = neighbours_df.select(
        "node", F.explode(F.array_union("in_leaves", nearest)).alias("other")
    )
    return pairs_df, results_df.filter(kind == _CROWD_MEMBER).select(
        "node", F.col("other").alias("region")
    )


def _build_forest_entries(nodes_df: DataFrame, forest: Forest) -> DataFrame:
    def generate_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            minhashes = from_binary(batch["signature"], np.uint16)[0].astype(np.uint64)
            minhashes = minhashes.reshape(-1, forest.signature_length).T.copy()
            for tree in range(forest.trees):
                indices = tree * forest.min_depth + np.arange(
                    forest.min_depth + PATH_LABELS
                )
                tree_hashes = minhashes.take(indices, axis=0, mode="wrap")
                region = np.full(batch.num_rows, (tree + 1) << 16, np.uint64)
                path = np.zeros(batch.num_rows, np.uint64)
                for hashes in tree_hashes[: forest.min_depth]:
                    region = mix64(region + hashes)
                for hashes in tree_hashes[forest.min_depth :]:
                    path = path << 4 | hashes & 15
                yield region.view(np.int64), path.view(np.int64), batch["node"], batch[
                    "n_shingles"
                ]

    return map_batches(
        nodes_df.select("node", "n_shingles", "signature"),
        generate_entries,
        _ENTRIES_SCHEMA,
    )


def _dense_region_mask(regions: np.ndarray, leaf_size: int) -> np.ndarray:
    """Flag entries in dense regions, plus the first and last, which may extend past the window."""
    sizes = np.diff(run_offsets(regions))
    is_dense = sizes > leaf_size
    is_dense[[0, -1]] = True
    return np.repeat(is_dense, sizes)


def _iter_neighbour_pairs(
    regions: np.ndarray,
    paths: np.ndarray,
    nodes: np.ndarray,
    is_dense: np.ndarray,
    forest: Forest,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (kind, common prefix length, left indices, right indices) for the sorted entries."""
    leaf_indices = np.flatnonzero(~is_dense)
    for gap in range(1, forest.leaf_size):
        left = leaf_indices[:-gap]
        right = leaf_indices[gap:]
        same_region = regions[left] == regions[right]
        yield _LEAF_PAIR, forest.min_depth, left[same_region], right[same_region]

    # Merge bottom-up, representing each subtree by its smallest node. Siblings are linked as a
    # heap, which keeps a dense region connected while bounding each node's degree.
    active = np.flatnonzero(is_dense)
    for depth in range(PATH_LABELS, -1, -1):
        prefixes = paths[active] >> 4 * (PATH_LABELS - depth)
        offsets = np.union1d(run_offsets(regions[active]), run_offsets(prefixes))
        subtree = row_indices(offsets)
        active = active[np.lexsort((nodes[active], subtree))]
        rank = np.arange(len(active)) - offsets[subtree]
        parents = (offsets[subtree] + (rank - 1) // 16)[rank > 0]
        yield _CROWD_PAIR, forest.min_depth + depth, active[rank > 0], active[parents]
        active = active[rank == 0]


def _build_result_columns(
    kind: int, nodes: np.ndarray, others: np.ndarray, depth: int
) -> Columns:
    return (
        np.full(len(nodes), kind, np.int32),
        nodes,
        others,
        np.full(len(nodes), depth, np.int32),
    )
