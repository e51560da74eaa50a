"""Distributed connected components for graphs that may not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.tasks import Batches, Columns, map_batches, rebatch
from growth_metrics.operators.joins import look_up
from growth_metrics.schemas import BIGINT, build_schema
from growth_metrics.sources.scratch import materialize

EDGES_SCHEMA = build_schema(node=BIGINT, other=BIGINT)


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each task contracts its edges into stars centered on the smallest nodes. Until convergence,
    each iteration then redirects edges to their target's smallest parent (pointer jumping),
    repartitions by node and contracts again, halving path lengths. Edges are never partitioned by
    root, so a giant component stays distributed.
    """
    stored_edges = materialize(edges.select(*EDGES_SCHEMA.names), "links")
    n_tasks = max(math.ceil(stored_edges.count() / links_per_task), 1)
    stars = _contract_edges(stored_edges.coalesce(n_tasks), links_per_task)
    while not _has_converged(stars):
        parents = stars.groupBy("node").agg(F.min("other")).toDF("other", "beyond")
        shortcuts = look_up(stars, parents, "other").select(
            "node", F.coalesce("beyond", "other")
        )
        stars = _contract_edges(
            shortcuts.toDF(*EDGES_SCHEMA.names).repartition("node"), links_per_task
        )
    return stars.toDF("node", "root")


def with_roots(
    df: DataFrame, components: DataFrame, root_col: str = "root"
) -> DataFrame:
    """Add the component root of each row's ``node``, defaulting to the node itself."""
    joined = look_up(df, components.toDF("node", root_col), "node")
    return joined.withColumn(root_col, F.coalesce(root_col, "node"))


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to its component's smallest node."""
    node_ids, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    non_root = roots != np.arange(len(node_ids))
    return node_ids[non_root], node_ids[roots[non_root]]


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch(batches, links_per_task):
            yield compute_star_edges(*(column.to_numpy() for column in batch.columns))

    return materialize(
        map_batches(edges.sortWithinPartitions("node"), contract, EDGES_SCHEMA), "stars"
    )


def _has_converged(stars: DataFrame) -> bool:
    """Check that every node has at most one parent and every parent is a root."""
    roles = stars.select(
        "node", F.lit(1).alias("targets"), F.lit(0).alias("is_target")
    ).union(stars.select("other", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("targets") + F.max("is_target")).alias("uses")
    )
    return role_counts.filter("uses > 1").count() == 0
