"""Vectorised Viterbi forward pass over a batch of word lattices.

Words are concatenated with a separator after each, so every lattice position has a unique index.
A word's second-best path deviates from the best path at a single position, so the score gap between
them is the minimum margin over the runner-up edge along the best path.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from growth_metrics.llm.arrays import lengths_to_offsets, concat_ranges
from growth_metrics.llm.piece_model import PieceModel

_SEPARATOR_CODE_POINT = 0x110000  # One past the maximum Unicode code point.
_NO_EDGE = -(2**61)


class WordViterbi:
    """A Viterbi decoder backed by a trie of model pieces, with transitions in a sorted array."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._longest = max(map(len, model.pieces))
        prefixes = {
            piece[:size] for piece in model.pieces for size in range(len(piece) + 1)
        }
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        self._keys = np.array(
            [-1, *(node_ids[p[:-1]] << 21 | ord(p[-1]) for p in nodes[1:])]
        )
        edges = [model.pieces.get(prefix, (_NO_EDGE, (0,))) for prefix in nodes]
        self._scores, self._ids = np.array([(score, *ids) for score, ids in edges]).T

    def summarize(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Decode the words and return one row per word, as flat values and offsets.

        Each row holds the best score, the gap to the second-best path, and the best path's ids.
        """
        lengths = np.array(list(map(len, words)))
        starts = lengths_to_offsets(lengths + 1)[:-1]
        code_points = np.frombuffer(
            " ".join([*words, ""]).encode("utf-32-le"), "<i4"
        ).copy()
        code_points[starts + lengths] = _SEPARATOR_CODE_POINT
        edges = self._find_edges(code_points)

        # Out-of-vocabulary characters get fallback edges, numbered after the trie's nodes.
        oov_positions = np.flatnonzero(
            (self._scores[edges[1:, 0]] == _NO_EDGE)
            & (code_points != _SEPARATOR_CODE_POINT)
        )
        oov_code_points, inverse = np.unique(
            code_points[oov_positions], return_inverse=True
        )
        edges[oov_positions + 1, 0] = len(self._keys) + inverse
        fallback_ids = [
            self._model.fallback(chr(code_point)) for code_point in oov_code_points
        ]
        scores = np.append(
            self._scores, np.full(len(fallback_ids), self._model.unknown_score)
        )
        ids = np.append(self._ids, np.fromiter(chain(*fallback_ids), np.int64))
        sizes = np.append(
            np.ones_like(self._ids), np.fromiter(map(len, fallback_ids), np.int64)
        )

        best_scores, margins, edge_lengths = _forward_pass(
            edges, scores, starts, lengths
        )
        edge_ends = _backtrack(edge_lengths, starts + lengths)
        path_starts = np.searchsorted(edge_ends, starts)
        path_edges = edges[edge_ends, edge_lengths[edge_ends] - 1]
        score_gaps = np.minimum.reduceat(margins[edge_ends], path_starts)
        path_ids = ids[
            concat_ranges(lengths_to_offsets(sizes)[path_edges], sizes[path_edges])
        ]
        offsets = lengths_to_offsets(sizes[path_edges])[
            np.append(path_starts, len(path_edges))
        ]
        row_headers = np.column_stack(
            [best_scores[starts + lengths], score_gaps]
        ).ravel()
        rows = np.insert(path_ids, np.repeat(offsets[:-1], 2), row_headers)
        return rows, offsets + 2 * np.arange(len(offsets))

    def _find_edges(self, code_points: np.ndarray) -> np.ndarray:
        """Return each substring's trie node (0 if none), indexed by [end position, length - 1]."""
        edges = np.zeros((len(code_points) + 1, self._longest), np.int32)
        ends = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for depth in range(self._longest):
            lookup_keys = nodes << 21 | code_points[ends]
            nodes = np.searchsorted(self._keys, lookup_keys)
            is_match = self._keys.take(nodes, mode="clip") == lookup_keys
            ends, nodes = ends[is_match] + 1, nodes[is_match]
            edges[ends, depth] = nodes
        return edges


def _forward_pass(
    edges: np.ndarray, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's best score, margin over the runner-up edge, and best edge length."""
    best_scores, margins, edge_lengths = np.zeros((3, len(edges)), np.int64)
    for depth in range(1, lengths.max() + 1):
        starts = starts[lengths >= depth]
        lengths = lengths[lengths >= depth]
        ends = starts + depth
        sizes = np.arange(1, min(depth, edges.shape[1]) + 1)
        path_scores = (
            best_scores[ends[:, None] - sizes] + scores[edges[ends, : len(sizes)]]
        )
        best_indices = np.arange(len(ends)), path_scores.argmax(axis=1)
        best_scores[ends], edge_lengths[ends] = (
            path_scores[best_indices],
            sizes[best_indices[1]],
        )
        path_scores[best_indices] = _NO_EDGE
        margins[ends] = best_scores[ends] - path_scores.max(axis=1)
    return best_scores, margins, edge_lengths


def _backtrack(edge_lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the end positions of the edges on the best paths, in ascending order."""
    on_path = np.zeros(len(edge_lengths), bool)
    while len(ends := ends[edge_lengths[ends] > 0]):
        on_path[ends] = True
        ends = ends - edge_lengths[ends]
    return np.flatnonzero(on_path)
