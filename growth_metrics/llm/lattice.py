"""N-best lattice path search using forward Viterbi and backward A* (Nagata, 1994).

A lattice is a function that returns the edges ending at a position as (start, score, label) tuples.
Paths start at position 0. Scores are integers, so sums and ties are free of rounding error.
"""

import heapq
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import Any

Edge = tuple[int, int, Any]
Lattice = Callable[[int], Sequence[Edge]]


def forward_scores(edges_to: Lattice, end: int) -> Sequence[int]:
    """Return the best path score for each position up to ``end``. All must be reachable."""
    best_scores = array("q", [0])
    for position in range(1, end + 1):
        best_scores.append(
            max([best_scores[start] + score for start, score, _ in edges_to(position)])
        )
    return best_scores


def find_best_paths(
    edges_to: Lattice, end: int, n_best: int
) -> Iterator[tuple[int, list]]:
    """Yield the score and labels of up to ``n_best`` highest-scoring paths to ``end``.

    The search extends suffixes backwards from the end. The forward score is an exact heuristic for
    the remaining prefix, so each suffix's priority is the score of a complete path. No expansion is
    wasted, and the heap can be pruned to the top ``n_best`` suffixes. Ties favour the longest suffix.
    """
    prefix_scores = forward_scores(edges_to, end)
    tie_breaker = count()
    heap = [(-prefix_scores[end], end, next(tie_breaker), 0, None)]
    while heap and n_best:
        _, position, _, suffix_score, suffix = heapq.heappop(heap)
        if position == 0:
            yield suffix_score, list(_iter_labels(suffix))
            n_best -= 1
            continue
        for start, score, label in edges_to(position):
            score += suffix_score
            entry = (
                -prefix_scores[start] - score,
                start,
                next(tie_breaker),
                score,
                (label, suffix),
            )
            heapq.heappush(heap, entry)
        if len(heap) > 2 * n_best + 100:
            heap = heapq.nsmallest(n_best, heap)


def _iter_labels(suffix: tuple | None) -> Iterator:
    while suffix:
        label, suffix = suffix
        yield label
