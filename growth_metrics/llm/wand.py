"""Block-max WAND (Ding and Suel, 2011) over one shard of an inverted index.

A document is fully scored only if two upper bounds reach the threshold (the current k-th best
score): WAND's sum of posting list maxima, then the sum of its block maxima. The checks are
vectorised over documents instead of advancing a cursor. Documents with the highest bounds are
scored first to raise the threshold early.

A short posting list averages less than one posting per block, so both bounds use its exact scores
in place of maxima. Long lists, which hold most of a query's postings, are never scanned: their
scores are looked up only for documents that pass both checks. Scores are integers, so results don't
depend on summation order.
"""

from dataclasses import dataclass, field

import numpy as np

BLOCK_SIZE = 8
# A posting list is long if it covers at least 1 / LONG_LIST_THRESHOLD of the shard's documents.
LONG_LIST_THRESHOLD = 2 * BLOCK_SIZE


@dataclass
class TopK:
    """The running top-k documents for one query, by descending score and then ascending id."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. Ties go to the smaller id."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge documents that meet the threshold into the top k."""
        if (is_competitive := scores >= self.threshold).any():
            scores = np.concatenate([self.scores, scores[is_competitive]])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[is_competitive]])
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


class ScoredShard:
    """Scored posting lists, where list ``i`` starts at ``offsets[i]`` in ``docs`` and ``scores``.

    ``docs`` holds indices into ``doc_ids``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
    ):
        self._doc_ids, self._offsets = doc_ids, offsets
        self._postings = docs.astype(np.int64) << 32 | scores
        is_long = np.diff(offsets) * LONG_LIST_THRESHOLD >= max(
            len(doc_ids), 2 * LONG_LIST_THRESHOLD
        )
        self._slot = np.where(is_long, np.cumsum(is_long) - 1, -1)

        slots = np.repeat(self._slot.astype(np.int32), np.diff(offsets))
        n_blocks = -(-len(doc_ids) // BLOCK_SIZE)
        n_long = is_long.sum()
        in_long_list = slots >= 0
        self._long_scores = np.zeros((n_long, n_blocks * BLOCK_SIZE), np.int32)
        self._long_scores[slots[in_long_list], docs[in_long_list]] = scores[
            in_long_list
        ]
        self._block_maxima = self._long_scores.reshape(
            n_long, n_blocks, BLOCK_SIZE
        ).max(axis=2)
        self._list_maxima = self._block_maxima.max(axis=1, initial=0)

    def search(self, list_ids: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` from these posting lists and return the number of documents scored."""
        slots = self._slot[list_ids]
        long_slots = slots[slots >= 0]
        short_scores = self._sum_of_short(list_ids[slots < 0])

        pivots = np.flatnonzero(
            short_scores >= top_k.threshold - self._list_maxima[long_slots].sum()
        )
        if not len(pivots):
            return 0
        bounds = (
            short_scores[pivots]
            + self._block_maxima[long_slots].sum(axis=0)[pivots // BLOCK_SIZE]
        )

        n_scored, batch_size = 0, 4 * top_k.k
        while (is_competitive := bounds >= top_k.threshold).any():
            pivots = pivots[is_competitive]
            bounds = bounds[is_competitive]
            batch_indices = np.argpartition(-bounds, min(batch_size, len(bounds) - 1))[
                :batch_size
            ]
            docs = np.sort(pivots[batch_indices])
            flat_indices = long_slots[:, None] * self._long_scores.shape[1] + docs
            top_k.offer(
                short_scores[docs] + self._long_scores.take(flat_indices).sum(axis=0),
                self._doc_ids[docs],
            )
            bounds[batch_indices] = 0
            n_scored = n_scored + len(docs)
            batch_size = 8 * batch_size
        return n_scored

    def _sum_of_short(self, list_ids: np.ndarray) -> np.ndarray:
        spans = zip(
            self._offsets[list_ids].tolist(),
            self._offsets[list_ids + 1].tolist(),
            strict=True,
        )
        postings = np.concatenate(
            [self._postings[:0], *(self._postings[a:b] for a, b in spans)]
        )
        doc_scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(doc_scores, postings >> 32, postings & 0xFFFFFFFF)
        return doc_scores
