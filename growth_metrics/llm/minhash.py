"""Word shingling, MinHash signatures and exact Jaccard similarity checks."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from growth_metrics.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from growth_metrics.llm.tasks import batch_ranges_by_size
from growth_metrics.llm.words import split_on_whitespace

# Number of shingles permuted per pass, small enough to fit in the CPU cache.
_SHINGLES_PER_PASS = 2**16


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Need shingles of one word or more, and a percentage above 0"
            )

    def links(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity is at least ``percent``, using integer arithmetic."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    words produces one shingle, and a text with no words produces none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    n_words = np.diff(words.offsets)
    n_padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    padded = np.insert(
        word_hashes[words.ids], np.repeat(words.offsets[1:], n_padding), 0
    )
    window_hashes = np.zeros(max(len(padded) - shingle_words + 1, 0), np.uint64)
    for position, multiplier in enumerate(_odd_multipliers(shingle_words)):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier

    n_windows = np.maximum(n_words + n_padding - shingle_words + 1, 0)
    shingles = mix64(
        window_hashes[
            concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], n_windows)
        ]
    )
    offsets = lengths_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(row_sums(is_new[:-1], offsets))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature: a 16-bit hash of its minimum under each permutation."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = (shingles >> 32).astype(np.uint32)
    multipliers = _odd_multipliers(n_permutations).astype(np.uint32)
    minhashes = np.zeros((n_permutations, len(non_empty)), np.uint32)
    for first, stop in batch_ranges_by_size(
        np.diff(offsets)[non_empty], _SHINGLES_PER_PASS
    ):
        starts = offsets[non_empty[first:stop]]
        block = hashes[starts[0] : offsets[non_empty[stop - 1] + 1]]
        starts = starts - starts[0]
        for row, multiplier in zip(minhashes, multipliers, strict=True):
            np.minimum.reduceat(block * multiplier, starts, out=row[first:stop])
    signatures = np.zeros((len(offsets) - 1, n_permutations), np.uint16)
    signatures[non_empty] = mix64(minhashes.T.astype(np.uint64)).astype(np.uint16)
    return signatures


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit fingerprint identifying each shingle set."""
    return [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    candidates = right.take(np.searchsorted(right, left), mode="clip")
    return int(np.count_nonzero(candidates == left))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
