"""Canonical, length-limited Huffman coding for token ids."""

import functools

import numpy as np

from growth_metrics.llm.arrays import lengths_to_offsets, run_offsets

# The decoder reads 32 bits from a code's first byte, so every code must fit in that window.
MAX_SUPPORTED_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Count ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if (
        not 1 <= max_length <= MAX_SUPPORTED_CODE_LENGTH
        or len(used_ids) > 2**max_length
    ):
        raise ValueError(
            f"Can't give {len(used_ids)} ids codes of up to {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]

    levels, packages = [], counts[:0]
    for _ in range(max_length):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes assigned by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.longest = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._spans = 1 << (self.longest - self.lengths[self._ids].astype(np.int64))

    @functools.cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._spans)[:-1].astype(np.uint64) << (
            64 - self.longest
        )
        return codes

    @functools.cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each bit pattern to the id and length of its leading code."""
        ids = np.repeat(self._ids, self._spans)
        return ids, self.lengths[ids]

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` MSB-first; return the bitstream and each block's bit offset."""
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("An id has no code")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]

        # Pack codes that start in the same 32-bit word into 64 bits; the low half goes to the next word.
        shifted_codes = self._left_aligned_codes[ids] >> (starts & 31).view(np.uint64)
        packed_codes = np.bitwise_or.reduceat(
            shifted_codes, run_offsets(starts >> 5)[:-1]
        )
        words = np.zeros(len(packed_codes) + 1, np.uint32)
        words[:-1] = packed_codes >> 32
        words[1:] |= packed_codes.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size].copy(),
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` ids from each bit offset. Ids past the stream's end are undefined.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id.
        """
        table_ids, table_lengths = self._decoding_table
        words = np.ndarray(
            len(bitstream), ">u4", bitstream + bytes(3), strides=(1,)
        ).astype(np.uint32)
        positions = block_offsets.astype(np.int64)
        ids = np.empty((block_size, len(positions)), np.uint32)
        for step in range(block_size):
            patterns = words.take(positions >> 3, mode="clip") >> (
                32 - self.longest - (positions & 7)
            )
            patterns &= (1 << self.longest) - 1
            table_ids.take(patterns, mode="clip", out=ids[step])
            positions += table_lengths.take(patterns, mode="clip")
        return ids.T.ravel()
