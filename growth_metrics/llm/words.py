"""Vectorised word splitting for batches of texts.

Words repeat, so each batch is dictionary-encoded as its distinct words and one index per
occurrence. Expensive operations, such as hashing or tokenizing, then run once per distinct word.
"""

import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growth_metrics.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ASCII = bytes(range(0x80, 0x100))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
ASCII_ALPHANUMERICS = (string.ascii_letters + string.digits).encode()

_NOT_WHITESPACE = bytes(set(range(256)) - set(WHITESPACE))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def is_one_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a Boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _extract_byte_runs(texts, _NOT_WHITESPACE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, digits and combining marks."""
    cleaned = pc.replace_substring_regex(
        pc.ascii_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    words = _extract_byte_runs(cleaned, ASCII_ALPHANUMERICS + NON_ASCII)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string())).dictionary_encode()
    return Words(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.ids], words.offsets
    )


def split_at(data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray) -> Words:
    """Split texts before each byte flagged in ``split_mask``, preserving all bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary(data, boundaries).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _extract_byte_runs(texts: pa.Array, word_bytes: bytes) -> Words:
    data, offsets = from_binary(texts)
    is_word_byte = is_one_of(data, word_bytes)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_word_byte[boundaries[:-1]]
    encoded = to_binary(data, boundaries).filter(is_word).dictionary_encode()
    word_offsets = np.searchsorted(boundaries[:-1][is_word], offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


class WordCache:
    """Caches the per-word values and offsets returned by ``compute``, within a memory budget.

    Words and values are stored in flat buffers, which use a third of the memory of a dict. The
    cache is cleared when it exceeds the budget, which forces recomputation but changes no results.
    """

    WORDS_PER_CALL = 2048

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = 64 * 2**20,
        typecode: str = "i",
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._typecode = typecode
        self._forget()

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return values and offsets for the given distinct words, computing any cache misses."""
        buffers = self._words, self._word_offsets, self._values, self._offsets
        if sum(len(buffer) * buffer.itemsize for buffer in buffers) > self._max_bytes:
            self._forget()
        entries = self._find(vocabulary)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._offsets) - 1 + np.arange(len(misses))
        for start in range(0, len(misses), self.WORDS_PER_CALL):
            self._learn(vocabulary.take(misses[start : start + self.WORDS_PER_CALL]))
        offsets = np.frombuffer(self._offsets, np.int64)
        lengths = offsets[entries + 1] - offsets[entries]
        values = np.frombuffer(self._values, self._typecode)[
            concat_ranges(offsets[entries], lengths)
        ]
        return values, lengths_to_offsets(lengths)

    def _find(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss.

        The hash table is built only on ``vocabulary``, the smaller side of the lookup.
        """
        cached_words = to_binary(
            np.asarray(self._words), np.asarray(self._word_offsets)
        )
        vocab_indices = pc.index_in(cached_words, vocabulary)
        entries = np.full(len(vocabulary), -1)
        entries[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        return entries

    def _learn(self, new_words: pa.Array) -> None:
        values, offsets = self._compute(
            new_words.cast(pa.string()).to_numpy(False).tolist()
        )
        _append_rows(self._values, self._offsets, values, offsets)
        _append_rows(self._words, self._word_offsets, *from_binary(new_words))

    def _forget(self) -> None:
        self._words, self._word_offsets = array("B"), array("q", [0])
        self._values, self._offsets = array(self._typecode), array("q", [0])


def _append_rows(
    values: array, offsets: array, new_values: np.ndarray, new_offsets: np.ndarray
) -> None:
    offsets.frombytes((new_offsets[1:] + len(values)).tobytes())
    values.frombytes(new_values.astype(values.typecode).tobytes())
