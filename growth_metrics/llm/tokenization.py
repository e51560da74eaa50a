"""Tokenization of whole texts, with ids identical to those of the ``tokenizers`` library.

The library spends most of its time re-encoding repeated words. When a tokenizer is known not to
use context across word boundaries, each distinct word is encoded once per worker and cached.
"""

import functools
import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from growth_metrics.llm.arrays import from_binary, lengths_to_offsets, concat_ranges
from growth_metrics.llm.words import ASCII_ALPHANUMERICS, WordCache, is_one_of, split_at

# Pipeline steps that process each word independently, as serialized in tokenizer files.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_KEEPING_SPACES = [{**_BYTE_LEVEL, "use_regex": True}]
_SPLIT_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each. Serializable for use in tasks."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_limit = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = "<u2" if self.id_limit <= 2**16 else "<u4"
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        word_cache, punctuation = _load_tokenizer(self._definition.value)
        data, offsets = from_binary(texts)
        boundaries = (
            np.zeros(len(data), bool)
            if punctuation is None
            else _find_word_boundaries(data, punctuation)
        )
        words = split_at(data, offsets, boundaries)
        ids, id_offsets = word_cache.look_up(words.vocabulary)

        ids = np.append(ids, self.end_id).astype(self.id_type)
        word_ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        lengths = np.append(np.diff(id_offsets), 1)[word_ids]
        text_offsets = lengths_to_offsets(lengths)[
            words.offsets + np.arange(len(words.offsets))
        ]
        return ids[concat_ranges(id_offsets[word_ids], lengths)], text_offsets


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[WordCache, bytes | None]:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has one core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_word = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
        return np.fromiter(chain(*ids_per_word), np.int64), lengths_to_offsets(
            np.array(list(map(len, ids_per_word)))
        )

    typecode = "H" if max(tokenizer.get_vocab().values()) < 2**16 else "I"
    return WordCache(encode_words, typecode=typecode), _separable_punctuation(
        json.loads(definition)
    )


def _separable_punctuation(config: dict) -> bytes | None:
    """Return the punctuation that can be split off a word's end, or None if any split is unsafe."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    is_wordwise = (pre_tokenizers == _SPLIT_KEEPING_SPACES and not normalizers) or (
        pre_tokenizers == _SPLIT_DROPPING_SPACES
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
    )
    added_tokens = config.get("added_tokens", [])
    reserved_chars = {
        character for token in added_tokens for character in token["content"]
    }
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if not is_wordwise or is_context_sensitive or any(map(str.isspace, reserved_chars)):
        return None
    return "".join(set(string.punctuation) - reserved_chars).encode()


def _find_word_boundaries(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return a mask of the bytes where a word-wise tokenizer starts a token in any context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[1:] >= 0x80) & ~is_one_of(data[:-1], _MULTIBYTE_SPACE_BYTES)
    is_ascii_alnum = is_one_of(data, ASCII_ALPHANUMERICS)
    is_alnum = is_ascii_alnum.copy()
    is_alnum[1:] |= (data[:-1] == 0xC3) & (
        (data[1:] | 0x20) != 0xB7
    )  # U+00C0 to U+00FF, except U+00D7 and U+00F7
    is_newline = data == 0x0A

    boundaries = np.zeros(len(data), bool)
    boundaries[1:] = is_visible[:-1] & (is_newline[1:] | (data[1:] == 0x20))
    boundaries[1:] |= is_alnum[:-1] & is_one_of(data[1:], punctuation)
    boundaries[2:] |= is_visible[:-2] & is_newline[1:-1] & is_ascii_alnum[2:]
    return boundaries
