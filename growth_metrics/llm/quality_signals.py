"""Text quality signals and the derived ratios used by the quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.arrays import from_binary, row_indices, row_sums
from growth_metrics.llm.tasks import Columns, map_texts
from growth_metrics.llm.words import (
    CONTINUATION_BYTES,
    Words,
    is_one_of,
    split_on_whitespace,
)
from growth_metrics.schemas import BIGINT, build_schema

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SIGNALS_SCHEMA = build_schema(
    n_words=BIGINT,
    word_chars=BIGINT,
    n_symbols=BIGINT,
    n_digits=BIGINT,
    n_letterless_words=BIGINT,
    n_upper_words=BIGINT,
    n_repeat_words=BIGINT,
    n_lines=BIGINT,
    n_dup_lines=BIGINT,
)


@dataclass(frozen=True)
class Ratio:
    """A quality metric defined as the ratio of two signals. Higher values mean lower quality."""

    name: str
    numerator: str
    denominator: str

    @property
    def value(self) -> Column:
        """The ratio as a column expression, or 0 when the denominator is 0."""
        return F.zeroifnull(F.try_divide(self.numerator, self.denominator))


RATIOS = (
    Ratio("symbols", "n_symbols", "n_words"),
    Ratio("digits", "n_digits", "word_chars"),
    Ratio("letterless_words", "n_letterless_words", "n_words"),
    Ratio("upper_case", "n_upper_words", "n_words"),
    Ratio("repeated_words", "n_repeat_words", "n_words"),
    Ratio("repeated_lines", "n_dup_lines", "n_lines"),
    Ratio("long_words", "word_chars", "n_words"),
    Ratio("short_words", "n_words", "word_chars"),
    Ratio("short_lines", "n_lines", "n_words"),
)


def measure_quality(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Return the ``keep`` columns (default: all), ``SIGNALS_SCHEMA`` columns and ``base_failed``.

    Words are split on ASCII whitespace and measured in code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. A word counts as repeated if it is part of a
    word trigram that occurs more than once in the text. All signals are 0 for null or empty text.
    ``base_failed`` flags texts with fewer than 50 words or more than 50% repeated words.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return map_texts(docs, count_signals, SIGNALS_SCHEMA, keep).withColumn(
        "base_failed", failed
    )


def count_signals(texts: pa.Array) -> Columns:
    """Compute the ``SIGNALS_SCHEMA`` columns. ``texts`` must not contain nulls."""
    words = split_on_whitespace(texts)
    vocabulary = words.vocabulary.cast(pa.string())
    data, offsets = from_binary(vocabulary)
    word_signals = (
        row_sums(~is_one_of(data, CONTINUATION_BYTES), offsets),
        row_sums(is_one_of(data, SYMBOLS), offsets),
        row_sums(is_one_of(data, b"0123456789"), offsets),
        ~pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False),
        pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False),
    )
    ids = words.ids.astype(np.intp)
    totals = (row_sums(counts[ids], words.offsets) for counts in word_signals)
    return (
        np.diff(words.offsets),
        *totals,
        _count_repeated_words(words),
        *_count_lines(texts),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx = row_indices(words.offsets)
    ids = words.ids
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    # Dictionary-encode the bigrams first so trigram keys fit in 64 bits and cannot collide.
    bigrams = _dictionary_encode(
        (text_idx[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    trigrams = _dictionary_encode(bigrams * vocab_size + ids[starts + 2])
    dup_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[dup_starts] = is_repeated[dup_starts + 1] = is_repeated[
        dup_starts + 2
    ] = True
    return row_sums(is_repeated, words.offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = _dictionary_encode(lines.flatten().filter(has_word))
    n_lines = np.bincount(text_idx, minlength=len(texts))
    unique_line_text_idx = pc.unique(
        pa.array(line_ids * len(texts) + text_idx)
    ).to_numpy() % len(texts)
    return n_lines, n_lines - np.bincount(unique_line_text_idx, minlength=len(texts))


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
