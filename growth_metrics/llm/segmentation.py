"""Exact N-best SentencePiece segmentation of whole texts, and decoding of piece ids.

A text's lattice narrows to one node at each position that no piece spans, roughly between words.
The forward pass therefore runs once per distinct word, and also computes the score margin between
its two best paths. Only the N - 1 words with the smallest margins need to vary across the text's N
best paths. Backward A* finds their alternatives, then the text's best paths in the reduced lattice
built from those alternatives.
"""

import functools
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from growth_metrics.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_lists,
)
from growth_metrics.llm.frames import column, exclude_column_names
from growth_metrics.llm.lattice import find_best_paths
from growth_metrics.llm.piece_model import SCORE_UNIT, PieceModel
from growth_metrics.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    batch_ranges_by_size,
    text_slices,
    with_texts,
)
from growth_metrics.llm.word_viterbi import WordViterbi
from growth_metrics.llm.words import WordCache, split_at
from growth_metrics.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema

SEGMENTATIONS_SCHEMA = build_schema(
    doc_id=BIGINT, rank=INT, score=DOUBLE, ids=ArrayType(INT), lossless=BOOLEAN
)


def best_segmentations(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Return up to ``n_best`` top segmentations of each text, with ``rank`` starting at 1.

    ``score`` is the log probability. ``lossless`` is true if ``ids`` decode to the original text,
    which fails only if the model normalizes it or lacks both a character and byte fallback. A null
    or empty text has one segmentation with no ids. Tie-breaking depends only on the text. Every
    row is segmented, including rows with a null or duplicate id.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def segment_partition(batches: Batches) -> Iterator[Columns]:
        segmenter = _get_segmenter(model_broadcast.value, n_best)
        for doc_ids, texts in text_slices(batches, SLICE_BYTES * 2 // max(n_best, 2)):
            rows, ranks, scores, paths = zip(*segmenter.segment(texts), strict=True)
            ids = np.concatenate(paths)
            offsets = lengths_to_offsets(np.array(list(map(len, paths))))
            originals, decoded = texts.to_pylist(), segmenter.model.decode(ids, offsets)
            lossless = [
                text == originals[row] for row, text in zip(rows, decoded, strict=True)
            ]
            yield doc_ids.take(list(rows)), ranks, scores, to_lists(
                ids, offsets
            ), lossless

    return map_batches(
        with_texts(docs, ["doc_id"]), segment_partition, SEGMENTATIONS_SCHEMA
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. Null arrays count as empty; null ids are skipped."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            lengths = batch.columns[-1].value_lengths().to_numpy()
            for start, stop in batch_ranges_by_size(lengths, SLICE_BYTES):
                *passthrough, ids = batch.slice(start, stop - start).columns
                offsets = lengths_to_offsets(lengths[start:stop])
                yield *passthrough, _model(model_broadcast.value).decode(
                    ids.flatten().to_numpy(), offsets
                )

    passthrough_cols = exclude_column_names(df.columns, ["ids", "text"])
    input_df = df.select(
        *map(column, passthrough_cols), F.coalesce(F.array_compact("ids"), F.array())
    )
    input_df = input_df.toDF(
        *(f"c{index}" for index in range(len(passthrough_cols) + 1))
    )
    return map_batches(
        input_df, decode_partition, build_schema(input_df.schema[:-1], text=STRING)
    ).toDF(*passthrough_cols, "text")


class Segmenter:
    """Finds the N-best segmentations of texts on one worker, caching results per word."""

    def __init__(self, model: PieceModel, n_best: int):
        self.model, self._n_best = model, n_best
        self._summaries = WordCache(WordViterbi(model).summarize, typecode="q")
        self._short_word_paths = functools.lru_cache(2**16 // n_best)(self._word_paths)

    def segment(self, texts: pa.Array) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield the row index, rank, score and ids for each of a text's N-best segmentations."""
        data, offsets = from_binary(self.model.normalize(texts))
        words = split_at(data, offsets, self.model.cuts(data))
        summaries, summary_offsets = self._summaries.look_up(words.vocabulary)
        summary_starts = summary_offsets[words.ids]
        lengths = np.diff(summary_offsets)[words.ids] - 2
        best_scores = row_sums(summaries[summary_starts], words.offsets)
        margins = summaries[summary_starts + 1]
        best_ids = summaries.astype(np.int32)[
            concat_ranges(summary_starts + 2, lengths)
        ]
        id_offsets = lengths_to_offsets(lengths)

        for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
            low_margin_indices = np.argsort(margins[start:stop], kind="stable")[
                : self._n_best - 1
            ]
            candidate_indices = sorted((low_margin_indices + start).tolist())
            alternatives = [
                self._alternatives(words.vocabulary[words.ids[i]].as_py())
                for i in candidate_indices
            ]
            fixed_score = best_scores[row] - sum(paths[0][0] for paths in alternatives)
            lattice = {
                n + 1: [(n, *path) for path in paths]
                for n, paths in enumerate(alternatives)
            }
            fixed_spans = pairwise([start - 1, *candidate_indices, stop])
            fixed_ids = [
                best_ids[id_offsets[left + 1] : id_offsets[right]]
                for left, right in fixed_spans
            ]
            best_paths = find_best_paths(
                lattice.get, len(candidate_indices), self._n_best
            )
            for rank, (score, selected_ids) in enumerate(best_paths, 1):
                ids = np.concatenate(
                    [*chain(*zip(fixed_ids, selected_ids, strict=False)), fixed_ids[-1]]
                )
                yield row, rank, (fixed_score + score) / SCORE_UNIT, ids

    def _alternatives(self, word: bytes) -> list[tuple[int, np.ndarray]]:
        return (
            self._short_word_paths(word) if len(word) <= 64 else self._word_paths(word)
        )

    def _word_paths(self, word: bytes) -> list[tuple[int, np.ndarray]]:
        text = word.decode(errors="replace")
        paths = find_best_paths(self.model.lattice(text), len(text), self._n_best)
        return [
            (score, np.fromiter(chain(*labels), np.int32)) for score, labels in paths
        ]


@functools.lru_cache(maxsize=1)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


@functools.lru_cache(maxsize=1)
def _get_segmenter(model: bytes, n_best: int) -> Segmenter:
    return Segmenter(_model(model), n_best)
