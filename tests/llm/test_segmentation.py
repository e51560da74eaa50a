"""Test n-best segmentation against exhaustive search and the SentencePiece library."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from growth_metrics.llm import queries
from growth_metrics.llm.piece_model import SCORE_UNIT, PieceModel
from growth_metrics.llm.segmentation import Segmenter, best_segmentations, decode_pieces
from growth_metrics.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sample_rows,
    random_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

MODEL = get_tokenizer_path("piece_bpe_32k.model")


def all_segmentation_scores(pieces, text):
    if not text:
        return [0]
    prefixes = [
        text[:size] for size in range(1, len(text) + 1) if text[:size] in pieces
    ]
    return [
        pieces[p][0] + suffix_score
        for p in prefixes
        for suffix_score in all_segmentation_scores(pieces, text[len(p) :])
    ]


@pytest.mark.parametrize("n_best", [1, 3, 40])
def test_n_best_matches_exhaustive_search(n_best):
    model = PieceModel(Path(MODEL).read_bytes())
    score_by_id = {ids[0]: score for score, ids in model.pieces.values()}
    for text in ["a", "internation", "the the the", "to be, or  no", "12 é"]:
        actual = list(Segmenter(model, n_best).segment(pa.array([text])))
        expected = sorted(
            all_segmentation_scores(model.pieces, f" {text}"), reverse=True
        )[:n_best]
        assert [round(score * SCORE_UNIT) for *_, score, _ in actual] == expected
        assert [
            sum(map(score_by_id.get, ids.tolist())) for *_, ids in actual
        ] == expected
        assert len({ids.tobytes() for *_, ids in actual}) == len(expected)


def test_unigram_n_best_matches_sentencepiece():
    # Build a synthetic vocabulary with random scores.
    rng, proto = random.Random(5), ModelProto()
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    proto.normalizer_spec.name = "identity"
    text = "abcd  efg hijkl "
    normalized = "▁abcd▁efg▁hijkl"
    for piece in sorted(
        {normalized[i : i + size] for i in range(15) for size in (1, 2, 3)}
    ):
        if "▁" not in piece[1:] or piece == "g▁h":
            proto.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    serialized = proto.SerializeToString()

    actual = Segmenter(PieceModel(serialized), 25).segment(pa.array([text]))
    expected = SentencePieceProcessor(model_proto=serialized).nbest_encode_as_ids(
        text, 25
    )
    assert [ids.tolist() for *_, ids in actual] == expected


def test_edge_case_texts_round_trip(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (40, "ab" * 50_000),
        *enumerate(random_edge_case_texts(300), 100),
    ]
    segmentations_df = best_segmentations(
        with_conflicting_columns(documents(rows), "rank ids"), MODEL, n_best=2
    )
    decoded_df = decode_pieces(
        with_conflicting_columns(segmentations_df, "Text"), MODEL
    )
    actual = collect_rows(decoded_df.select("doc_id", "text", "rank", "lossless"))
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows([row[:2] for row in actual if row[2] == 1], expected)
    assert all(row[3] and row[:2] in expected for row in actual)


def test_null_ids_and_empty_tables(spark, documents):
    ids_df = spark.sql(
        "SELECT explode(array(NULL, array(1, NULL, 22557, 2, 258))) AS ids"
    )
    assert_rows(decode_pieces(ids_df, MODEL), [("",), ("Hello\ufffd",)])
    assert best_segmentations(documents([]), MODEL).isEmpty()


def test_best_segmentations_query_decodes_with_sentencepiece(spark):
    processor = SentencePieceProcessor(model_file=MODEL)
    scores_by_doc = defaultdict(list)
    texts = dict(sample_rows("documents", ["doc_id", "text"], "sf0.001"))
    actual = collect_rows(queries.best_segmentations(spark, sample_data_dir("sf0.001")))
    for doc_id, _, score, ids, lossless in sorted(actual):
        assert lossless and processor.decode(ids) == texts[doc_id]
        scores_by_doc[doc_id].append(score)
    assert scores_by_doc.keys() == texts.keys()
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_doc.values()
    )
