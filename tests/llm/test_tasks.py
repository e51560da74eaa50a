"""Test how map_texts passes texts to its callback. The invalid UTF-8 inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from growth_metrics.llm.tasks import map_texts
from growth_metrics.schemas import STRING, build_schema
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns

INVALID_UTF8_TEXTS = [b"cut \xe2\x82", b"\xff stray \x80\x80", b"\xf0\x9f\x98 short"]
RAW_TEXTS = [
    None,
    *(text.encode() for text in [*EDGE_CASE_TEXTS[1:], LONG_TEXT]),
    *INVALID_UTF8_TEXTS,
]


@pytest.fixture(scope="module")
def docs(frame):
    raw_df = frame(enumerate(RAW_TEXTS), doc_id="int64", text="binary")
    return with_conflicting_columns(
        raw_df.withColumn("text", F.col("text").cast("string")), "c0 c1"
    )


@pytest.mark.parametrize("keep", [None, ["doc_id"]])
def test_callback_input_is_independent_of_passthrough_columns(docs, keep):
    result_df = map_texts(docs, lambda texts: [texts], build_schema(seen=STRING), keep)
    expected = [(raw or b"").decode(errors="replace") for raw in RAW_TEXTS]
    assert dict(result_df.select("doc_id", "seen").collect()) == dict(
        enumerate(expected)
    )


def test_passthrough_text_preserves_original_bytes(docs):
    result_df = map_texts(docs, lambda texts: [texts], build_schema(seen=STRING))
    assert result_df.columns == [*docs.columns, "seen"]
    binary_df = result_df.select("doc_id", F.col("text").cast("binary"))
    assert dict(binary_df.collect()) == dict(enumerate(RAW_TEXTS))
