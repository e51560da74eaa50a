"""Tests for each corpus pipeline stage. The toxic text, junk text and credentials are synthetic."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from growth_metrics.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_to_arrow_table,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

DOCUMENT_SCHEMA = dict(
    doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
)
GOOD = range(300)
TOXIC = range(300, 360)
JUNK = range(400, 460)
ODD = 500
COPIES = 600
LEAK = 700


def write_corpus(data_dir, texts, labels):
    rows = [
        (n, text, "en", None, text and len(text) or None) for n, text in texts.items()
    ]
    pq.write_table(
        rows_to_arrow_table(rows, **DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    labels_table = rows_to_arrow_table(
        labels, doc_id="int64", quality="int32", toxic="int32"
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: random_text(rng, 120) for n in GOOD}
    texts |= {n: f"{random_text(rng, 120)} stupid pathetic scum" for n in TOXIC}
    texts |= {n: random_text(rng, 120).replace(" ", "### ") for n in JUNK}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, ODD))
    texts |= {COPIES: texts[0], COPIES + 1: f"{texts[1]} and more"}
    texts[LEAK] = f"{random_text(rng, 120)} password: madeup123"
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in [*GOOD, *TOXIC, *JUNK]]
    data_dir = write_corpus(tmp_path, texts, labels)

    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "score kept secrets"
    )
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    removed_by_stage = []
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, data_dir), name))
        removed_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
        )
        remaining_ids -= removed_by_stage[-1]

    short_doc_ids = range(ODD, ODD + len(EDGE_CASE_TEXTS))
    assert removed_by_stage == [
        {*TOXIC},
        {*JUNK, *short_doc_ids},
        {COPIES, COPIES + 1},
        set(),
        set(),
    ]
    assert all(output.dtypes == input_dtypes for output in outputs[:-1])
    redacted = outputs[-2].filter(f"doc_id = {LEAK}").first()
    assert redacted.text.endswith("password: [SECRET]") and redacted.n_chars == len(
        redacted.text
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, {}, []))
    assert "sequence_id" in packed.columns and packed.isEmpty()
