"""Tests that vector best-fit packing matches a reference implementation and is lossless."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from growth_metrics.llm import queries
from growth_metrics.llm.packing import PackingConfig, pack_best_fit, pack_documents
from growth_metrics.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, sample_rows, with_conflicting_columns
from tests.support import assert_rows, collect_rows, sample_data_dir

TOKENIZER = get_tokenizer_path("word_bpe_49k.json")


def checksum(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def expected_pieces(rows, max_length):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch_fast(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = [*encoding.ids, 1]
        for start in range(0, len(token_ids), max_length):
            chunk = token_ids[start : start + max_length]
            yield doc_id, start // max_length, start, len(chunk), checksum(chunk)


def sequence_sizes(placements) -> dict[int, int]:
    sizes = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(
        placements, key=lambda row: row[-1]
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return sizes


def reference_best_fit(lengths, rule):
    def compute_load(chunks):
        return (
            np.array([sum(chunks), len(chunks), sum(n * n for n in chunks)])
            / rule.capacity
        )

    def compute_cost(chunks, length):
        if rule.choice == "norm":
            return np.dot(rule.weights, (1 - compute_load([*chunks, length])) ** 2)
        return -np.dot(
            rule.weights, compute_load([length]) * (1 - compute_load(chunks))
        )

    sequences = []
    for length in lengths:
        candidates = [
            n
            for n, chunks in enumerate(sequences)
            if compute_load([*chunks, length]).max() <= 1
        ]
        if not candidates:
            candidates, sequences = [len(sequences)], [*sequences, []]
        best_index = min((compute_cost(sequences[n], length), n) for n in candidates)[1]
        yield best_index, sum(sequences[best_index])
        sequences[best_index].append(length)


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_best_fit_matches_reference_implementation(choice):
    lengths = random.Random(4).choices([1, 2, 3, 5, 9, 14, 20, 31, 40, 50, 64], k=200)
    rule = PackingConfig(
        64, max_documents=4, max_attention=0.5, weights=(1, 0.5, 2), choice=choice
    )
    placements = zip(*pack_best_fit(np.array(lengths), rule), strict=True)
    assert list(placements) == list(reference_best_fit(lengths, rule))


@pytest.mark.parametrize(
    ("rule", "sequences"),
    [
        (PackingConfig(10), [0, 1, 1, 0]),
        (PackingConfig(10, max_documents=1), [0, 1, 2, 3]),
        (PackingConfig(10, max_attention=0.3), [0, 1, 2, 1]),
    ],
)
def test_each_capacity_constraint_is_enforced(rule, sequences):
    assert pack_best_fit(np.array([8, 4, 4, 2]), rule)[0].tolist() == sequences


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sequences_contain_each_chunk_at_its_assigned_offset(documents, rows):
    docs = with_conflicting_columns(documents(rows), "piece length offset row pool")
    packing = pack_documents(
        docs, TOKENIZER, 1, PackingConfig(512), pieces_per_pool=1000
    )
    placements = collect_rows(packing.placements())
    assert_rows([row[:5] for row in placements], expected_pieces(rows, 512))
    placements_with_ids = collect_rows(packing.placements(with_ids=True))
    assert_rows(
        [(*row[:4], checksum(row[-1]), *row[5:7]) for row in placements_with_ids],
        placements,
    )

    sequences = {
        sequence_id: rest for sequence_id, *rest in collect_rows(packing.sequences())
    }
    assert sequence_sizes(placements) == {
        n: len(token_ids) for n, (*_, token_ids) in sequences.items()
    }
    for doc_id, _, _, length, crc, sequence_id, offset in placements:
        doc_ids, offsets, token_ids = sequences[sequence_id]
        assert doc_ids[offsets.index(offset)] == doc_id and len(token_ids) <= 512
        assert checksum(token_ids[offset : offset + length]) == crc


def test_query_sequence_count_is_near_optimal(spark):
    placements = collect_rows(queries.packed_pieces(spark, sample_data_dir("sf0.01")))
    expected = expected_pieces(sample_rows("documents", ["doc_id", "text"]), 4096)
    assert_rows([row[:5] for row in placements], expected)
    sizes = sequence_sizes(placements).values()
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1
