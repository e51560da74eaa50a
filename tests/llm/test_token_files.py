"""Test tokenization, Huffman coding and token stream round trips.

Token IDs are checked against the tokenizers library, and code lengths against brute force.
"""

import itertools
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from growth_metrics.llm import queries
from growth_metrics.llm.arrays import from_binary
from growth_metrics.llm.huffman import HuffmanCode, compute_code_lengths
from growth_metrics.llm.token_files import (
    read_token_range,
    read_token_stream,
    write_token_stream,
)
from growth_metrics.llm.tokenization import DocumentEncoder, get_tokenizer_path
from growth_metrics.llm.words import WordCache
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    sample_rows,
    random_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(texts, path=TOKENIZER):
    encoded = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


def assert_matches_reference_token_ids(spark, path):
    texts = [*EDGE_CASE_TEXTS[1:], *random_edge_case_texts(20_000)]
    ids, offsets = DocumentEncoder(spark, path, end_id=2).encode(pa.array(texts))
    assert [
        row.tolist() for row in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference(spark, name):
    assert_matches_reference_token_ids(spark, get_tokenizer_path(name))


def test_context_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    config = json.loads(Path(TOKENIZER).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_reference_token_ids(spark, str(tmp_path / "prefixed.json"))


def test_invalid_utf8_is_read_as_replacement_character(spark, tmp_path):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    write_token_stream(docs, str(tmp_path), TOKENIZER, 2)
    ids = read_token_stream(spark, str(tmp_path)).first().ids
    assert [np.frombuffer(ids, "<u4").tolist()] == reference_token_ids(["a\ufffdb"])


def test_full_cache_resets_without_changing_results():
    cache = WordCache(lambda words: from_binary(pa.array(words)), max_bytes=80)
    for words in ([b"ab", b"c"], [b"c", b"de"], [b"ab", b"de", b"f"]):
        assert bytes(cache.look_up(pa.array(words))[0].tolist()) == b"".join(words)


@pytest.mark.parametrize("limit", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [1, 10, 100, 1000, 10**4, 10**14], [7] * 5]
)
def test_length_limited_code_is_optimal(counts, limit):
    candidates = itertools.product(range(1, limit + 1), repeat=len(counts))
    min_bits = min(
        np.dot(c, counts) for c in candidates if sum(2.0**-n for n in c) <= 1
    )
    lengths = compute_code_lengths(np.array([0, *counts]), limit)
    assert (
        lengths[0] == 0 and lengths.max() <= limit and (0.5 ** lengths[1:]).sum() == 1
    )
    assert np.dot(lengths[1:], counts) == min_bits


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert f"{int.from_bytes(bits):016b}" == "0" + "10" + "110" + "111" + "0000000"
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("counts", [[0, 9], 2 ** np.arange(40), np.ones(70_000, int)])
def test_blocks_decode_independently(counts):
    code = HuffmanCode(compute_code_lengths(np.array(counts), 24))
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    bits, checkpoints = code.encode(ids, 64)
    assert (code.decode(bits, checkpoints, 64)[:1000] == ids).all()
    assert (code.decode(bits, checkpoints[7:8], 64) == ids[448:512]).all()


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(ValueError, match="up to 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "one-id", "empty"]
)
def test_token_stream_round_trips_in_doc_id_order(
    spark, documents, with_settings, tmp_path, rows
):
    path = str(tmp_path / "stream")
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_stream(
            with_conflicting_columns(documents(rows), "ids row start"),
            path,
            TOKENIZER,
            2,
        )
    actual = sorted(
        collect_rows(read_token_stream(spark, path)), key=lambda row: row[1]
    )
    expected = reference_token_ids([text or "" for _, text in rows])
    assert_rows(
        [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, *_, ids in actual],
        [(doc_id, ids) for (doc_id, _), ids in zip(rows, expected, strict=True)],
    )
    assert actual == sorted(actual, key=lambda row: (row[0] is not None, row[0] or 0))
    assert [row[1] for row in actual] == np.cumsum([0] + [row[2] for row in actual])[
        :-1
    ].tolist()

    stream = b"".join(ids for *_, ids in actual)
    chunks = sorted(collect_rows(read_token_range(spark, path, 5, 1000)))
    assert b"".join(ids for _, ids in chunks) == stream[4 * 5 : 4 * 1000]


def test_corrupted_segment_raises_on_read(spark, documents, tmp_path):
    write_token_stream(documents([(1, "some text")]), str(tmp_path), TOKENIZER, 2)
    (part_file,) = (tmp_path / "segments").glob("*.parquet")
    segments = pq.read_table(part_file)
    # Simulate a corrupted segment by overwriting its payload with arbitrary bytes.
    pq.write_table(
        segments.drop_columns("bits").append_column("bits", [[b"torn"]]), part_file
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(PythonException, match="damaged"):
        read_token_stream(spark, str(tmp_path)).collect()


def test_token_stream_index_query_covers_all_documents(spark):
    doc_ids, texts = zip(
        *sorted(sample_rows("documents", ["doc_id", "text"])), strict=True
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows(queries.token_stream_index(spark, sample_data_dir("sf0.01")), expected)
