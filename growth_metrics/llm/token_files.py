"""Read and write a corpus as one Huffman-coded stream of token ids, in ascending ``doc_id`` order.

A stream is a directory of three Parquet tables, so Spark's writers can commit it on any file system:

``codebook``
    ``token_id``, its corpus-wide ``count`` and its ``code_length``, which determines its code.
``segments``
    One row per run of whole documents: their ``doc_ids`` and ``doc_lengths``, the encoded ``bits``,
    the bit offset of every ``block_size``-th token (``checkpoints``) and a ``crc32`` of the bits.
    ``part`` is the writing task's partition id, and ``offset`` is the token offset within that part.
``parts``
    The global token offset of each part (``part_start``). It is written last and marks the stream
    as complete.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from growth_metrics.llm.arrays import from_binary, lengths_to_offsets, to_binary
from growth_metrics.llm.frames import LARGE_ROWS
from growth_metrics.llm.huffman import HuffmanCode, compute_code_lengths
from growth_metrics.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    text_slices,
)
from growth_metrics.llm.tokenization import DocumentEncoder
from growth_metrics.schemas import BIGINT, BINARY, INT, build_schema
from growth_metrics.sources.scratch import discarding_scratch, materialize
from growth_metrics.sources.tables import local_table

CODEBOOK_SCHEMA = build_schema(token_id=BIGINT, count=BIGINT, code_length=INT)
SEGMENTS_SCHEMA = build_schema(
    part=INT,
    offset=BIGINT,
    n_ids=BIGINT,
    doc_ids=ArrayType(BIGINT),
    doc_lengths=ArrayType(BIGINT),
    block_size=INT,
    checkpoints=ArrayType(BIGINT),
    crc32=BIGINT,
    bits=BINARY,
)
PARTS_SCHEMA = build_schema(part=INT, part_start=BIGINT)
DOCUMENTS_SCHEMA = build_schema(
    doc_id=BIGINT, start=BIGINT, n_tokens=BIGINT, ids=BINARY
)


@discarding_scratch()
def write_token_stream(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_length: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize every text once, append ``end_id`` to each and write the stream to a new ``path``.

    A null or empty text produces only ``end_id``. Every row is written, including duplicates. Null
    ids sort first, and rows with the same id are ordered by the checksum of their tokens.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    tokens_df = map_texts(
        docs,
        lambda texts: [to_binary(*encoder.encode(texts))],
        build_schema(ids=BINARY),
        ["doc_id"],
    )
    # The row id lets range partitioning spread duplicate rows across several tasks.
    tiebreakers = F.crc32("ids").alias(
        "checksum"
    ), F.monotonically_increasing_id().alias("row")
    tokens_df = materialize(
        tokens_df.select("doc_id", *tiebreakers, "ids"), "tokens", LARGE_ROWS
    )

    counts = _count_ids(tokens_df, encoder.id_type, encoder.id_limit)
    code_lengths = compute_code_lengths(counts, max_code_length)
    codebook = ((i, counts[i], code_lengths[i]) for i in np.flatnonzero(counts))
    local_table(spark, codebook, CODEBOOK_SCHEMA).coalesce(1).write.parquet(
        f"{path}/codebook"
    )

    sort_keys = ["doc_id", "checksum", "row"]
    sorted_df = tokens_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    segments_df = _encode_segments(
        sorted_df, HuffmanCode(code_lengths), encoder.id_type, block_size
    )
    segments_df.write.options(**LARGE_ROWS).parquet(f"{path}/segments")

    part_sizes = sorted(
        _read_table(spark, path, "segments", SEGMENTS_SCHEMA)
        .groupBy("part")
        .sum("n_ids")
        .collect()
    )
    part_starts = accumulate((n_ids for _, n_ids in part_sizes), initial=0)
    parts = zip((part for part, _ in part_sizes), part_starts, strict=False)
    local_table(spark, parts, PARTS_SCHEMA).coalesce(1).write.parquet(f"{path}/parts")


def read_token_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read every document as ``doc_id``, ``start`` (its token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A checksum mismatch fails the job.
    """
    code_broadcast = _load_huffman_code(spark, path)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for segment in _iter_verified_segments(batches):
            offsets = lengths_to_offsets(np.array(segment["doc_lengths"]))
            ids = _decode_range(code_broadcast.value, segment, 0, segment["n_ids"])
            doc_starts = segment["start"] + offsets[:-1]
            yield segment["doc_ids"], doc_starts, segment["doc_lengths"], to_binary(
                ids, offsets
            )

    return map_batches(
        _read_segments_with_starts(spark, path), decode_partition, DOCUMENTS_SCHEMA
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)``, as one ``start`` and ``ids`` row per segment.

    Only the blocks that overlap the range are decoded.
    """
    code_broadcast = _load_huffman_code(spark, path)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for segment in _iter_verified_segments(batches):
            local_start = max(start - segment["start"], 0)
            local_stop = min(stop - segment["start"], segment["n_ids"])
            ids = _decode_range(code_broadcast.value, segment, local_start, local_stop)
            yield [segment["start"] + local_start], [ids.tobytes()]

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.expr("start + n_ids"), F.lit(stop)
    )
    segments_df = _read_segments_with_starts(spark, path).filter(overlaps_range)
    return map_batches(
        segments_df, decode_partition, build_schema(start=BIGINT, ids=BINARY)
    )


def _count_ids(tokens_df: DataFrame, id_type: str, id_limit: int) -> np.ndarray:
    """Count occurrences of each token id, holding only one counter per vocabulary id in memory."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(id_limit, np.int64)
        for (ids,) in text_slices(batches):
            counts += np.bincount(from_binary(ids, id_type)[0], minlength=id_limit)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        tokens_df.select("ids"),
        count_partition,
        build_schema(token_id=BIGINT, n=BIGINT),
    )
    token_ids, totals = partial_counts_df.groupBy("token_id").sum("n").toArrow().columns
    counts = np.zeros(id_limit, np.int64)
    counts[token_ids.to_numpy()] = totals.to_numpy()
    return counts


def _encode_segments(
    sorted_df: DataFrame, code: HuffmanCode, id_type: str, block_size: int
) -> DataFrame:
    def encode_partition(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for partition_ids, doc_ids, packed_ids in text_slices(batches):
            ids, offsets = from_binary(packed_ids, id_type)
            bits, checkpoints = code.encode(ids, block_size)
            position_fields = partition_ids[0].as_py(), offset, len(ids)
            doc_fields = doc_ids.to_pylist(), np.diff(offsets)
            payload_fields = block_size, checkpoints, zlib.crc32(bits), bits
            yield [
                [value] for value in (*position_fields, *doc_fields, *payload_fields)
            ]
            offset += len(ids)

    return map_batches(
        sorted_df.select(F.spark_partition_id(), "doc_id", "ids"),
        encode_partition,
        SEGMENTS_SCHEMA,
    )


def _read_table(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def _load_huffman_code(spark: SparkSession, path: str) -> Broadcast:
    codebook = _read_table(spark, path, "codebook", CODEBOOK_SCHEMA).toArrow()
    token_ids = codebook["token_id"].to_numpy()
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    code_lengths[token_ids] = codebook["code_length"].to_numpy()
    return spark.sparkContext.broadcast(HuffmanCode(code_lengths))


def _read_segments_with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add their global token offset as ``start``.

    ``parts`` is safe to broadcast: it holds only two numbers per shuffle partition.
    """
    parts_df = F.broadcast(_read_table(spark, path, "parts", PARTS_SCHEMA))
    segments_df = _read_table(spark, path, "segments", SEGMENTS_SCHEMA).join(
        parts_df, "part"
    )
    return segments_df.withColumn("start", F.col("part_start") + F.col("offset"))


def _iter_verified_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            (segment,) = batch.slice(row, 1).to_pylist()
            if zlib.crc32(segment["bits"]) != segment["crc32"]:
                raise ValueError(
                    f"The segment that starts at id {segment['start']} is damaged"
                )
            yield segment


def _decode_range(
    code: HuffmanCode, segment: dict, start: int, stop: int
) -> np.ndarray:
    block_size = segment["block_size"]
    checkpoints = np.array(
        segment["checkpoints"][start // block_size : -(-stop // block_size)]
    )
    ids = code.decode(segment["bits"], checkpoints, block_size)
    return ids[start % block_size :][: stop - start].astype("<u4", copy=False)
