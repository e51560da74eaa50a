"""Pack documents into training sequences using best-fit decreasing vector bin packing.

Each sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces are placed longest first. Among the sequences where a piece fits every capacity,
it is assigned to the one with the smallest weighted norm of residual capacity, or the largest
weighted dot product of demand and remaining capacity (Panigrahy et al., 2011).
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from growth_metrics.llm import arrays
from growth_metrics.llm.frames import LARGE_ROWS
from growth_metrics.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    batch_ranges_by_size,
    text_slices,
    with_texts,
)
from growth_metrics.llm.tokenization import DocumentEncoder
from growth_metrics.schemas import BIGINT, BINARY, INT, build_schema
from growth_metrics.sources.scratch import materialize

_TOKEN_IDS_TYPE = ArrayType(INT)
_TOKENS_PER_BATCH = 2**20

PIECES_SCHEMA = build_schema(
    doc_id=BIGINT, piece=INT, start=BIGINT, length=BIGINT, ids_crc32=BIGINT
)
PLACEMENTS_SCHEMA = build_schema(PIECES_SCHEMA, sequence_id=BIGINT, offset=BIGINT)
SEQUENCES_SCHEMA = build_schema(
    sequence_id=BIGINT,
    doc_ids=ArrayType(BIGINT),
    offsets=ArrayType(BIGINT),
    ids=_TOKEN_IDS_TYPE,
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic used to assign pieces to sequences.

    ``max_attention`` is a fraction of the attention cost of one full-length piece. A piece that
    exceeds this limit by itself gets its own sequence. ``weights`` apply to tokens, documents and
    attention, each normalized by its capacity.
    """

    max_tokens: int = 4096
    max_documents: int = 256
    max_attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choice: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.max_documents, self.max_attention) <= 0:
            raise ValueError("Capacities must be positive")
        if self.choice not in ("norm", "dot"):
            raise ValueError(f"Unknown choice {self.choice!r}")

    @property
    def capacity(self) -> np.ndarray:
        """The capacity vector: tokens, documents and attention cost."""
        attention = self.max_attention * self.max_tokens**2
        return np.array([self.max_tokens, self.max_documents, attention], float)


class Packing:
    """Materialized corpus pieces, hash-partitioned into pools that are packed in parallel."""

    def __init__(
        self, pieces_df: DataFrame, pools: int, rule: PackingConfig, id_type: str
    ):
        pool = F.pmod(F.xxhash64("row"), F.lit(pools)).cast("int")
        self._pieces = pieces_df.withColumn("pool", pool).repartitionById(pools, "pool")
        self._pack = functools.partial(_pack_pool, pools=pools, rule=rule)
        self._id_type = id_type

    def placements(self, with_ids: bool = False) -> DataFrame:
        """Return one row per piece, grouped by sequence and ordered by offset.

        Token ``ids`` are excluded from the shuffle unless ``with_ids`` is set.
        """
        pack, id_type = self._pack, self._id_type

        def build_placements(pool: pa.Table) -> Iterator[Columns]:
            for batch in pack(pool):
                ids = (
                    [arrays.to_lists(*_unpack_token_ids(batch["ids"], id_type))]
                    if with_ids
                    else []
                )
                yield *batch.select(PLACEMENTS_SCHEMA.names).columns, *ids

        if with_ids:
            return map_groups(
                self._pieces,
                ["pool"],
                build_placements,
                build_schema(PLACEMENTS_SCHEMA, ids=_TOKEN_IDS_TYPE),
            )
        return map_groups(
            self._pieces.drop("ids"), ["pool"], build_placements, PLACEMENTS_SCHEMA
        )

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
        pack, id_type = self._pack, self._id_type

        def build_sequences(pool: pa.Table) -> Iterator[Columns]:
            for batch in pack(pool):
                sequence_bounds = arrays.run_offsets(batch["sequence_id"].to_numpy())
                ids, offsets = _unpack_token_ids(batch["ids"], id_type)
                yield (
                    batch["sequence_id"].take(sequence_bounds[:-1]),
                    *(
                        arrays.to_lists(batch[name], sequence_bounds)
                        for name in ("doc_id", "offset")
                    ),
                    arrays.to_lists(ids, offsets[sequence_bounds]),
                )

        return map_groups(self._pieces, ["pool"], build_sequences, SEQUENCES_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rule: PackingConfig = PackingConfig(),
    pieces_per_pool: int = 16_384,
) -> Packing:
    """Tokenize each document, append ``end_id`` and bin-pack the tokens into sequences.

    Only documents longer than a sequence are split, into full-length pieces plus a remainder. A null
    or empty text becomes a one-token piece. Rows with null or duplicate ids are packed too.

    Each task holds a pool of about ``pieces_per_pool`` pieces and wastes part of one sequence.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    pieces_df = _tokenize_and_split(docs, encoder, rule.max_tokens).withColumn(
        "row", F.monotonically_increasing_id()
    )
    pieces_df = materialize(pieces_df, "pieces", LARGE_ROWS)
    pools = max(math.ceil(pieces_df.count() / pieces_per_pool), 1)
    return Packing(pieces_df, pools, rule, encoder.id_type)


def pack_best_fit(
    lengths: np.ndarray, rule: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset, in input order. Ties go to the earliest sequence."""
    capacity = rule.capacity
    weights = np.array(rule.weights) / capacity**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    tokens_left, documents_left, attention_left = remaining
    sequences, offsets = np.empty((2, len(lengths)), np.int64)

    n_open = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(tokens_left[:n_open] >= demand[0])
        candidates = candidates[
            (documents_left[candidates] >= 1)
            & (attention_left[candidates] >= demand[2])
        ]
        if not len(candidates):
            best_idx, n_open = n_open, n_open + 1
        elif rule.choice == "norm":
            best_idx = candidates[
                (
                    weights @ (remaining.take(candidates, 1) - demand[:, None]) ** 2
                ).argmin()
            ]
        else:
            best_idx = candidates[
                ((weights * demand) @ remaining.take(candidates, 1)).argmax()
            ]
        sequences[piece_idx], offsets[piece_idx] = (
            best_idx,
            rule.max_tokens - tokens_left[best_idx],
        )
        remaining[:, best_idx] -= demand
    return sequences, offsets


def _pack_pool(
    pool: pa.Table, pools: int, rule: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a pool's pieces with ``sequence_id`` and ``offset``, in batches of whole sequences."""
    pieces = pool.combine_chunks().to_batches()[0]
    tie_breakers = ((name, "ascending") for name in ("doc_id", "piece", "row"))
    longest_first = pc.sort_indices(
        pieces, [("length", "descending"), *tie_breakers]
    ).to_numpy()
    lengths = pieces["length"].to_numpy()[longest_first]
    sequences, offsets = pack_best_fit(lengths, rule)

    output_order = np.lexsort((offsets, sequences))
    sequence_bounds = arrays.run_offsets(sequences[output_order])
    for start, stop in batch_ranges_by_size(
        arrays.row_sums(lengths[output_order], sequence_bounds), _TOKENS_PER_BATCH
    ):
        indices = output_order[sequence_bounds[start] : sequence_bounds[stop]]
        sequence_ids = sequences[indices] * pools + pieces["pool"][0].as_py()
        batch = pieces.take(longest_first[indices]).append_column(
            "sequence_id", sequence_ids
        )
        yield batch.append_column("offset", offsets[indices])


def _unpack_token_ids(
    packed_ids: pa.Array, id_type: str
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = arrays.from_binary(packed_ids, id_type)
    return ids.astype(np.int32), offsets


def _tokenize_and_split(
    docs: DataFrame, encoder: DocumentEncoder, max_tokens: int
) -> DataFrame:
    def split_documents(batches: Batches) -> Iterator[Columns]:
        for doc_ids, texts in text_slices(batches):
            ids, doc_offsets = encoder.encode(texts)
            first_piece_indices = arrays.lengths_to_offsets(
                -(-np.diff(doc_offsets) // max_tokens)
            )
            doc_idx = arrays.row_indices(first_piece_indices)
            piece_idx = np.arange(len(doc_idx)) - first_piece_indices[doc_idx]
            offsets = np.append(doc_offsets[doc_idx] + piece_idx * max_tokens, len(ids))
            payload_cols = arrays.id_checksums(ids, offsets), arrays.to_binary(
                ids, offsets
            )
            yield doc_ids.take(doc_idx), piece_idx, piece_idx * max_tokens, np.diff(
                offsets
            ), *payload_cols

    return map_batches(
        with_texts(docs, ["doc_id"]),
        split_documents,
        build_schema(PIECES_SCHEMA, ids=BINARY),
    )
