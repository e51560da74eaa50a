"""SentencePiece vocabulary wrapper for building segmentation lattices and decoding token ids."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from growth_metrics.llm.arrays import from_binary
from growth_metrics.llm.lattice import Edge, Lattice

SPACE_MARK = "▁"
# Scores are stored as fixed-point integers, in millionths.
SCORE_UNIT = 1_000_000
# SentencePiece scores an out-of-vocabulary character as its minimum score minus this penalty.
UNKNOWN_PENALTY = 10

_Piece = ModelProto.SentencePiece


class PieceModel:
    """The scored pieces of a SentencePiece model, with ``SPACE_MARK`` replaced by a space.

    Unigram scores are log probabilities. BPE models store merge ranks instead, which are converted
    to log probabilities using Zipf's law. For BPE, the best path is a valid segmentation that
    SentencePiece decodes to the same text, but it may differ from the result of greedy merging.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "Models that put spaces at the end of pieces aren't supported"
            )
        self._processor = SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        self._rewrites = (
            bool(spec.precompiled_charsmap) or spec.remove_extra_whitespaces
        )
        self._lead = " " if spec.add_dummy_prefix else ""

        text_pieces = [
            (piece_id, piece)
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type in (_Piece.NORMAL, _Piece.USER_DEFINED)
        ]
        scores = [piece.score for _, piece in text_pieces]
        if proto.trainer_spec.model_type == TrainerSpec.BPE:
            ranks = range(1, len(text_pieces) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        self.pieces = {
            piece.piece.replace(SPACE_MARK, " "): (
                round(score * SCORE_UNIT),
                (piece_id,),
            )
            for (piece_id, piece), score in zip(text_pieces, scores, strict=True)
        }
        suffixes = {
            piece[start:]: () for piece in self.pieces for start in range(1, len(piece))
        }
        self._suffixes = suffixes | self.pieces
        self.unknown_score = round((min(scores) - UNKNOWN_PENALTY) * SCORE_UNIT)

        surfaces = [
            _piece_to_bytes(piece, proto.trainer_spec.unk_surface)
            for piece in proto.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == _Piece.BYTE
        }
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            self._separable[pair] = False

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules to each text."""
        if self._rewrites:
            normalized = map(self._processor.normalize, texts.to_pylist())
            return pa.array(
                [text.replace(SPACE_MARK, " ") for text in normalized], pa.string()
            )
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._lead)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: bytes preceded by a boundary no piece can span."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def lattice(self, text: str) -> Lattice:
        """Build a lattice over normalized text, with an edge and token ids per matching piece.

        Edges are computed lazily, so a very long word never has its full lattice in memory.
        """
        suffixes, edge_cache = self._suffixes, {}

        def get_incoming_edges(end: int) -> list[Edge]:
            if end in edge_cache:
                return edge_cache[end]
            if len(edge_cache) > 4096:
                edge_cache.clear()
            edges = edge_cache[end] = []
            if text[end - 1] not in self.pieces:
                edges.append(
                    (end - 1, self.unknown_score, self.fallback(text[end - 1]))
                )
            for start in range(end - 1, -1, -1):
                if (piece := suffixes.get(text[start:end])) is None:
                    break
                if piece:
                    edges.append((start, *piece))
            return edges

        return get_incoming_edges

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, starts = from_binary(self._surfaces.take(ids))
        texts = (
            str(data[a:b], "utf-8", "replace")
            for a, b in pairwise(starts[offsets].tolist())
        )
        return [text.removeprefix(self._lead) for text in texts]

    def fallback(self, character: str) -> tuple[int, ...]:
        """Encode an out-of-vocabulary character as byte ids if available, else the unknown id."""
        if self._byte_ids:
            return tuple(self._byte_ids[byte] for byte in character.encode())
        return (self._processor.unk_id(),)


def _piece_to_bytes(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    text = {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}.get(
        piece.type, piece.piece
    )
    return text.replace(SPACE_MARK, " ").encode()
