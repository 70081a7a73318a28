"""Load SentencePiece model files as unigram vocabularies of pieces and log probabilities."""

import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECE_FIELD, _TRAINER_FIELD = 1, 2
_TEXT_FIELD, _SCORE_FIELD, _TYPE_FIELD = 1, 2, 3
_NORMAL_PIECE = 1
_USER_DEFINED_PIECE = 4
_BYTE_PIECE = 6
_UNIGRAM_MODEL = 1
# SentencePiece scores an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Model data used by the lattice operators, comparable in size to the model file.

    ``pieces`` maps the text of each normal piece, with space markers decoded, to its id. ``scores``
    is indexed by id and has one extra entry, at index ``unknown``, for out-of-vocabulary
    characters. These fall back to their UTF-8 bytes, whose ids are in ``byte_ids``.
    """

    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    prefix: str
    model: bytes

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Unigram model scores are used unchanged. A BPE model only ranks its pieces, so log
        probabilities are derived from the ranks using Zipf's law. No training is performed.
        """
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        entries, trainer_spec = [], {}
        for field, value in _parse_fields(model):
            if field == _PIECE_FIELD:
                entries.append(_parse_piece(value))
            elif field == _TRAINER_FIELD:
                trainer_spec.update(_parse_fields(value))

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                text: i
                for i, (text, _, entry_type) in enumerate(entries)
                if entry_type == piece_type
            }

        pieces = get_piece_ids(_NORMAL_PIECE)
        byte_pieces = get_piece_ids(_BYTE_PIECE)
        if len(byte_pieces) != 256 or get_piece_ids(_USER_DEFINED_PIECE):
            raise ValueError(
                "the model must have byte fallback and no user-defined pieces"
            )

        piece_ids = list(pieces.values())
        scores = np.array([*(score for _, score, _ in entries), 0], np.float32)
        if trainer_spec.get(_TYPE_FIELD, _UNIGRAM_MODEL) != _UNIGRAM_MODEL:
            scores[piece_ids] = _zipf_scores(len(piece_ids))
        scores[-1] = scores[piece_ids].min() - _UNKNOWN_PENALTY
        byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        has_dummy_prefix = (
            SentencePieceProcessor(model_proto=model).normalize("a")
            == f"{SPACE_MARKER}a"
        )
        return cls(pieces, scores, byte_ids, " " if has_dummy_prefix else "", model)

    @property
    def unknown(self) -> int:
        """The index in ``scores`` for out-of-vocabulary characters."""
        return len(self.scores) - 1

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id; control tokens are empty."""
        token_bytes = [b""] * self.unknown
        for text, piece_id in self.pieces.items():
            token_bytes[piece_id] = text.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            token_bytes[piece_id] = bytes([byte])
        return token_bytes


def _zipf_scores(count: int) -> np.ndarray:
    """Return Zipf log probabilities, with probability inversely proportional to rank."""
    ranks = np.arange(1, count + 1)
    return -np.log(ranks) - math.log((1 / ranks).sum())


def _parse_piece(message: bytes) -> tuple[str, float, int]:
    fields = dict(_parse_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE_FIELD, bytes(4)))
    text = fields[_TEXT_FIELD].decode().replace(SPACE_MARKER, " ")
    return text, score, fields.get(_TYPE_FIELD, _NORMAL_PIECE)


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's fields; SentencePiece's Python API omits the ones we need."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] - 0x80) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
