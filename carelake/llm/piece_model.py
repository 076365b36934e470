"""Parse the vocabulary and normaliser from a SentencePiece model file."""

from __future__ import annotations

import enum
import io
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from carelake.llm.piece_normaliser import Normaliser

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and
# NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_BLANK_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_BLANKS = 4

_UNIGRAM, _BPE = 1, 2


class PieceType(enum.IntEnum):
    """Piece types, with values matching the protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    is_bpe: bool
    normaliser: Normaliser
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a `.model` file, rejecting unsupported features that would change the token ids."""
        fields = _fields(content)
        trainer_spec = _last_field_values(b"".join(fields[_TRAINER]))
        normaliser_spec = _last_field_values(b"".join(fields[_NORMALISER]))
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        model = cls(
            [_parse_piece(_last_field_values(message)) for message in fields[_PIECES]],
            algorithm == _BPE,
            Normaliser(
                normaliser_spec.get(_CHARACTER_MAP, b""),
                bool(normaliser_spec.get(_ADDS_PREFIX, True)),
                bool(normaliser_spec.get(_SQUEEZES_BLANKS, True)),
            ),
            trainer_spec.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
        )
        unsupported = {
            "an algorithm other than unigram and BPE": algorithm
            not in (_UNIGRAM, _BPE),
            "no byte fallback": len(model.ids_of(PieceType.BYTE)) != 256,
            "user-defined or unused pieces": model.ids_of(
                PieceType.USER_DEFINED, PieceType.UNUSED
            ),
            "blanks as suffixes": trainer_spec.get(_BLANK_AS_SUFFIX),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"the model has {' and '.join(found)}")
        return model

    def ids_of(self, *piece_types: PieceType) -> list[int]:
        """Return the ids of all pieces of the given types."""
        return [
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind in piece_types
        ]


def _parse_piece(values: dict) -> Piece:
    (score,) = struct.unpack("<f", values.get(_SCORE, bytes(4)))
    return Piece(
        values[_TEXT].decode(), score, PieceType(values.get(_KIND, PieceType.NORMAL))
    )


def _last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of int or bytes values, keyed by field number."""
    stream = io.BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            )
    return fields
