"""Parse the vocabulary of a SentencePiece model file and decode token ids to text."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4

_UNKNOWN_SURFACE = " ⁇ "


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        shift, pos = shift + 7, pos + 1
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


class PieceModel:
    """A lossless unigram or BPE model, with no normalisation and byte fallback for rare characters.

    Other models raise ``ValueError``. Pieces are stored with `SPACE_MARK` replaced by a space.
    """

    def __init__(self, model_file: bytes):
        fields = list(_fields(model_file))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with leading spaces are supported"
            )
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, True):
            raise ValueError("models that normalise their input are not supported")

        self.is_bpe = model_type == _BPE
        self.prefix = " " if normalizer.get(_ADD_PREFIX, True) else ""
        self.scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces: list[bytes] = []
        for field_number, value in fields:
            if field_number == _PIECE:
                self._add_piece(dict(_fields(value)))
        if len(self._byte_ids) != 256:
            raise ValueError("models without byte fallback are not supported")

    def _add_piece(self, entry: dict) -> None:
        piece = entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = entry.get(_PIECE_TYPE, _NORMAL)
        piece_id = len(self._surfaces)
        if piece_type == _NORMAL:
            (self.scores[piece],) = struct.unpack(
                "<f", entry.get(_PIECE_SCORE, bytes(4))
            )
            self._ids[piece], surface = piece_id, piece.encode()
        elif piece_type == _BYTE:
            surface = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            self._byte_ids[surface[0]] = piece_id
        elif piece_type in (_UNKNOWN, _CONTROL):
            surface = _UNKNOWN_SURFACE.encode() if piece_type == _UNKNOWN else b""
        else:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        self._surfaces.append(surface)

    def prepare(self, text: str) -> str:
        """Add the model's prefix to non-empty text and replace `SPACE_MARK` with a space."""
        return self.prefix + text.replace(SPACE_MARK, " ") if text else ""

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's id, or the byte fallback ids for an out-of-vocabulary character."""
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._byte_ids[byte] for byte in piece.encode()]

    def decode(self, ids: Iterable[int]) -> str:
        """Decode token ids to text, skipping control ids and replacing invalid UTF-8 with U+FFFD."""
        text_bytes = b"".join(map(self._surfaces.__getitem__, ids))
        return text_bytes.decode(errors="replace").removeprefix(self.prefix)

    def __len__(self) -> int:
        return len(self._surfaces)
