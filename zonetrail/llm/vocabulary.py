"""Load the vocabulary of a pretrained SentencePiece model."""

import os
import struct
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

import ahocorasick

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. ``surface`` holds its UTF-8 bytes, with the space marker replaced by a space."""

    surface: bytes
    score: float
    kind: int


@dataclass(frozen=True)
class Vocabulary:
    """A model's ``pieces``, indexed by token id, and its tokenization settings."""

    pieces: tuple[Piece, ...]
    model_type: int
    adds_leading_space: bool
    rewrites_text: bool


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The file is only needed on the machine that submits the job.
    """
    model = _parse_fields(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    trainer_spec, normalizer_spec = (
        _parse_singular_fields(b"".join(model[field_number])) for field_number in (2, 3)
    )
    return Vocabulary(
        pieces=tuple(_parse_piece(_parse_singular_fields(entry)) for entry in model[1]),
        model_type=trainer_spec.get(3, UNIGRAM),
        adds_leading_space=bool(normalizer_spec.get(3, True)),
        rewrites_text=bool(normalizer_spec.get(2) or normalizer_spec.get(4, True)),
    )


def build_automaton(entries: Iterable[tuple[str, object]]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from (pattern, value) pairs. Its ``iter`` scans a text once and, at each index,
    follows the output links to yield the values of all patterns ending there, longest first.
    """
    automaton = ahocorasick.Automaton()
    for pattern, value in entries:
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def _parse_piece(fields: dict) -> Piece:
    name = fields[1].decode()
    kind = fields.get(3, NORMAL)
    if kind == BYTE:
        surface = bytes([int(name[1:-1], 16)])
    else:
        surface = (
            {CONTROL: "", UNKNOWN: " ⁇ "}
            .get(kind, name.replace(SPACE_MARK, " "))
            .encode()
        )
    return Piece(surface, struct.unpack("<f", fields.get(2, bytes(4)))[0], kind)


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of raw values keyed by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        fields[field_number].append(
            stream.read(fixed_size or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )
    return fields


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
