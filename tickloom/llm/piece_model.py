"""Parser for SentencePiece model files: vocabulary, model type and normaliser."""

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np

# The symbol that represents a space within pieces.
SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(IntEnum):
    """Model types defined by the SentencePiece file format."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHAR = 4


# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
PIECE, TRAINER, NORMALISER, DENORMALISER = 1, 2, 3, 5
TEXT, SCORE, TYPE = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, UNKNOWN_SURFACE = 3, 24, 44
CHARACTER_MAP, LEADING_SPACE, SQUEEZE_SPACES, MARK_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    type: PieceType


@dataclass(frozen=True)
class Normaliser:
    """A deterministic transducer that applies longest-match rewrite rules, then normalises and escapes spaces.

    The ``verbatim`` strings (user-defined pieces) take precedence over all rules and are not rewritten.
    """

    rules: dict[str, str]
    verbatim: list[str]
    leading_space: bool
    squeeze_spaces: bool

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self.rules:
            text = "".join(self._rewritten(text))
        if self.squeeze_spaces:
            text = re.sub(" {2,}", " ", text).lstrip(" ")
        escaped = (" " * self.leading_space + text).replace(" ", SPACE_MARK)
        return escaped.rstrip(SPACE_MARK) if self.squeeze_spaces else escaped

    def _rewritten(self, text: str) -> Iterator[str]:
        (candidate_pattern, max_rule_length), position = self._search, 0
        while match := candidate_pattern.search(text, position):
            start, verbatim = match.start(), match["verbatim"]
            prefixes = (
                text[start : start + length] for length in range(max_rule_length, 0, -1)
            )
            source = verbatim or next(
                (prefix for prefix in prefixes if prefix in self.rules), text[start]
            )
            yield text[position:start] + (verbatim or self.rules.get(source, source))
            position = start + len(source)
        yield text[position:]

    @cached_property
    def _search(self) -> tuple[re.Pattern, int]:
        """A regex that finds positions where a rule may match, and the length of the longest rule."""
        single_chars = re.escape(
            "".join(source for source in self.rules if len(source) == 1)
        )
        second_chars = re.escape(
            "".join({source[1] for source in self.rules if len(source) > 1})
        )
        alternatives = [f"[{single_chars}]"] * bool(single_chars) + [
            f".[{second_chars}]"
        ] * bool(second_chars)
        pattern = "|".join(
            [f"(?P<verbatim>{longest_match_pattern(self.verbatim)})", *alternatives]
        )
        return re.compile(pattern, re.DOTALL), max(map(len, self.rules))


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model, with or without byte fallback."""

    type: ModelType
    pieces: list[Piece]
    normaliser: Normaliser
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model. Raises for the rare options that the transducer does not support."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == PIECE
        ]
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALISER, DENORMALISER)
        )
        model = cls(
            ModelType(trainer_spec.get(MODEL_TYPE, ModelType.UNIGRAM)),
            pieces,
            Normaliser(
                _parse_rewrite_rules(normaliser_spec.get(CHARACTER_MAP, b"")),
                [
                    piece.text
                    for piece in pieces
                    if piece.type == PieceType.USER_DEFINED
                ],
                bool(normaliser_spec.get(LEADING_SPACE, True)),
                bool(normaliser_spec.get(SQUEEZE_SPACES, True)),
            ),
            trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )
        unsupported = {
            "word or character models": model.type
            not in (ModelType.UNIGRAM, ModelType.BPE),
            "unused pieces in a BPE model": model.type == ModelType.BPE
            and model.ids_of(PieceType.UNUSED),
            "trailing or unmarked spaces": trainer_spec.get(SPACE_AS_SUFFIX)
            or not normaliser_spec.get(MARK_SPACES, True),
            "rules for decoding": denormaliser_spec.get(CHARACTER_MAP),
        }
        if found := [name for name, present in unsupported.items() if present]:
            raise ValueError(f"Not supported: {', '.join(found)}.")
        return model

    def ids_of(self, piece_type: PieceType) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.type == piece_type
        ]

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary input."""
        return self.ids_of(PieceType.UNKNOWN)[0]

    @property
    def byte_ids(self) -> list[int]:
        """The ids of ``<0x00>`` to ``<0xFF>`` in order, or an empty list if byte fallback is disabled."""
        return sorted(
            self.ids_of(PieceType.BYTE), key=lambda piece_id: self.pieces[piece_id].text
        )


def longest_match_pattern(literals: Iterable[str]) -> str:
    """Build a regex matching the longest of ``literals`` at a position. It never matches if ``literals`` is empty."""
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True))) or "(?!)"


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(
        fields[TEXT].decode(), score, PieceType(fields.get(TYPE, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Values are ints for varints and bytes otherwise."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]


def _parse_rewrite_rules(character_map: bytes) -> dict[str, str]:
    """Decode a double-array trie with UTF-8 keys, whose leaves point to null-terminated replacement strings."""
    if not character_map:
        return {}
    (trie_bytes,) = struct.unpack_from("<I", character_map)
    units = np.frombuffer(character_map, "<u4", trie_bytes // 4, 4).astype(np.int64)
    replacements = character_map[4 + trie_bytes :]
    # Each unit stores its label in the low byte, a leaf flag in bit 8, and its child offset in bits 10 and up.
    bases = (np.arange(len(units)) ^ units >> 10 << ((units & 0x200) >> 6)).tolist()
    children: dict[int, list[tuple[int, int]]] = {}
    for node, label in enumerate((units & 0x800000FF).tolist()):
        if 0 < label < 0x100:
            children.setdefault(node ^ label, []).append((node, label))
    rules, stack = {}, [(0, b"")]
    while stack:
        node, prefix = stack.pop()
        if units[node] & 0x100:
            start = int(units[bases[node]] & 0x7FFFFFFF)
            rules[prefix.decode()] = replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, prefix + bytes([label]))
            for child, label in children.get(bases[node], [])
        ]
    return rules
