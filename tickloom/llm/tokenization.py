"""SentencePiece encoding and decoding of whole texts.

The model is compiled once and broadcast. Each task processes its own partition, so no shuffle is needed.
"""

import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tickloom.llm.piece_model import SPACE_MARK, PieceModel, PieceType
from tickloom.llm.piece_transducer import PieceTransducer
from tickloom.llm.texts import sliced_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 32 << 20
# Duplicate segments within a batch are encoded once. Larger batches are slightly faster, but each extra byte of text
# costs 35 bytes of memory.
ENCODE_BATCH_BYTES = 1 << 20
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def load_model(path: str | Path | None = None) -> PieceModel:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; a model may have {MAX_MODEL_BYTES} bytes."
        )
    return PieceModel.parse(path.read_bytes())


def encode(
    documents: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add ``ids_column`` with the token ids of each row's text, without BOS or EOS tokens.

    Null text yields null, and empty text yields an empty array. Control token literals such as ``<s>`` are treated
    as plain text, and invalid UTF-8 bytes are replaced with U+FFFD. Ties between unigram paths go to the longer final
    piece; the ``sentencepiece`` library may differ here because of 32-bit rounding.
    """
    transducer = documents.sparkSession.sparkContext.broadcast(PieceTransducer(model))
    encode_udf = sliced_udf(
        lambda texts: transducer.value.encode(texts), "array<int>", ENCODE_BATCH_BYTES
    )
    return documents.withColumn(ids_column, encode_udf(make_valid_utf8(text_column)))


def decode(
    documents: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_column``. This inverts the transducer, with one path per id.

    Null input yields null. Control ids produce no text, null or out-of-range ids decode as the unknown token, and
    each invalid UTF-8 byte becomes U+FFFD. A round trip returns the normalised text, so a literal U+2581 decodes to
    a space even without normalisation rules.
    """
    decoder = documents.sparkSession.sparkContext.broadcast(PieceDecoder(model))
    return documents.withColumn(
        text_column,
        sliced_udf(lambda ids: decoder.value.decode(ids), "string")(ids_column),
    )


class PieceDecoder:
    """Decodes token ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel):
        self.normaliser = model.normaliser
        self.unknown_id = model.unknown_id
        self.opens_word = [piece.text.startswith(SPACE_MARK) for piece in model.pieces]
        self.surfaces = np.array(
            [piece.text.replace(SPACE_MARK, " ").encode() for piece in model.pieces],
            object,
        )
        self.is_control = np.array(
            [piece.type == PieceType.CONTROL for piece in model.pieces]
        )
        self.surfaces[self.is_control] = b""
        self.surfaces[self.unknown_id] = model.unknown_surface.encode()
        for byte_value, token_id in enumerate(model.byte_ids):
            self.surfaces[token_id] = bytes([byte_value])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        return pa.array(
            [self._spell(ids.values) if ids.is_valid else None for ids in id_lists],
            pa.string(),
        )

    def _spell(self, raw_ids: pa.Array) -> str:
        ids = (
            raw_ids.fill_null(self.unknown_id) if raw_ids.null_count else raw_ids
        ).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        parts = self.surfaces.take(ids).tolist()
        self._drop_leading_space(ids, parts)
        # Split at control ids so that bytes on either side never combine into one character.
        bounds = [0, *np.flatnonzero(self.is_control.take(ids)), len(ids)]
        return "".join(
            _decode_utf8(b"".join(parts[start:stop]))
            for start, stop in pairwise(bounds)
        )

    def _drop_leading_space(self, ids: np.ndarray, parts: list[bytes]) -> None:
        """Remove the leading space added by the normaliser, modifying ``parts`` in place."""
        collapse_spaces = self.normaliser.squeeze_spaces
        for index, part in enumerate(
            parts if collapse_spaces or self.normaliser.leading_space else []
        ):
            if part and self.opens_word[ids[index]]:
                parts[index] = part[1:]
            if parts[index] or (part and not collapse_spaces):
                return


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )
