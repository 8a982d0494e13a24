"""Compare PieceTransducer with the sentencepiece library on the public model and modified copies of it."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    read_stored_rows,
)
from tickloom.llm import piece_model, queries, tokenization
from tickloom.llm.piece_model import ModelType, PieceModel, PieceType
from tickloom.llm.piece_transducer import PieceTransducer

TEXTS = [
    *EDGE_CASE_TEXTS[1:-2],
    "  Two  spaces,   three and a trailing one ",
    "<s>literal</s> <unk> <0x41> ▁mark▁▁",
    "def f(x):\r\n" + " " * 37 + "return x ** 2  # ======----....",
    "ｆｕｌｌ ①ﬁ Ａ\u030a 한\u1100\u1161\u11a8 ¨ \u3000 \U0001f9ec\U0010ffff",
    "a" * 700 + " " * 300 + "ab" * 200,
]


def field(field_number: int, value: int | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(integer: int) -> bytes:
        return (
            bytes([integer])
            if integer < 0x80
            else bytes([integer & 0x7F | 0x80]) + encode_varint(integer >> 7)
        )

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_model_bytes(
    model_type: ModelType,
    pieces: list[tuple[str, float, PieceType]],
    normaliser_spec: bytes,
) -> bytes:
    """Build a serialised SentencePiece model from the given pieces and normaliser spec."""
    entries = [
        field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + field(3, t)
        for text, score, t in pieces
    ]
    byte_fallback = any(piece_type == PieceType.BYTE for *_, piece_type in pieces)
    trainer_spec = field(piece_model.MODEL_TYPE, model_type) + field(
        35, int(byte_fallback)
    )
    return (
        b"".join(field(piece_model.PIECE, entry) for entry in entries)
        + field(2, trainer_spec)
        + normaliser_spec
    )


def get_normaliser_spec(rule_name: str | None) -> bytes:
    """Return the serialised normaliser spec for a built-in sentencepiece rule set, or empty bytes for None."""
    options = dict(
        add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    return (
        sentencepiece.SentencePieceNormalizer(
            rule_name=rule_name, **options
        ).serialized_model_proto()
        if rule_name
        else b""
    )


def assert_agrees_with_library(
    model_bytes: bytes, texts: list[str], normalise_ids=list
) -> None:
    model = PieceModel.parse(model_bytes)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    encoded = PieceTransducer(model).encode(pa.array(texts))
    for text, ids, decoded in zip(
        texts,
        encoded.to_pylist(),
        tokenization.PieceDecoder(model).decode(encoded),
        strict=True,
    ):
        assert (normalise_ids(ids), decoded.as_py()) == (
            normalise_ids(reference.encode(text)),
            reference.decode(ids),
        ), repr(text)


@pytest.fixture(scope="module")
def model():
    return tokenization.load_model()


@pytest.fixture(scope="module")
def transducer(model):
    return PieceTransducer(model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL))
    )


def test_encode_matches_sentencepiece_on_edge_cases(transducer, library):
    assert transducer.encode(pa.array(TEXTS)).to_pylist() == library.encode(TEXTS)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aeinrst ▁=\n"), min_size=1, max_size=8))
def test_encode_matches_sentencepiece_on_arbitrary_text(transducer, library, texts):
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([4, 270, 32_000])) for _ in range(rng.randrange(9))]
        for _ in range(2000)
    ]
    assert tokenization.PieceDecoder(model).decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_invalid_ids_decode_to_unknown_token(model):
    decoded = tokenization.PieceDecoder(model).decode(
        pa.array([[-1, None, 10**6], None, []])
    )
    assert decoded.to_pylist() == [model.unknown_surface * 3, None, ""]


@pytest.mark.parametrize("kind", [ModelType.UNIGRAM, ModelType.BPE])
@pytest.mark.parametrize("byte_fallback, rules", [(True, "nmt_nfkc_cf"), (False, None)])
def test_model_variants_match_sentencepiece(model, kind, byte_fallback, rules):
    rng = random.Random(2)
    # Give a subset of the public pieces random scores. Integer scores produce ties and avoid rounding errors.
    sampled_pieces = [
        (piece.text, -float(rng.randint(1, 30)), piece.type)
        for piece in model.pieces
        if {PieceType.BYTE: byte_fallback, PieceType.NORMAL: rng.random() < 0.8}.get(
            piece.type, True
        )
    ]
    assert_agrees_with_library(
        build_model_bytes(kind, sampled_pieces, get_normaliser_spec(rules)), TEXTS
    )


@pytest.mark.parametrize("kind", [ModelType.UNIGRAM, ModelType.BPE])
@pytest.mark.parametrize("rules", ["nmt_nfkc_cf", None])
def test_user_defined_and_unused_pieces(model, kind, rules):
    rng = random.Random(3)
    # Synthetic pieces that nest, overlap, contain the whitespace marker, or would be changed by normalisation.
    user_defined = [
        "<mask>",
        "<mask",
        "<M>",
        "k><",
        "▁▁▁",
        "\n",
        "\n\n",
        "ﬁn",
        "ther",
        "erth",
        "😀",
    ]
    alternate_type = PieceType.UNUSED if kind == ModelType.UNIGRAM else PieceType.NORMAL
    piece_texts = [
        piece.text for piece in model.pieces if set(piece.text) <= set("▁<>maskthern")
    ]
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        *[(text, 0, PieceType.USER_DEFINED) for text in user_defined],
        *[
            (
                text,
                -rng.uniform(1, 30),
                alternate_type if rng.random() < 0.2 else PieceType.NORMAL,
            )
            for text in piece_texts
            if text not in user_defined
        ],
    ]
    texts = [
        "".join(rng.choices([*user_defined, *"<>maskthernM ﬁ"], k=rng.randrange(12)))
        for _ in range(2000)
    ]
    # Ignore order for unigram: permutations of the same pieces tie, and rounding errors decide the library's choice.
    normalise_ids = sorted if kind == ModelType.UNIGRAM else list
    assert_agrees_with_library(
        build_model_bytes(kind, pieces, get_normaliser_spec(rules)),
        texts,
        normalise_ids,
    )


def test_rejects_model_with_unsupported_options():
    pieces = [("<unk>", 0, PieceType.UNKNOWN), ("ab", 0, PieceType.UNUSED)]
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(build_model_bytes(ModelType.BPE, pieces, b""))


def test_edge_case_documents_round_trip(spark, model, library):
    encoded_df = tokenization.encode(
        create_corpus_df(spark, EDGE_CASE_DOCUMENTS), model
    )
    rows = tokenization.decode(encoded_df, model, text_column="decoded").collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert (row.decoded, row.score) == (row.text, "extra")


def test_piece_tokens_matches_sentencepiece_on_sample_corpus(
    spark, sample_dir, library
):
    result = {
        row.doc_id: row[1:] for row in queries.piece_tokens(spark, sample_dir).collect()
    }
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert result == {doc_id: (ids, len(ids), True) for doc_id, ids in expected.items()}
