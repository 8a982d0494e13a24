"""Test language identification against held-out labels and a reference naive Bayes implementation."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus_folder,
)
from tests.support import to_multiset, create_df
from tickloom.llm import language_id, queries

# Two synthetic languages.
TRAINING_ROWS = [
    ("aa", "Kala mala, talo!"),
    ("aa", "sala kala"),
    ("aa", "sala kala"),
    ("öö", "Öre möre 12 talo"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "no language"), ("no text", None)]
    return language_id.train(
        with_conflicting_columns(create_df(spark, "lang string, text string", rows))
    )


def extract_ngrams(text: str) -> list[str]:
    padded = (
        "   "
        + "".join(char.lower() if char.isalpha() else " " for char in text)
        + "   "
    )
    ngrams = (
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded) - size + 1)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_scores_match_naive_bayes_posteriors(model):
    def compute_joint_likelihood(language: str, text: str) -> float:
        ngram_counts = Counter(
            ngram
            for label, train_text in TRAINING_ROWS
            if label == language
            for ngram in extract_ngrams(train_text)
        )
        total = ngram_counts.total() + language_id.SMOOTHING * (
            2**language_id.BUCKET_BITS - 1
        )
        prior = sum(label == language for label, _ in TRAINING_ROWS)
        return prior * math.prod(
            (ngram_counts[ngram] + language_id.SMOOTHING) / total
            for ngram in extract_ngrams(text)
        )

    texts = ["talo", "t", "MÖ", "unseen"]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        likelihoods = {
            language: compute_joint_likelihood(language, text)
            for language in ("aa", "öö")
        }
        posterior = pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), abs=1e-4
        )
        assert prediction == {
            "lang_pred": max(likelihoods, key=likelihoods.get),
            "score": posterior,
        }


def test_long_text_is_scored_without_truncation(model):
    assert (
        model.predict(pa.array(["kala " * 30_000 + "möre " * 90_000]))[0][
            "lang_pred"
        ].as_py()
        == "öö"
    )


def test_handles_edge_case_rows(spark, model):
    rows = language_id.with_language(
        create_corpus_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "öö") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    for training_rows, expected in ([("b", "same"), ("a", "same")], ("a", 0.5)), (
        [],
        ("und", 0),
    ):
        model = language_id.train(
            create_df(spark, "lang string, text string", training_rows)
        )
        predictions_df = language_id.with_language(
            create_corpus_df(spark, [(1, "same")]), model
        )
        assert to_multiset(predictions_df, "lang_pred", "score") == {expected: 1}


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_training_excludes_held_out_documents(spark, tmp_path):
    languages = [
        "hidden" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "shown"
        for doc_id in range(30)
    ]
    documents = [
        (doc_id, language, language, None, None)
        for doc_id, language in enumerate(languages)
    ]
    predictions_df = queries.predicted_languages(
        spark, write_corpus_folder(tmp_path, documents=documents)
    )
    assert to_multiset(predictions_df, "lang_pred") == {("shown",): 30}
