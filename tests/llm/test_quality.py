"""Test text statistics against reference counts, and both quality models against held-out labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    create_corpus_df,
    generate_prose,
    generate_low_quality_text,
    read_stored_rows,
    write_corpus_folder,
)
from tests.support import to_multiset, create_df
from tickloom.llm import quality_classifier, quality_rules, queries
from tickloom.llm.boosting import BoostingParams, fit_forest, sigmoid
from tickloom.llm.documents import read_table
from tickloom.llm.quality_rules import REPORTED_COUNTS
from tickloom.llm.text_statistics import (
    compute_text_counts,
    build_feature_matrix,
    sample_labelled_documents,
)

TRAINING_ROWS = [
    (
        doc_id,
        generate_prose(doc_id) if doc_id % 4 else generate_low_quality_text(doc_id),
    )
    for doc_id in range(80)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]


def reference_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_are_independent_across_texts_in_batch():
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("aé😀#  \n\n\r", k=rng.randrange(40))) for _ in range(3000)
    ] + [None, "a b", "a b a"]
    for batch in (texts, [None], ["", ""], ["a"]):
        counts = compute_text_counts(pa.array(batch, pa.string()))
        assert list(zip(*[counts[name] for name in REPORTED_COUNTS])) == [
            reference_counts(text) for text in batch
        ]


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs_df = create_corpus_df(
        spark, [*TRAINING_ROWS, *[(1, "another text")] * 50, (None, "no id")]
    )
    labels_df = create_df(
        spark,
        SCHEMAS["labels"],
        [*LABELS, (1, 0), (2, None), (3, 7), (None, 1), (999, 1)],
    )
    rows, labels = sample_labelled_documents(
        docs_df, labels_df, "doc_id", "text", "quality", 1000
    )
    assert (len(rows), labels[:4].tolist()) == (80, [0, 0.5, 1, 1])
    assert (
        len(
            sample_labelled_documents(
                docs_df, labels_df, "doc_id", "text", "quality", 25
            )[0]
        )
        == 25
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(9)
    features = rng.uniform(-3, 3, (3000, 3))
    labels = (
        rng.random(3000)
        < sigmoid(
            3 * np.sin(2 * features[:, 0])
            + features[:, 1] * features[:, 2]
            + features[:, 0]
        )
    ) * 1.0

    def compute_score_deltas(forest, feature_index: int) -> np.ndarray:
        grid = np.repeat(rng.uniform(-4, 4, (50, 1, 3)), 100, axis=1)
        grid[:, :, feature_index] = np.linspace(-4, 4, 100)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(50, 100))

    unconstrained, constrained = (
        fit_forest(features, labels, BoostingParams(depth=5), constraints)
        for constraints in (None, [1, -1, 0])
    )
    assert ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.85
    assert compute_score_deltas(unconstrained, 0).min() < -0.05
    assert (
        compute_score_deltas(constrained, 0).min() >= -1e-12
        and compute_score_deltas(constrained, 0).max() > 0.05
    )
    assert compute_score_deltas(constrained, 1).max() <= 1e-12


def test_lasso_converges_and_zeroes_irrelevant_features():
    rng = np.random.default_rng(10)
    design_matrix = np.column_stack([np.ones(2000), rng.random((2000, 12)) < 0.4])
    labels = (rng.random(2000) < sigmoid(design_matrix[:, :3] @ [0.5, 2, -3])) * 1.0
    penalties = np.append(0, np.full(12, 25.0))
    weights = quality_classifier.fit_lasso_logistic(
        design_matrix, labels, np.ones(2000), penalties
    )
    gradient = design_matrix.T @ (labels - sigmoid(design_matrix @ weights))
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx(penalties[:3] * np.sign(weights[:3]), abs=0.01)
    assert (np.abs(gradient[3:]) <= penalties[3:]).all()


def test_compiled_rules_match_fitted_rules_on_edge_cases(spark):
    model = quality_classifier.train(
        create_corpus_df(spark, TRAINING_ROWS),
        create_df(spark, SCHEMAS["labels"], LABELS),
    )
    unseen_docs = [(1, generate_prose(101)), (2, generate_low_quality_text(102))]
    rows = quality_classifier.with_quality(
        create_corpus_df(spark, [*unseen_docs, *EDGE_CASE_DOCUMENTS]), model
    ).collect()
    features = build_feature_matrix(
        compute_text_counts(pa.array([row.text for row in rows]))
    )
    margins = model.intercept + sum(
        weight * rule.holds(features) for rule, weight in model.weights.items()
    )
    assert [row.score for row in rows] == pytest.approx(sigmoid(margins))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 2 and 0 < len(model.weights) < 5
    assert {row.doc_id: row.predicted for row in rows if row.doc_id in (1, 2)} == {
        1: 1,
        2: 0,
    }


@pytest.mark.parametrize(
    "labels, predicted", [([], 1), ([(1, 1), (2, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_single_class_or_empty_labels_give_constant_prediction(
    spark, labels, predicted
):
    model = quality_classifier.train(
        create_corpus_df(spark, TRAINING_ROWS),
        create_df(spark, SCHEMAS["labels"], labels),
    )
    assert to_multiset(
        quality_classifier.with_quality(create_corpus_df(spark, TRAINING_ROWS), model),
        "predicted",
    ) == {(predicted,): 80}


def test_classifier_held_out_accuracy(spark, data_root):
    true_labels = dict(
        read_stored_rows(data_root / "sf0.1", "labels", "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.93 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]


def test_classifier_training_excludes_held_out_labels(spark, tmp_path):
    held_out_labels = [
        label for label in LABELS if zlib.crc32(str(label[0]).encode()) % 5 == 0
    ]
    data_dir = write_corpus_folder(
        tmp_path,
        documents=[(*row, None, None, None) for row in TRAINING_ROWS],
        labels=held_out_labels,
    )
    assert to_multiset(queries.quality_scores(spark, data_dir), "score") == {(0.5,): 80}


def test_quality_flags_on_edge_cases_and_at_thresholds(spark):
    forest = quality_rules.train(
        create_corpus_df(spark, TRAINING_ROWS),
        create_df(spark, SCHEMAS["labels"], LABELS),
    )
    repeated_passage = f"{generate_prose(103, 25)} {generate_prose(103, 25)} "
    cases = {
        generate_prose(104, 49): (True, False),
        generate_prose(104, 50): (False, True),
        repeated_passage + generate_prose(105, 50): (False, True),
        repeated_passage + generate_prose(105, 49): (True, False),
        generate_low_quality_text(106): (False, False),
        None: (True, False),
    }
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(cases)]
    flagged_df = quality_rules.with_quality_flags(
        create_corpus_df(spark, documents), forest
    )
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in documents)
    assert to_multiset(flagged_df, "doc_id", *REPORTED_COUNTS) == expected
    assert {
        row.text: (row.base_failed, row.kept)
        for row in flagged_df.collect()
        if row.text in cases
    } == cases


def test_boosted_trees_held_out_accuracy(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    forest = quality_rules.train(docs_df, labels_df.filter("doc_id % 4 > 0"))
    flagged_df = quality_rules.with_quality_flags(docs_df, forest).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    assert (
        flagged_df.agg(avg(expr("int((score >= 0.5) = (quality = 1))"))).first()[0]
        >= 0.93
    )


def test_quality_flags_on_sample_corpus(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    assert 0.7 < sum(row.kept for row in rows) / len(rows) < 0.9
