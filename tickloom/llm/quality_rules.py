"""Document quality filtering with two fixed rules and monotone boosted trees over document statistics.

The fixed rules reject texts that are too short or too repetitive. The trees classify the rest, with monotone
constraints that make them safe to use as filters: more symbols, capitals, exclamation marks or repetition can never
increase a text's score.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.boosting import Forest, BoostingParams, fit_forest
from tickloom.llm.documents import with_struct_fields
from tickloom.llm.text_statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    compute_text_counts,
    build_feature_matrix,
    sample_labelled_documents,
)
from tickloom.llm.texts import sliced_udf

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5
REPORTED_COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
# The score must be non-increasing in each of these features.
MONOTONE_CONSTRAINTS = dict.fromkeys(
    [
        "symbols_per_word",
        "exclamations_per_word",
        "capital_share",
        "echo_share",
        "repeat_share",
        "dup_line_share",
    ],
    -1,
)


def train(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees on at most ``max_rows`` labelled documents, where label 1 marks a document to keep.

    ``monotone_constraints`` maps feature names to 1 (non-decreasing score) or -1 (non-increasing score). With no
    labels, every text scores 0.5, so only the fixed rules reject documents.
    """
    if unknown_features := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"Not among the features: {sorted(unknown_features)}")
    feature_matrix, targets = sample_labelled_documents(
        documents, labels, id_column, text_column, label_column, max_rows
    )
    return fit_forest(
        feature_matrix,
        targets,
        boosting_params,
        [monotone_constraints.get(name, 0) for name in FEATURES],
    )


def with_quality_flags(
    documents: DataFrame,
    forest: Forest,
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` columns, the model ``score``, ``base_failed`` and ``kept``, without a shuffle.

    ``base_failed`` is true if a text has fewer than ``min_words`` words (including null and empty texts), or more
    than ``max_repeat_percent`` of its words in repeated windows. Other texts are ``kept`` if they score at least
    ``min_score``.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        counts = compute_text_counts(texts)
        columns = [
            *(counts[name] for name in REPORTED_COUNTS),
            forest.probabilities(build_feature_matrix(counts)),
        ]
        return pa.StructArray.from_arrays(columns, [*REPORTED_COUNTS, "score"])

    schema = ", ".join(
        [*(f"{name} bigint" for name in REPORTED_COUNTS), "score double"]
    )
    scored = with_struct_fields(documents, sliced_udf(score_texts, schema)(text_column))
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= min_score)}
    )
