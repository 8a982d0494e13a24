"""Count and ratio text features, and labelled training samples for the quality models.

Words are split on ASCII whitespace and compared exactly. Null text is treated as empty.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tickloom.llm.documents import WORD_PATTERN
from tickloom.llm.texts import (
    Tokens,
    byte_class,
    flatten_bytes,
    offsets_to_parent_indices,
    sliced_udf,
    translate,
)
from tickloom.operators.joins import semi_join
from tickloom.operators.ranking import first_per_key
from tickloom.runtime import write_and_reread

MAX_TRAINING_ROWS = 30_000
REPEAT_WINDOW_WORDS = 3

WORD_BYTES = byte_class(WORD_PATTERN.encode())
# Lookup tables for the byte-level counts. A code point is counted once, at its leading byte.
BYTE_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"!"),
    "n_stops": byte_class(rb"[.?]"),
}
# Maps each ratio feature to its (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ["n_words", *RATIOS]


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return exact per-text counts, keyed by name.

    In addition to ``BYTE_COUNTS``: ``n_words``; ``n_lines``, non-blank lines; ``n_dup_lines``, non-blank lines that
    duplicate an earlier one; ``n_echoes``, words equal to the previous word; and ``n_repeat_words``, words covered by
    any occurrence of a word trigram that appears more than once in the text.
    """
    data, offsets = flatten_bytes(texts)
    words = Tokens.split(data, offsets, translate(data, WORD_BYTES))
    lines = Tokens.split(data, offsets, data != 10)
    counts = {
        name: _count_matches_per_text(translate(data, table), offsets)
        for name, table in BYTE_COUNTS.items()
    }
    return counts | _word_counts(words) | _line_counts(lines)


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and ``FEATURES`` as columns. Ratios with a zero denominator are 0."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack([counts["n_words"], *ratios])


def features(text: Column | str) -> Column:
    """Compute the ``FEATURES`` of a text as a struct of doubles."""

    def compute_features(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            list(build_feature_matrix(compute_text_counts(texts)).T), FEATURES
        )

    return sliced_udf(
        compute_features, ", ".join(f"{name} double" for name in FEATURES)
    )(text)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for up to ``max_rows`` labelled documents, sampled by smallest id hash.

    Rows with a null id or a label other than 0 or 1 are excluded. Duplicate ids are reduced to one row by averaging
    their labels and keeping the text with the smallest hash.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    numeric_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = write_and_reread(
        semi_join(valid_labels, texts, ["id"])
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    with_features = texts.join(broadcast(sampled_labels), "id").select(
        "id",
        "label",
        xxhash64("text").alias("text_hash"),
        features("text").alias("features"),
    )
    sample = (
        first_per_key(with_features, ["id"], ["text_hash"])
        .select("id", "label", "features.*")
        .toArrow()
        .sort_by("id")
    )
    return (
        np.column_stack([sample[name].to_numpy() for name in FEATURES]),
        sample["label"].to_numpy(),
    )


def _count_matches_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bounds = offsets.tolist()
    return np.array(
        [np.count_nonzero(mask[start:stop]) for start, stop in zip(bounds, bounds[1:])],
        np.int64,
    )


def _word_counts(words: Tokens) -> dict[str, np.ndarray]:
    ids = words.ids
    text_indices = offsets_to_parent_indices(words.offsets)
    max_shift = REPEAT_WINDOW_WORDS - 1
    repeats_previous = (ids[1:] == ids[:-1]) & (text_indices[1:] == text_indices[:-1])
    # Seed n-gram ids with the text index, then extend one word at a time, keeping only n-grams that have a duplicate.
    starts = np.flatnonzero(text_indices[max_shift:] == text_indices[:-max_shift])
    ngram_ids = text_indices[starts]
    for shift in range(REPEAT_WINDOW_WORDS):
        ngram_ids = _factorize(ngram_ids * len(words.vocabulary) + ids[starts + shift])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_repeated_ngram = np.zeros(len(ids), bool)
    for shift in range(REPEAT_WINDOW_WORDS):
        in_repeated_ngram[starts + shift] = True
    return {
        "n_words": words.counts,
        "n_echoes": np.bincount(
            text_indices[1:][repeats_previous], minlength=len(words.counts)
        ),
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_ngram], minlength=len(words.counts)
        ),
    }


def _line_counts(lines: Tokens) -> dict[str, np.ndarray]:
    has_word = pc.match_substring_regex(
        lines.vocabulary, WORD_PATTERN.removesuffix("+")
    ).to_numpy(False)[lines.ids]
    ids = lines.ids[has_word]
    text_indices = offsets_to_parent_indices(lines.offsets)[has_word]
    _, first_indices = np.unique(
        text_indices * len(lines.vocabulary) + ids, return_index=True
    )
    n_lines, n_distinct = (
        np.bincount(indices, minlength=len(lines.counts))
        for indices in (text_indices, text_indices[first_indices])
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
