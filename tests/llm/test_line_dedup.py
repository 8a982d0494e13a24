"""Test line deduplication against a sequential, single-pass reference implementation."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    null_last,
    read_stored_rows,
)
from tests.support import to_multiset
from tickloom.llm import line_dedup, queries

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines")


def reference_line_dedup(rows: list[tuple], window_lines: int = 3) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: null_last(row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")
        ]
        for indices in zip(
            *[nonblank_indices[offset:] for offset in range(window_lines)]
        ):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed_indices))
    return Counter(results[row] for row in rows)


def test_removes_duplicate_line_spans(spark):
    cases = {
        1: ("a\nb\nc\nd", "a\nb\nc\nd", 0),
        2: ("x\na\nb\nc\nd\ny", "x\ny", 4),
        3: ("a\nb\nz\nc\nd", "a\nb\nz\nc\nd", 0),
        4: ("\nb\n\nc\nd\n\nend", "\n\nend", 4),
        5: ("a\nb\nc", "", 3),
        6: ("p\nq\nr\np\nq\nr", "p\nq\nr", 3),
    }
    deduped_df = line_dedup.remove_repeated_lines(
        create_corpus_df(spark, [(doc_id, row[0]) for doc_id, row in cases.items()])
    )
    assert to_multiset(deduped_df, *RESULT_COLUMNS) == Counter(
        (doc_id, *row[1:]) for doc_id, row in cases.items()
    )


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_on_edge_cases_and_frequent_duplicates(spark, width):
    rng = random.Random(4)
    overlapping_docs = [
        (doc_id, "\n".join(rng.choices([*"abcdef", "", " "], k=rng.randrange(15))))
        for doc_id in range(200)
    ]
    long_doc = (
        3000,
        "\n".join(f"line {i % 40_000 if i % 7 else -i}" for i in range(60_000)),
    )
    rows = [*EDGE_CASE_DOCUMENTS, *overlapping_docs, long_doc]
    docs_df = create_corpus_df(spark, rows)
    deduped_df = line_dedup.remove_repeated_lines(docs_df, window_lines=width)
    assert deduped_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert to_multiset(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(rows, width)


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_line_dedup(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.deduplicated_lines(spark, sample_dir)) == expected
    assert sum(n_removed > 0 for *_, n_removed in expected) > 50
