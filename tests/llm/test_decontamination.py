"""Test the prefix-filtered join against a brute-force lookup of every n-gram in every document."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    create_corpus_df,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from tickloom import runtime
from tickloom.llm import decontamination, queries
from tickloom.llm.decontamination import MatchConfig


def split_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(
    documents: list[tuple], benchmark: list[tuple]
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in documents:
        words = split_words(text)
        spans = (
            range(start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        matched_spans = [
            span for span in spans if words[span.start : span.stop] in item_ids_by_ngram
        ]
        item_ids = set().union(
            *[
                item_ids_by_ngram[words[span.start : span.stop]]
                for span in matched_spans
            ]
        ) - {None}
        results.append(
            (
                doc_id,
                len(words),
                frozenset().union(*matched_spans),
                tuple(sorted(item_ids)),
            )
        )
    return results


def get_matched_word_positions(row) -> frozenset:
    return frozenset(
        position for start, stop in row.spans for position in range(start, stop)
    )


PASSAGE = generate_prose(50, 30, 30).split()
BENCHMARK = [
    (9, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[15:])),
    (10, "two"),
    (11, "Ünï ÜNÏ"),
    (12, "go " * 12),
    (13, "a b c d e f g"),
    (None, generate_prose(4, 10)),
    (14, generate_prose(2, 11)),
    (15, None),
    (16, "?!"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, " ".join(PASSAGE).upper()),
    (2, generate_prose(51) + " " + ",\n".join(PASSAGE[3:13])),
    (3, " ".join(PASSAGE[3:12]) + " " + generate_prose(52)),
    (4, " ".join([*PASSAGE[:14], "changed", *PASSAGE[15:]])),
    (5, "go " * 9),
    (6, "go " * 25 + "two"),
    (7, "a b c d"),
    (8, "e f g"),
    (9, "c d e f g a_b-c d e f g"),
    (10, generate_prose(53, 100_000) + " " + " ".join(PASSAGE[-10:])),
]


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_matches_reference_on_edge_cases(spark, monkeypatch, settings, huge_benchmark):
    documents = DOCUMENTS
    if huge_benchmark:
        # Saturate the filter so that every shingle passes, and disable broadcast joins.
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
        monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        documents = [row for row in DOCUMENTS if len(row[1] or "") < 50_000]
    benchmark_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["benchmark"], BENCHMARK)
    )
    rows = decontamination.find_contamination(
        create_corpus_df(spark, documents), benchmark_df
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, get_matched_word_positions(row), tuple(row.item_ids))
        for row in rows
    )
    assert actual == Counter(reference_contamination(documents, BENCHMARK))
    assert all(row.n_hit == len(get_matched_word_positions(row)) for row in rows)


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = create_corpus_df(spark, DOCUMENTS)
    clean_df = decontamination.drop_contaminated(
        docs_df, create_df(spark, SCHEMAS["benchmark"], BENCHMARK)
    )
    expected = [
        row
        for row, (_, _, hits, _) in zip(
            DOCUMENTS, reference_contamination(DOCUMENTS, BENCHMARK)
        )
        if not hits
    ]
    assert (clean_df.columns, to_multiset(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        Counter(expected),
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = decontamination.find_contamination(
        create_corpus_df(spark, [(1, "a b")]),
        create_df(spark, SCHEMAS["benchmark"], []),
    )
    assert [tuple(row) for row in result_df.collect()] == [(1, 2, 0, [], [])]


def test_partial_containment_finds_all_matches(spark):
    rng = random.Random(7)
    config = MatchConfig(window_words=8, shingle_words=2, min_containment=0.7)
    items, texts = (
        [tuple(rng.choices("abcde", k=size)) for _ in range(count)]
        for size, count in ((12, 9), (60, 60))
    )
    windows = {item[start : start + 8] for item in items for start in range(5)}

    def is_match(doc_window: tuple) -> bool:
        overlap_counts = (
            sum(doc_window[i : i + 2] == window[i : i + 2] for i in range(7))
            for window in windows
        )
        return max(overlap_counts) >= math.ceil(0.7 * 7)

    expected = [
        {
            i + offset
            for i in range(53)
            if is_match(text[i : i + 8])
            for offset in range(8)
        }
        for text in texts
    ]
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items))
    )
    result_df = decontamination.find_contamination(
        create_corpus_df(spark, enumerate(map(" ".join, texts))), benchmark_df, config
    )
    assert [
        get_matched_word_positions(row) for row in result_df.orderBy("doc_id").collect()
    ] == expected
    assert 5 < sum(map(bool, expected)) < 55


@pytest.mark.parametrize(
    "min_containment, hits", [(1.0, [30, 0, 0, 7, 0]), (0.8, [30, 30, 0, 7, 0])]
)
def test_matches_whole_items_when_window_size_is_none(spark, min_containment, hits):
    texts = [
        " ".join(["before", *PASSAGE, "after"]),
        " ".join([*PASSAGE[:14], "changed", *PASSAGE[15:]]),
        " ".join([*PASSAGE[:20], generate_prose(54)]),
        "c d e f g a b c d e f g",
        None,
    ]
    benchmark_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        [(1, " ".join(PASSAGE)), (2, "a b c d e f g"), (3, None), (4, "")],
    )
    config = MatchConfig(window_words=None, min_containment=min_containment)
    result_df = decontamination.find_contamination(
        create_corpus_df(spark, enumerate(texts)), benchmark_df, config
    )
    assert [row.n_hit for row in result_df.orderBy("doc_id").collect()] == hits


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        documents, read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )

    def hash_item_ids(item_ids: tuple) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (doc_id, n_words, len(hits), len(item_ids), hash_item_ids(item_ids), bool(hits))
        for doc_id, n_words, hits, item_ids in reference_rows
    ]
    assert to_multiset(queries.benchmark_overlap(spark, sample_dir)) == Counter(
        expected
    )
    assert any(row[-1] for row in expected)
