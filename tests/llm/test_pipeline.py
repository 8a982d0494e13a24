"""End-to-end tests of the five pipeline stages on synthetic data, edge cases and empty tables."""

import inspect
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    generate_low_quality_text,
    with_conflicting_columns,
    write_corpus_folder,
)
from tests.support import to_multiset
from tickloom.llm import queries, tokenization
from tickloom.llm.documents import read_table
from tickloom.runtime import write_and_reread

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}
FOOTER = generate_prose(200, 36)
SYNTHETIC_TEXTS = {
    **{
        doc_id: (
            generate_prose(doc_id + 10)
            if doc_id % 4
            else generate_low_quality_text(doc_id + 10)
        )
        for doc_id in range(60)
    },
    100: f"{generate_prose(201)}\n{FOOTER}",
    101: f"{generate_prose(202)}\n{FOOTER}",
    102: generate_prose(201),
    103: generate_prose(203, 3000, 3000),
    104: generate_prose(203, 3000, 3000) + " more",
    105: f"{generate_prose(204)} {generate_prose(205, 20)}",
}


def to_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)]
    benchmark = [(1, generate_prose(205, 40))]
    data_dir = write_corpus_folder(
        tmp_path,
        documents=to_document_rows(SYNTHETIC_TEXTS.items()),
        labels=labels,
        benchmark=benchmark,
    )
    docs_df, remaining_ids, dropped_ids_by_stage = (
        read_table(spark, data_dir, "documents"),
        set(SYNTHETIC_TEXTS),
        [],
    )
    schema = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = write_and_reread(stage(spark, docs_df, data_dir))
        dropped_ids_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_ids_by_stage[-1]
    assert dropped_ids_by_stage == [set(range(0, 60, 4)), {102}, {104}, {105}, set()]

    result_df = tokenization.decode(
        corpus_pipeline.run(spark, data_dir), tokenization.load_model()
    )
    expected_texts = SYNTHETIC_TEXTS | {101: generate_prose(202)}
    assert to_multiset(result_df, "doc_id", "text", "n_chars") == Counter(
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id in remaining_ids
    )


@pytest.mark.parametrize(
    "name, rows_lost",
    [
        ("quality_classifier", 0),
        ("line_dedup", 1),
        ("simhash_near_dedup", 7),
        ("benchmark_decontamination", 0),
        ("sentencepiece", 0),
    ],
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, name, rows_lost
):
    data_dir = write_corpus_folder(
        tmp_path, documents=to_document_rows(EDGE_CASE_DOCUMENTS)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        with_conflicting_columns(read_table(spark, data_dir, "documents")),
        data_dir,
    )
    assert result_df.columns[:5] == corpus_pipeline.DOCUMENT_COLUMNS
    assert len(result_df.collect()) == len(EDGE_CASE_DOCUMENTS) - rows_lost


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus_folder(tmp_path)).collect() == []
