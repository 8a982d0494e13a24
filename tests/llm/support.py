"""Small test corpora and helpers. All texts, URLs and labels are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, assert_tables_equal, create_df
from tickloom.statements import build_statement

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "key KEY_ id count score predicted fingerprint component_id leads leads_key repeated repeated_value fields "
    "statistics n_words kept shard slot size host path rule winner token_ids occurrences place order lang_pred"
).split()


def generate_prose(seed: int, num_words: int = 120, words_per_line: int = 12) -> str:
    """Generate synthetic sentences. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve da bu ge".split()
    endings = ["", "", "", "."]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(endings)
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def generate_low_quality_text(seed: int) -> str:
    return " ".join(f"{word.upper()}!!" for word in generate_prose(seed).split())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n\n",
    "one",
    "One TWO",
    "123 !? 456",
    "a\x00b\x0bc\x0cd\x1ce\u00a0f\u2028g",
    "Ünï ÜNÏ İß 漢字 😀 e\u0301",
    "same line\r\nsame line\r\nsame line\r\nsame line\r\n",
    "x" * 30_000,
    generate_prose(1, 120_000),
]
# Covers every edge-case text, duplicate rows, one id with two different texts, and null ids.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    *[(2000, generate_prose(2))] * 3,
    (2001, generate_prose(3)),
    (2001, generate_prose(4)),
    (None, generate_prose(5)),
    (None, generate_prose(2)),
    (None, None),
    (-(2**63), generate_prose(6)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with an operator's own columns."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], lit("extra"))
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def write_corpus_folder(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_documented_sql(spark: SparkSession, query, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    assert_tables_equal(
        query(spark, data_dir).toArrow(),
        connection.sql(build_statement(query)).to_arrow_table(),
    )


def null_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
