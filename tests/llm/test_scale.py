"""Test the physical plans and non-broadcast fallbacks that corpus operators rely on for large, skewed data."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when, xxhash64

import corpus_pipeline
from tests.llm.support import generate_prose, write_corpus_folder
from tests.support import to_multiset
from tickloom import runtime
from tickloom.llm import language_id, line_dedup, queries
from tickloom.llm.documents import read_table, with_lookup
from tickloom.llm.texts import iter_bounded_slices


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of every Parquet write."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.fixture
def nothing_fits_a_broadcast(settings, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


def test_slices_are_bounded_and_cover_all_rows():
    texts = pa.array(["aaa", None, "bbbb", "c" * 50, "", "d"])
    assert list(iter_bounded_slices(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.url_verdicts])
def test_line_and_url_filters_avoid_python_udfs_and_nested_loop_joins(
    spark, sample_dir, plans, query
):
    plans.append(get_physical_plan(query(spark, sample_dir)))
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )


def test_near_duplicate_search_uses_only_equi_joins(spark, sample_dir, plans):
    plans.append(get_physical_plan(queries.simhash_groups(spark, sample_dir)))
    assert len(plans) > 2 and not re.search("NestedLoop|Cartesian", "".join(plans))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.tokenize]
)
def test_scoring_and_encoding_run_in_one_pass_without_shuffle(spark, sample_dir, stage):
    plan = get_physical_plan(
        stage(spark, read_table(spark, sample_dir, "documents"), sample_dir)
    )
    assert (plan.count("on_slices("), plan.count("Exchange")) == (1, 0)


def test_lookup_on_hot_key_uses_skew_join(spark, nothing_fits_a_broadcast):
    df = spark.range(150_000, numPartitions=8).withColumn("payload", xxhash64("id"))
    join_key = struct(when(col("id") % 3 > 0, col("id")).alias("id"))
    result_df = with_lookup(
        df, join_key, df.select(join_key, lit(1)).distinct(), "value"
    ).agg(F.sum("value"), F.max("payload"))
    assert result_df.collect()[0][0] == 150_000
    assert "skew=true" in get_physical_plan(result_df)


def test_line_dedup_keeps_one_copy_of_frequent_lines(spark, nothing_fits_a_broadcast):
    footer = when(col("id") % 3 == 0, "\na\nb\nc").otherwise("")
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), concat("id", footer).alias("text")
    )
    assert to_multiset(
        line_dedup.remove_repeated_lines(docs_df), "n_removed_lines"
    ) == {(3,): 9_999, (0,): 20_001}


def test_all_stages_handle_invalid_utf8(spark, tmp_path):
    data_dir = write_corpus_folder(
        tmp_path,
        documents=[(1, generate_prose(1), "aa", None, None)],
        benchmark=[(1, generate_prose(2))],
    )
    # Deliberately append an invalid UTF-8 byte.
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "text", concat("text", lit(b"\xff").cast("string"))
    )
    assert to_multiset(
        language_id.with_language(docs_df, language_id.train(docs_df)), "lang_pred"
    ) == {("aa",): 1}
    for _, stage in corpus_pipeline.STAGES:
        docs_df = runtime.write_and_reread(stage(spark, docs_df, data_dir))
    assert docs_df.where("n_tokens > 0").count() == 1
