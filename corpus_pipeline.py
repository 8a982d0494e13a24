"""From raw documents to token ids: filter by quality, remove repeats, remove benchmark leaks, and tokenize.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.

Every stage returns empty output for empty input and drops extra columns. See each operator for how it handles null
ids, null or empty text, and duplicate rows; ``lang``, ``source`` and ``n_chars`` are nullable pass-through columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from tickloom.llm import (
    decontamination,
    line_dedup,
    quality_classifier,
    simhash,
    tokenization,
)
from tickloom.llm.documents import WORD_PATTERN, read_table
from tickloom.runtime import build_session, write_and_reread

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# With Spark's 64 MB default, every Python worker would hold far more data in memory than it processes at a time.
ARROW_BATCH_BYTES = 2 << 20


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size and select only ``DOCUMENT_COLUMNS``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    return docs.select(DOCUMENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``sf_dir``. Keeps all rows if there are no labels."""
    model = quality_classifier.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    scored_df = quality_classifier.with_quality(
        _prepare_stage_input(spark, docs), model
    )
    return scored_df.filter(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans and recompute ``n_chars``. Drops documents that lose all their words."""
    deduped_df = line_dedup.remove_repeated_lines(_prepare_stage_input(spark, docs))
    is_unchanged = col("n_removed_lines") == 0
    updated_df = deduped_df.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return updated_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(_prepare_stage_input(spark, docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        _prepare_stage_input(spark, docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Both are null when ``text`` is null."""
    encoded_df = tokenization.encode(
        _prepare_stage_input(spark, docs), tokenization.load_model()
    )
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the retained rows with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the result to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result, which must not exist")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
