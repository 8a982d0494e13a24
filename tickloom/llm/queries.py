"""Corpus operators configured with production parameters to run against a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from tickloom.llm import (
    decontamination,
    language_id,
    line_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    tokenization,
    url_filter,
    warc,
)
from tickloom.llm.documents import read_table
from tickloom.runtime import new_scratch_path

NUM_SHARDS = 8
URL_RULES = [
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
]


def piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    model = tokenization.load_model()
    encoded = tokenization.encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), model
    )
    return tokenization.decode(encoded, model, text_column="decoded").select(
        "doc_id",
        "token_ids",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of nearly equal byte size."""
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and return the record metadata read back for each page."""
    archive_dir = new_scratch_path(spark)
    warc.write_archive(read_table(spark, sf_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archive(spark, archive_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(1, folds=3)
    )
    model = language_id.train(documents.filter(~col("held_out")))
    return language_id.with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = quality_classifier.train(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = quality_classifier.with_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the monotonic tree ensemble."""
    documents = read_table(spark, sf_dir, "documents")
    forest = quality_rules.train(documents, read_table(spark, sf_dir, "labels"))
    flagged = quality_rules.with_quality_flags(documents, forest)
    return flagged.select(
        "doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept", "score"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host and path, and whether the longest matching rule allows or blocks it."""
    result = url_filter.apply_url_rules(
        read_table(spark, sf_dir, "pages"), url_filter.create_rules_df(spark, URL_RULES)
    )
    return result.select("page_id", "host", "path", "rule", "verdict")


def _in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
