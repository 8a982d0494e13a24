"""Helpers to read documents, build document keys and join per-document results back to the input rows.

Operators compute results on narrow rows that hold only the document key. The text is joined once, at the end.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    translate,
    xxhash64,
)

from tickloom.operators.ordered import before, running_window
from tickloom.runtime import broadcast_if_small, write_and_reread

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Keys sort by id, nulls last."""
    return F.struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid a collision with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left-join the two-column (key, value) ``lookup`` table on ``join_key`` and add its value as column ``name``.

    Unmatched rows get null. The lookup is broadcast if its measured size is small, which avoids shuffling ``df``.
    A larger lookup uses a shuffle join in which Spark can split skewed partitions.
    """
    left_key, right_key, value_column = (
        unique_column_name(df, f"{name}_{suffix}")
        for suffix in ("key", "lookup_key", "value")
    )
    materialized_df = broadcast_if_small(
        write_and_reread(lookup.toDF(right_key, value_column))
    )
    joined_df = df.withColumn(left_key, join_key).join(
        materialized_df, col(left_key) == col(right_key), "left"
    )
    return joined_df.withColumn(name, col(value_column)).drop(
        left_key, right_key, value_column
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge rows of ``key``, ``start`` and exclusive ``stop`` into sorted, disjoint ``spans`` per key.

    Overlapping and adjacent spans are merged. Each key is one document, so its spans are bounded by the text length.
    """
    window = Window.partitionBy("key").orderBy("start", "stop")
    has_gap = col("start") > F.max("stop").over(before(window))
    numbered_df = spans.withColumn("apart", has_gap).withColumn(
        "run", count_if("apart").over(running_window(window))
    )
    merged_df = numbered_df.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged_df.groupBy("key").agg(
        sort_array(collect_list(F.struct("start", "stop"))).alias("spans")
    )


def covered_length(spans: Column | str) -> Column:
    """Return the total length of disjoint ``spans``, or 0 for null input."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(
            spans, zero, lambda total, span: total + span["stop"] - span["start"]
        ),
        zero,
    )
