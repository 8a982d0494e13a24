"""Compact the small files produced by appends without changing the data.

Compacted files are committed like any other write, so an interrupted run never loses or duplicates rows. Superseded
files remain until retention cleanup removes the directories listed by :meth:`Warehouse.unused_folders`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    input_file_name,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tickloom.runtime import broadcast_if_small, materialize
from tickloom.warehouse.spec import quote_name
from tickloom.warehouse.table import Table

ROWS_PER_FILE = 1_000_000


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Rewrite date partitions with oversized or too many files and return the number of partitions rewritten.

    A partition of ``n`` rows may have up to ``1 + 2n / rows_per_file`` files. A table without date partitioning is
    treated as a single partition. Partitions within the limits are skipped, so compaction is idempotent.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row")
    target_files = F.sum("count") / rows_per_file
    needs_compaction = (F.max("count") > rows_per_file) | (
        count("*") > 1 + 2 * target_files
    )
    stats_df = (
        _files(table)
        .groupBy("_period")
        .agg(ceil(target_files).alias("_shares"), needs_compaction.alias("untidy"))
    )
    # The plan has at most one row per date partition, so it is safe to collect and broadcast.
    plan_df = materialize(stats_df.filter("untidy").drop("untidy"))
    bucket_counts = dict(plan_df.collect())
    if bucket_counts:
        periods = list(bucket_counts) if table.spec.period else None
        source_df = table.read(periods).withColumn("_file", input_file_name())
        joined_df = source_df.join(
            broadcast(plan_df), _period(table).eqNullSafe(col("_period"))
        )
        # Even with skewed hash buckets, splitting each at rows_per_file keeps the file count within the limit.
        bucket = pmod(
            xxhash64("_file", *map(quote_name, table.spec.columns)), "_shares"
        )
        table.replace_files(
            joined_df.repartition(sum(bucket_counts.values()), "_period", bucket),
            periods,
            rows_per_file,
        )
    return len(bucket_counts)


def with_file_numbers(table: Table) -> DataFrame:
    """Return the table's rows with ``file_no``, the 1-based index of each row's file within its date partition."""
    file_no = row_number().over(Window.partitionBy("_period").orderBy("_file"))
    file_numbers_df = broadcast_if_small(
        materialize(_files(table).select("_file", file_no.alias("file_no")))
    )
    return (
        table.read()
        .withColumn("_file", input_file_name())
        .join(file_numbers_df, "_file")
        .drop("_file")
    )


def _files(table: Table) -> DataFrame:
    """Return each data file with its date partition and row ``count``."""
    row_locations_df = table.read().select(
        _period(table).alias("_period"), input_file_name().alias("_file")
    )
    return row_locations_df.groupBy("_period", "_file").count()


def _period(table: Table) -> Column:
    return (table.spec.period.value() if table.spec.period else lit(None)).cast(
        "string"
    )
