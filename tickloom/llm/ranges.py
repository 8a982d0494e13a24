"""Range partitioning helpers for processing a DataFrame in global sort order without a single-task bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from tickloom.operators.ordered import before
from tickloom.runtime import write_and_reread


def assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a range partition id, ``cell``, that is non-decreasing along ``order_by``. Row counts are roughly balanced.

    Spark resamples the range boundaries in every job, so the result is materialised to keep later steps consistent.
    """
    return write_and_reread(
        df.repartitionByRange(*order_by).withColumn("cell", spark_partition_id())
    )


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the sum of ``value`` over the preceding rows with the same non-null ``keys``.

    ``order_by`` must be unique within a key. Each range partition is summed independently, then offset by the total
    of the preceding partitions. The offsets are broadcast with one row per partition and key, so ``keys`` must have
    bounded cardinality.
    """
    partitioned = assign_range_partitions(df, [*keys, *order_by])
    totals = partitioned.groupBy(*keys, "cell").agg(F.sum(value).alias("in_cell"))
    preceding_total = F.sum("in_cell").over(
        before(Window.partitionBy(*keys).orderBy("cell"))
    )
    offsets = totals.select(*keys, "cell", zeroifnull(preceding_total).alias("lift"))
    local_sum = F.sum(value).over(
        before(Window.partitionBy(*keys, "cell").orderBy(*order_by))
    )
    with_offsets = partitioned.join(broadcast(offsets), [*keys, "cell"])
    return with_offsets.select(
        *df.columns, (col("lift") + zeroifnull(local_sum)).alias(output_column)
    )
