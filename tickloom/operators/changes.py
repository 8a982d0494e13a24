"""Diffs and unions of DataFrames that may contain duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the new count minus the old as ``copies_change``."""
    deltas = new.withColumn("copies_change", lit(1)).unionByName(
        old.withColumn("copies_change", lit(-1))
    )
    net_changes = deltas.groupBy(*new.columns).agg(
        F.sum("copies_change").alias("copies_change")
    )
    return net_changes.filter(col("copies_change") != 0)
