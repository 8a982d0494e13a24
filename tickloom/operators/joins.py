"""Skew-tolerant joins that spread a hot key across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle and
nothing downstream relies on the join's partitioning. Grouping a side by the join key just before the join violates
the first condition, and grouping by that key afterwards violates the second; all rows of a hot key then land in one
task. These lookups wrap the key in an identity expression at both points, at the cost of reshuffling the grouped side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from tickloom.functions.numbers import all_of

SALTS_PER_CORE = 4


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which should have at most a few rows per key. Null keys never match."""
    opaque_keys = {name: _hide_partitioning(name) for name in keys}
    return df.join(lookup.withColumns(opaque_keys), list(keys), how).withColumns(
        opaque_keys
    )


def salted_join(df: DataFrame, other: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Perform a salted inner join, for a few hot keys that have many rows on both sides.

    AQE detects skew from a task's input size, so it misses a small input that produces a large output. ``df`` is
    spread across all cores by hashing ``salt_by``, and ``other`` is replicated to each salt that occurs for its key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(SALTS_PER_CORE * parallelism))
    )
    replicated = salted.select(key, "_salt").distinct().join(other, key)
    return (
        salted.repartition(parallelism, key, "_salt")
        .join(replicated, [key, "_salt"])
        .drop("_salt")
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return _filter_by_keys(df, other, keys, nulls_match, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return _filter_by_keys(df, other, keys, nulls_match, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool, how: str
) -> DataFrame:
    other_keys = (
        other.select(*keys)
        .distinct()
        .select(*[_hide_partitioning(key).alias(f"_other_{key}") for key in keys])
    )
    key_pairs = [(col(key), col(f"_other_{key}")) for key in keys]
    join_condition = all_of(
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    )
    return df.join(other_keys, join_condition, how)


def _hide_partitioning(column: str) -> Column:
    """Wrap a column in an identity expression that Spark cannot match to an existing partitioning."""
    return greatest(column, column)
