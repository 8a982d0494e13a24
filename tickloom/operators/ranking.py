"""Select the first, last or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_column``.

    For ``n`` below 1000, Spark applies the limit to each input partition before the shuffle, so key skew is not a
    concern.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key, treating nulls as largest."""
    return top_n_per_key(
        df, keys, [asc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key, treating nulls as smallest."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")
