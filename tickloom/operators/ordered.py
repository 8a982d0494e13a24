"""Ordered window operations that stay parallel under key skew.

A window sends all rows of a key to one task. That works for regular keys but does not scale to hot keys such as a
bot session or a guest account. :func:`apply_with_skew_handling` isolates the hot keys. :class:`Timeline` splits them
into evenly sized buckets and processes them in two stages: within each bucket, then across the buckets' boundary rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tickloom.runtime import broadcast_if_small, materialize

HOT_KEY_THRESHOLD = 50_000


def running_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with an unbounded frame. Keeping its ordering lets it share a pass with running aggregates."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def global_running_window(order_by: Column | str) -> WindowSpec:
    """Return an unpartitioned running window. Use only on DataFrames with at most one row per date."""
    return running_window(Window.orderBy(order_by))


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply ``transform(df, split)``, with ``split`` true for keys with over ``threshold`` rows and false otherwise."""
    hot_keys = materialize(
        df.groupBy(col(key).alias("_busy"))
        .count()
        .filter(col("count") > threshold)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return transform(df, False)
    hot_keys = broadcast_if_small(hot_keys)
    join_condition = col(key).eqNullSafe(col("_busy"))
    regular_result = transform(df.join(hot_keys, join_condition, "left_anti"), False)
    return regular_result.unionByName(
        transform(df.join(hot_keys, join_condition, "left_semi"), True)
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order``, which must be unique within each key.

    With ``split``, the input must first pass through :meth:`cut`. For any key, a task then processes at most the
    rows of one bucket, or the two boundary rows of every bucket.
    """

    keys: Sequence[str]
    order: Sequence[str]
    split: bool = False

    def cut(self, df: DataFrame, key: str) -> DataFrame:
        """Range-partition by ``key`` and the sort order, and add the partition id as the bucket column ``_cell``.

        Buckets are evenly sized regardless of how rows are distributed over time. ``key`` is the first of the
        timeline's keys. Rows may still be exploded on the remaining keys afterwards.
        """
        if not self.split:
            return df
        return df.repartitionByRange(key, *self.order).withColumn(
            "_cell", spark_partition_id()
        )

    def with_previous(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add the previous row's ``column`` as ``output_column``; null for a key's first row."""
        return self._with_neighbour(df, lag(column), output_column, edge="_opens")

    def with_next(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the next row's ``column`` as ``output_column``; null for a key's last row."""
        return self._with_neighbour(df, lead(column), output_column, edge="_closes")

    def with_number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the 1-based row number within each key as ``output_column``."""
        if not self.split:
            return df.withColumn(
                output_column, row_number().over(self._within()).cast("bigint")
            )
        prior_row_count = F.sum(when(col("_closes"), col("_place"))).over(
            before(self._along_edges())
        )
        offset = first(coalesce("_earlier", lit(0))).over(
            running_window(self._within("_cell"))
        )
        with_counts = self._with_places(df).withColumn("_earlier", prior_row_count)
        return with_counts.select(
            *df.columns, (offset + col("_place")).alias(output_column)
        )

    def _with_neighbour(
        self, df: DataFrame, shift: Column, output_column: str, edge: str
    ) -> DataFrame:
        if not self.split:
            return df.withColumn(output_column, shift.over(self._within()))
        shifted = self._with_places(df).withColumn(
            "_inside", shift.over(self._within("_cell"))
        )
        neighbour = when(col(edge), shift.over(self._along_edges())).otherwise(
            col("_inside")
        )
        return shifted.select(*df.columns, neighbour.alias(output_column))

    def _with_places(self, df: DataFrame) -> DataFrame:
        window = self._within("_cell")
        ranked = df.withColumns(
            {
                "_place": row_number().over(window),
                "_closes": lead("_cell").over(window).isNull(),
            }
        )
        return ranked.withColumn("_opens", col("_place") == 1)

    def _within(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _along_edges(self) -> WindowSpec:
        """Return a per-key window over each bucket's first and last rows. Interior rows stay partitioned by bucket."""
        interior_bucket = when(~col("_opens") & ~col("_closes"), col("_cell"))
        return Window.partitionBy(*self.keys, interior_bucket).orderBy(
            "_cell", "_place"
        )
