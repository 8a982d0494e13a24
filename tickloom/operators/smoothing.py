"""Exponential moving averages computed with window sums, without Python UDFs or collecting a series into an array.

The recurrence ``s = s + w * (x - s)`` is linear, so it can be expressed as a running sum of values weighted by their
decay up to a fixed later row. The weights would underflow on a long series, so each series is split into blocks.
The carry-over from earlier blocks is computed from their final sums only.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lag,
    lit,
    row_number,
    when,
)

from tickloom.operators.ordered import before, running_window

# The default block size is the number of rows it takes the fastest-decaying average to reach this decay factor.
MIN_DECAY = 1e-100


class ExponentialAverage(NamedTuple):
    """An EMA of ``column`` with smoothing factor ``weight``, seeded with its first value. Allows only leading nulls."""

    column: str
    weight: float


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    averages: Mapping[str, ExponentialAverage],
    block_rows: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``averages``, partitioned by ``keys`` and ordered by the unique ``order_column``."""
    decays = {name: 1 - average.weight for name, average in averages.items()}
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError("Weights must lie between 0 and 1")
    block_rows = block_rows or math.ceil(math.log(MIN_DECAY, min(decays.values())))
    series_window = Window.partitionBy(*keys).orderBy(order_column)
    block_window = running_window(
        Window.partitionBy(*keys, "_block").orderBy(order_column)
    )

    def weighted_value(average: ExponentialAverage) -> Column:
        return col(average.column) * when(
            lag(average.column).over(series_window).isNull(), 1
        ).otherwise(average.weight)

    def decay_to_block_end(name: str) -> Column:
        return F.pow(decays[name], "_rows_left")

    def compute_ema(name: str) -> Column:
        block_sums = collect_list(when(col("_rows_left") == 0, col(name))).over(
            before(series_window)
        )
        carry_over = aggregate(
            block_sums,
            lit(0.0),
            lambda acc, block_sum: (acc + block_sum) * decays[name] ** block_rows,
        )
        return (col(name) + carry_over) / decay_to_block_end(name)

    row_index = row_number().over(series_window) - 1
    block_columns = {
        "_block": floor(row_index / block_rows),
        "_rows_left": block_rows - 1 - row_index % block_rows,
    }
    weighted_df = df.withColumns(
        block_columns
        | {name: weighted_value(average) for name, average in averages.items()}
    )
    running_sums_df = weighted_df.withColumns(
        {
            name: F.sum(col(name) * decay_to_block_end(name)).over(block_window)
            for name in averages
        }
    )
    return running_sums_df.select(
        *df.columns, *[compute_ema(name).alias(name) for name in averages]
    )
