"""Moving means and standard deviations over a fixed number of rows.

Spark recomputes a sliding frame from scratch for every row. Here each row first aggregates a short trailing run, and
the full window then combines a few such runs: about ``2 * sqrt(n)`` operations instead of ``n``. Nothing is
subtracted from a running total, so an outlier affects only the windows that contain it.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, sqrt


class MovingStatistic(NamedTuple):
    """The mean or sample standard deviation of the last ``size`` values of ``column``; null if any is missing."""

    statistic: Literal["mean", "stddev"]
    column: str
    size: int

    @property
    def run_size(self) -> int:
        """The largest divisor of ``size`` that does not exceed its square root."""
        return max(
            divisor
            for divisor in range(1, math.isqrt(self.size) + 1)
            if self.size % divisor == 0
        )


def with_moving_statistics(
    df: DataFrame, window: WindowSpec, statistics: Mapping[str, MovingStatistic]
) -> DataFrame:
    """Add one column per entry in ``statistics``, using the partitioning and ordering of ``window``."""

    def get_trailing_values(column: str, count: int, stride: int) -> list[Column]:
        return [
            col(column),
            *[lag(column, i * stride).over(window) for i in range(1, count)],
        ]

    run_columns, output_columns = {}, []
    for name, spec in statistics.items():
        values = get_trailing_values(spec.column, spec.run_size, 1)
        run_count = spec.size // spec.run_size
        run_columns[f"_{name}_mean"] = _mean(values)
        run_means = get_trailing_values(f"_{name}_mean", run_count, spec.run_size)
        if spec.statistic == "mean":
            output_columns.append(_mean(run_means).alias(name))
        else:
            run_columns[f"_{name}_squares"] = _sum_squared_deviations(values)
            within_run_squares = sum(
                get_trailing_values(f"_{name}_squares", run_count, spec.run_size)
            )
            total_squares = (
                within_run_squares + spec.run_size * _sum_squared_deviations(run_means)
            )
            output_columns.append(sqrt(total_squares / (spec.size - 1)).alias(name))
    return df.withColumns(run_columns).select(*df.columns, *output_columns)


def _mean(values: Sequence[Column]) -> Column:
    return sum(values) / len(values)


def _sum_squared_deviations(values: Sequence[Column]) -> Column:
    mean = _mean(values)
    return sum(F.pow(value - mean, 2) for value in values)
