"""Level-and-trend exponential smoothing (Holt, 1957), tuned per series by grid search.

The recurrence has no closed form in its two smoothing parameters. Spark partitions by series and sorts by time,
and NumPy updates the whole parameter grid one point at a time. A task keeps only the grid's state and never
buffers a full series.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.forecasting.series import FORECAST_PERIODS

GRID_STEPS = 10
FITS_PER_BATCH = 1000


def tune_smoothing(
    points_df: DataFrame, periods: int = FORECAST_PERIODS, grid_steps: int = GRID_STEPS
) -> DataFrame:
    """Grid-search ``alpha`` and ``beta`` for the lowest ``sse`` per series, and forecast the final step."""
    alphas, betas = (
        np.indices((grid_steps + 1, grid_steps + 1)).reshape(2, -1) / grid_steps
    )
    trend_gains = alphas * betas

    def tune_series(series: str, values: Iterator[float]) -> dict:
        level = np.full_like(alphas, next(values))
        trend = np.zeros_like(alphas)
        sse = np.zeros_like(alphas)
        count = 1
        for value in values:
            level += trend
            error = value - level
            sse += error * error
            level += alphas * error
            trend += trend_gains * error
            count += 1
        best = np.nan_to_num(sse, nan=np.inf).argmin()
        forecast = level[best] + periods * trend[best]
        return dict(
            series=series,
            points=count,
            alpha=alphas[best],
            beta=betas[best],
            sse=sse[best],
            forecast=forecast,
        )

    def tune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["series"].to_pylist(), batch["y"].to_numpy())
        )
        fits = (
            tune_series(series, map(itemgetter(1), group))
            for series, group in groupby(rows, itemgetter(0))
        )
        while output_rows := list(islice(fits, FITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows)

    sorted_df = (
        points_df.repartition("series")
        .sortWithinPartitions("series", "ts")
        .select("series", "y")
    )
    output_schema = "series string, points bigint, alpha double, beta double, sse double, forecast double"
    return sorted_df.mapInArrow(tune_partition, output_schema)
