"""An autoregressive model pooled across all series, so that short series benefit from the combined data.

Series differ in price level, so the model works on relative changes. It predicts the mean change over the horizon
from the mean changes of the last day, week and month. Changes are clipped so that stock splits and bad ticks do
not distort the fit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tickloom.forecasting.series import FORECAST_PERIODS, series_time_window
from tickloom.functions.numbers import clip, relative_change
from tickloom.operators.linear import fit_ridge, linear_score

LOOKBACKS = {"change_1": 1, "change_5": 5, "change_20": 20}
MAX_RELATIVE_CHANGE = 0.1
RIDGE_PENALTY = 0.01


def train(points_df: DataFrame, periods: int = FORECAST_PERIODS) -> DataFrame:
    """Fit a ridge regression across all series in ``points_df`` and return its weights."""
    horizon_window = series_time_window().rowsBetween(1, periods)
    label = when(
        count("relative").over(horizon_window) == periods,
        avg("relative").over(horizon_window),
    )
    training_df = (
        _with_features(points_df)
        .withColumn("outcome", label)
        .dropna(subset=["outcome", *LOOKBACKS])
    )
    return fit_ridge(training_df, list(LOOKBACKS), "outcome", RIDGE_PENALTY)


def predict(
    model_df: DataFrame, points_df: DataFrame, periods: int = FORECAST_PERIODS
) -> DataFrame:
    """Forecast the next ``periods`` values from the latest point of each series."""
    latest_df = (
        _with_features(points_df)
        .withColumn("is_last", lead("ts").over(series_time_window()).isNull())
        .filter("is_last")
    )
    steps_df = latest_df.withColumn("step_no", explode(sequence(lit(1), lit(periods))))
    change_per_step = F.abs("y") * coalesce(linear_score(model_df), lit(0.0))
    return steps_df.select(
        "series",
        "step_no",
        (col("y") + col("step_no") * change_per_step).alias("forecast"),
    )


def _with_features(points_df: DataFrame) -> DataFrame:
    clipped_change = clip(
        relative_change(col("y") - col("change"), col("y")), MAX_RELATIVE_CHANGE
    )
    features = {
        name: avg("relative").over(series_time_window().rowsBetween(1 - lookback, 0))
        for name, lookback in LOOKBACKS.items()
    }
    return points_df.withColumn("relative", clipped_change).withColumns(features)
