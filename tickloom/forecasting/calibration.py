"""Distribution-free prediction intervals calibrated on historical errors.

Each historical point is the origin of a naive forecast. Its errors are normalised by the series' volatility as of
that origin, which makes them comparable across series. The interval half-width is the requested quantile of these
scores times the series' latest volatility (split conformal prediction; Lei et al., 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tickloom.forecasting.series import (
    CONFIDENCE_LEVEL,
    FORECAST_PERIODS,
    series_time_window,
)
from tickloom.functions.numbers import clip, relative_change
from tickloom.operators.ordered import running_window

WARM_UP_POINTS = 10
RECENT_POINTS = 10
MAX_RELATIVE_MOVE = 0.2
QUANTILE_ACCURACY = 1000


def calibrate(
    points_df: DataFrame,
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
) -> list[float]:
    """Return non-decreasing volatility multipliers, one per step, that cover ``level`` of the historical errors."""
    is_usable = (col("position") >= WARM_UP_POINTS) & (col("move") > 0)
    errors = [
        F.abs(lead("y", step).over(series_time_window()) - col("y"))
        for step in range(1, periods + 1)
    ]
    scores_df = _with_volatility(points_df).select(
        *[
            when(is_usable, error / col("move")).alias(f"score_{index}")
            for index, error in enumerate(errors)
        ]
    )
    quantiles = scores_df.agg(
        *[
            percentile_approx(name, level, QUANTILE_ACCURACY)
            for name in scores_df.columns
        ]
    ).first()
    return [
        max(quantile or 0.0 for quantile in quantiles[: step + 1])
        for step in range(periods)
    ]


def predict(multipliers: list[float], points_df: DataFrame) -> DataFrame:
    """Return a naive (last-value) forecast for each series, with a calibrated interval per step."""
    latest_df = (
        _with_volatility(points_df)
        .withColumn("is_last", lead("ts").over(series_time_window()).isNull())
        .filter("is_last")
    )
    margin = col("multiple") * coalesce("move", lit(0.0))
    return latest_df.select(
        "*", posexplode(lit(multipliers)).alias("index", "multiple")
    ).select(
        "series",
        (col("index") + 1).alias("step_no"),
        col("y").alias("forecast"),
        (col("y") - margin).alias("lower_bound"),
        (col("y") + margin).alias("upper_bound"),
    )


def _with_volatility(points_df: DataFrame) -> DataFrame:
    """Add ``move``: ``abs(y)`` times the greater of the expanding and rolling mean absolute relative change."""
    abs_change = F.abs(
        clip(relative_change(col("y") - col("change"), col("y")), MAX_RELATIVE_MOVE)
    )
    recent_window = series_time_window().rowsBetween(1 - RECENT_POINTS, 0)
    volatility = greatest(
        avg(abs_change).over(running_window(series_time_window())),
        avg(abs_change).over(recent_window),
    )
    return points_df.withColumn("move", volatility * F.abs("y"))
