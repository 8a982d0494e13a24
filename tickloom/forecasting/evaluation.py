"""Forecast evaluation: holdout metrics, rolling backtests, comparison with actuals and model selection.

The metrics follow Hyndman and Koehler, "Another look at measures of forecast accuracy" (2006), and Gneiting and
Raftery, "Strictly Proper Scoring Rules, Prediction, and Estimation" (2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickloom.forecasting import drift
from tickloom.forecasting.series import (
    CONFIDENCE_LEVEL,
    MIN_POINTS,
    FORECAST_PERIODS,
    series_time_window,
)
from tickloom.functions.numbers import is_valid_price
from tickloom.operators.ordered import running_window

BACKTEST_MIN_POINTS = 30
MEAN_WINDOW = 7
SCORE_TIE_TOLERANCE = 1e-9


def compute_holdout_metrics(
    points_df: DataFrame,
    method: drift.ForecastMethod = drift.plain,
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute error metrics on a holdout of each series' last ``periods`` points, skipping short series."""
    eligible_df = points_df.filter(
        col("position") + col("later") >= periods + MIN_POINTS
    )
    predictions_df = drift.with_forecast(
        drift.fit(eligible_df, method, periods).select("*", inline("held_out")), level
    )
    y = col("y")
    lower = col("lower_bound")
    upper = col("upper_bound")
    error = F.abs(y - col("forecast"))
    symmetric_error = coalesce(
        try_divide(2 * error, F.abs(y) + F.abs("forecast")), lit(0.0)
    )
    exceedance = greatest(lower - y, y - upper, lit(0.0))
    return predictions_df.groupBy("series").agg(
        avg(error).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(try_divide(error, F.abs(y))).alias("mape"),
        avg(symmetric_error).alias("smape"),
        _coverage(y).alias("coverage"),
        avg(upper - lower + 2 / (1 - level) * exceedance).alias("interval_score"),
    )


def run_rolling_backtest(
    points_df: DataFrame,
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
    min_points: int = BACKTEST_MIN_POINTS,
) -> DataFrame:
    """Compute the baseline's error and coverage per series and step, refitting at every point.

    Each fit is a running aggregate, so all refits are computed in a single pass over the series.
    """
    expanding_window = running_window(series_time_window())
    fits_df = points_df.select(
        "series",
        col("position").alias("points"),
        col("y").alias("last_value"),
        _running_drift().alias("drift"),
        stddev_samp("change").over(expanding_window).alias("sigma"),
        array(
            *[
                lead("y", step).over(series_time_window())
                for step in range(1, periods + 1)
            ]
        ).alias("outcomes"),
    )
    steps_df = fits_df.filter(col("points") >= min_points).select(
        "*", posexplode("outcomes").alias("index", "y")
    )
    y = col("y")
    predictions_df = drift.with_forecast(
        steps_df.filter(y.isNotNull()).withColumn("step_no", col("index") + 1), level
    )
    return predictions_df.groupBy("series", "step_no").agg(
        count("*").alias("trials"),
        avg(F.abs(y - col("forecast"))).alias("mae"),
        avg(F.abs(y - col("last_value"))).alias("naive_mae"),
        _coverage(y).alias("coverage"),
    )


def choose_method(points_df: DataFrame) -> DataFrame:
    """Return the method with the lowest one-step MAE per series, and its next forecast. Ties go to the first listed."""
    forecasts = {
        "last": col("y"),
        "drift": col("y") + _running_drift(),
        f"mean_{MEAN_WINDOW}": avg("y").over(
            series_time_window().rowsBetween(1 - MEAN_WINDOW, 0)
        ),
    }
    predictions_df = points_df.withColumns(
        {**forecasts, "outcome": lead("y").over(series_time_window())}
    )
    candidates = [
        struct(
            lit(name).alias("method_name"),
            avg(F.abs(col("outcome") - col(name))).alias("mae"),
            F.max(when(col("later") == 0, col(name))).alias("next_forecast"),
        )
        for name in forecasts
    ]
    scored_df = (
        predictions_df.filter(col("position") >= MEAN_WINDOW)
        .groupBy("series")
        .agg(array(*candidates).alias("methods"))
    )
    best_methods = F.filter(
        "methods",
        lambda method: method["mae"] <= array_min("methods.mae") + SCORE_TIE_TOLERANCE,
    )
    return scored_df.select("series", inline(F.slice(best_methods, 1, 1)))


def compare_with_actuals(forecasts_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Join each forecast to the actual close for its date and classify the close against the prediction interval."""
    keyed_forecasts_df = forecasts_df.withColumns(
        {"symbol": col("series"), "trade_date": col("ts").cast("date")}
    )
    actual = col("actual")
    actuals_df = bars_df.select(
        "symbol", "trade_date", col("close_price").alias("actual")
    ).filter(is_valid_price(actual))
    interval_status = (
        when(actual.isNull(), "pending")
        .when(actual < col("lower_bound"), "below")
        .when(actual > col("upper_bound"), "above")
        .otherwise("inside")
    )
    joined_df = keyed_forecasts_df.join(actuals_df, ["symbol", "trade_date"], "left")
    return joined_df.select(
        "symbol",
        "step_no",
        "trade_date",
        "forecast",
        "actual",
        interval_status.alias("verdict"),
    )


def _running_drift() -> Column:
    return try_divide(
        col("y") - first("y").over(running_window(series_time_window())),
        col("position") - 1,
    )


def _coverage(actual: Column) -> Column:
    return avg(actual.between(col("lower_bound"), col("upper_bound")).cast("double"))
