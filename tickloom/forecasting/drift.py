"""Fit a random walk with drift to each series, and forecast using only the fitted parameters.

For ``n`` points the forecast at step ``h`` is ``last_value + h * drift``. Its variance is that of ``h`` future
changes plus that of the estimated drift: ``sigma**2 * h * (1 + h / (n - 1))`` (Chatfield, "Calculating Interval
Forecasts", 1993).
"""

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickloom.forecasting.series import (
    CONFIDENCE_LEVEL,
    FORECAST_PERIODS,
    cadence,
    build_observations,
    trainable_points,
)
from tickloom.functions.dates import add_days, add_weekdays

MODEL_COLUMNS = {
    "series": "string",
    "points": "bigint",
    "last_ts": "timestamp_ntz",
    "last_value": "double",
    "drift": "double",
    "sigma": "double",
    "cadence": "string",
}
RECENT_POINTS = 20
# The t-statistic at which the cautious model shrinks the observed drift by half.
HALF_WEIGHT_T_STAT = 3.0

# Maps each series' sample statistics to the drift and sigma used for forecasting.
ForecastMethod = Callable[[DataFrame], DataFrame]


def plain(statistics: DataFrame) -> DataFrame:
    """Return the baseline parameters: the unadjusted mean and sample standard deviation of the changes."""
    return statistics


def cautious(statistics: DataFrame) -> DataFrame:
    """Shrink the baseline's drift and inflate its sigma to suit price data. This is the published model.

    Sample drift is mostly noise, so it is shrunk according to its statistical significance. Volatility clusters,
    so the greater of the recent and overall sigma is used. Sigma is uncertain for small samples, so it is
    inflated to approximate Student's t.
    """
    num_changes = col("points") - 1
    drift = col("drift")
    sigma = col("sigma")
    signal = drift * drift * num_changes
    drift_weight = coalesce(
        try_divide(signal, signal + F.pow(HALF_WEIGHT_T_STAT * sigma, 2)), lit(0.0)
    )
    inflated_sigma = greatest(sigma, "recent_sigma") * (1 + 2 / (num_changes - 1))
    return statistics.withColumns(
        {"drift": drift * drift_weight, "sigma": inflated_sigma}
    )


def fit(
    points_df: DataFrame, method: ForecastMethod = plain, holdout_size: int = 0
) -> DataFrame:
    """Fit the model and return one row of parameters per series.

    If ``holdout_size`` is set, that many trailing points are excluded from training and returned in ``held_out``.
    """
    lag = col("later") - holdout_size
    is_train = lag >= 0
    last_value = F.max(when(lag == 0, col("y")))
    first_value = F.max(when(col("position") == 1, col("y")))
    held_out = collect_list(
        when(~is_train, struct((-lag).cast("int").alias("step_no"), "y"))
    ).alias("held_out")
    statistics = points_df.groupBy("series").agg(
        count_if(is_train).alias("points"),
        F.max(when(is_train, col("ts"))).alias("last_ts"),
        last_value.alias("last_value"),
        ((last_value - first_value) / (count_if(is_train) - 1)).alias("drift"),
        stddev_samp(when(is_train, col("change"))).alias("sigma"),
        stddev_samp(when(is_train & (lag < RECENT_POINTS), col("change"))).alias(
            "recent_sigma"
        ),
        cadence(when(is_train, col("ts"))).alias("cadence"),
        *([held_out] if holdout_size else []),
    )
    return method(statistics).drop("recent_sigma")


def with_forecast(steps_df: DataFrame, level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Add ``forecast``, ``lower_bound`` and ``upper_bound`` to model rows that each have a ``step_no``."""
    if not 0 < level < 1:
        raise ValueError("The interval level must lie between 0 and 1")
    step = col("step_no")
    forecast = col("last_value") + step * col("drift")
    margin = (
        NormalDist().inv_cdf(0.5 + level / 2)
        * col("sigma")
        * sqrt(step * (1 + step / (col("points") - 1)))
    )
    return steps_df.withColumns(
        {
            "forecast": forecast,
            "lower_bound": forecast - margin,
            "upper_bound": forecast + margin,
        }
    )


def predict(
    model_df: DataFrame,
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast the next ``periods`` points of each series at its cadence. Holidays are not modelled."""
    if periods < 1:
        raise ValueError("A forecast needs at least one period")
    step, last_ts = col("step_no"), col("last_ts")
    ts = when(col("cadence") == "daily", add_days(last_ts, step)).otherwise(
        add_weekdays(last_ts, step)
    )
    steps_df = with_forecast(
        model_df.withColumn("step_no", explode(sequence(lit(1), lit(periods)))), level
    )
    return steps_df.select(
        "series", "step_no", ts.alias("ts"), "forecast", "lower_bound", "upper_bound"
    )


def baseline_forecasts(history_df: DataFrame) -> DataFrame:
    """Fit the baseline to a price history and forecast from it, without storing the model."""
    return predict(fit(trainable_points(build_observations(history_df))))
