"""Forecast queries over the price history. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.forecasting import calibration, drift, evaluation, holt, pooled, series
from tickloom.forecasting.series import CONFIDENCE_LEVEL, MIN_POINTS, FORECAST_PERIODS
from tickloom.runtime import materialize
from tickloom.sources.datasets import read_dataset
from tickloom.tables import PRICE_HISTORY, STOCK_DATA
from tickloom.warehouse import Warehouse

# Minimum series lengths for tuning or evaluation, and for training with a holdout set.
EVALUATION_MIN_POINTS = MIN_POINTS + FORECAST_PERIODS
TRAINING_MIN_POINTS = 30 + FORECAST_PERIODS


def forecast_series_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols are valid for training and why the others are skipped."""
    return _rename_series_to_symbol(
        series.validate_series(
            series.build_observations(read_dataset(spark, data_dir, PRICE_HISTORY))
        )
    )


def forecast_drift_baseline(
    spark: SparkSession,
    data_dir: str,
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Fit and save a random walk with drift per symbol, then forecast from the saved model."""
    model = Warehouse.scratch(spark).replace_from_query(
        "analytics.drift_model", drift.fit(_load_trainable_points(spark, data_dir))
    )
    return _rename_series_to_symbol(
        drift.predict(model, periods, level)
    ).withColumnRenamed("ts", "forecast_ts")


def forecast_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error metrics on each symbol's last seven closing prices."""
    return _rename_series_to_symbol(
        evaluation.compute_holdout_metrics(_load_trainable_points(spark, data_dir))
    ).drop("interval_score")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published model's error metrics and interval score on each symbol's last seven closing prices."""
    return _rename_series_to_symbol(
        evaluation.compute_holdout_metrics(
            _load_trainable_points(spark, data_dir), drift.cautious
        )
    )


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline over the full history and report error and coverage by horizon."""
    return _rename_series_to_symbol(
        evaluation.run_rolling_backtest(_load_trainable_points(spark, data_dir))
    )


def forecast_versus_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's forecasts with the actual closing prices loaded later."""
    forecasts = drift.baseline_forecasts(read_dataset(spark, data_dir, PRICE_HISTORY))
    return evaluation.compare_with_actuals(
        forecasts, read_dataset(spark, data_dir, STOCK_DATA)
    )


def forecast_method_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best simple forecasting method for each symbol."""
    return _rename_series_to_symbol(
        evaluation.choose_method(
            _load_trainable_points(spark, data_dir, EVALUATION_MIN_POINTS)
        )
    )


def forecast_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune Holt exponential smoothing for each symbol and forecast seven periods ahead."""
    fits = holt.tune_smoothing(
        _load_trainable_points(spark, data_dir, EVALUATION_MIN_POINTS)
    )
    return _rename_series_to_symbol(fits).withColumnRenamed(
        "forecast", f"forecast_{FORECAST_PERIODS}"
    )


def forecast_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model for all symbols, then evaluate it on each symbol's holdout set."""
    train_df, holdout_df = _split_train_holdout(
        _load_trainable_points(spark, data_dir, TRAINING_MIN_POINTS)
    )
    model = Warehouse.scratch(spark).replace_from_query(
        "analytics.pooled_model", pooled.train(train_df)
    )
    predictions = holdout_df.join(
        pooled.predict(model, train_df), ["series", "step_no"]
    )
    return _rename_series_to_symbol(predictions).withColumnRenamed("ts", "trade_ts")


def forecast_calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate prediction intervals on past errors and join them to each symbol's holdout set."""
    train_df, holdout_df = _split_train_holdout(
        _load_trainable_points(spark, data_dir, TRAINING_MIN_POINTS)
    )
    intervals = calibration.predict(calibration.calibrate(train_df), train_df)
    return _rename_series_to_symbol(
        holdout_df.drop("ts").join(intervals, ["series", "step_no"])
    )


def _load_trainable_points(
    spark: SparkSession, data_dir: str, min_points: int = MIN_POINTS
) -> DataFrame:
    observed = series.build_observations(read_dataset(spark, data_dir, PRICE_HISTORY))
    return series.trainable_points(observed, min_points=min_points)


def _split_train_holdout(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into a training set and a holdout set of each series' last points, numbered by forecast step."""
    points = materialize(points)
    step_no = (FORECAST_PERIODS - col("later")).cast("int").alias("step_no")
    holdout_df = points.filter(col("later") < FORECAST_PERIODS).select(
        "series", step_no, "ts", "actual"
    )
    return points.filter(col("later") >= FORECAST_PERIODS), holdout_df


def _rename_series_to_symbol(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("series", "symbol")
