"""Convert a long-format table into ordered time series for model training.

Rows are first deduplicated by series and timestamp. However often a bar was loaded, a daily series then has at most
one row per calendar day, which also bounds every window over it. Training supports series of any length as well: see
``split`` in :func:`trainable_points`.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_and,
    bool_or,
    col,
    count,
    format_string,
    when,
)

from tickloom.functions.dates import is_weekend
from tickloom.functions.numbers import is_finite
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import Timeline, whole

MIN_POINTS = 3
FORECAST_PERIODS = 7
CONFIDENCE_LEVEL = 0.95

OnError = Literal["skip", "abort"]


def series_time_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending timestamp."""
    return Window.partitionBy("series").orderBy("ts")


def build_observations(
    df: DataFrame,
    series: str = "symbol",
    timestamp: str = "trade_ts",
    target: str = "close_price",
) -> DataFrame:
    """Deduplicate by ``series`` and ``ts``, with the maximum target as ``actual`` and the row count as ``copies``.

    Rows with a null in any of the three input columns are not usable observations and are dropped.
    """
    renamed_df = df.select(
        col(series).alias("series"),
        col(timestamp).cast("timestamp_ntz").alias("ts"),
        target,
    )
    non_null_df = renamed_df.filter(
        col("series").isNotNull() & col("ts").isNotNull() & col(target).isNotNull()
    )
    return non_null_df.groupBy("series", "ts").agg(
        F.max(target).alias("actual"), count("*").alias("copies")
    )


def validate_series(observed: DataFrame) -> DataFrame:
    """Return each series' row count, time range, cadence and training validation status (``verdict``)."""
    stats_df = observed.groupBy("series").agg(
        F.sum("copies").alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        cadence(col("ts")).alias("cadence"),
        *_validation_aggregates(),
    )
    return stats_df.select(
        "series",
        "points",
        "first_ts",
        "last_ts",
        _validation_status().alias("verdict"),
        "cadence",
    )


def trainable_points(
    observed: DataFrame,
    split: bool = False,
    min_points: int = MIN_POINTS,
    on_error: OnError = "skip",
) -> DataFrame:
    """Return the points of every valid series with at least ``min_points`` observations.

    Each row has its value as the double ``y``, its ``change`` from the previous point, its 1-based ``position`` and
    the number of ``later`` points. With ``split``, each series is partitioned across tasks. With
    ``on_error="abort"``, an invalid series fails the job instead of being skipped.
    """
    if on_error not in ("skip", "abort"):
        raise ValueError(f"on_error must be 'skip' or 'abort', not {on_error!r}")
    timeline = Timeline(["series"], ["ts"], split)
    values_df = timeline.cut(observed, "series").withColumn(
        "y", col("actual").cast("double")
    )
    numbered_df = timeline.with_number(
        timeline.with_previous(values_df, "y", "previous"), "position"
    )
    if split:
        points = join_lookup(
            numbered_df,
            observed.groupBy("series").agg(*_validation_aggregates()),
            ["series"],
        )
    else:
        points = numbered_df.select(
            "*", *_validation_aggregates(whole(series_time_window()))
        )

    is_valid = _validation_status() == "ok"
    if on_error == "abort":
        is_valid = assert_true(
            is_valid,
            format_string(
                "Series %s cannot be trained: %s", "series", _validation_status()
            ),
        ).isNull()
    return points.filter(when(is_valid, col("length") >= min_points)).select(
        "series",
        "ts",
        "actual",
        "y",
        (col("y") - col("previous")).alias("change"),
        "position",
        (col("length") - col("position")).alias("later"),
    )


def cadence(timestamps: Column) -> Column:
    """Aggregate: return ``daily`` if the series has any weekend observation, otherwise ``weekdays``."""
    return when(bool_or(is_weekend(timestamps)), "daily").otherwise("weekdays")


def _validation_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Build the series statistics used by :func:`_validation_status`, as group aggregates or over ``window``."""
    aggregates = {
        "most_copies": F.max("copies"),
        "length": count("*"),
        "all_finite": bool_and(is_finite(col("actual").cast("double"))),
    }
    return [
        (agg.over(window) if window else agg).alias(name)
        for name, agg in aggregates.items()
    ]


def _validation_status() -> Column:
    return (
        when(col("most_copies") > 1, "repeated_timestamp")
        .when(col("length") < MIN_POINTS, "too_short")
        .when(~col("all_finite"), "not_finite")
        .otherwise("ok")
    )
