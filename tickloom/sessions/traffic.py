"""Forecast each channel's daily sessions one week ahead.

Last week's count for the same weekday is a good forecast for a large channel but mostly noise for a small one, so
it is shrunk toward a smoothed estimate: last week's total traffic, times the channel's recent traffic share, times
the channel's weekday share. Larger counts get less shrinkage. Counts are modelled as overdispersed Poisson, with
the dispersion estimated from week-over-week differences for the same weekday.
"""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.runtime import materialize
from tickloom.sessions.activity import start_date

MIN_ACTIVE_DATES = 28
# Weekly exponential decay factors, applied over the full history. A channel's traffic share changes quickly,
# while its weekday pattern and dispersion change slowly.
SHARE_DECAY = 0.55
PATTERN_DECAY = 0.87
# Decayed sums never reach zero, so estimates below this are zeroed to handle long-inactive channels.
NEGLIGIBLE_SESSIONS = 0.001
# Prior weight of the global weekday pattern, equivalent to this many of the channel's own sessions.
SHARED_PATTERN_SESSIONS = 500
# Assumed relative standard deviation of a day's true rate around the smoothed estimate.
RATE_SHIFT = 0.04
LEVEL = 0.95


def count_daily_sessions(summary: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` per ``channel`` and ``day``."""
    return summary.groupBy("channel", start_date().alias("day")).agg(
        count_distinct("session_id").alias("sessions")
    )


def forecast_week(
    counts: DataFrame, first_day: date, confidence_level: float = LEVEL
) -> DataFrame:
    """Forecast seven days from ``first_day`` for channels with enough history, using all earlier daily counts."""
    weekday_stats = materialize(_aggregate_weekday_history(counts, first_day))
    fitted = weekday_stats.withColumns(
        {"smooth": _smooth_estimate(weekday_stats), "dispersion": _dispersion()}
    )

    shift_variance = F.pow(RATE_SHIFT * col("smooth"), 2)
    variance = shift_variance + col("dispersion") * (col("smooth") + 1)
    forecast = col("smooth") + shift_variance / variance * (
        col("last_week") - col("smooth")
    )
    margin = NormalDist().inv_cdf(0.5 + confidence_level / 2) * sqrt(variance)
    return fitted.select(
        "channel",
        date_add(lit(first_day), "slot").alias("day"),
        forecast.alias("forecast"),
        greatest(forecast - margin, lit(0.0)).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    )


def backtest_last_week(summary: DataFrame) -> DataFrame:
    """Hold out the last seven days and return forecast and ``actual`` sessions for channels with enough history."""
    counts = materialize(count_daily_sessions(summary))
    last_day = counts.agg(F.max("day")).first()[0] or date.today()
    with_actuals = forecast_week(counts, last_day - timedelta(days=6)).join(
        counts, ["channel", "day"], "left"
    )
    return with_actuals.select(
        "channel",
        col("day").alias("session_date"),
        coalesce("sessions", lit(0)).alias("actual"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def _aggregate_weekday_history(counts: DataFrame, first_day: date) -> DataFrame:
    """Compute exponentially decayed sums per channel and weekday.

    Each channel with at least ``MIN_ACTIVE_DATES`` active days gets seven rows, one per ``slot`` (the day offset
    from ``first_day``).
    """
    with_offsets = counts.withColumn("back", datediff(lit(first_day), "day") - 1)
    history = with_offsets.filter(col("channel").isNotNull() & (col("back") >= 0))
    spans = history.groupBy("channel").agg(
        count("*").alias("dates"), F.max("back").alias("oldest")
    )
    date_spine = spans.filter(col("dates") >= MIN_ACTIVE_DATES).select(
        "channel", explode(sequence(lit(0), "oldest")).alias("back")
    )
    sessions = zeroifnull("sessions")
    weeks_ago = floor(col("back") / 7)
    prev_sessions = col("week_before")
    dense_history = date_spine.join(history, ["channel", "back"], "left").withColumn(
        "week_before",
        lead(sessions, 7).over(Window.partitionBy("channel").orderBy("back")),
    )
    pattern_weight = F.pow(PATTERN_DECAY, weeks_ago)
    return dense_history.groupBy("channel", (6 - col("back") % 7).alias("slot")).agg(
        F.sum(when(weeks_ago == 0, sessions)).alias("last_week"),
        F.sum(F.pow(SHARE_DECAY, weeks_ago) * sessions).alias("recent"),
        F.sum(pattern_weight * sessions).alias("usual"),
        F.sum(pattern_weight * F.pow(sessions - prev_sessions, 2)).alias(
            "squared_steps"
        ),
        F.sum(pattern_weight * (sessions + prev_sessions)).alias("step_sizes"),
    )


def _smooth_estimate(weekday_stats: DataFrame) -> Column:
    """Estimate a channel's sessions from its share of total traffic. Collects one row per weekday to the driver."""
    weekday_totals = sorted(
        weekday_stats.groupBy("slot").sum("last_week", "recent", "usual").collect()
    )
    last_week, recent, long_term = (
        [row[index] for row in weekday_totals] for index in (1, 2, 3)
    )
    traffic_share = _channel_total(col("recent")) / (sum(recent) or 1)
    global_pattern = lit(long_term).cast("array<double>")[col("slot")] / (
        sum(long_term) or 1
    )
    channel_pattern = col("usual")
    prior_sessions = SHARED_PATTERN_SESSIONS * global_pattern
    weekday_share = (channel_pattern + prior_sessions) / (
        _channel_total(channel_pattern) + SHARED_PATTERN_SESSIONS
    )
    estimate = sum(last_week) * traffic_share * weekday_share
    return when(estimate < NEGLIGIBLE_SESSIONS, 0.0).otherwise(estimate)


def _dispersion() -> Column:
    """Estimate the variance-to-mean ratio of a channel's counts, floored at the Poisson value of 1."""
    ratio = try_divide(
        _channel_total(col("squared_steps")), _channel_total(col("step_sizes"))
    )
    return greatest(ratio, lit(1.0))


def _channel_total(value: Column) -> Column:
    """Sum ``value`` over a channel's seven weekday rows."""
    return F.sum(value).over(Window.partitionBy("channel"))
