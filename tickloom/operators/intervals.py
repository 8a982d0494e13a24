"""Merge time intervals (``first_ts`` to ``last_ts``) into bursts and compute their peak overlap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from tickloom.functions.dates import (
    DAY,
    MINUTE,
    time_bucket_start,
    interval,
    time_bucket,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import before, global_running_window, running_window


def merge_bursts(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, split: bool = True
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart, and sum their ``hits``.

    The result has the same columns, so stored bursts can be merged incrementally with later ones. With ``split``,
    intervals are pre-aggregated by time bucket before the per-key window. This costs an extra shuffle and only helps
    when intervals share a bucket.
    """
    aggregates = [*_span_aggregates(), F.sum("hits").alias("hits")]
    if split:
        intervals = (
            _with_time_bucket(intervals, gap).groupBy(*keys, "_cell").agg(*aggregates)
        )
    return (
        _with_burst_number(intervals, keys, gap)
        .groupBy(*keys, "burst_no")
        .agg(*aggregates)
        .drop("burst_no")
    )


def assign_burst_numbers(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, split: bool
) -> DataFrame:
    """Add a 1-based ``burst_no`` per key. With ``split``, the per-key window runs over time buckets instead of rows."""
    if not split:
        return _with_burst_number(intervals, keys, gap)
    intervals = _with_time_bucket(intervals, gap)
    buckets = _with_burst_number(
        intervals.groupBy(*keys, "_cell").agg(*_span_aggregates()), keys, gap
    )
    return join_lookup(
        intervals, buckets.select(*keys, "_cell", "burst_no"), [*keys, "_cell"]
    ).drop("_cell")


def compute_daily_peak_overlap(intervals: DataFrame) -> DataFrame:
    """Return the peak number of concurrent intervals per ``day`` and the earliest start time at which it occurs.

    Overlap is measured at interval starts, so days without a start are omitted. Both endpoints are inclusive. The
    running count is a three-level prefix sum: over timestamps within a minute, minutes within a day, and all days.
    """
    endpoints = array(
        struct(col("first_ts").alias("at"), lit(1).alias("change")),
        struct(col("last_ts").alias("at"), lit(-1).alias("change")),
    )
    starts = nullif(count_if(col("change") == 1), lit(0))
    steps = (
        intervals.select(inline(endpoints))
        .groupBy("at")
        .agg(F.sum("change").alias("net"), starts.alias("peak"))
    )
    steps = _roll_up_steps(
        _roll_up_steps(steps.withColumn("peak_ts", col("at")), MINUTE), DAY
    )
    prior_count = F.sum("net").over(global_running_window("at")) - col("net")
    daily = steps.select(
        col("at").cast("date").alias("day"),
        (prior_count + col("peak")).alias("peak"),
        "peak_ts",
    )
    return daily.filter(col("peak").isNotNull())


def _roll_up_steps(steps: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Roll time steps up into coarser ones. Each has a ``net`` change and a ``peak`` relative to its initial count."""
    steps = steps.withColumn("period", time_bucket(col("at"), bucket_size))
    prior_count = F.sum("net").over(
        running_window(Window.partitionBy("period").orderBy("at"))
    ) - col("net")
    highest_peak = F.min(
        when(
            col("peak").isNotNull(), struct((-col("peak")).alias("negated"), "peak_ts")
        )
    )
    return (
        steps.withColumn("peak", prior_count + col("peak"))
        .groupBy("period")
        .agg(F.sum("net").alias("net"), highest_peak.alias("best"))
        .withColumn("at", time_bucket_start(col("period"), bucket_size))
        .select("at", "net", (-col("best.negated")).alias("peak"), "best.peak_ts")
    )


def _with_time_bucket(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``_cell``, the time bucket of width ``gap`` in which each interval starts.

    A key's intervals in the same bucket always belong to one burst, and the time range bounds its number of buckets.
    """
    return intervals.withColumn("_cell", time_bucket(col("first_ts"), gap))


def _span_aggregates() -> list[Column]:
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def _with_burst_number(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    within_gap = col("first_ts") <= F.max("last_ts").over(before(window)) + interval(
        gap
    )
    flagged = intervals.withColumn("_starts", when(within_gap, 0).otherwise(1))
    return flagged.withColumn("burst_no", F.sum("_starts").over(window)).drop("_starts")
