"""Hit-level analytics: session durations, visits, concurrency and heavy hitters."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    first,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lead,
    lit,
    rank,
    row_number,
)

from tickloom.functions.dates import MINUTE, micros_between, time_bucket, week_start
from tickloom.operators.intervals import (
    compute_daily_peak_overlap,
    merge_bursts,
    assign_burst_numbers,
)
from tickloom.operators.joins import salted_join
from tickloom.operators.ordered import HOT_KEY_THRESHOLD, apply_with_skew_handling
from tickloom.runtime import materialize
from tickloom.sessions.summary import valid_hits

INACTIVITY_GAP = timedelta(minutes=30)
SHARED_SESSION_ROWS = 200
DURATION_QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
# The sketch is exact up to this many sessions. Beyond that, its rank error is about 0.04%.
QUANTILE_SKETCH_SIZE = 8192
HEAVY_HITTER_PERCENT = 1


def compute_session_spans(timestamps: DataFrame) -> DataFrame:
    """Return each session's ``first_ts`` and ``last_ts``."""
    return (
        valid_hits(timestamps)
        .groupBy("session_id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def as_intervals(hits: DataFrame) -> DataFrame:
    """Convert each hit to a zero-length interval with a hit count of one."""
    ts = col("ts")
    return hits.select(
        "session_id",
        ts.alias("first_ts"),
        ts.alias("last_ts"),
        lit(1).cast("bigint").alias("hits"),
    )


def compute_session_durations(
    timestamps: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Compute each session's duration, distinct timestamp count and longest pause between hits.

    Skewed sessions are deduplicated and then pre-aggregated by minute. Both stages are bounded: timestamp precision
    limits the distinct timestamps per minute, and the date range limits the number of minutes.
    """

    def aggregate_sessions(hits: DataFrame, is_skewed: bool) -> DataFrame:
        segments = as_intervals(hits.distinct() if is_skewed else hits).withColumn(
            "pause", lit(None).cast("bigint")
        )
        if is_skewed:
            segments = _merge_segments(
                segments.withColumn("minute", time_bucket(col("first_ts"), MINUTE)),
                "minute",
            )
        return _merge_segments(segments)

    sessions = apply_with_skew_handling(
        valid_hits(timestamps), "session_id", aggregate_sessions, busy_rows
    )
    duration = micros_between(col("first_ts"), col("last_ts"))
    return sessions.withColumns(
        {"duration_micros": duration, "longest_pause_micros": col("pause")}
    ).drop("pause")


def sessionize_visits(
    channels: DataFrame,
    timestamps: DataFrame,
    gap: timedelta = INACTIVITY_GAP,
    busy_rows: int = HOT_KEY_THRESHOLD,
    shared_session_rows: int = SHARED_SESSION_ROWS,
) -> DataFrame:
    """Group each user's hits, across session ids, into visits that end after ``gap`` of inactivity.

    A session's hits are merged into bursts before the join to its users, so a session shared by many users fans out
    bursts rather than individual hits. Hits are pre-aggregated per session and time bucket of length ``gap`` to
    spread long sessions across tasks. A bucket with more than ``busy_rows`` hits is itself split across tasks.
    """

    def aggregate_buckets(hits: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            return merge_bursts(as_intervals(hits.distinct()), ["session_id"], gap)
        return _cell_bursts(hits, gap)

    bucket_bursts = _apply_with_hashed_skew_handling(
        valid_hits(timestamps),
        ["session_id", time_bucket(col("ts"), gap)],
        aggregate_buckets,
        busy_rows,
    )
    session_bursts = merge_bursts(bucket_bursts, ["session_id"], gap, split=False)

    def join_bursts(session_users: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            return salted_join(
                session_users.distinct(),
                session_bursts,
                "session_id",
                salt_by="user_id",
            )
        return _deduplicate_session_users(session_users).join(
            session_bursts, "session_id"
        )

    def aggregate_visits(bursts: DataFrame, is_skewed: bool) -> DataFrame:
        numbered = assign_burst_numbers(bursts, ["user_id"], gap, is_skewed)
        return numbered.groupBy("user_id", col("burst_no").alias("visit_no")).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hits").alias("hits"),
            count_distinct("session_id").alias("sessions"),
        )

    all_session_users = channels.filter(col("session_id").isNotNull()).select(
        "user_id", "session_id"
    )
    user_bursts = materialize(
        _apply_with_hashed_skew_handling(
            all_session_users, ["session_id"], join_bursts, shared_session_rows
        )
    )
    return apply_with_skew_handling(user_bursts, "user_id", aggregate_visits, busy_rows)


def compute_daily_peak_concurrency(timestamps: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent sessions, measured at session starts."""
    return compute_daily_peak_overlap(compute_session_spans(timestamps)).toDF(
        "activity_date", "peak_sessions", "peak_ts"
    )


def estimate_duration_quantiles(timestamps: DataFrame) -> DataFrame:
    """Estimate session duration quantiles by start week, using a KLL sketch of exact 64-bit durations."""
    duration = micros_between(col("first_ts"), col("last_ts"))
    weekly_sketches = (
        compute_session_spans(timestamps)
        .groupBy(week_start(col("first_ts")).alias("session_week"))
        .agg(
            count("*").alias("sessions"),
            kll_sketch_agg_bigint(duration, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(q))
        for name, q in DURATION_QUANTILES.items()
    }
    return weekly_sketches.withColumns(quantiles).drop("sketch")


def find_heavy_hitter_sessions(
    timestamps: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find sessions that account for at least ``min_percent`` of a week's hits. The counts are exact."""
    hits = valid_hits(timestamps).withColumn("hit_week", week_start(col("ts")))
    session_counts = hits.groupBy("hit_week", "session_id").agg(
        count("*").alias("hits")
    )
    # Safe to broadcast: there is only one row per week.
    weekly_totals = broadcast(
        hits.groupBy("hit_week").agg(count("*").alias("week_hits"))
    )
    return session_counts.join(weekly_totals, "hit_week").filter(
        100 * col("hits") >= min_percent * col("week_hits")
    )


def _apply_with_hashed_skew_handling(
    rows: DataFrame,
    keys: Sequence[Column | str],
    transform: Callable[[DataFrame, bool], DataFrame],
    busy_rows: int,
) -> DataFrame:
    """Run :func:`apply_with_skew_handling` on a hash of ``keys``, which is much cheaper to shuffle than a session id.

    Groups with colliding hashes are counted together. This can flag a group as skewed but does not change the result.
    """
    hashed = rows.withColumn("_hash", F.hash(*keys))
    return apply_with_skew_handling(
        hashed,
        "_hash",
        lambda df, is_skewed: transform(df.drop("_hash"), is_skewed),
        busy_rows,
    )


def _cell_bursts(hits: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate distinct hits into one burst per session and time bucket of length ``gap``, in a single shuffle."""
    ts = col("last_ts")
    bucket_window = Window.partitionBy("session_id", time_bucket(ts, gap)).orderBy(ts)
    window_exprs = {"first_ts": first(ts), "hits": dense_rank(), "next_ts": lead(ts)}
    cumulative = as_intervals(hits).withColumns(
        {name: expr.over(bucket_window) for name, expr in window_exprs.items()}
    )
    return cumulative.filter(col("next_ts").isNull()).drop("next_ts")


def _deduplicate_session_users(session_users: DataFrame) -> DataFrame:
    """Keep one row per session and user. Unlike ``distinct``, this leaves rows partitioned for a join on session id."""
    session_window = Window.partitionBy("session_id").orderBy("user_id")
    is_first_occurrence = row_number().over(session_window) == rank().over(
        session_window
    )
    return (
        session_users.withColumn("_first", is_first_occurrence)
        .filter("_first")
        .drop("_first")
    )


def _merge_segments(segments: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge segments per session and ``extra_keys``, keeping the longest ``pause`` within or between them.

    Segments must be either disjoint or duplicates.
    """
    keys = ["session_id", *extra_keys]
    previous_end = lag("last_ts").over(Window.partitionBy(*keys).orderBy("first_ts"))
    return (
        segments.withColumn("gap", micros_between(previous_end, col("first_ts")))
        .filter(~col("gap").eqNullSafe(0))
        .groupBy(*keys)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hits").alias("hits"),
            F.max(greatest("pause", "gap")).alias("pause"),
        )
    )
