"""Build the session summary by joining each session's user and channel to its start time, and audit that join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tickloom.functions.dates import week_start
from tickloom.operators.changes import stack
from tickloom.operators.joins import join_lookup


def valid_hits(timestamps: DataFrame) -> DataFrame:
    """Return hits with a non-null session id and timestamp."""
    return timestamps.filter(
        col("session_id").isNotNull() & col("ts").isNotNull()
    ).select("session_id", "ts")


def session_starts(timestamps: DataFrame) -> DataFrame:
    """Return the earliest ``ts`` of each session that has a valid hit."""
    return valid_hits(timestamps).groupBy("session_id").agg(F.min("ts").alias("ts"))


def summarize(
    channels: DataFrame, timestamps: DataFrame, reduced: bool = False
) -> DataFrame:
    """Add the session's start time and week (starting Monday) to each channel row, dropping sessions without hits.

    Duplicate channel rows are preserved. Hits are reduced to their minimum before the shuffle, so they cause no
    fan-out. Set ``reduced`` if ``timestamps`` already has one row per session, as returned by :func:`session_starts`.
    """
    starts = valid_hits(timestamps) if reduced else session_starts(timestamps)
    return join_lookup(
        channels, starts.withColumnRenamed("ts", "session_timestamp"), ["session_id"]
    ).select(
        "user_id",
        "session_id",
        "channel",
        "session_timestamp",
        week_start(col("session_timestamp")).alias("session_week"),
    )


def find_join_issues(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Find sessions that the summary drops or duplicates, with the reason. Counts over a union to avoid a join."""
    combined = stack(
        [
            channels.select("session_id", lit(True).alias("is_channel_row")),
            timestamps.select("session_id", "ts", lit(True).alias("is_timestamp_row")),
        ]
    )
    count_columns = {
        "channel_rows": "is_channel_row",
        "timestamp_rows": "is_timestamp_row",
        "timed_rows": "ts",
    }
    sessions = (
        combined.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(*[count(column).alias(name) for name, column in count_columns.items()])
    )
    problem = (
        when(col("channel_rows") == 0, "no_channel_row")
        .when(col("timestamp_rows") == 0, "no_timestamp_row")
        .when(col("timed_rows") == 0, "only_null_times")
        .when(col("channel_rows") > 1, "several_channel_rows")
    )
    return sessions.select(
        "session_id", problem.alias("problem"), *count_columns
    ).filter(col("problem").isNotNull())
