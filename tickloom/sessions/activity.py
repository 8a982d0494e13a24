"""Exact active user counts computed from the session summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tickloom.operators.ranking import top_n_per_key
from tickloom.runtime import materialize

ROLLING_DAYS = (1, 7, 28)
TOP_USERS = 10


def start_date() -> Column:
    """Return the session start date of a summary row."""
    return col("session_timestamp").cast("date")


def compute_weekly_activity(summary: DataFrame) -> DataFrame:
    """Count weekly sessions and active users, with users broken down into new, retained and returning."""
    summary = materialize(summary.select("user_id", "session_id", "session_week"))
    weeks_since_active = _weeks_between(
        lag("session_week").over(Window.partitionBy("user_id").orderBy("session_week"))
    )
    user_counts = (
        _get_active_weeks(summary)
        .withColumn("weeks_away", weeks_since_active)
        .groupBy("session_week")
        .agg(
            count("*").alias("active_users"),
            count_if(col("weeks_away").isNull()).alias("new_users"),
            count_if(col("weeks_away") == 1).alias("retained_users"),
            count_if(col("weeks_away") > 1).alias("returning_users"),
        )
    )
    session_counts = summary.groupBy("session_week").agg(
        count_distinct("session_id").alias("sessions")
    )
    return session_counts.join(user_counts, "session_week")


def compute_retention_cohorts(summary: DataFrame) -> DataFrame:
    """Compute weekly active users and retention rate for cohorts defined by each user's first active week."""
    first_week = F.min("session_week").over(Window.partitionBy("user_id"))
    cohorts = _get_active_weeks(summary).withColumn("cohort_week", first_week)
    cohort_activity = cohorts.groupBy(
        "cohort_week", _weeks_between(col("cohort_week")).alias("weeks_since")
    ).agg(count("*").alias("active_users"))
    # Every user in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumns(
        {"cohort_users": cohort_size, "retention": col("active_users") / cohort_size}
    )


def count_rolling_active_users(
    summary: DataFrame, window_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """For each day with activity, count distinct users over trailing windows of ``window_days`` days, inclusive.

    A user's active day counts only until their next one. Users are therefore pre-aggregated by active day and days
    until the next, and only these aggregates, bounded by the date range, are exploded over the following days.
    """
    max_window_days = max(window_days)
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_covered = least(datediff(next_active_day, "day"), lit(max_window_days))
    user_days = summary.select("user_id", start_date().alias("day")).distinct()
    user_counts = (
        user_days.withColumn("reach", days_covered)
        .groupBy("day", "reach")
        .agg(count("*").alias("users"))
    )
    exploded = user_counts.withColumn(
        "age", explode(sequence(lit(0), col("reach") - 1))
    )
    totals = [
        F.sum(when(col("age") < days, col("users"))).alias(f"users_{days}d")
        for days in window_days
    ]
    daily_counts = exploded.groupBy(date_add("day", "age").alias("activity_date")).agg(
        F.min("age").alias("idle_days"), *totals
    )
    return daily_counts.filter(col("idle_days") == 0).drop("idle_days")


def get_top_users(summary: DataFrame, n: int = TOP_USERS) -> DataFrame:
    """Return the top ``n`` users by session count for each week."""
    session_counts = summary.groupBy("session_week", "user_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    ranked = top_n_per_key(
        session_counts, ["session_week"], [desc("sessions"), "user_id"], n
    )
    return ranked.select("session_week", "place", "user_id", "sessions")


def _get_active_weeks(summary: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and week, so per-user window partitions are bounded by the number of weeks."""
    return summary.select("user_id", "session_week").distinct()


def _weeks_between(earlier_week: Column) -> Column:
    """Return the number of whole weeks from ``earlier_week`` to the row's ``session_week``."""
    return (
        datediff(col("session_week").cast("date"), earlier_week.cast("date")) / 7
    ).cast("int")
