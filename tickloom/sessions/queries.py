"""Session analytics queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.ranking import first_per_key
from tickloom.sessions import (
    accounts,
    activity,
    audiences,
    channels,
    comebacks,
    hits,
    summary,
    traffic,
)
from tickloom.sources.datasets import read_dataset
from tickloom.tables import SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from tickloom.warehouse import Warehouse


def window_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first hit, whether or not the session has a channel row."""
    return first_per_key(
        summary.valid_hits(read_dataset(spark, data_dir, SESSION_TIMESTAMP)),
        ["session_id"],
        ["ts"],
    )


def session_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that the summary join drops or duplicates."""
    return summary.find_join_issues(*_read_raw_tables(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration, hit count and longest pause."""
    return hits.compute_session_durations(
        read_dataset(spark, data_dir, SESSION_TIMESTAMP)
    )


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's hits into visits with a 30-minute inactivity timeout."""
    return hits.sessionize_visits(*_read_raw_tables(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak number of concurrent sessions."""
    return hits.compute_daily_peak_concurrency(
        read_dataset(spark, data_dir, SESSION_TIMESTAMP)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per week."""
    return hits.estimate_duration_quantiles(
        read_dataset(spark, data_dir, SESSION_TIMESTAMP)
    )


def approx_heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy-hitter sessions by share of hits."""
    return hits.find_heavy_hitter_sessions(
        read_dataset(spark, data_dir, SESSION_TIMESTAMP)
    )


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active users, broken down into new, retained and returning."""
    return activity.compute_weekly_activity(_build_summary(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort that is active in later weeks."""
    return activity.compute_retention_cohorts(_build_summary(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return activity.count_rolling_active_users(_build_summary(spark, data_dir))


def weekly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten users by session count."""
    return activity.get_top_users(_build_summary(spark, data_dir))


def approx_active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate daily, weekly and monthly active users from them."""
    sketches = audiences.build_daily_sketches(_build_summary(spark, data_dir))
    return audiences.active_users(
        Warehouse.scratch(spark).replace_from_query("analytics.daily_users", sketches)
    )


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of channels."""
    return audiences.estimate_channel_overlap(
        read_dataset(spark, data_dir, USER_SESSION_CHANNEL)
    )


def weekly_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and users by week and channel, with subtotals."""
    return channels.compute_weekly_mix(_build_summary(spark, data_dir))


def user_first_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel of each user's first and latest session."""
    return channels.get_first_and_last_touch(_build_summary(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel transition probabilities between users' consecutive sessions."""
    return channels.compute_transition_probabilities(
        channels.count_transitions(_build_summary(spark, data_dir))
    )


def channel_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the channel mix over users' next 20 sessions."""
    return channels.project_mix(
        channels.count_transitions(_build_summary(spark, data_dir))
    )


def channel_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a seven-day session forecast per channel, with 95% prediction intervals and actual counts."""
    return traffic.backtest_last_week(_build_summary(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that are connected by shared session ids."""
    return accounts.find_linked_user_groups(
        read_dataset(spark, data_dir, USER_SESSION_CHANNEL)
    )


def user_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a return propensity model, then score every known user for the latest week."""
    active_days = comebacks.get_relative_active_days(_build_summary(spark, data_dir))
    model = Warehouse.scratch(spark).replace_from_query(
        "analytics.comeback_model", comebacks.train(active_days)
    )
    return comebacks.score(model, active_days)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, USER_SESSION_CHANNEL), read_dataset(
        spark, data_dir, SESSION_TIMESTAMP
    )


def _build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize(*_read_raw_tables(spark, data_dir))
