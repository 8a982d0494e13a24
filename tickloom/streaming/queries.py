"""Query wrappers for the streaming jobs.

Each query streams a data directory into a temporary warehouse and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.datasets import read_dataset
from tickloom.streaming import models, prices, sessions
from tickloom.streaming.feeds import STREAMS
from tickloom.tables import SESSION_SUMMARY, STOCK_DATA
from tickloom.warehouse import Warehouse


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed responses and return the price table, including each bar's source response."""
    warehouse = Warehouse.scratch(spark)
    prices.seed_live_prices(warehouse, read_dataset(spark, data_dir, STOCK_DATA))
    STREAMS["prices"].start(warehouse, data_dir).awaitTermination()
    return warehouse.read(prices.LIVE_PRICES).drop("fetched_at")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote service failures over one-hour sliding windows."""
    return _run_stream(spark, data_dir, "fetch-health").read(prices.FETCH_HEALTH)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar and previous close for each symbol."""
    return _run_stream(spark, data_dir, "bar-board").read(prices.BAR_BOARD).drop("bars")


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each downloaded close outside the baseline forecast's 95% interval."""
    return _run_stream(spark, data_dir, "breaches").read(prices.BREACH_ALERTS)


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's drift model after processing the bar stream."""
    return models.read_usable_models(_run_stream(spark, data_dir, "models"))


def stream_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records loaded from the stream of staged files."""
    return sessions.staged_tables(_run_stream(spark, data_dir, "stage")).rows()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session summary built incrementally from the channel and timestamp streams."""
    return _run_stream(spark, data_dir, "summary").read(
        SESSION_SUMMARY, sessions.LIVE_SUMMARY.summary
    )


def stream_timestamp_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated hits from the stream."""
    return _run_stream(spark, data_dir, "distinct-hits").read(sessions.DISTINCT_HITS)


def stream_hourly_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit counts by hour and channel."""
    return _run_stream(spark, data_dir, "hourly-hits").read(sessions.HOURLY_HITS)


def stream_session_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity bursts for each session."""
    return _run_stream(spark, data_dir, "bursts").read(sessions.BURSTS)


def _run_stream(spark: SparkSession, data_dir: str, stream_name: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    STREAMS[stream_name].start(warehouse, data_dir).awaitTermination()
    return warehouse
