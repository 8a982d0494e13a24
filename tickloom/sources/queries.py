"""Queries that inspect raw data without loading it into the warehouse. Each takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from tickloom.runtime import repartition_if_small
from tickloom.sources import csv_records, downloads, quote_service, series, stage
from tickloom.sources.datasets import read_dataset
from tickloom.tables import (
    BAR_DOWNLOADS,
    DECIMAL_PRICE_TYPE,
    MEASURE_COLUMNS,
    SERIES_RESPONSES,
    STAGE_FILES,
    STOCK_DATA,
    WATCHLIST,
)


def series_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL for each watchlist symbol."""
    return quote_service.plan_requests(read_dataset(spark, data_dir, WATCHLIST))


def json_decode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response with its entry count, or its ``fault`` code if it is invalid."""
    entry_count = array_size("entries").alias("entries")
    return _read_documents(spark, data_dir).select(
        "response_id", "symbol", "fault", entry_count
    )


def series_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per entry of each valid response, flagging malformed entries."""
    return _read_entries(spark, data_dir, "all")


def limit_head_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert input: the first 90 entries of each response, with prices as doubles."""
    return _read_entries(spark, data_dir, "head")


def limit_tail_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full refresh input: the last 90 entries of each response, with prices as exact decimals."""
    return _read_entries(spark, data_dir, "tail", DECIMAL_PRICE_TYPE)


def array_first_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily load input: each download's first bar and run date, with an error code if it is incomplete."""
    return downloads.validate_downloads(read_dataset(spark, data_dir, BAR_DOWNLOADS))


def source_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every symbol's bar for the latest stored trade date, using a single-day scan."""
    bars = read_dataset(spark, data_dir, STOCK_DATA)
    latest_date = bars.agg(F.max("trade_date")).first()[0]
    return downloads.scan_day(bars, latest_date) if latest_date else bars


def day_window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars matching each single-day download request, as one array per column."""
    requests = downloads.get_day_requests(read_dataset(spark, data_dir, BAR_DOWNLOADS))
    return downloads.pack_day_batches(
        requests, read_dataset(spark, data_dir, STOCK_DATA)
    )


def source_csv_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of all staged deliveries, typed and with defaults applied."""
    valid_records = _read_staged_records(spark, data_dir).filter(
        col("is_record") & col("reason").isNull()
    )
    fields = map(csv_records.record_field, ("user_id", "session_id", "channel", "ts"))
    return valid_records.select("file_id", "line_no", "target_table", *fields)


def stage_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome for each staged delivery."""
    return csv_records.classify_files(
        csv_records.summarize_files(_read_staged_records(spark, data_dir))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.decode_documents(
        repartition_if_small(
            read_dataset(spark, data_dir, SERIES_RESPONSES), "response_id"
        )
    )


def _read_entries(
    spark: SparkSession,
    data_dir: str,
    keep: series.KeepMode,
    price_type: str = "double",
) -> DataFrame:
    entries = series.explode_bars(
        series.validate_entries(_read_documents(spark, data_dir), keep), price_type
    )
    return entries.select(
        "response_id",
        "entry_no",
        "symbol",
        "date_text",
        "trade_date",
        *MEASURE_COLUMNS,
        "well_formed"
    )


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.parse_records(
        stage.explode_delivery_lines(read_dataset(spark, data_dir, STAGE_FILES))
    )
