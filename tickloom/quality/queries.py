"""Data quality queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.operators.changes import stack
from tickloom.quality import bars, profiles
from tickloom.sources.datasets import read_dataset
from tickloom.tables import (
    BAR_DOWNLOADS,
    PRICE_HISTORY,
    RAW_TABLES,
    SERIES_RESPONSES,
    SESSION_TIMESTAMP,
    STOCK_DATA,
    STOCK_PRICE,
    USER_SESSION_CHANNEL,
    WATCHLIST,
)
from tickloom.warehouse import TableSpec

UNENFORCED_KEYS = (PRICE_HISTORY, USER_SESSION_CHANNEL, SESSION_TIMESTAMP)
KEY_REPORT_NAMES = {
    "symbol": "key_text",
    "session_id": "key_text",
    "trade_ts": "key_ts",
}


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five raw tables."""
    return stack(
        _with_table_name(
            spec, profiles.profile_columns(read_dataset(spark, data_dir, spec))
        )
        for spec in RAW_TABLES
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each not-null and max-length constraint."""
    return stack(
        _with_table_name(
            spec,
            profiles.count_constraint_violations(
                read_dataset(spark, data_dir, spec), spec
            ),
        )
        for spec in RAW_TABLES
        if spec.required or spec.max_lengths
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the tables whose keys are declared but not enforced."""

    def find_key_violations(spec: TableSpec) -> DataFrame:
        duplicates = profiles.find_duplicate_keys(
            read_dataset(spark, data_dir, spec), spec.key
        )
        return _with_table_name(spec, duplicates.withColumnsRenamed(KEY_REPORT_NAMES))

    return stack(map(find_key_violations, UNENFORCED_KEYS))


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that fail the OHLCV validation rules."""
    return bars.find_rule_violations(read_dataset(spark, data_dir, STOCK_DATA))


def stale_bar_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily bars that duplicate the previous stored bar under a new date."""
    return bars.find_stale_bars(read_dataset(spark, data_dir, STOCK_PRICE))


def download_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and requested, delivered and missing symbols for each date since the first daily run."""
    return bars.compute_run_coverage(read_dataset(spark, data_dir, BAR_DOWNLOADS))


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and fetch failures for each watchlist symbol."""
    return bars.compute_freshness(
        *[
            read_dataset(spark, data_dir, spec)
            for spec in (WATCHLIST, SERIES_RESPONSES, STOCK_DATA)
        ]
    )


def _with_table_name(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df.select(lit(spec.short_name).alias("table_name"), "*")
