"""Price analytics queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.prices import (
    bars,
    clusters,
    indicators,
    market,
    pooling,
    revisions,
    splits,
    twins,
)
from tickloom.sources.datasets import read_dataset
from tickloom.tables import PRICE_HISTORY, SERIES_RESPONSES, STOCK_DATA, STOCK_PRICE


def latest_90_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90 most recent bars for each symbol."""
    return bars.get_latest_bars(read_dataset(spark, data_dir, STOCK_DATA), 90)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly bars."""
    return bars.resample_bars(read_dataset(spark, data_dir, STOCK_DATA), "week")


def price_moving_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility."""
    return indicators.compute_moving_indicators(
        read_dataset(spark, data_dir, STOCK_DATA)
    )


def price_exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two exponential moving averages (EMA) and the relative strength index (RSI)."""
    return indicators.compute_trend_indicators(
        read_dataset(spark, data_dir, STOCK_DATA)
    )


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery."""
    return indicators.compute_max_drawdowns(read_dataset(spark, data_dir, STOCK_DATA))


def price_split_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted close prices along with the detected splits."""
    return splits.adjust_for_splits(read_dataset(spark, data_dir, STOCK_DATA))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.get_top_movers(_load_daily_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the market."""
    return market.compute_betas(_load_daily_returns(spark, data_dir))


def approx_twin_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with highly correlated returns, such as dual listings."""
    return twins.find_correlated_pairs(_load_daily_returns(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into eight clusters with similar returns."""
    return clusters.cluster_symbols(_load_daily_returns(spark, data_dir))


def price_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which close prices differ across the three price tables."""
    source_dfs = [
        read_dataset(spark, data_dir, spec)
        for spec in (STOCK_DATA, PRICE_HISTORY, STOCK_PRICE)
    ]
    return pooling.find_close_mismatches(pooling.union_price_sources(*source_dfs))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar in the landed responses, with its validity period."""
    return revisions.build_bar_versions(read_dataset(spark, data_dir, SERIES_RESPONSES))


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.compute_daily_returns(read_dataset(spark, data_dir, STOCK_DATA))
