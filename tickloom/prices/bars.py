"""Filtering and resampling of daily bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, max_by, min_by, trunc, when

from tickloom.functions.numbers import all_of, is_valid_price
from tickloom.operators.ranking import top_n_per_key
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def filter_valid_closes(bars: DataFrame) -> DataFrame:
    """Return the close prices that are finite and positive."""
    return bars.filter(is_valid_price(col("close_price"))).select(
        *BAR_KEY, "close_price"
    )


def daily_return() -> Column:
    """Compute the simple return since the symbol's previous close, regardless of date gaps."""
    return col("close_price") / lag("close_price").over(symbol_date_window()) - 1


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for every valid close except each symbol's first."""
    returns = filter_valid_closes(bars).select(
        *BAR_KEY, daily_return().alias("daily_return")
    )
    return returns.filter(col("daily_return").isNotNull())


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars per symbol, ranked by ``recency`` (1 is the latest)."""
    latest_bars = top_n_per_key(
        bars, ["symbol"], [desc("trade_date")], count, "recency"
    )
    return latest_bars.select(*BAR_KEY, "recency", *MEASURE_COLUMNS)


def resample_bars(bars: DataFrame, unit: str = "week") -> DataFrame:
    """Resample each symbol by ``week``, ``month``, ``quarter`` or ``year``, using only bars with valid OHLC prices."""
    if unit not in ("week", "month", "quarter", "year"):
        raise ValueError(f"Bars cannot be rolled up by {unit!r}")
    valid_bars = bars.filter(
        all_of(is_valid_price(col(name)) for name in PRICE_COLUMNS)
    )
    return valid_bars.groupBy(
        "symbol", trunc("trade_date", unit).alias(f"{unit}_start")
    ).agg(
        min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "trade_date").alias("close_price"),
        F.sum(when(col("volume") >= 0, col("volume"))).alias("volume"),
        F.count("*").cast("int").alias("bar_count"),
    )
