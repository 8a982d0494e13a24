"""Normalize the three independently loaded price tables to a common schema for reconciliation and merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, lit

from tickloom.functions.numbers import all_of, is_valid_price
from tickloom.functions.text import strip_index_suffix
from tickloom.operators.changes import stack
from tickloom.operators.ranking import last_per_key
from tickloom.tables import (
    BAR_KEY,
    MEASURE_COLUMNS,
    PRICE_HISTORY,
    PRICE_COLUMNS,
    STOCK_DATA,
    STOCK_PRICE,
)

# When rows for the same bar conflict, keep the one that sorts highest by these columns.
TIEBREAK_COLUMNS = ("volume", "close_price", "open_price", "high_price", "low_price")
# Close prices within this ratio differ only by single-precision rounding error.
CLOSE_TOLERANCE_RATIO = 1.000001


def history_as_bars(history: DataFrame) -> DataFrame:
    """Cast the strictly typed history to dates and doubles to match the other price tables."""
    price_cols = [col(name).cast("double") for name in PRICE_COLUMNS]
    return history.select(
        "symbol",
        col("trade_ts").cast("date").alias("trade_date"),
        *price_cols,
        "volume"
    )


def union_price_sources(
    stock_data: DataFrame, price_history: DataFrame, stock_price: DataFrame
) -> DataFrame:
    """Union all rows with a symbol and date, adding ``source_table`` and its ``trust`` priority (higher wins)."""
    sources_by_priority = {
        STOCK_PRICE.short_name: stock_price.withColumn(
            "symbol", strip_index_suffix("symbol")
        ),
        PRICE_HISTORY.short_name: history_as_bars(price_history),
        STOCK_DATA.short_name: stock_data,
    }
    all_bars = stack(
        df.select(
            *BAR_KEY,
            *MEASURE_COLUMNS,
            lit(name).alias("source_table"),
            lit(1 << priority).alias("trust")
        )
        for priority, (name, df) in enumerate(sources_by_priority.items())
    )
    return all_bars.filter(all_of(col(name).isNotNull() for name in BAR_KEY))


def find_close_mismatches(all_bars: DataFrame) -> DataFrame:
    """Find bars present in multiple tables whose valid close prices differ by more than the tolerance."""
    closes = (
        all_bars.filter(is_valid_price(col("close_price")))
        .groupBy(*BAR_KEY)
        .agg(
            # Each table's ``trust`` is a distinct bit, so the bitmask counts distinct tables without a second shuffle.
            bit_count(bit_or("trust")).alias("table_count"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
        )
    )
    return closes.filter(
        (col("table_count") > 1)
        & (col("max_close") > CLOSE_TOLERANCE_RATIO * col("min_close"))
    )


def select_preferred_bars(all_bars: DataFrame) -> DataFrame:
    """Deduplicate valid bars by symbol and date, keeping the entire row from the highest-priority source."""
    valid_bars = all_bars.filter(
        all_of(is_valid_price(col(name)) for name in PRICE_COLUMNS)
        & (col("volume") >= 0)
    )
    return last_per_key(valid_bars, BAR_KEY, ["trust", *TIEBREAK_COLUMNS]).drop("trust")
