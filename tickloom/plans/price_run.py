"""Run the price upsert and the full refresh for selected symbols, and build a per-symbol reconciliation report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, zeroifnull

from tickloom.operators.changes import stack
from tickloom.plans import price_refresh, price_upsert
from tickloom.runtime import run_in_parallel, materialize
from tickloom.sources.quote_service import Symbols, to_symbols_df
from tickloom.tables import PRICE_HISTORY
from tickloom.warehouse import Warehouse

COUNT_COLUMNS = (
    "refused_loads",
    "submitted_rows",
    "stock_data_rows",
    "price_history_rows",
)


def run(warehouse: Warehouse, symbols: Symbols, responses: DataFrame) -> DataFrame:
    """Load only the responses for ``symbols``, a list or a DataFrame. Both jobs write their own reports.

    Other symbols keep their merged bars but are dropped from the refreshed history. Returns one row per symbol that
    is ``chosen`` or was in either table, with its ``COUNT_COLUMNS`` and latest merged bar, read back after the load.
    """
    previous_symbols_df = materialize(
        warehouse.table(PRICE_HISTORY).read().select("symbol").distinct()
    )
    upsert_result, refresh_result = run_in_parallel(
        warehouse.spark,
        lambda: price_upsert.run(warehouse, responses, symbols=symbols),
        lambda: price_refresh.run(warehouse, symbols, responses),
    )
    one = lit(1)
    metrics_df = stack(
        [
            previous_symbols_df,
            to_symbols_df(warehouse.spark, symbols).withColumn("listings", one),
            upsert_result.refused.select("symbol", one.alias("refused_loads")),
            upsert_result.submitted.select(
                "symbol", col("sightings").alias("submitted_rows")
            ),
            upsert_result.table.select(
                "symbol", one.alias("stock_data_rows"), "trade_date", "close_price"
            ),
            refresh_result.table.select("symbol", one.alias("price_history_rows")),
        ]
    )
    return metrics_df.groupBy("symbol").agg(
        (count("listings") > 0).alias("chosen"),
        *[zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS],
        F.max("trade_date").alias("last_date"),
        max_by("close_price", "trade_date").alias("last_close"),
    )
