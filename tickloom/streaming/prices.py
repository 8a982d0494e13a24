"""Streaming jobs for quote responses and bar downloads."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.changes import stack
from tickloom.operators.joins import join_lookup
from tickloom.operators.ranking import last_per_key, top_n_per_key
from tickloom.plans import price_upsert
from tickloom.runtime import broadcast_if_small, run_in_parallel, materialize
from tickloom.sources.downloads import DOWNLOAD_ORDER, get_complete_bars
from tickloom.sources.series import RESPONSE_ORDER, decode_documents
from tickloom.streaming import batches
from tickloom.streaming.batches import TriggerInterval
from tickloom.tables import BAR_KEY, STOCK_DATA
from tickloom.warehouse import TableSpec, Warehouse, loads

# The price table plus each bar's source response, which is null for bars loaded before the stream started.
LIVE_PRICES = replace(
    STOCK_DATA,
    name="live.stock_data",
    columns={
        **STOCK_DATA.columns,
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
    },
)
REJECTED_RESPONSES = TableSpec(
    "live.refused_responses",
    {
        "response_id": "bigint",
        "symbol": "string",
        "outcome": "string",
        "first_bad_entry": "int",
    },
    by_load=True,
)
FETCH_HEALTH = TableSpec(
    "live.fetch_health",
    {
        "window_start": "timestamp_ntz",
        "responses": "bigint",
        "bad_status": "bigint",
        "bad_body": "bigint",
    },
    key=("window_start",),
    required=("window_start",),
)
BOARD_BAR_COLUMNS = {
    "trade_date": "date",
    "close_price": "double",
    "volume": "bigint",
    "downloaded_at": "timestamp_ntz",
    "download_id": "bigint",
}
BAR_BOARD = TableSpec(
    "live.bar_board",
    {
        "symbol": "string",
        "trade_date": "date",
        "close_price": "double",
        "volume": "bigint",
        "previous_date": "date",
        "previous_close": "double",
        "bars": f"array<struct<{','.join(f'{name}:{data_type}' for name, data_type in BOARD_BAR_COLUMNS.items())}>>",
    },
    key=("symbol",),
)
BREACH_ALERTS = TableSpec(
    "live.forecast_breaches",
    {
        "download_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        "close_price": "double",
        "lower_bound": "double",
        "upper_bound": "double",
    },
    by_load=True,
)


def seed_live_prices(warehouse: Warehouse, bars: DataFrame) -> None:
    """Overwrite the live price table with ``bars``. They have no source response, so any response supersedes them."""
    warehouse.table(LIVE_PRICES).replace(
        bars.withColumns(dict.fromkeys(RESPONSE_ORDER, lit(None)))
    )


def upsert_prices(
    warehouse: Warehouse, responses: DataFrame, every: TriggerInterval = None
) -> StreamingQuery:
    """Upsert responses into the live price table. Bars keep their fetch time, so stale data never overwrites them."""
    prices_table = warehouse.table(LIVE_PRICES)
    rejected_table = warehouse.table(REJECTED_RESPONSES)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        observations = price_upsert.resolve_latest_bars(batch).materialized()
        bars = LIVE_PRICES.conform(observations.bars())
        run_in_parallel(
            warehouse.spark,
            lambda: loads.rewrite_partitions(
                prices_table,
                bars,
                lambda existing_bars: _merge_latest_bars(existing_bars, bars),
            ),
            lambda: loads.append(rejected_table, observations.rejected(), batch_no),
        )

    return batches.start(
        responses, process_batch, warehouse.stream_checkpoint(LIVE_PRICES.name), every
    )


def watch_fetch_health(
    warehouse: Warehouse, responses: DataFrame, every: TriggerInterval = None
) -> StreamingQuery:
    """Count failures in 1-hour windows sliding every 15 minutes. State grows only with time, so Spark manages it."""
    health_table = warehouse.table(FETCH_HEALTH)
    windowed_counts = (
        decode_documents(responses)
        .groupBy(window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("responses"),
            count_if(col("fault") == "bad_status").alias("bad_status"),
            count_if(col("fault") != "bad_status").alias("bad_body"),
        )
        .withColumn("window_start", col("window.start"))
    )
    checkpoint = warehouse.stream_checkpoint(FETCH_HEALTH.name)
    return batches.start(
        windowed_counts,
        lambda totals, _: loads.upsert(health_table, totals),
        checkpoint,
        every,
        mode="update",
    )


def keep_bar_board(
    warehouse: Warehouse, downloads: DataFrame, every: TriggerInterval = None
) -> StreamingQuery:
    """Maintain each symbol's latest bar and previous close. Its two latest ``bars`` are the only state needed."""
    board_table = warehouse.table(BAR_BOARD)

    def process_batch(batch: DataFrame, _: int) -> None:
        existing_bars = board_table.read().select("symbol", inline("bars"))
        bars = last_per_key(
            existing_bars.unionByName(
                get_complete_bars(batch).select(*existing_bars.columns)
            ),
            BAR_KEY,
            DOWNLOAD_ORDER,
        )
        latest_two = top_n_per_key(bars, ["symbol"], [desc("trade_date")], 2).groupBy(
            "symbol"
        )
        bars_by_symbol = latest_two.agg(
            sort_array(collect_list(struct(*BOARD_BAR_COLUMNS)), asc=False).alias(
                "bars"
            )
        )
        latest = get("bars", 0)
        previous = get("bars", 1)
        summary_columns = {
            name: latest[name] for name in ("trade_date", "close_price", "volume")
        }
        summary_columns |= {
            "previous_date": previous["trade_date"],
            "previous_close": previous["close_price"],
        }
        board_table.replace(bars_by_symbol.withColumns(summary_columns))

    return batches.start(
        downloads, process_batch, warehouse.stream_checkpoint(BAR_BOARD.name), every
    )


def alert_breaches(
    warehouse: Warehouse,
    downloads: DataFrame,
    forecasts: DataFrame,
    every: TriggerInterval = None,
) -> StreamingQuery:
    """Append an alert for each complete download whose close is outside the forecast bounds for its date."""
    alerts_table = warehouse.table(BREACH_ALERTS)
    daily_forecasts = forecasts.select(
        col("series").alias("symbol"),
        col("ts").cast("date").alias("trade_date"),
        "lower_bound",
        "upper_bound",
    )
    bounds = broadcast_if_small(materialize(daily_forecasts))

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        bars_with_bounds = join_lookup(get_complete_bars(batch), bounds, BAR_KEY)
        is_breach = ~col("close_price").between(col("lower_bound"), col("upper_bound"))
        loads.append(alerts_table, bars_with_bounds.filter(is_breach), batch_no)

    return batches.start(
        downloads, process_batch, warehouse.stream_checkpoint(BREACH_ALERTS.name), every
    )


def _merge_latest_bars(existing_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Keep the latest bar per key, ranking only keys in the incoming data and passing other existing bars through."""
    incoming_keys = broadcast_if_small(incoming_bars.select(*BAR_KEY))
    matched, unmatched = (
        existing_bars.join(incoming_keys, list(BAR_KEY), join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return stack(
        [
            unmatched,
            last_per_key(stack([matched, incoming_bars]), BAR_KEY, RESPONSE_ORDER),
        ]
    )
