"""Incrementally update each symbol's drift model as bars arrive.

A series segment is summarized by its endpoints, its point count and the sum of squared deviations of its changes.
Consecutive segments merge exactly (Chan, Golub and LeVeque, 1979), so a model can be updated from its stored state
and later bars. A symbol is refitted from all its closes only if a new bar predates its model's last date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    last,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.forecasting.series import MIN_POINTS
from tickloom.operators.changes import stack
from tickloom.operators.ordered import whole
from tickloom.prices.bars import symbol_date_window, filter_valid_closes
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.streaming import batches
from tickloom.streaming.batches import TriggerInterval
from tickloom.warehouse import LOAD_NO, TableSpec, Warehouse, loads

SEGMENT_COLUMNS = {
    "symbol": "string",
    "points": "bigint",
    "first_close": "double",
    "last_date": "date",
    "last_close": "double",
    "squares": "double",
}
SEEN_CLOSES = TableSpec(
    "live.closes",
    {"symbol": "string", "trade_date": "date", "close_price": "double"},
    by_load=True,
)
LIVE_MODELS = TableSpec(
    "live.drift_models",
    {**SEGMENT_COLUMNS, "drift": "double", "sigma": "double"},
    key=("symbol",),
)


def update_models(
    warehouse: Warehouse, bars: DataFrame, every: TriggerInterval = None
) -> StreamingQuery:
    """Update the stored models from a stream of bars, which must be unique by symbol and date but may be unordered."""
    closes_table = warehouse.table(SEEN_CLOSES)
    models_table = warehouse.table(LIVE_MODELS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        label = batches.get_pending_batch_label(models_table, batch_no)
        if not label:
            return
        loads.append(closes_table, filter_valid_closes(batch), batch_no)
        new_closes = closes_table.scan().filter(col(LOAD_NO) == batch_no)
        existing_segments = models_table.read().select(*SEGMENT_COLUMNS)
        out_of_order = new_closes.join(existing_segments, "symbol").filter(
            col("trade_date") < col("last_date")
        )
        late_symbols = materialize(out_of_order.select("symbol").distinct())
        if not late_symbols.isEmpty():
            late_symbols = broadcast_if_small(late_symbols)
            prior_closes = (
                closes_table.scan()
                .filter(col(LOAD_NO) < batch_no)
                .join(late_symbols, "symbol", "left_semi")
            )
            existing_segments = stack(
                [
                    existing_segments.join(late_symbols, "symbol", "left_anti"),
                    _to_single_point_segments(prior_closes),
                ]
            )
        models_table.replace(
            _merge_segments(
                stack([existing_segments, _to_single_point_segments(new_closes)])
            ),
            label,
        )

    return batches.start(
        bars, process_batch, warehouse.stream_checkpoint(LIVE_MODELS.name), every
    )


def read_usable_models(warehouse: Warehouse) -> DataFrame:
    """Return the stored models that have at least ``MIN_POINTS`` points."""
    models = warehouse.read(LIVE_MODELS).filter(col("points") >= MIN_POINTS)
    return models.select(
        "symbol", "points", "last_date", "last_close", "drift", "sigma"
    )


def _to_single_point_segments(closes: DataFrame) -> DataFrame:
    values = (
        "symbol",
        lit(1).cast("bigint"),
        "close_price",
        "trade_date",
        "close_price",
        lit(0.0),
    )
    return closes.select(*values).toDF(*SEGMENT_COLUMNS)


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge non-overlapping segments into one model per symbol."""
    symbol_window = whole(symbol_date_window())
    total_change = last("last_close").over(symbol_window) - first("first_close").over(
        symbol_window
    )
    segments_with_drift = segments.withColumn(
        "trade_date", col("last_date")
    ).withColumns(
        {
            "drift": try_divide(total_change, F.sum("points").over(symbol_window) - 1),
            "bridge": col("first_close") - lag("last_close").over(symbol_date_window()),
        }
    )
    num_changes = col("points") - 1
    segment_drift = try_divide(col("last_close") - col("first_close"), num_changes)
    sum_of_squares = F.sum(
        col("squares")
        + coalesce(num_changes * F.pow(segment_drift - col("drift"), 2), lit(0.0))
        + coalesce(F.pow(col("bridge") - col("drift"), 2), lit(0.0))
    )
    return segments_with_drift.groupBy("symbol").agg(
        F.sum("points").alias("points"),
        min_by("first_close", "last_date").alias("first_close"),
        F.max("last_date").alias("last_date"),
        max_by("last_close", "last_date").alias("last_close"),
        sum_of_squares.alias("squares"),
        F.max("drift").alias("drift"),
        when(
            F.sum("points") >= MIN_POINTS,
            sqrt(try_divide(sum_of_squares, F.sum("points") - 2)),
        ).alias("sigma"),
    )
