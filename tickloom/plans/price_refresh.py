"""Rebuild the strictly typed price table from the last 90 entries of each symbol's latest response.

The service lists the newest bar first, so the last entries are usually the oldest. Pass ``keep="latest"`` to select
the most recent ones instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    forall,
    last,
    length,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tickloom.functions.numbers import all_of
from tickloom.operators.changes import stack
from tickloom.operators.ordered import global_running_window
from tickloom.operators.ranking import last_per_key
from tickloom.runtime import broadcast_if_small, run_in_parallel, materialize
from tickloom.sources import series
from tickloom.sources.quote_service import Symbols, filter_by_symbols, to_symbols_df
from tickloom.tables import DECIMAL_PRICE_TYPE, MEASURE_COLUMNS, PRICE_HISTORY
from tickloom.warehouse import Warehouse, loads


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed table, and the rejected symbols with their rejection reasons."""

    table: DataFrame
    left_out: DataFrame


def validate_symbols(
    symbols: Symbols, responses: DataFrame, keep: series.KeepMode = "tail"
) -> DataFrame:
    """Return each distinct symbol with the ``entries`` of its latest response and a rejection ``reason``, if any."""
    reason = coalesce(
        when(col("response_id").isNull(), "no_response"),
        "fault",
        when(_is_symbol_too_long(), "long_symbol"),
        when(~forall("entries", series.is_well_formed), "bad_entry"),
        when(~forall("entries", _prices_fit_decimal), "price_overflow"),
    )
    return _checked(_get_latest_responses(symbols, responses), keep).withColumn(
        "reason", reason
    )


def get_rejected_symbols(validated_df: DataFrame) -> DataFrame:
    """Return the symbols that failed validation, each with its rejection reason and response ID."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "symbol", "reason", "response_id"
    )


def build_refreshed_rows(validated_df: DataFrame) -> DataFrame:
    """Build the refreshed table's rows from the bars of all symbols that passed validation."""
    return _to_history_rows(validated_df.filter(col("reason").isNull()))


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged timestamps per symbol between ``old_df`` and ``new_df``."""
    combined_df = stack(
        [
            old_df.withColumn("is_new", lit(False)),
            new_df.withColumn("is_new", lit(True)),
        ]
    )
    is_unchanged = all_of(F.min(name) == F.max(name) for name in MEASURE_COLUMNS)
    change_type = (
        when(bool_and("is_new"), "added")
        .when(~bool_or("is_new"), "removed")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    counts = [
        count_if(col("change") == kind).alias(kind)
        for kind in ("added", "removed", "changed", "unchanged")
    ]
    return (
        combined_df.groupBy(*PRICE_HISTORY.key)
        .agg(change_type.alias("change"))
        .groupBy("symbol")
        .agg(*counts)
    )


def run(
    warehouse: Warehouse,
    symbols: Symbols,
    responses: DataFrame,
    target: str = PRICE_HISTORY.name,
    keep: series.KeepMode = "tail",
    allow_empty: bool = True,
) -> RefreshResult:
    """Overwrite ``target``, excluding and reporting symbols that fail validation.

    If ``allow_empty`` is false, an empty batch fails the job instead of truncating the table.
    """
    table = warehouse.table(PRICE_HISTORY, target)
    validated_df = materialize(validate_symbols(symbols, responses, keep))
    batch_df = build_refreshed_rows(validated_df)

    def publish() -> None:
        if not allow_empty and batch_df.isEmpty():
            raise ValueError(f"No symbol has rows; {target} is left as it was")
        loads.full_refresh(table, batch_df)

    _, rejected_df = run_in_parallel(
        warehouse.spark,
        publish,
        lambda: warehouse.report(
            target, "left_out", get_rejected_symbols(validated_df)
        ),
    )
    return RefreshResult(table.read(), rejected_df)


def replay_all_or_nothing(
    warehouse: Warehouse,
    symbols: Symbols,
    responses: DataFrame,
    target: str = PRICE_HISTORY.name,
) -> DataFrame:
    """Replay one refresh per fetch date, rejecting a day's entire batch if any row is invalid.

    Returns each run's row counts and publish status. Each published batch overwrites the previous one, so all runs
    are validated together and only the last valid batch is written.
    """
    table = warehouse.table(PRICE_HISTORY, target)
    run_date = col("fetched_at").cast("date").alias("run_date")
    filtered_df = filter_by_symbols(responses, symbols)
    daily_latest_df = last_per_key(
        filtered_df.select("*", run_date), ["symbol", "run_date"], series.RESPONSE_ORDER
    )
    batches_df = materialize(_checked(daily_latest_df, "tail"))

    invalid_entries = F.filter(
        "entries",
        lambda entry: _is_symbol_too_long()
        | ~series.is_well_formed(entry)
        | ~_prices_fit_decimal(entry),
    )
    run_counts_df = batches_df.groupBy("run_date").agg(
        coalesce(F.sum(array_size("entries")), lit(0)).alias("batch_rows"),
        coalesce(F.sum(array_size(invalid_entries)), lit(0)).alias("bad_rows"),
    )
    is_published = col("bad_rows") == 0
    last_published_count = last(when(is_published, col("batch_rows")), True).over(
        global_running_window("run_date")
    )
    table_row_count = coalesce(last_published_count, lit(table.read().count()))
    run_results_df = materialize(
        run_counts_df.withColumns(
            {"published": is_published, "table_rows": table_row_count}
        )
    )

    last_published_day = (
        run_results_df.filter("published").agg(unix_date(F.max("run_date"))).first()[0]
    )
    if last_published_day is not None:
        loads.full_refresh(
            table,
            _to_history_rows(
                batches_df.filter(unix_date("run_date") == last_published_day)
            ),
        )
    return run_results_df


def _get_latest_responses(symbols: Symbols, responses: DataFrame) -> DataFrame:
    """Return each symbol with its latest response, if any. IDs are selected first to avoid shuffling every payload."""
    if not isinstance(symbols, DataFrame):
        responses = filter_by_symbols(responses, symbols)
    latest_id = max_by("response_id", struct(*series.RESPONSE_ORDER))
    latest_ids_df = responses.groupBy("symbol").agg(latest_id.alias("response_id"))
    selected_ids_df = materialize(
        to_symbols_df(responses.sparkSession, symbols)
        .distinct()
        .join(latest_ids_df, "symbol", "left")
    )
    payloads_df = responses.join(
        broadcast_if_small(selected_ids_df), "response_id", "left_semi"
    ).repartition("response_id")
    return stack([payloads_df, selected_ids_df.filter(col("response_id").isNull())])


def _checked(responses: DataFrame, keep: series.KeepMode) -> DataFrame:
    return series.validate_entries(series.decode_documents(responses), keep)


def _to_history_rows(validated_df: DataFrame) -> DataFrame:
    trade_ts = col("trade_date").cast("timestamp_ntz").alias("trade_ts")
    return series.explode_bars(validated_df, DECIMAL_PRICE_TYPE).select(
        "symbol", trade_ts, *MEASURE_COLUMNS
    )


def _is_symbol_too_long() -> Column:
    return length("symbol") > PRICE_HISTORY.max_lengths["symbol"]


def _prices_fit_decimal(entry: Column) -> Column:
    return series.prices_in_range(entry, DECIMAL_PRICE_TYPE)
