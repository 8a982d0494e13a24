"""Maintain the daily price table: load daily downloads, extract bars from a dated source, and backfill missed runs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tickloom.functions.text import strip_index_suffix
from tickloom.operators.joins import semi_join
from tickloom.operators.ranking import last_per_key
from tickloom.plans import bookmarks, price_upkeep
from tickloom.runtime import run_in_parallel, materialize
from tickloom.sources.downloads import (
    DOWNLOAD_ORDER,
    validate_downloads,
    get_complete_bars,
    get_expected_bars,
    extract_bars,
    filter_by_run_dates,
    filter_by_matching_run_dates,
)
from tickloom.sources.quote_service import Symbols, filter_by_symbols, to_symbols_df
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS, STOCK_PRICE
from tickloom.warehouse import Warehouse, loads

# A single run date or an inclusive range. None leaves that end unbounded.
RunDates = date | tuple[date | None, date | None]


@dataclass(frozen=True)
class DailyResult:
    """The updated table, and the downloads or requests that produced no bar, each with its ``fault``."""

    table: DataFrame
    incomplete: DataFrame


def get_latest_run_bars(bars_df: DataFrame) -> DataFrame:
    """Return, for each date, the bars from the run that contains its latest download."""
    latest_runs_df = bars_df.groupBy("trade_date").agg(
        max_by("logical_ts", struct(*DOWNLOAD_ORDER)).alias("logical_ts")
    )
    # Safe to broadcast: there is only one row per date.
    return bars_df.join(
        broadcast(latest_runs_df.select("logical_ts")), "logical_ts", "left_semi"
    )


def run(
    warehouse: Warehouse,
    downloads: DataFrame,
    run_dates: RunDates = (None, None),
    target: str = STOCK_PRICE.name,
    by_symbol: bool = False,
    allow_empty: bool = True,
    feed: str | None = None,
) -> DailyResult:
    """Load the downloads for a single run date or an inclusive date range.

    Each date's latest run overwrites all rows for that date. With ``by_symbol``, each symbol's latest download
    overwrites only its own rows, so a partial rerun preserves other symbols. If ``allow_empty`` is false, a load with
    no complete download fails. The load is idempotent and does not touch other dates' files. If ``feed`` is set, only
    run dates with new downloads since the last run are reloaded.
    """
    if feed and any(_get_date_bounds(run_dates)):
        raise ValueError(
            "A run for some dates cannot move the bookmark of a whole feed"
        )
    table = warehouse.table(STOCK_PRICE, target)
    increment = bookmarks.unread(table, downloads, "download_id", feed)
    downloads = filter_by_run_dates(downloads, *_get_date_bounds(run_dates))
    if increment.new is not None:
        if increment.label == table.last_label():
            return DailyResult(
                table.read(), _get_incomplete_downloads(downloads.limit(0))
            )
        downloads = filter_by_matching_run_dates(downloads, increment.new)
    bars_df = get_complete_bars(downloads)
    batch_df = last_per_key(
        bars_df if by_symbol else get_latest_run_bars(materialize(bars_df)),
        BAR_KEY,
        DOWNLOAD_ORDER,
    )

    def publish() -> None:
        if not allow_empty and bars_df.isEmpty():
            raise ValueError(
                f"There is no complete download; {target} is left as it was"
            )
        loads.replace_slice(
            table, batch_df, BAR_KEY if by_symbol else ["trade_date"], increment.label
        )

    _, incomplete_df = run_in_parallel(
        warehouse.spark,
        publish,
        lambda: warehouse.report(
            target, "incomplete", _get_incomplete_downloads(downloads)
        ),
    )
    return DailyResult(table.read(), incomplete_df)


def extract_and_load(
    warehouse: Warehouse,
    source_df: DataFrame,
    symbols: Symbols,
    run_dates: RunDates = (None, None),
    target: str = STOCK_PRICE.name,
) -> DailyResult:
    """Extract one bar per symbol and run date from ``source_df``, and overwrite those dates in ``target``.

    If ``symbols`` is a DataFrame with a ``run_date`` column, only its (symbol, date) pairs within ``run_dates`` are
    requested. Requests without a bar of five finite measures are reported as failed. If all requests for a date fail,
    its existing rows are preserved.
    """
    start_date, end_date = _get_date_bounds(run_dates)
    if isinstance(symbols, DataFrame) and "run_date" in symbols.columns:
        run_date = col("run_date")
        requests_df = symbols.filter(
            run_date.between(start_date or run_date, end_date or run_date)
        )
    elif start_date and end_date:
        dates = explode(sequence(lit(start_date), lit(end_date)))
        requests_df = to_symbols_df(warehouse.spark, symbols).withColumn(
            "run_date", dates
        )
        source_df = filter_by_symbols(source_df, symbols)
    else:
        raise ValueError("A list of symbols needs a run date or a closed range of them")
    table = warehouse.table(STOCK_PRICE, target)
    extracted_df = materialize(
        extract_bars(
            materialize(requests_df.select("symbol", "run_date").distinct()), source_df
        )
    )
    has_fault = col("fault").isNotNull()
    _, failed_requests_df = run_in_parallel(
        warehouse.spark,
        lambda: loads.replace_slice(
            table, extracted_df.filter(~has_fault), ["trade_date"]
        ),
        lambda: warehouse.report(
            target,
            "failed_requests",
            extracted_df.filter(has_fault).select(*BAR_KEY, "fault"),
        ),
    )
    return DailyResult(table.read(), failed_requests_df)


def catch_up(
    warehouse: Warehouse,
    downloads: DataFrame,
    responses: DataFrame,
    target: str = STOCK_PRICE.name,
) -> DataFrame:
    """Backfill bars missed by the daily runs from landed responses. Existing rows are not modified.

    Returns each expected but undelivered bar with its ``outcome``: ``present`` if already in the table, ``filled``
    with the stored measures and their ``response_id``, or ``unavailable``. Rerunning appends nothing.
    """
    table = warehouse.table(STOCK_PRICE, target)
    join_keys = list(BAR_KEY)
    undelivered_df = materialize(
        get_expected_bars(downloads).filter(~col("delivered")).select(join_keys)
    )
    periods = table.periods_of(undelivered_df)
    symbol_variants = explode(array("symbol", strip_index_suffix("symbol"))).alias(
        "symbol"
    )
    existing_df = (
        table.read(periods)
        .select(symbol_variants, "trade_date", lit("present").alias("outcome"))
        .distinct()
    )
    status_df = materialize(undelivered_df.join(existing_df, join_keys, "left"))
    missing_df = status_df.filter(col("outcome").isNull())
    recovered_df = materialize(
        semi_join(
            price_upkeep.recover_valid_bars(
                filter_by_symbols(responses, missing_df)
            ).bars(),
            missing_df,
            join_keys,
        )
    )
    if not recovered_df.isEmpty():
        loads.append(table, recovered_df)

    filled_df = table.read(periods).join(
        recovered_df.select(*join_keys, "response_id"), join_keys
    )
    outcome = coalesce(
        "outcome", when(col("response_id").isNull(), "unavailable"), lit("filled")
    )
    measure_columns = [name for name in STOCK_PRICE.columns if name in MEASURE_COLUMNS]
    return status_df.join(filled_df, join_keys, "left").select(
        *join_keys, outcome.alias("outcome"), *measure_columns, "response_id"
    )


def _get_date_bounds(run_dates: RunDates) -> tuple[date | None, date | None]:
    return (run_dates, run_dates) if isinstance(run_dates, date) else run_dates


def _get_incomplete_downloads(downloads: DataFrame) -> DataFrame:
    invalid_df = validate_downloads(downloads).filter(col("fault").isNotNull())
    return invalid_df.select("download_id", "symbol", "logical_ts", "fault")
