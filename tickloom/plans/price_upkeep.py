"""Ad hoc maintenance jobs for the price tables: backfill, history extension, repair and consolidation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
    when,
)

from tickloom.functions.numbers import all_of
from tickloom.functions.text import strip_index_suffix
from tickloom.prices import pooling
from tickloom.runtime import run_in_parallel, materialize, repartition_if_small
from tickloom.sources import series
from tickloom.sources.sightings import BarObservations
from tickloom.tables import (
    BAR_KEY,
    MEASURE_COLUMNS,
    PRICE_HISTORY,
    STOCK_DATA,
    STOCK_PRICE,
)
from tickloom.warehouse import TableSpec, Warehouse, loads

BACKFILL_TABLE = "raw_data.price_backfill"
CONSOLIDATED_TABLE = "analytics.price_consolidated"


def recover_valid_bars(responses: DataFrame) -> BarObservations:
    """Return the latest well-formed entry for each bar, along with the rejected responses and entries."""
    validated_df = series.validate_entries(
        series.decode_documents(repartition_if_small(responses, "response_id"))
    )
    fault = coalesce(
        "fault", when(col("entry_no").isNotNull() & ~col("well_formed"), "bad_entry")
    )
    rejection = struct(
        "response_id", "symbol", fault.alias("fault"), "entry_no", "date_text"
    )
    entries_df = series.explode_bars(validated_df, keep_empty=True)
    return BarObservations.of(entries_df, when(fault.isNotNull(), rejection))


def backfill(
    warehouse: Warehouse, responses: DataFrame, target: str = BACKFILL_TABLE
) -> DataFrame:
    """Rebuild the full history from all well-formed entries, and quarantine invalid responses and entries."""
    observations = recover_valid_bars(responses).materialized()
    history_df = observations.bars().select(
        *BAR_KEY, *MEASURE_COLUMNS, "response_id", "sightings"
    )
    backfilled_df, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace_from_query(target, history_df),
        lambda: warehouse.report(target, "quarantine", observations.rejected()),
    )
    return backfilled_df


def append_older_history(
    warehouse: Warehouse, history_df: DataFrame, target: str = STOCK_PRICE.name
) -> DataFrame:
    """Append the rows of ``history_df`` that predate the earliest row in ``target``. Rerunning appends nothing."""
    table = warehouse.table(STOCK_PRICE, target)
    earliest_day = table.read().agg(unix_date(F.min("trade_date"))).first()[0]
    if earliest_day is not None:
        history_df = history_df.filter(
            col("trade_ts")
            < date_from_unix_date(lit(earliest_day)).cast("timestamp_ntz")
        )
    loads.append(table, pooling.history_as_bars(history_df))
    return table.read()


def repair(warehouse: Warehouse, target: str = STOCK_PRICE.name) -> DataFrame:
    """Strip the index suffix from symbols and deduplicate, keeping one whole row per symbol and date.

    Rows with a null symbol or date are quarantined before the table is overwritten, to prevent data loss. Returns the
    repaired rows, each with its source row count in ``merged_rows``.
    """
    table = warehouse.table(STOCK_PRICE, target)
    existing_df = table.read()
    has_key = all_of(col(name).isNotNull() for name in BAR_KEY)
    quarantine_table = warehouse.table(
        TableSpec(
            warehouse.report_name(target, "keyless"), STOCK_PRICE.columns, by_load=True
        )
    )
    deduplicated_df = (
        existing_df.filter(has_key)
        .groupBy(strip_index_suffix("symbol").alias("symbol"), "trade_date")
        .agg(
            F.max(struct(*pooling.TIEBREAK_COLUMNS)).alias("best"),
            count("*").alias("merged_rows"),
        )
        .select(*BAR_KEY, "best.*", "merged_rows")
        .select(*STOCK_PRICE.columns, "merged_rows")
    )
    # Use the table's last write number as the load number so that a retry does not quarantine the same rows twice.
    repaired_df, _ = run_in_parallel(
        warehouse.spark,
        lambda: materialize(deduplicated_df),
        lambda: loads.append(
            quarantine_table,
            existing_df.filter(~has_key),
            load_no=table.last_write_no(),
        ),
    )
    loads.full_refresh(table, repaired_df)
    return repaired_df


def consolidate(warehouse: Warehouse, target: str = CONSOLIDATED_TABLE) -> DataFrame:
    """Overwrite ``target`` with the preferred bar per symbol and date from the three price tables."""
    combined_df = pooling.union_price_sources(
        *[warehouse.read(spec) for spec in (STOCK_DATA, PRICE_HISTORY, STOCK_PRICE)]
    )
    return warehouse.replace_from_query(
        target, pooling.select_preferred_bars(combined_df)
    )
