"""Query entry points for the batch jobs. Each takes a Spark session and a data directory.

Jobs that modify tables run on copies in a scratch warehouse, so the data directory is never written to.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.forecasting import drift
from tickloom.operators.changes import stack
from tickloom.plans import (
    forecast,
    nightly,
    price_daily,
    price_refresh,
    price_run,
    price_upkeep,
    session_load,
    stage_load,
)
from tickloom.plans import price_upsert as upsert_job
from tickloom.plans import session_summary as summary_job
from tickloom.runtime import run_in_parallel, new_scratch_path
from tickloom.sessions.summary import summarize
from tickloom.sessions.traffic import count_daily_sessions
from tickloom.sources import csv_records, stage
from tickloom.sources.datasets import (
    import_tables,
    read_dataset,
    copy_to_scratch_warehouse,
    link_to_scratch_warehouse,
)
from tickloom.sources.downloads import get_day_requests
from tickloom.tables import (
    BAR_DOWNLOADS,
    PRICE_HISTORY,
    SERIES_RESPONSES,
    SESSION_SUMMARY,
    SESSION_TIMESTAMP,
    STAGE_FILES,
    STOCK_DATA,
    STOCK_PRICE,
    USER_SESSION_CHANNEL,
    WATCHLIST,
)
from tickloom.warehouse import TableSpec, Warehouse, csv_export

RUN_ID = "trial"
CHANNEL_TRAFFIC = TableSpec(
    "analytics.channel_traffic",
    {"channel": "string", "day": "date", "sessions": "bigint"},
)
# More permissive schemas for the session files, for consumers who need the records that the session tables reject.
REFERRALS = TableSpec(
    "raw_data.referrals",
    dict.fromkeys(("account_id", "visit_id", "referrer", "remark"), "string"),
    required=("account_id",),
    max_lengths={"referrer": 64},
    defaults={"referrer": "unknown", "remark": "none"},
)
HITS = TableSpec(
    "raw_data.hits",
    {"visit_id": "string", "seen_at": "timestamp_ntz"},
    max_lengths={"visit_id": 40},
)
DECLARED_FILES = {
    "user_session_channel.csv": REFERRALS,
    "session_timestamp.csv": HITS,
    "old_session_timestamp.csv": HITS.named("raw_data.old_hits"),
}


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed responses into the price table and return it."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, STOCK_DATA)
    return upsert_job.run(
        warehouse, read_dataset(spark, data_dir, SERIES_RESPONSES)
    ).table


def response_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert's validation result and submitted row count for each response."""
    return upsert_job.build_response_audit(
        upsert_job.validate_responses(read_dataset(spark, data_dir, SERIES_RESPONSES))
    )


def agg_load_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the upsert's accepted loads, rejected loads and submitted rows per symbol."""
    return upsert_job.count_loads(
        upsert_job.validate_responses(read_dataset(spark, data_dir, SERIES_RESPONSES))
    )


def merge_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upsert's inserts, updates and unchanged matches."""
    responses = read_dataset(spark, data_dir, SERIES_RESPONSES)
    return upsert_job.preview_upsert(
        responses, read_dataset(spark, data_dir, STOCK_DATA)
    )


def price_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the strictly typed price table from each watchlist symbol's latest response."""
    return price_refresh.run(
        Warehouse.scratch(spark), *_refresh_inputs(spark, data_dir)
    ).table


def refresh_symbol_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist symbols that a refresh rejects, with the reason for each."""
    return price_refresh.get_rejected_symbols(
        price_refresh.validate_symbols(*_refresh_inputs(spark, data_dir))
    )


def refresh_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a refresh would insert, delete and update for each symbol."""
    refreshed = price_refresh.build_refreshed_rows(
        price_refresh.validate_symbols(*_refresh_inputs(spark, data_dir))
    )
    return price_refresh.diff_snapshots(
        read_dataset(spark, data_dir, PRICE_HISTORY), refreshed
    )


def refresh_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each day's refresh when any invalid row blocks publishing for that day."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, PRICE_HISTORY)
    return price_refresh.replay_all_or_nothing(
        warehouse, *_refresh_inputs(spark, data_dir)
    )


def price_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price table after overwriting each date with its latest run."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, STOCK_PRICE)
    return price_daily.run(
        warehouse, read_dataset(spark, data_dir, BAR_DOWNLOADS)
    ).table


def price_daily_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price table after each download overwrites only its own symbol's rows."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, STOCK_PRICE)
    return price_daily.run(
        warehouse, read_dataset(spark, data_dir, BAR_DOWNLOADS), by_symbol=True
    ).table


def price_daily_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested bars from the stock data, load them into the daily price table and return it."""
    requests = get_day_requests(read_dataset(spark, data_dir, BAR_DOWNLOADS))
    warehouse = copy_to_scratch_warehouse(spark, data_dir, STOCK_PRICE)
    return price_daily.extract_and_load(
        warehouse, read_dataset(spark, data_dir, STOCK_DATA), requests
    ).table


def price_daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bars missing after missed or partial daily runs, and which the landed responses can backfill."""
    inputs = [
        read_dataset(spark, data_dir, spec)
        for spec in (BAR_DOWNLOADS, SERIES_RESPONSES)
    ]
    return price_daily.catch_up(
        copy_to_scratch_warehouse(spark, data_dir, STOCK_PRICE), *inputs
    )


def price_run_chosen_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert and the refresh for watchlist symbols only, and report what each publishes per symbol."""
    return price_run.run(
        copy_to_scratch_warehouse(spark, data_dir, STOCK_DATA, PRICE_HISTORY),
        *_refresh_inputs(spark, data_dir),
    )


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full price history from the usable data in all landed responses."""
    return price_upkeep.backfill(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, SERIES_RESPONSES)
    )


def price_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the older history to the daily price table and return it."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, STOCK_PRICE)
    return price_upkeep.append_older_history(
        warehouse, read_dataset(spark, data_dir, PRICE_HISTORY)
    )


def price_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price table with spurious symbol suffixes and duplicates removed."""
    return price_upkeep.repair(copy_to_scratch_warehouse(spark, data_dir, STOCK_PRICE))


def price_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred bar per symbol and date across the three price tables."""
    return price_upkeep.consolidate(
        link_to_scratch_warehouse(
            spark, data_dir, STOCK_DATA, PRICE_HISTORY, STOCK_PRICE
        )
    )


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history with a seven-period forecast for each trainable symbol."""
    return forecast.run(link_to_scratch_warehouse(spark, data_dir, PRICE_HISTORY))


def forecast_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on volume per symbol and sessions per channel, and return history and forecasts."""
    warehouse = link_to_scratch_warehouse(
        spark, data_dir, STOCK_DATA, USER_SESSION_CHANNEL, SESSION_TIMESTAMP
    )
    summary = summarize(
        warehouse.read(USER_SESSION_CHANNEL), warehouse.read(SESSION_TIMESTAMP)
    )
    warehouse.table(CHANNEL_TRAFFIC).replace(count_daily_sessions(summary))

    def publish_forecast(model_name: str, roles: forecast.ColumnRoles) -> DataFrame:
        published = forecast.run(
            warehouse,
            forecast.Names.of_model(model_name, roles.table.name),
            roles=roles,
        )
        normalized = published.select(
            lit(model_name).alias("model_name"), "*"
        ).withColumn("actual", col("actual").cast("double"))
        return normalized.withColumnsRenamed(
            {"symbol": "series_id", "trade_ts": "series_ts"}
        )

    volume_job = partial(
        publish_forecast,
        "volume",
        forecast.ColumnRoles(STOCK_DATA, "symbol", "trade_date", "volume"),
    )
    traffic_job = partial(
        publish_forecast,
        "traffic",
        forecast.ColumnRoles(CHANNEL_TRAFFIC, "channel", "day", "sessions"),
    )
    return stack(run_in_parallel(spark, volume_job, traffic_job))


def union_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and baseline forecasts in the published table's schema, for comparison."""
    history = read_dataset(spark, data_dir, PRICE_HISTORY)
    return forecast.union_history_and_forecasts(
        history, drift.baseline_forecasts(history)
    )


def refresh_then_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the price history and return it with its forecast."""
    return nightly.refresh_and_forecast(
        Warehouse.scratch(spark), *_refresh_inputs(spark, data_dir), RUN_ID
    )


def stage_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files without loading them, and quarantine invalid records."""
    records = csv_records.parse_records(
        stage.explode_delivery_lines(read_dataset(spark, data_dir, STAGE_FILES))
    )
    return Warehouse.scratch(spark).report(
        STAGE_FILES.name, "quarantine", csv_records.get_rejected_records(records)
    )


def session_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files and return the rows of both session tables."""
    return session_load.run(*_staged_warehouse(spark, data_dir)).rows()


def stage_load_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged files into three new tables, selecting the table spec by file name, and return their rows."""
    warehouse = Warehouse.scratch(spark)
    stage_folder = f"{warehouse.root}/stage"
    stage.unpack_deliveries(
        read_dataset(spark, data_dir, STAGE_FILES), stage_folder, DECLARED_FILES
    )
    jobs = [
        partial(stage_load.run, warehouse, stage_folder, *name_and_spec)
        for name_and_spec in DECLARED_FILES.items()
    ]
    return stack(tables.rows() for tables in run_in_parallel(spark, *jobs))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published summary of each session's user, channel, earliest timestamp and week."""
    return summary_job.rebuild(
        link_to_scratch_warehouse(
            spark, data_dir, USER_SESSION_CHANNEL, SESSION_TIMESTAMP
        )
    )


def session_load_then_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files and return the session summary."""
    return nightly.load_and_summarize(*_staged_warehouse(spark, data_dir), RUN_ID)


def session_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored session summary from the staged files and return the changes."""
    warehouse = copy_to_scratch_warehouse(
        spark, data_dir, USER_SESSION_CHANNEL, SESSION_TIMESTAMP
    )
    summary_job.catch_up(warehouse)
    lines = stage.explode_delivery_lines(read_dataset(spark, data_dir, STAGE_FILES))
    stage_load.load_lines(session_load.open_tables(warehouse), lines)
    return summary_job.catch_up(warehouse)


def session_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the session summary as CSV partitioned by week, and read it back."""
    inputs = [
        read_dataset(spark, data_dir, spec)
        for spec in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP)
    ]
    export_path = new_scratch_path(spark)
    csv_export.export_csv(summarize(*inputs), SESSION_SUMMARY, export_path)
    return csv_export.read_export(spark, SESSION_SUMMARY, export_path)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all price and session jobs, and report the size of each published table."""
    warehouse, stage_folder = _staged_warehouse(
        spark, data_dir, STOCK_DATA, STOCK_PRICE
    )
    downloads = read_dataset(spark, data_dir, BAR_DOWNLOADS)
    return nightly.run(
        warehouse,
        nightly.NightlyInputs(
            *_refresh_inputs(spark, data_dir), downloads, stage_folder
        ),
        RUN_ID,
    )


def _refresh_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, WATCHLIST), read_dataset(
        spark, data_dir, SERIES_RESPONSES
    )


def _staged_warehouse(
    spark: SparkSession, data_dir: str, *extra_specs: TableSpec
) -> tuple[Warehouse, str]:
    """Create a scratch warehouse with copies of the session tables, and unpack the deliveries into a stage folder."""
    warehouse = Warehouse.scratch(spark)
    stage_folder = f"{warehouse.root}/stage"
    run_in_parallel(
        spark,
        lambda: import_tables(
            warehouse, data_dir, USER_SESSION_CHANNEL, SESSION_TIMESTAMP, *extra_specs
        ),
        lambda: stage.unpack_deliveries(
            read_dataset(spark, data_dir, STAGE_FILES), stage_folder
        ),
    )
    return warehouse, stage_folder
