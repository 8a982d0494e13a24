"""Load, validate, analyse and forecast daily stock prices and web sessions."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom import tables
from tickloom.plans import forecast, nightly, price_daily, series_fetch, stage_load
from tickloom.registry import discover_queries
from tickloom.runtime import build_session
from tickloom.sources import quote_service, stage
from tickloom.sources.datasets import import_tables, read_dataset
from tickloom.streaming.feeds import STREAMS
from tickloom.warehouse import TableSpec, Warehouse, compaction, csv_export
from tickloom.warehouse.folders import FileSystem

Arguments = argparse.Namespace
RAW_TABLES = {spec.short_name: spec for spec in tables.RAW_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def list_queries(_: Arguments) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__}")


def run_query(arguments: Arguments) -> None:
    """Run a query on a data folder and show the result or write it as Parquet."""
    result_df = discover_queries()[arguments.name](_get_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _show(result_df)


def import_data(arguments: Arguments) -> None:
    """Overwrite the warehouse's raw tables from a data folder."""
    warehouse = _open_warehouse(arguments)
    import_tables(warehouse, arguments.data, *tables.RAW_TABLES)
    _show(nightly.count_published_rows(warehouse))


def fetch(arguments: Arguments) -> None:
    """Fetch the daily series of every watchlist symbol into the warehouse."""
    warehouse = _open_warehouse(arguments)
    watchlist_df = read_dataset(warehouse.spark, arguments.data, tables.WATCHLIST)
    responses_df = series_fetch.run(
        warehouse,
        quote_service.plan_requests(watchlist_df, arguments.url_template),
        quote_service.http_transport(
            arguments.key_file.read_text(encoding="utf-8").strip()
        ),
        arguments.run_id,
        quote_service.RateLimit(arguments.calls_per_minute, arguments.workers),
    )
    _show(responses_df.groupBy("http_status").count())


def run_nightly(arguments: Arguments) -> None:
    """Run all or selected price and session jobs. Reuse a run id to resume that run."""
    warehouse = _open_warehouse(arguments)
    spark = warehouse.spark
    stage_folder = arguments.stage or f"{warehouse.root}/stage"
    if not arguments.stage:
        stage.unpack_deliveries(
            read_dataset(spark, arguments.data, tables.STAGE_FILES), stage_folder
        )
    if arguments.fetched:
        responses_df = series_fetch.read_landed_responses(warehouse, arguments.run_id)
        if responses_df.isEmpty():
            raise SystemExit(f"Nothing was fetched under the run id {arguments.run_id}")
    else:
        responses_df = read_dataset(spark, arguments.data, tables.SERIES_RESPONSES)
    downloads_df = read_dataset(spark, arguments.data, tables.BAR_DOWNLOADS)
    feed_path = (
        None
        if arguments.replay
        else FileSystem(spark, arguments.data).absolute(arguments.data)
    )
    inputs = nightly.NightlyInputs(
        _resolve_symbols(arguments),
        responses_df,
        downloads_df,
        stage_folder,
        response_feed=None if arguments.fetched else feed_path,
        download_feed=feed_path,
        only_listed=bool(arguments.symbol),
    )
    _show(nightly.run(warehouse, inputs, arguments.run_id, arguments.job))


def load_days(arguments: Arguments) -> None:
    """Load the daily downloads for a run date or date range."""
    warehouse = _open_warehouse(arguments)
    downloads_df = read_dataset(warehouse.spark, arguments.data, tables.BAR_DOWNLOADS)
    result = price_daily.run(
        warehouse,
        downloads_df,
        _resolve_run_dates(arguments),
        by_symbol=arguments.by_symbol,
    )
    _show(result.incomplete.groupBy("fault").count())


def extract_days(arguments: Arguments) -> None:
    """Extract the bars for a run date or date range from stock_data into the daily price table."""
    warehouse = _open_warehouse(arguments)
    source_df = read_dataset(warehouse.spark, arguments.data, tables.STOCK_DATA)
    result = price_daily.extract_and_load(
        warehouse, source_df, _resolve_symbols(arguments), _resolve_run_dates(arguments)
    )
    _show(result.incomplete.groupBy("fault").count())


def catch_up_days(arguments: Arguments) -> None:
    """Backfill bars for missed and partial daily runs from the landed responses."""
    warehouse = _open_warehouse(arguments)
    downloads_df = read_dataset(warehouse.spark, arguments.data, tables.BAR_DOWNLOADS)
    responses_df = read_dataset(
        warehouse.spark, arguments.data, tables.SERIES_RESPONSES
    )
    _show(
        price_daily.catch_up(warehouse, downloads_df, responses_df)
        .groupBy("outcome")
        .count()
    )


def load_files(arguments: Arguments) -> None:
    """Load staged CSV files with the given name into a table defined by a JSON spec."""
    spec = TableSpec(**json.loads(arguments.declaration.read_text(encoding="utf-8")))
    loaded = stage_load.run(
        _open_warehouse(arguments),
        arguments.stage,
        arguments.file_name,
        spec,
        verify=arguments.verify,
    )
    _show(loaded.files().groupBy("outcome", "first_reason").count())


def run_forecast(arguments: Arguments) -> None:
    """Train a named model on a raw table's series, time and target columns, and publish its forecasts."""
    roles = forecast.ColumnRoles(
        RAW_TABLES[arguments.table], arguments.series, arguments.time, arguments.target
    )
    result_df = forecast.run(
        _open_warehouse(arguments),
        forecast.Names.of_model(arguments.model, roles.table.name),
        roles=roles,
    )
    _show(result_df.filter(result_df.forecast.isNotNull()))


def compact(arguments: Arguments) -> None:
    """Compact a raw table's small files and print the number of partitions rewritten."""
    print(
        compaction.compact(
            _open_warehouse(arguments).table(RAW_TABLES[arguments.table]),
            arguments.rows_per_file,
        )
    )


def run_stream(arguments: Arguments) -> None:
    """Run a streaming job on the files in a data folder, resuming from its checkpoint on restart."""
    query = STREAMS[arguments.name].start(
        _open_warehouse(arguments), arguments.data, arguments.every
    )
    query.awaitTermination()


def show_report(arguments: Arguments) -> None:
    """Show a stored report or result, such as reports.raw_data_stock_data_refused."""
    _show(_open_warehouse(arguments).read_result(arguments.name))


def export_summary(arguments: Arguments) -> None:
    """Export the session summary as CSV partitioned by week and print the output path."""
    summary_df = _open_warehouse(arguments).read(tables.SESSION_SUMMARY)
    print(csv_export.export_csv(summary_df, tables.SESSION_SUMMARY, arguments.folder))


def list_unused_folders(arguments: Arguments) -> None:
    """Print the table folders that later writes have superseded."""
    for folder in _open_warehouse(arguments).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    data_opts, warehouse_opts, run_opts, symbol_opts, date_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data_opts.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder that holds the stored tables"
    )
    warehouse_opts.add_argument(
        "--database", default="dev", help="prefix of the schemas in the Spark catalog"
    )
    run_opts.add_argument(
        "--run-id",
        default=date.today().isoformat(),
        help="names the run; today by default",
    )
    symbol_opts.add_argument(
        "--symbol",
        action="append",
        help="use this symbol and not the watchlist; may be repeated",
    )
    date_opts.add_argument("first", type=date.fromisoformat)
    date_opts.add_argument("last", type=date.fromisoformat, nargs="?")

    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_command("list", list_queries)

    add_argument = add_command("query", run_query, data_opts)
    add_argument("name", choices=discover_queries(), metavar="name")
    add_argument("--output", help="new folder for the result as Parquet")

    add_command("import", import_data, data_opts, warehouse_opts)

    add_argument = add_command("fetch", fetch, data_opts, warehouse_opts, run_opts)
    add_argument(
        "--url-template",
        required=True,
        help="the service's address, with {symbol} and without the key",
    )
    add_argument(
        "--key-file", required=True, type=Path, help="file that holds the access key"
    )
    add_argument(
        "--calls-per-minute",
        type=float,
        default=quote_service.RateLimit.calls_per_minute,
    )
    add_argument("--workers", type=int, default=quote_service.RateLimit.workers)

    add_argument = add_command(
        "nightly", run_nightly, data_opts, warehouse_opts, run_opts, symbol_opts
    )
    add_argument(
        "--stage",
        help="folder of staged CSV files; by default the data folder's deliveries are unpacked",
    )
    add_argument(
        "--fetched",
        action="store_true",
        help="load what 'fetch' landed under the same run id",
    )
    add_argument(
        "--job",
        action="append",
        default=[],
        help="run only this job and its feeders; may be repeated",
    )
    add_argument(
        "--replay",
        action="store_true",
        help="take all responses and downloads, not only the new ones",
    )

    add_argument = add_command(
        "load-days", load_days, data_opts, warehouse_opts, date_opts
    )
    add_argument(
        "--by-symbol",
        action="store_true",
        help="replace only the downloaded symbols' rows",
    )

    add_command(
        "extract-days", extract_days, data_opts, warehouse_opts, date_opts, symbol_opts
    )
    add_command("catch-up-days", catch_up_days, data_opts, warehouse_opts)

    add_argument = add_command("load-files", load_files, warehouse_opts)
    add_argument("file_name")
    add_argument(
        "declaration",
        type=Path,
        help="JSON with name and columns, and any of required, max_lengths and defaults",
    )
    add_argument("--stage", required=True, help="folder of staged CSV files")
    add_argument(
        "--verify",
        action="store_true",
        help="compare the text of every file, also if its size and time are known",
    )

    add_argument = add_command("forecast", run_forecast, warehouse_opts)
    add_argument("model", help="names the model's own tables")
    add_argument("table", choices=RAW_TABLES)
    for role in ("series", "time", "target"):
        add_argument(
            f"--{role}", required=True, help=f"the column that holds the {role}"
        )

    add_argument = add_command("compact", compact, warehouse_opts)
    add_argument("table", choices=RAW_TABLES)
    add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)

    add_argument = add_command("stream", run_stream, data_opts, warehouse_opts)
    add_argument("name", choices=STREAMS)
    add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )

    add_command("report", show_report, warehouse_opts)("name")
    add_command("export", export_summary, warehouse_opts)("folder")
    add_command("unused-folders", list_unused_folders, warehouse_opts)
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(_get_session(), arguments.warehouse, arguments.database)


def _resolve_symbols(arguments: Arguments) -> quote_service.Symbols:
    return arguments.symbol or read_dataset(
        _get_session(), arguments.data, tables.WATCHLIST
    )


def _resolve_run_dates(arguments: Arguments) -> price_daily.RunDates:
    return arguments.first, arguments.last or arguments.first


def _show(df: DataFrame) -> None:
    df.show(truncate=60)
