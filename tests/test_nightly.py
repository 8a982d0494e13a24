"""Tests for the nightly pipeline and the CLI."""

from collections import Counter

import pytest

from tests.support import to_multiset, connect_duckdb, reopen_warehouse, stopped_at
from tickloom import cli
from tickloom.plans import forecast, nightly, price_refresh, queries, series_fetch
from tickloom.plans.job_log import JobLog, JobsFailedError
from tickloom.registry import discover_queries
from tickloom.statements import build_statement
from tickloom.tables import SESSION_SUMMARY
from tickloom.warehouse import Warehouse, csv_export


def test_failed_job_is_retried_once_and_blocks_only_downstream_jobs(warehouse):
    calls = Counter()
    failures = {"flaky": 1, "broken": 2}

    def make_job(name):
        def run():
            calls[name] += 1
            if calls[name] <= failures.get(name, 0):
                raise OSError("made-up failure")

        return run

    chains = [
        {name: make_job(name) for name in names}
        for names in (["first", "broken", "fed"], ["flaky"])
    ]
    with pytest.raises(JobsFailedError, match="broken failed"):
        JobLog(warehouse, "monday").complete(*chains)
    assert calls == {"first": 1, "broken": 2, "flaky": 2}
    assert to_multiset(JobLog(warehouse, "monday").outcomes(), "job", "outcome") == {
        ("first", "succeeded"): 1,
        ("broken", "failed"): 2,
        ("fed", "blocked"): 1,
        ("flaky", "failed"): 1,
        ("flaky", "succeeded"): 1,
    }
    JobLog(reopen_warehouse(warehouse), "monday").complete(*chains)
    assert calls == {"first": 1, "broken": 3, "fed": 1, "flaky": 2}


def get_expected_row_counts(data_dir: str) -> Counter:
    return Counter(
        connect_duckdb(data_dir).sql(build_statement(queries.nightly_run)).fetchall()
    )


def command(warehouse: Warehouse, *args: str) -> None:
    cli.main([*args, "--warehouse", warehouse.root, "--database", warehouse.database])


def test_nightly_run_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, odd_dir, tmp_path, capsys
):
    command(warehouse, "import", "--data", odd_dir)
    with stopped_at(forecast, "train"):
        command(warehouse, "nightly", "--data", odd_dir, "--run-id", "monday")

    warehouse = reopen_warehouse(warehouse)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            price_refresh,
            "run",
            lambda *_: pytest.fail("the finished refresh was repeated"),
        )
        command(warehouse, "nightly", "--data", odd_dir, "--run-id", "monday")
    assert to_multiset(
        nightly.count_published_rows(warehouse)
    ) == get_expected_row_counts(odd_dir)

    command(warehouse, "nightly", "--data", odd_dir, "--run-id", "tuesday")
    command(
        warehouse,
        "nightly",
        "--data",
        odd_dir,
        "--run-id",
        "extra",
        "--job",
        "price_daily",
    )
    command(warehouse, "load-days", "2025-01-02", "2025-01-06", "--data", odd_dir)
    assert to_multiset(
        nightly.count_published_rows(warehouse)
    ) == get_expected_row_counts(odd_dir)
    assert to_multiset(JobLog(warehouse, "extra").outcomes(), "job") == Counter(
        [("price_daily",)]
    )

    command(warehouse, "export", str(tmp_path))
    assert to_multiset(
        csv_export.read_export(spark, SESSION_SUMMARY, str(tmp_path))
    ) == to_multiset(warehouse.read(SESSION_SUMMARY))
    command(warehouse, "report", "reports.raw_data_stock_data_refused")
    assert "bad_entry" in capsys.readouterr().out
    command(warehouse, "unused-folders")
    assert (
        "/analytics/session_summary/00000001-whole-before-2-2-1-1\n"
        in capsys.readouterr().out
    )


def test_running_downstream_jobs_then_all_jobs_matches_single_full_run(
    warehouse, odd_dir
):
    command(warehouse, "import", "--data", odd_dir)
    command(
        warehouse,
        "nightly",
        "--data",
        odd_dir,
        "--job",
        "session_summary",
        "--job",
        "forecast_train",
    )
    command(warehouse, "nightly", "--data", odd_dir)
    assert to_multiset(
        nightly.count_published_rows(warehouse)
    ) == get_expected_row_counts(odd_dir)


def test_selected_job_is_blocked_when_upstream_job_fails(warehouse, odd_dir, tmp_path):
    missing_stage_args = ("--stage", str(tmp_path / "missing"))
    with pytest.raises(JobsFailedError, match="session_load failed"):
        command(
            warehouse,
            "nightly",
            "--data",
            odd_dir,
            "--run-id",
            "r",
            "--job",
            "session_summary",
            *missing_stage_args
        )
    outcomes = to_multiset(JobLog(warehouse, "r").outcomes(), "job", "outcome")
    assert outcomes == {
        ("session_load", "failed"): 2,
        ("session_summary", "blocked"): 1,
    }


def test_job_reruns_after_upstream_job_runs(warehouse):
    calls = []
    chain = {name: lambda name=name: calls.append(name) for name in ("feeder", "fed")}
    JobLog(warehouse, "r").complete({"fed": chain["fed"]})
    JobLog(warehouse, "r").complete(chain)
    assert calls == ["fed", "feeder", "fed"]


def test_cli_runs_jobs_for_selected_symbols_columns_and_files(
    spark, warehouse, odd_dir, tmp_path
):
    def read_table_rows(table_name: str, *columns: str) -> Counter:
        return to_multiset(spark.table(warehouse.catalog_name(table_name)), *columns)

    command(
        warehouse,
        "nightly",
        "--data",
        odd_dir,
        "--symbol",
        "B5",
        "--job",
        "price_upsert",
    )
    assert set(read_table_rows("raw_data.stock_data", "symbol")) == {("B5",)}
    column_args = ("--series", "symbol", "--time", "trade_date", "--target", "volume")
    command(warehouse, "forecast", "volume", "stock_data", *column_args)
    assert read_table_rows("adhoc.volume_forecast", "series") == {("B5",): 7}

    command(
        warehouse, "extract-days", "2025-01-02", "--data", odd_dir, "--symbol", "WALK"
    )
    assert read_table_rows("raw_data.stock_price", "symbol") == {("WALK",): 1}
    command(warehouse, "catch-up-days", "--data", odd_dir)
    command(warehouse, "compact", "stock_price")

    (tmp_path / "notes.csv").write_text("header\n5")
    (tmp_path / "notes.json").write_text(
        '{"name": "raw_data.notes", "columns": {"number": "int"}}'
    )
    command(
        warehouse,
        "load-files",
        "notes.csv",
        str(tmp_path / "notes.json"),
        "--stage",
        str(tmp_path),
    )
    assert read_table_rows("raw_data.notes", "number") == {(5,): 1}


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    cli.main(
        ["query", "weekly_bars", "--data", odd_dir, "--output", str(tmp_path / "weeks")]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "weeks"))) == to_multiset(
        discover_queries()["weekly_bars"](spark, odd_dir)
    )


def test_cli_runs_streaming_job(spark, warehouse, odd_dir):
    command(warehouse, "stream", "bar-board", "--data", odd_dir)
    board_df = spark.table(warehouse.catalog_name("live.bar_board"))
    assert to_multiset(board_df, "symbol") == Counter([("AAA",), ("FLAT",), ("WALK",)])


def test_cli_fetches_and_loads_api_responses(warehouse, odd_dir, tmp_path):
    # The API key is a dummy, and a data: URL returns its inline content, so no network access is needed.
    (tmp_path / "key").write_text("made-up\n")
    api_args = (
        "--url-template",
        "data:,{symbol}",
        "--key-file",
        str(tmp_path / "key"),
        "--calls-per-minute",
        "60000",
    )
    command(
        warehouse,
        "fetch",
        "--data",
        odd_dir,
        "--run-id",
        "monday",
        "--workers",
        "2",
        *api_args
    )
    bodies = dict(
        series_fetch.read_landed_responses(warehouse, "monday")
        .select("symbol", "body")
        .collect()
    )
    assert bodies["AAA "] == "AAA+?apikey=made-up"

    command(
        warehouse,
        "nightly",
        "--data",
        odd_dir,
        "--run-id",
        "monday",
        "--fetched",
        "--job",
        "price_upsert",
    )
    assert warehouse.read_result("reports.raw_data_stock_data_refused").count() == len(
        bodies
    )
    with pytest.raises(SystemExit, match="Nothing was fetched"):
        command(
            warehouse, "nightly", "--data", odd_dir, "--run-id", "tuesday", "--fetched"
        )
