"""Tests for price job options, reports and reruns. Full-table results are checked in test_queries."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from tests import odd_rows
from tests.support import (
    at,
    to_multiset,
    with_read_counter,
    make_response_body,
    entry,
    create_df,
    reopen_warehouse,
    stopped_at,
)
from tickloom.plans import (
    forecast,
    price_daily,
    price_refresh,
    price_run,
    price_upkeep,
    price_upsert,
    series_fetch,
)
from tickloom.sources.datasets import read_dataset, copy_to_scratch_warehouse
from tickloom.sources.quote_service import RateLimit, plan_requests, to_symbols_df
from tickloom.tables import (
    BAR_DOWNLOADS,
    PRICE_HISTORY,
    SERIES_RESPONSES,
    STOCK_DATA,
    STOCK_PRICE,
)
from tickloom.warehouse import Table, loads


@pytest.fixture
def responses(spark):
    rows = [
        (1, "AAA", at("2025-06-02"), 200, odd_rows.make_series_body(100)),
        (2, "AAA", at("2025-06-01"), 200, odd_rows.make_series_body(3)),
        (3, "BBB", at("2025-06-01"), 200, odd_rows.make_series_body(5, bad_at=4)),
        (4, "CCC", at("2025-06-01"), 200, odd_rows.make_series_body(2)),
    ]
    return create_df(spark, SERIES_RESPONSES, rows)


def test_upsert_filters_symbols_reports_rejections_and_is_idempotent(
    warehouse, responses
):
    for _ in range(2):
        result = price_upsert.run(
            warehouse, responses, target="raw_data.chosen", symbols=["AAA", "BBB"]
        )
        assert to_multiset(result.table, "symbol") == {("AAA",): 93}
        assert to_multiset(
            result.refused, "response_id", "outcome", "first_bad_entry"
        ) == Counter([(3, "bad_entry", 4)])
        assert result.submitted_rows == 93


def test_strict_upsert_fails_before_merging_anything(warehouse, responses):
    with pytest.raises(ValueError, match="Response 3 for BBB is refused: bad_entry"):
        price_upsert.run(warehouse, responses, strict=True)
    assert warehouse.read(STOCK_DATA).count() == 0
    assert (
        price_upsert.run(
            warehouse, responses, symbols=["CCC"], strict=True
        ).submitted_rows
        == 2
    )


@pytest.mark.parametrize(
    ("keep", "first_day"), [("tail", "2025-01-01"), ("latest", "2025-01-11")]
)
def test_refresh_applies_keep_option_and_reports_excluded_symbols(
    warehouse, responses, keep, first_day
):
    result = price_refresh.run(
        warehouse, ["AAA", "AAA", "BBB", "ZZZ"], responses, keep=keep
    )
    assert to_multiset(result.table, "trade_ts") == Counter(
        (at(first_day) + timedelta(days=day),) for day in range(90)
    )
    assert to_multiset(result.left_out) == Counter(
        [("BBB", "bad_entry", 3), ("ZZZ", "no_response", None)]
    )


def test_empty_refresh_truncates_table_only_if_allowed(warehouse, responses):
    price_refresh.run(warehouse, ["CCC"], responses)
    with pytest.raises(ValueError, match="left as it was"):
        price_refresh.run(warehouse, ["BBB"], responses, allow_empty=False)
    assert warehouse.read(PRICE_HISTORY).count() == 2
    assert price_refresh.run(warehouse, [], responses).table.count() == 0


def test_strict_replay_retains_last_fully_valid_day(spark, warehouse, responses):
    invalid_df = create_df(
        spark,
        SERIES_RESPONSES,
        [
            (
                5,
                "CCC",
                at("2025-06-03"),
                200,
                odd_rows.make_single_entry_body(close="1000000"),
            )
        ],
    )
    report_df = price_refresh.replay_all_or_nothing(
        warehouse, ["AAA", "BBB", "CCC"], responses.union(invalid_df)
    )
    runs = [run[1:] for run in sorted(report_df.collect())]
    assert runs == [(10, 1, False, 0), (90, 0, True, 90), (1, 1, False, 90)]
    assert to_multiset(warehouse.read(PRICE_HISTORY), "symbol") == {("AAA",): 90}


def test_daily_load_rewrites_only_target_date_partition(spark, odd_dir):
    warehouse = copy_to_scratch_warehouse(spark, odd_dir, STOCK_PRICE)
    downloads_df = read_dataset(spark, odd_dir, BAR_DOWNLOADS)
    files_before = set(warehouse.read(STOCK_PRICE).inputFiles())
    for _ in range(2):
        result = price_daily.run(warehouse, downloads_df, date(2025, 1, 6))
        assert to_multiset(
            result.table.filter("trade_date <= '2025-01-06'"), "symbol", "close_price"
        ) == Counter([("AAA", 4.0)])
        assert to_multiset(result.incomplete, "symbol", "fault") == Counter(
            [("FLAT", "bad_measure")]
        )
        assert all(
            "trade_date=2025-01-06" in path
            for path in files_before ^ set(result.table.inputFiles())
        )
    with pytest.raises(ValueError, match="no complete download"):
        price_daily.run(warehouse, downloads_df, date(2025, 1, 7), allow_empty=False)


def test_daily_load_scans_downloads_once_for_bars_and_once_for_report(spark, warehouse):
    read_counter = spark.sparkContext.accumulator(0)
    price_daily.run(
        warehouse,
        with_read_counter(
            create_df(spark, BAR_DOWNLOADS, odd_rows.BAR_DOWNLOADS), read_counter
        ),
    )
    assert read_counter.value == 2 * len(odd_rows.BAR_DOWNLOADS)


def test_append_older_history_is_idempotent(spark, odd_dir):
    warehouse = copy_to_scratch_warehouse(spark, odd_dir, STOCK_PRICE)
    history_df = read_dataset(spark, odd_dir, PRICE_HISTORY)
    first_run_count = price_upkeep.append_older_history(warehouse, history_df).count()
    assert (
        price_upkeep.append_older_history(warehouse, history_df).count()
        == first_run_count
        > len(odd_rows.STOCK_PRICE)
    )


def test_interrupted_repair_preserves_table_and_quarantines_each_row_once(
    spark, odd_dir
):
    warehouse = copy_to_scratch_warehouse(spark, odd_dir, STOCK_PRICE)
    with stopped_at(loads, "full_refresh"):
        price_upkeep.repair(warehouse)
    assert warehouse.read(STOCK_PRICE).count() == len(odd_rows.STOCK_PRICE)
    merged_row_counts = [
        row.merged_rows for row in price_upkeep.repair(warehouse).collect()
    ]
    assert to_multiset(price_upkeep.repair(warehouse), "merged_rows") == {
        (1,): len(merged_row_counts)
    }
    quarantine_df = spark.table(
        warehouse.catalog_name(warehouse.report_name(STOCK_PRICE.name, "keyless"))
    )
    assert sum(merged_row_counts) + quarantine_df.count() == len(odd_rows.STOCK_PRICE)


def test_backfill_quarantines_invalid_entries_and_failed_responses(
    spark, warehouse, responses
):
    timeout_df = create_df(
        spark, SERIES_RESPONSES, [(5, "CCC", at("2025-06-03"), None, None)]
    )
    assert price_upkeep.backfill(warehouse, responses.union(timeout_df)).count() == 106
    quarantine_df = warehouse.read_result(
        warehouse.report_name(price_upkeep.BACKFILL_TABLE, "quarantine")
    )
    assert to_multiset(quarantine_df, "response_id", "fault", "entry_no") == {
        (3, "bad_entry", 4): 1,
        (5, "bad_status", None): 1,
    }


def test_predict_uses_persisted_model_after_restart(spark, odd_dir):
    warehouse = copy_to_scratch_warehouse(spark, odd_dir, PRICE_HISTORY)
    names = forecast.Names(model="models.trial", final="analytics.trial")
    with pytest.raises(ValueError, match="has not been trained"):
        forecast.predict(warehouse, names)
    training_result = forecast.train(warehouse, names)
    assert dict(training_result.skipped.select("series", "verdict").collect()) == {
        "AAA": "too_short",
        "SAME": "too_short",
        "LONGER THAN TEN": "too_short",
        "B2": "repeated_timestamp",
        "B3": "repeated_timestamp",
    }
    evaluated_series = {row.series for row in training_result.metrics.collect()}
    assert evaluated_series == {"WALK", "WEEKEND", "FLAT", "LINE", "ZEROS", "TEN"}

    final_df = forecast.predict(
        reopen_warehouse(warehouse), names, periods=3, level=0.8
    )
    assert final_df.filter("forecast IS NULL AND actual IS NOT NULL").count() == len(
        odd_rows.PRICE_HISTORY
    )
    predictions_df = final_df.filter(
        "actual IS NULL AND forecast BETWEEN lower_bound AND upper_bound AND upper_bound < 1e6"
    )
    assert to_multiset(predictions_df, "symbol") == {
        (symbol,): 3 for symbol in (*evaluated_series, "Q")
    }


def test_training_can_abort_on_invalid_series(spark, odd_dir):
    with pytest.raises(PySparkException, match="cannot be trained"):
        forecast.train(
            copy_to_scratch_warehouse(spark, odd_dir, PRICE_HISTORY), on_error="abort"
        )


def test_interrupted_fetch_resumes_without_duplicate_calls_and_respects_rate_limit(
    spark, warehouse, tmp_path
):
    symbols = [f"S{index}" for index in range(24)]
    call_log = tmp_path / "calls"
    rate_limit = RateLimit(calls_per_minute=1200, workers=3)

    def fake_transport(request):
        with call_log.open("a") as log:
            log.write(request["symbol"] + "\n")
        return (None, None) if request["symbol"] == "S0" else (200, request["url"])

    def fetch(run_id):
        requests_df = plan_requests(to_symbols_df(spark, [*symbols, "S1", None]))
        return series_fetch.run(
            warehouse,
            requests_df,
            fake_transport,
            run_id,
            rate_limit,
            minutes_per_wave=0.008,
        ).collect()

    with stopped_at(Table, "add_load", lambda table, df, load_no: load_no == 2):
        fetch("monday")
    assert 0 < len(call_log.read_text().split()) < len(symbols)
    response_rows = fetch("monday")
    assert (
        sorted(call_log.read_text().split())
        == sorted(row.symbol for row in response_rows)
        == sorted(symbols)
    )
    assert all(
        (
            row.body.endswith(f"={row.symbol}")
            if row.symbol != "S0"
            else row.http_status is None
        )
        for row in response_rows
    )
    for batch_id in {
        row.response_id >> series_fetch.CALLS_PER_LOAD_BITS for row in response_rows
    }:
        fetch_times = [
            row.fetched_at
            for row in response_rows
            if row.response_id >> series_fetch.CALLS_PER_LOAD_BITS == batch_id
        ]
        # The first call in a batch may be delayed by up to one rate-limit interval.
        assert (
            max(fetch_times) - min(fetch_times)
            >= (len(fetch_times) - 2)
            * timedelta(minutes=1)
            / rate_limit.calls_per_minute
        )
    assert len(
        {row.response_id for row in response_rows + fetch("tuesday")}
    ) == 2 * len(symbols)


def response(
    response_id: int, symbol: str, fetched_at: str, close: str, day: str = "2025-01-02"
) -> tuple:
    return (
        response_id,
        symbol,
        at(fetched_at),
        200,
        make_response_body({day: entry(close=close)}),
    )


def make_download_row(
    download_id: int, symbol: str, day: str, close: float | None
) -> tuple:
    prices = dict.fromkeys(
        ["opens", "highs", "lows", "closes", "adj_closes"], [close] if close else []
    )
    return (
        download_id,
        symbol,
        f"{day} 02:30:00+00:00",
        at(day),
        {**prices, "volumes": [1] if close else []},
    )


def test_incremental_upsert_decodes_only_required_responses_and_keeps_latest_despite_late_arrival(
    spark, warehouse
):
    response_rows = [
        response(1, "A", "2025-06-01", "1"),
        response(2, "A", "2025-06-05", "5"),
    ]
    response_rows.append(response(3, "B", "2025-06-09", "9"))

    def run_upsert() -> price_upsert.UpsertResult:
        return price_upsert.run(
            warehouse, create_df(spark, SERIES_RESPONSES, response_rows), feed="landing"
        )

    assert run_upsert().submitted_rows == 3
    assert (
        run_upsert().submitted_rows,
        warehouse.table(STOCK_DATA).last_write_no(),
    ) == (0, 1)
    response_rows.append(response(4, "A", "2025-06-03", "3"))
    result = run_upsert()
    assert (result.submitted_rows, to_multiset(result.table, "close_price")) == (
        2,
        {(5,): 1, (9,): 1},
    )
    warehouse.table(STOCK_DATA).replace(create_df(spark, STOCK_DATA, []))
    assert run_upsert().submitted_rows == 4


def test_incremental_daily_load_rewrites_only_dates_with_new_downloads(
    spark, warehouse
):
    download_rows = [
        make_download_row(1, "A", "2025-06-02", 1.0),
        make_download_row(2, "A", "2025-06-03", 2.0),
    ]
    table = warehouse.table(STOCK_PRICE)
    for _ in range(2):
        price_daily.run(
            warehouse, create_df(spark, BAR_DOWNLOADS, download_rows), feed="landing"
        )
    assert table.last_write_no() == 1
    unaffected_files = table.read(["2025-06-03"]).inputFiles()
    download_rows.append(make_download_row(3, "B", "2025-06-02", 3.0))
    result = price_daily.run(
        warehouse, create_df(spark, BAR_DOWNLOADS, download_rows), feed="landing"
    )
    assert to_multiset(result.table, "close_price") == {(1,): 1, (2,): 1, (3,): 1}
    assert table.read(["2025-06-03"]).inputFiles() == unaffected_files


def test_extract_and_load_overwrites_extracted_dates_and_reports_failed_requests(
    spark, warehouse
):
    day1, day2, day3 = odd_rows.days(3)
    bars = [
        ("A", day1, 1.0, 2.0, 3.0, 4.0, 5),
        ("A", day2, 1.0, None, 3.0, 4.0, 5),
        ("A", day3, *[9.0] * 4, 9),
    ]
    existing_rows = [(day, *[7.0] * 4, 7, "OLD") for day in (day1, day2)]
    warehouse.table(STOCK_PRICE).replace(create_df(spark, STOCK_PRICE, existing_rows))
    result = price_daily.extract_and_load(
        warehouse, create_df(spark, STOCK_DATA, bars), ["A", "B", "A"], (day1, day2)
    )
    assert to_multiset(result.table) == Counter(
        [(day1, 1.0, 4.0, 2.0, 3.0, 5, "A"), existing_rows[1]]
    )
    expected_failures = [
        ("A", day2, "bad_measure"),
        ("B", day1, "no_bar"),
        ("B", day2, "no_bar"),
    ]
    assert to_multiset(result.incomplete) == Counter(expected_failures)


def test_catch_up_backfills_missed_run_once(spark, warehouse):
    # Thursday's run is missed and Friday is a holiday.
    runs = [
        (symbol, day, close)
        for day, close in (("01", 1.0), ("03", None), ("06", 1.0))
        for symbol in "ABC"
    ]
    download_rows = [
        make_download_row(download_id, symbol, f"2025-01-{day}", close)
        for download_id, (symbol, day, close) in enumerate(runs)
    ]
    response_rows = [
        response(1, "A", "2025-06-01", "4"),
        response(2, "B", "2025-06-02", "6"),
    ]
    response_rows.append(response(3, "B", "2025-06-01", "5"))
    source_dfs = create_df(spark, BAR_DOWNLOADS, download_rows), create_df(
        spark, SERIES_RESPONSES, response_rows
    )
    warehouse.table(STOCK_PRICE).replace(
        create_df(spark, STOCK_PRICE, [(date(2025, 1, 2), *[None] * 5, "A[0]")])
    )
    outcomes = to_multiset(
        price_daily.catch_up(warehouse, *source_dfs),
        "symbol",
        "outcome",
        "close_price",
        "response_id",
    )
    assert outcomes == Counter(
        [
            ("A", "present", None, None),
            ("B", "filled", 6, 2),
            ("C", "unavailable", None, None),
        ]
    )
    assert to_multiset(price_daily.catch_up(warehouse, *source_dfs), "outcome") == {
        ("present",): 2,
        ("unavailable",): 1,
    }
    assert to_multiset(warehouse.read(STOCK_PRICE), "symbol") == {
        ("A[0]",): 1,
        ("B",): 1,
    }


def test_run_for_selected_symbols_reports_on_all_symbols(warehouse, responses):
    price_run.run(warehouse, ["AAA"], responses)
    assert to_multiset(
        price_run.run(warehouse, ["CCC", "BBB", "CCC", "ZZZ"], responses)
    ) == Counter(
        [
            ("AAA", False, 0, 0, 93, 0, date(2025, 4, 10), 1.25),
            ("BBB", True, 1, 0, 0, 0, None, None),
            ("CCC", True, 0, 2, 2, 2, date(2025, 1, 2), 1.25),
            ("ZZZ", True, 0, 0, 0, 0, None, None),
        ]
    )
