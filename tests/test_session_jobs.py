"""Tests for loading staged files and publishing the summary: reruns, changed files and interruptions. All files are synthetic."""

import os
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.odd_rows import CHANNELS, TIMES
from tests.support import (
    at,
    to_multiset,
    with_read_counter,
    create_df,
    reopen_warehouse,
    stopped_at,
)
from tickloom.plans import session_load, session_summary, stage_load
from tickloom.sessions.summary import summarize, valid_hits
from tickloom.sources.stage import (
    explode_delivery_lines,
    read_folder_lines,
    unpack_deliveries,
)
from tickloom.tables import (
    SESSION_SUMMARY,
    SESSION_TIMESTAMP,
    STAGE_FILES,
    USER_SESSION_CHANNEL,
)
from tickloom.warehouse import Table, TableSpec, compaction, loads


def write_stage_file(stage: Path, path: str, *records: str) -> None:
    (stage / path).parent.mkdir(parents=True, exist_ok=True)
    (stage / path).write_text("\n".join(["header", *records]))


@pytest.fixture
def stage(tmp_path) -> Path:
    write_stage_file(tmp_path, CHANNELS, "1,a,web", "2,b", "3,c,ads")
    write_stage_file(
        tmp_path,
        f"day 1/{TIMES}",
        "a,2025-01-08 10:00:00",
        "b,2025-01-15 10:00:00",
        "c,2025-01-22 10:00:00",
    )
    return tmp_path


def get_row_counts(tables: stage_load.StagedTables) -> list[int]:
    return [table.read().count() for table in tables.targets.values()]


def test_loads_each_file_version_once_and_rejects_invalid_files(warehouse, stage):
    write_stage_file(stage, f"bad/{CHANNELS}", "4,d", "four,d")
    write_stage_file(stage, "notes.csv", "5,e")
    assert get_row_counts(session_load.run(warehouse, str(stage))) == [3, 3]
    write_stage_file(stage, CHANNELS, "1,a,web", "2,b", "3,c,ads")
    assert get_row_counts(
        session_load.run(reopen_warehouse(warehouse), str(stage))
    ) == [3, 3]
    write_stage_file(stage, CHANNELS, "2,b", "1,a,web", "3,c,ads")
    tables = session_load.run(warehouse, str(stage))
    assert get_row_counts(tables) == [6, 3]
    assert to_multiset(
        tables.refused(), "records", "first_bad_line", "first_reason"
    ) == Counter([(2, 3, "user_id")])


def test_skips_processed_files_but_loads_late_file_with_old_mtime(
    spark, warehouse, stage
):
    session_load.run(warehouse, str(stage))
    (stage / CHANNELS).touch()
    tables = session_load.run(warehouse, str(stage))
    assert to_multiset(tables.files(), "outcome") == {("loaded",): 2, ("skipped",): 1}
    assert read_folder_lines(spark, str(stage), tables.files()).count() == 0

    write_stage_file(stage, f"new/{CHANNELS}", "4,d")
    assert to_multiset(
        read_folder_lines(spark, str(stage), tables.files()), "line"
    ) == {("header",): 1, ("4,d",): 1}
    os.utime(stage / "new" / CHANNELS, (1, 1))
    assert read_folder_lines(spark, str(stage), tables.files()).count() == 2
    assert get_row_counts(session_load.run(warehouse, str(stage))) == [4, 3]


def test_loads_modified_file_with_unchanged_mtime(warehouse, stage):
    def load_with_fixed_mtime(*records: str, verify: bool = False) -> int:
        write_stage_file(stage, CHANNELS, *records)
        os.utime(stage / CHANNELS, (1, 1))
        return get_row_counts(session_load.run(warehouse, str(stage), verify=verify))[0]

    assert load_with_fixed_mtime("1,a") == 1
    assert load_with_fixed_mtime("1,a", "2,b") == 3
    assert load_with_fixed_mtime("1,a", "3,c", verify=True) == 5


def test_loads_files_from_hidden_and_special_character_folders(warehouse, tmp_path):
    folders = ["_late", ".hidden/deep", "a b+c%20", "[x]{y,z}*", "é=1"]
    for folder in folders:
        write_stage_file(tmp_path, f"{folder}/{TIMES}", "a,2025-01-08 10:00:00")
    files_df = session_load.run(warehouse, str(tmp_path)).files()
    assert to_multiset(files_df, "file_path", "records") == {
        (f"file:{tmp_path}/{folder}/{TIMES}", 1): 1 for folder in folders
    }
    with pytest.raises(ValueError, match="own name starts with"):
        stage_load.run(warehouse, str(tmp_path), "_hits.csv", SESSION_TIMESTAMP)


def test_rejected_delivery_is_reported_with_original_path_and_mtime(
    spark, warehouse, tmp_path
):
    deliveries_df = create_df(
        spark,
        STAGE_FILES,
        [(1, f"drops/_june/{CHANNELS}", at("2025-06-03 02:30"), "h\nx,a")],
    )
    for _ in range(2):
        unpack_deliveries(deliveries_df, str(tmp_path))
        files_df = session_load.run(warehouse, str(tmp_path)).files()
        assert to_multiset(files_df, "file_path", "modified_at", "outcome") == {
            (*deliveries_df.first()[1:3], "refused"): 1
        }


def test_stage_load_supports_custom_file_name_and_table_spec(warehouse, tmp_path):
    types = [
        "string",
        "int",
        "double",
        "decimal(4,2)",
        "date",
        "timestamp_ntz",
        "bigint",
    ]
    columns = dict(
        zip(["line", "reason", "ratio", "price", "day", "seen", "file_id"], types)
    )
    spec = TableSpec(
        "raw_data.things",
        columns,
        required=("line",),
        max_lengths={"line": 3},
        defaults={"file_id": "7"},
    )
    write_stage_file(
        tmp_path,
        "things.txt",
        "abc,1,2.5e1,12.34,2025-01-02,2025-01-02 03:04:05",
        "d,,,,,,",
    )
    invalid_records = {
        "too_long": "abcd,,,,,",
        "line": ",,,,,",
        "reason": "a,2147483648,,,,",
        "ratio": "a,,1e999,,,",
        "price": "a,,,100,,",
        "day": "a,,,,2025-02-30,",
        "field_count": "a,,,,",
    }
    for reason, record in invalid_records.items():
        write_stage_file(tmp_path, f"{reason}/things.txt", "ok,,,,,", record)
    for _ in range(2):
        tables = stage_load.run(warehouse, str(tmp_path), "things.txt", spec)
    first_row = (
        "abc",
        1,
        25.0,
        Decimal("12.34"),
        date(2025, 1, 2),
        at("2025-01-02 03:04:05"),
        7,
    )
    assert (
        to_multiset(warehouse.read(spec))
        == to_multiset(reopen_warehouse(warehouse).read(spec))
        == Counter([first_row, ("d", *[None] * 6)])
    )
    assert {
        Path(row.file_path).parent.name: row.first_reason
        for row in tables.refused().collect()
    } == {reason: reason for reason in invalid_records}


def test_load_pushes_down_file_name_filter_and_preserves_nulls_and_duplicates(
    warehouse, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    write_stage_file(tmp_path, CHANNELS, "1,a", "1,a", "2,")
    write_stage_file(tmp_path, TIMES, "a,2025-01-08 10:00:00", "", ",")
    write_stage_file(tmp_path, f"empty/{TIMES}")
    write_stage_file(tmp_path, f"bad/{CHANNELS}", "x,a", '1,"')
    original_add_load, plans = Table.add_load, {}

    def capture_plan(table, df, load_no):
        plans[f"{table.spec.short_name}.csv"] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        original_add_load(table, df, load_no)

    monkeypatch.setattr(Table, "add_load", capture_plan)
    tables = session_load.run(warehouse, str(tmp_path))
    assert to_multiset(warehouse.read(USER_SESSION_CHANNEL)) == {
        (1, "a", "direct"): 2,
        (2, None, "direct"): 1,
    }
    assert to_multiset(warehouse.read(SESSION_TIMESTAMP)) == {
        ("a", at("2025-01-08 10:00:00")): 1,
        (None, None): 1,
    }
    assert to_multiset(
        tables.refused(), "bad_records", "first_bad_line", "first_reason"
    ) == {(2, 2, "user_id"): 1}
    assert all(
        f"EqualTo(file_name,{name})" in plans[name] for name in (CHANNELS, TIMES)
    )


def test_each_input_line_is_read_once_regardless_of_file_outcome(spark, warehouse):
    hits_csv = "h\na,2025-01-08 10:00:00\n\n,"
    file_contents = [
        (CHANNELS, "h\n1,a\n1,a\n2,"),
        (TIMES, hits_csv),
        (TIMES, hits_csv),
        (TIMES, None),
        (CHANNELS, 'h\nx,a\n1,"'),
    ]
    deliveries = [
        (index, path, at("2025-01-09"), text)
        for index, (path, text) in enumerate(file_contents)
    ]
    lines_df = explode_delivery_lines(create_df(spark, STAGE_FILES, deliveries))
    read_counter = spark.sparkContext.accumulator(0)
    tables = session_load.open_tables(warehouse)
    stage_load.load_lines(tables, with_read_counter(lines_df, read_counter))
    assert to_multiset(warehouse.read(USER_SESSION_CHANNEL)) == {
        (1, "a", "direct"): 2,
        (2, None, "direct"): 1,
    }
    assert to_multiset(warehouse.read(SESSION_TIMESTAMP)) == {
        ("a", at("2025-01-08 10:00:00")): 1,
        (None, None): 1,
    }
    assert to_multiset(
        tables.refused(), "bad_records", "first_bad_line", "first_reason"
    ) == {(2, 2, "user_id"): 1}
    assert read_counter.value == lines_df.count()


def test_forced_load_reloads_all_files(warehouse, stage):
    session_load.run(warehouse, str(stage))
    assert get_row_counts(session_load.run(warehouse, str(stage), force=True)) == [6, 6]


def test_load_interrupted_between_tables_resumes_without_data_loss_or_duplicates(
    warehouse, stage
):
    with stopped_at(
        Table, "add_load", lambda table, *_: table.spec.name == SESSION_TIMESTAMP.name
    ):
        session_load.run(warehouse, str(stage))
    assert get_row_counts(session_load.open_tables(warehouse)) == [3, 0]
    tables = session_load.run(reopen_warehouse(warehouse), str(stage))
    assert get_row_counts(tables) == [3, 3]
    assert tables.files().count() == 2


def test_catch_up_moves_session_with_late_hit_and_rewrites_only_affected_partitions(
    warehouse, stage
):
    session_load.run(warehouse, str(stage))
    files_before = set(session_summary.rebuild(warehouse).inputFiles())
    write_stage_file(
        stage, f"day 2/{TIMES}", "b,2025-01-01 09:00:00", "c,2025-02-01 09:00:00"
    )
    session_load.run(warehouse, str(stage))
    with stopped_at(Table, "replace_periods"):
        session_summary.catch_up(warehouse)

    assert to_multiset(session_summary.catch_up(warehouse)) == Counter(
        [
            (2, "b", "direct", at("2025-01-15 10:00:00"), at("2025-01-13"), -1),
            (2, "b", "direct", at("2025-01-01 09:00:00"), at("2024-12-30"), 1),
        ]
    )
    summary_df = warehouse.read(SESSION_SUMMARY)
    unchanged_partitions = {
        Path(path).parent.name for path in files_before & set(summary_df.inputFiles())
    }
    assert unchanged_partitions == {"week_start=2025-01-06", "week_start=2025-01-20"}
    session_load.run(warehouse, str(stage))
    assert session_summary.catch_up(warehouse).count() == 0
    assert to_multiset(summary_df) == to_multiset(session_summary.rebuild(warehouse))


def test_single_session_batch_skips_other_partitions_and_previous_loads(
    warehouse, stage
):
    tables = session_load.run(warehouse, str(stage))
    session_summary.catch_up(warehouse)
    summary_table = warehouse.table(SESSION_SUMMARY)
    unneeded_dfs = [
        summary_table.read(["2025-01-06", "2025-01-20"]),
        *[table.read() for table in tables.targets.values()],
    ]
    for path in {
        row[0]
        for df in unneeded_dfs
        for row in df.selectExpr("input_file_name()").collect()
    }:
        # Corrupt the file on purpose: catch_up must not open it.
        Path(path.removeprefix("file://")).write_text("not parquet")
    write_stage_file(stage, f"day 2/{TIMES}", "b,2025-01-14 09:00:00")
    session_load.run(warehouse, str(stage))
    assert session_summary.catch_up(warehouse).count() == 2
    assert to_multiset(summary_table.read(["2025-01-13"]), "session_timestamp") == {
        (at("2025-01-14 09:00:00"),): 1
    }


def test_catch_up_reads_each_hit_once_and_preserves_nulls_and_duplicates(
    spark, warehouse, monkeypatch
):
    channels_table = warehouse.table(USER_SESSION_CHANNEL)
    timestamps_table = warehouse.table(SESSION_TIMESTAMP)
    earlier_ts = at("2025-01-01")
    later_ts = at("2025-01-15")
    original_scan = Table.scan
    read_counter = spark.sparkContext.accumulator(0)

    def scan_with_counter(table):
        return (
            with_read_counter(original_scan(table), read_counter)
            if table.spec.name == SESSION_TIMESTAMP.name
            else original_scan(table)
        )

    def measure_reads_per_hit(channel_rows, hit_rows) -> float:
        loads.append(
            channels_table, create_df(spark, channels_table.spec, 2 * channel_rows)
        )
        loads.append(
            timestamps_table, create_df(spark, timestamps_table.spec, 2 * hit_rows)
        )
        read_counter.value = 0
        session_summary.catch_up(warehouse)
        return read_counter.value / (2 * len(hit_rows))

    initial_channel_rows = [(1, "a", None), (2, "b", "web"), (3, None, "web")]
    with monkeypatch.context() as patch:
        patch.setattr(Table, "scan", scan_with_counter)
        assert (
            measure_reads_per_hit(
                initial_channel_rows,
                [("a", later_ts), ("b", None), (None, later_ts), ("", later_ts)],
            )
            == 1
        )
    monkeypatch.setattr(
        session_summary,
        "valid_hits",
        lambda df: valid_hits(with_read_counter(df, read_counter)),
    )
    assert (
        measure_reads_per_hit(
            [(4, "", "ads"), (5, None, None)],
            [("a", earlier_ts), ("b", later_ts), (None, earlier_ts)],
        )
        == 1
    )
    summary_rows = to_multiset(warehouse.read(SESSION_SUMMARY).drop("session_week"))
    assert summary_rows == {
        (1, "a", None, earlier_ts): 2,
        (2, "b", "web", later_ts): 2,
        (4, "", "ads", later_ts): 2,
    }


def test_replacing_or_compacting_raw_table_forces_rebuild(spark, warehouse, stage):
    channels_table = session_load.run(warehouse, str(stage)).targets[
        USER_SESSION_CHANNEL.short_name
    ]
    session_summary.catch_up(warehouse)
    channels_table.replace(create_df(spark, USER_SESSION_CHANNEL, [(9, "a", "web")]))
    loads.append(
        channels_table, create_df(spark, USER_SESSION_CHANNEL, [(8, "b", "web")])
    )
    assert session_summary.catch_up(warehouse).count() == 5
    assert compaction.compact(channels_table) == 1
    assert session_summary.catch_up(warehouse).count() == 0
    assert to_multiset(warehouse.read(SESSION_SUMMARY), "user_id") == {(9,): 1, (8,): 1}


def test_incremental_catch_up_matches_full_rebuild_across_index_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(session_summary, "LOADS_PER_FOLD", 2)
    rng = random.Random(3)
    session_ids = [*"abcdefghijklmnop", None]
    timestamps = [
        None,
        *[at("2025-01-01") + timedelta(days=day) for day in range(0, 40, 3)],
    ]
    channels_table = warehouse.table(USER_SESSION_CHANNEL)
    timestamps_table = warehouse.table(SESSION_TIMESTAMP)
    for _ in range(5):
        loads.append(
            channels_table,
            create_df(
                spark,
                channels_table.spec,
                [
                    (1, session_id, "web")
                    for session_id in rng.choices(session_ids, k=9)
                ],
            ),
        )
        loads.append(
            timestamps_table,
            create_df(
                spark,
                timestamps_table.spec,
                zip(rng.choices(session_ids, k=9), rng.sample(timestamps, 9)),
            ),
        )
        session_summary.catch_up(warehouse)
        assert to_multiset(warehouse.read(SESSION_SUMMARY)) == to_multiset(
            summarize(channels_table.read(), timestamps_table.read())
        )
