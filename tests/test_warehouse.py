"""Tests for warehouse tables: constraints, load modes, atomicity and crash recovery."""

import csv
import random
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    create_df,
    reopen_warehouse,
    stopped_at,
)
from tickloom.tables import PRICE_HISTORY, SESSION_SUMMARY, USER_SESSION_CHANNEL
from tickloom.warehouse import (
    Period,
    Table,
    TableSpec,
    Warehouse,
    compaction,
    csv_export,
    loads,
)
from tickloom.warehouse.folders import OutputFolders

JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))
MONTHLY_SPEC = TableSpec(
    "raw_data.quotes",
    {"symbol": "string", "day": "date", "price": "bigint"},
    key=("symbol", "day"),
    max_lengths={"symbol": 5},
    period=Period("month", "day", "month"),
)
UNPARTITIONED_SPEC = replace(MONTHLY_SPEC, period=None)
DAILY_SPEC = replace(MONTHLY_SPEC, period=Period("day", "day", "day"))
EXISTING_ROWS = [
    ("A", JANUARY, 1),
    ("A", FEBRUARY, 2),
    ("B", FEBRUARY, 3),
    ("A", None, 4),
]

parametrize_layouts = pytest.mark.parametrize(
    "spec",
    [UNPARTITIONED_SPEC, MONTHLY_SPEC, DAILY_SPEC],
    ids=["plain", "monthly", "daily"],
)


def filled(warehouse: Warehouse, spec: TableSpec) -> Table:
    table = warehouse.table(spec)
    table.replace(create_df(warehouse.spark, spec, EXISTING_ROWS))
    return table


def test_table_creation_is_idempotent_and_registers_in_catalog(spark, warehouse):
    assert warehouse.table(MONTHLY_SPEC).read().count() == 0
    filled(warehouse, MONTHLY_SPEC)
    assert to_multiset(warehouse.table(MONTHLY_SPEC).read()) == Counter(EXISTING_ROWS)
    assert (
        spark.sql(
            f"SELECT sum(price) FROM {warehouse.database}_raw_data.quotes"
        ).first()[0]
        == 10
    )


@parametrize_layouts
def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, warehouse, spec):
    table = filled(warehouse, spec)
    rows = [
        ("A", FEBRUARY, 20, 1),
        ("C", MARCH, 31, 3),
        ("C", MARCH, 30, 2),
        ("A", None, 5, 4),
        ("A", None, 6, 5),
    ]
    loads.upsert(
        table,
        create_df(spark, f"{spec.schema}, arrival int", rows),
        order_by=["arrival"],
    )
    expected = [
        *EXISTING_ROWS[:1],
        *EXISTING_ROWS[2:],
        ("A", FEBRUARY, 20),
        ("C", MARCH, 31),
        ("A", None, 5),
        ("A", None, 6),
    ]
    assert to_multiset(table.read()) == Counter(expected)
    assert to_multiset(reopen_warehouse(warehouse).read(spec)) == Counter(expected)


def test_upsert_rejects_duplicate_keys_without_order_by(spark, warehouse):
    table = filled(warehouse, UNPARTITIONED_SPEC)
    with pytest.raises(PySparkException, match="repeats a key"):
        loads.upsert(
            table,
            create_df(spark, UNPARTITIONED_SPEC, [("C", MARCH, 1), ("C", MARCH, 2)]),
        )
    assert to_multiset(table.read()) == Counter(EXISTING_ROWS)


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, warehouse):
    table = filled(warehouse, MONTHLY_SPEC)
    (january_file,) = table.read(["2025-01-01"]).inputFiles()
    # Corrupt the file so that the upsert fails if it reads this partition.
    Path(january_file.removeprefix("file://")).write_text("not parquet")
    loads.upsert(table, create_df(spark, MONTHLY_SPEC, [("A", FEBRUARY, 20)]))
    assert table.read(["2025-01-01"]).inputFiles() == [january_file]
    assert to_multiset(table.read(["2025-02-01"]), "price") == Counter([(20,), (3,)])


@pytest.mark.parametrize(
    ("scope", "survivors"), [(["day"], []), (["day", "symbol"], [("B", FEBRUARY, 3)])]
)
def test_replace_slice_deletes_only_rows_in_scope(spark, warehouse, scope, survivors):
    table = filled(warehouse, DAILY_SPEC)
    loads.replace_slice(
        table, create_df(spark, DAILY_SPEC, [("A", FEBRUARY, 20)]), scope
    )
    assert to_multiset(table.read()) == Counter(
        [EXISTING_ROWS[0], EXISTING_ROWS[3], ("A", FEBRUARY, 20), *survivors]
    )


def test_rejects_load_modes_unsupported_by_table_layout(spark, warehouse):
    table = filled(warehouse, MONTHLY_SPEC)
    batch_df = create_df(spark, MONTHLY_SPEC, [("A", MARCH, 9)])
    with pytest.raises(ValueError, match="partitioned by day"):
        loads.replace_slice(table, batch_df, scope=["symbol"])
    with pytest.raises(ValueError, match="not kept by load"):
        loads.append(table, batch_df, load_no=1)
    with pytest.raises(ValueError, match="can only be appended to"):
        loads.upsert(
            warehouse.table(replace(UNPARTITIONED_SPEC, by_load=True), "raw_data.log"),
            batch_df,
        )
    assert to_multiset(table.read()) == Counter(EXISTING_ROWS)


@parametrize_layouts
def test_full_refresh_accepts_self_referencing_and_empty_input(warehouse, spec):
    table = filled(warehouse, spec)
    loads.full_refresh(table, table.read().filter("symbol = 'B'"))
    assert to_multiset(table.read()) == Counter([EXISTING_ROWS[2]])
    loads.full_refresh(table, table.read().limit(0))
    assert table.read().count() == reopen_warehouse(warehouse).read(spec).count() == 0


@pytest.mark.parametrize("load", [loads.full_refresh, loads.append, loads.upsert])
def test_constraint_violation_leaves_table_unchanged(spark, warehouse, load):
    table = filled(warehouse, MONTHLY_SPEC)
    with pytest.raises(PySparkException, match="symbol is over 5 characters"):
        load(
            table,
            create_df(
                spark, MONTHLY_SPEC, [("C", JANUARY, 9), ("SIXSIX", FEBRUARY, 9)]
            ),
        )
    assert (
        to_multiset(table.read())
        == to_multiset(reopen_warehouse(warehouse).read(MONTHLY_SPEC))
        == Counter(EXISTING_ROWS)
    )


@parametrize_layouts
def test_crash_before_commit_marker_preserves_existing_rows(spark, warehouse, spec):
    table = filled(warehouse, spec)
    batch_df = create_df(spark, spec, [("A", JANUARY, 10), ("A", FEBRUARY, 20)])
    with stopped_at(OutputFolders, "finish"):
        loads.upsert(table, batch_df)
    assert (
        to_multiset(warehouse.read(spec))
        == to_multiset(reopen_warehouse(warehouse).read(spec))
        == Counter(EXISTING_ROWS)
    )
    loads.upsert(warehouse.table(spec), batch_df)
    assert to_multiset(warehouse.read(spec), "price") == Counter(
        [(10,), (20,), (3,), (4,)]
    )


@parametrize_layouts
def test_crash_after_commit_marker_recovers_write_on_open(spark, warehouse, spec):
    table = filled(warehouse, spec)
    with stopped_at(Table, "_publish"):
        loads.upsert(
            table, create_df(spark, spec, [("A", JANUARY, 10), ("A", FEBRUARY, 20)])
        )
    assert to_multiset(warehouse.read(spec), "price") == Counter(
        [(10,), (20,), (3,), (4,)]
    )


def is_ddl(statement: str) -> bool:
    return statement.startswith(("CREATE", "ALTER", "DROP"))


@pytest.mark.parametrize("load", [loads.merge, loads.full_refresh])
def test_load_is_atomic_for_sql_readers_after_crash_at_any_ddl_statement(
    spark, warehouse, load
):
    table = warehouse.table(MONTHLY_SPEC)

    def load_price(price: int, crash_at: int | None = None) -> bool:
        ddl_counter = count()
        original_sql = SparkSession.sql

        def patched_sql(session: SparkSession, statement: str):
            if is_ddl(statement) and next(ddl_counter) == crash_at:
                raise SimulatedCrash
            return original_sql(session, statement)

        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(SparkSession, "sql", patched_sql)
            load(
                table,
                create_df(
                    spark,
                    MONTHLY_SPEC,
                    [("A", day, price) for day in (JANUARY, FEBRUARY, MARCH)],
                ),
            )
            return True
        return False

    for crash_at in count():
        load_price(0)
        succeeded = load_price(1, crash_at)
        assert to_multiset(spark.table(table.catalog_name), "price") == {
            (int(succeeded),): 3
        }
        if succeeded:
            break
    assert crash_at >= 4


@parametrize_layouts
def test_reads_do_not_modify_catalog(spark, warehouse, monkeypatch, spec):
    table = filled(warehouse, spec)
    warehouse.replace_from_query("analytics.result", spark.range(3))
    with stopped_at(Table, "_publish"):
        loads.append(table, create_df(spark, spec, [("C", MARCH, 5)]))
    statements, original_sql = [], SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda session, sql: statements.append(sql) or original_sql(session, sql),
    )
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert to_multiset(reader.read(spec)) == Counter(
            [*EXISTING_ROWS, ("C", MARCH, 5)]
        )
        assert reader.read_result("analytics.result").count() == 3
    assert not any(map(is_ddl, statements))


def test_compaction_rewrites_only_uncompacted_partitions_and_is_crash_safe(
    spark, warehouse
):
    spec = replace(MONTHLY_SPEC, by_load=True)
    table = warehouse.table(spec)
    days_per_load = [[JANUARY, None, *[FEBRUARY] * 25], *[[MARCH, MARCH, None]] * 3]
    for days in days_per_load:
        loads.append(table, create_df(spark, spec, [("A", day, 1) for day in days]))
    expected_rows = to_multiset(table.read())
    january_files = table.read(["2025-01-01"]).inputFiles()
    with stopped_at(OutputFolders, "finish"):
        compaction.compact(table, rows_per_file=10)
    assert to_multiset(table.read()) == expected_rows

    assert compaction.compact(table, rows_per_file=10) == 3
    file_row_counts = to_multiset(compaction.with_file_numbers(table), "day", "file_no")
    february_counts = {(FEBRUARY, 1): 10, (FEBRUARY, 2): 10, (FEBRUARY, 3): 5}
    assert file_row_counts == {
        (JANUARY, 1): 1,
        (None, 1): 4,
        (MARCH, 1): 6,
        **february_counts,
    }
    assert to_multiset(reopen_warehouse(warehouse).read(spec)) == expected_rows
    assert (table.read(["2025-01-01"]).inputFiles(), table.load_numbers()) == (
        january_files,
        {0, 1, 2, 3, 4},
    )
    assert compaction.compact(table, rows_per_file=10) == 0


def test_replace_rows_can_empty_a_partition(spark, warehouse):
    table = filled(warehouse, MONTHLY_SPEC)
    loads.replace_rows(
        table,
        table.read().filter("price = 1"),
        create_df(spark, MONTHLY_SPEC, [("A", MARCH, 1)] * 2),
    )
    expected = Counter([*EXISTING_ROWS[1:], ("A", MARCH, 1), ("A", MARCH, 1)])
    assert (
        to_multiset(table.read())
        == to_multiset(reopen_warehouse(warehouse).read(MONTHLY_SPEC))
        == expected
    )


def test_append_is_idempotent_per_load_number_and_defaults_only_omitted_columns(
    spark, warehouse
):
    table = warehouse.table(USER_SESSION_CHANNEL)
    for _ in range(2):
        loads.append(
            table,
            create_df(spark, "session_id string, user_id int", [("a", 1)]),
            load_no=7,
        )
    loads.append(table, create_df(spark, USER_SESSION_CHANNEL, [(2, "b", None)]))
    assert to_multiset(table.read()) == Counter([(1, "a", "direct"), (2, "b", None)])
    assert table.load_numbers() == {7, 8}


@pytest.mark.parametrize(
    ("spec", "schema", "row", "message"),
    [
        (USER_SESSION_CHANNEL, "user_id bigint", (None,), "user_id must not be null"),
        (
            USER_SESSION_CHANNEL,
            "user_id string",
            ("seven",),
            "user_id does not fit bigint",
        ),
        (
            USER_SESSION_CHANNEL,
            "session_id string",
            ("a",),
            "lacks the required columns",
        ),
        (
            replace(PRICE_HISTORY, required=()),
            "low_price double",
            (1e6,),
            "low_price does not fit decimal",
        ),
    ],
)
def test_constraint_violations_raise_descriptive_errors(
    spark, spec, schema, row, message
):
    with pytest.raises((PySparkException, ValueError), match=message):
        spec.conform(create_df(spark, schema, [row])).collect()


def test_replace_from_query_overwrites_schema(spark, warehouse):
    warehouse.replace_from_query("analytics.result", spark.range(3))
    warehouse.replace_from_query(
        "analytics.result", spark.range(1).select(lit("x").alias("label"))
    )
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert to_multiset(reader.read_result("analytics.result"), "label") == Counter(
            [("x",)]
        )


def test_view_reflects_table_updates(spark, warehouse):
    table = filled(warehouse, UNPARTITIONED_SPEC)
    assert warehouse.replace_view(
        "adhoc.prices", UNPARTITIONED_SPEC, ["price"]
    ).count() == len(EXISTING_ROWS)
    table.replace(create_df(spark, UNPARTITIONED_SPEC, [("Z", MARCH, 9)]))
    assert to_multiset(spark.table(warehouse.catalog_name("adhoc.prices"))) == Counter(
        [(9,)]
    )


def test_rejects_invalid_table_names_and_catalog_conflicts(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table(UNPARTITIONED_SPEC, "raw_data.../elsewhere")
    warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="already names a table"):
        Warehouse(spark, str(tmp_path), warehouse.database).table(UNPARTITIONED_SPEC)


def test_warehouse_path_supports_special_characters(spark, warehouse, tmp_path):
    table = filled(
        Warehouse(spark, str(tmp_path / "it's a folder"), warehouse.database),
        MONTHLY_SPEC,
    )
    loads.upsert(table, create_df(spark, MONTHLY_SPEC, [("A", JANUARY, 10)]))
    assert to_multiset(table.read(), "price") == Counter([(10,), (2,), (3,), (4,)])


def test_only_superseded_folders_are_reported_unused(spark, warehouse):
    table = filled(warehouse, MONTHLY_SPEC)
    for price in (10, 11):
        loads.upsert(table, create_df(spark, MONTHLY_SPEC, [("A", JANUARY, price)]))
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "00000002-part"
    ]


def test_export_splits_large_partitions_and_replaces_previous_export(spark, tmp_path):
    weeks = [at("2025-01-06")] * 50 + [at("2025-01-13")]
    rows = [
        (user_id, "s", "\\N" if user_id else None, week, week)
        for user_id, week in enumerate(weeks)
    ]
    csv_export.export_csv(
        create_df(spark, SESSION_SUMMARY, rows[:3]), SESSION_SUMMARY, str(tmp_path)
    )
    summary_df = create_df(spark, SESSION_SUMMARY, rows)
    folder = csv_export.export_csv(
        summary_df, SESSION_SUMMARY, str(tmp_path), rows_per_file=20
    )

    files = list(Path(folder.removeprefix("file:")).glob("*/part-*"))
    assert Counter(file.parent.name for file in files) == {
        "week_start=2025-01-06": 3,
        "week_start=2025-01-13": 1,
    }
    for file in files:
        header, *records = csv.reader(file.read_text().splitlines())
        assert header == list(SESSION_SUMMARY.columns) and header not in records
    assert sum(file.read_text().count('"\\N"') for file in files) == 50
    assert to_multiset(
        csv_export.read_export(spark, SESSION_SUMMARY, str(tmp_path))
    ) == Counter(rows)


def test_export_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng, week = random.Random(11), at("2025-01-06")
    alphabet = [
        *"\",\\N \t\r\n#'a",
        "\x00",
        "\x1a",
        "\x85",
        "\u2028",
        "\ufeff",
        "\uffff",
        "😀",
    ]

    def random_text() -> str | None:
        return (
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            if rng.random() < 0.95
            else None
        )

    rows = [
        (
            user_id,
            random_text(),
            random_text(),
            week + timedelta(microseconds=user_id**3),
            week,
        )
        for user_id in range(5000)
    ]
    csv_export.export_csv(
        create_df(spark, SESSION_SUMMARY, rows), SESSION_SUMMARY, str(tmp_path)
    )
    actual = to_multiset(csv_export.read_export(spark, SESSION_SUMMARY, str(tmp_path)))
    assert (Counter(rows) - actual, actual - Counter(rows)) == ({}, {})
