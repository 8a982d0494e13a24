"""Load staged CSV files into declared tables. Each file is loaded atomically and exactly once.

A file is identified by its path and content digest. A load first records its files in the load history, then appends
to each table under the same load number. A history entry is committed only once its target table has that load, so an
interrupted run neither loses nor duplicates data: the next run retries only the files whose rows were not written.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickloom.operators.changes import stack
from tickloom.operators.ranking import last_per_key
from tickloom.runtime import broadcast_if_small, run_in_parallel, materialize
from tickloom.sources import csv_records, stage
from tickloom.sources.csv_records import DELIVERY_ORDER, FILE_IDENTITY, FileFormats
from tickloom.warehouse import LOAD_NO, Table, TableSpec, Warehouse, loads

HISTORY_COLUMNS = {
    "file_id": "bigint",
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "digest": "string",
    "target_table": "string",
    "outcome": "string",
    "records": "bigint",
    "bad_records": "bigint",
    "first_bad_line": "bigint",
    "first_reason": "string",
}


@dataclass(frozen=True)
class StagedTables:
    """File formats, their target tables and the load history. Only the loader may write to these tables."""

    formats: FileFormats
    targets: Mapping[str, Table]
    history: Table

    def files(self) -> DataFrame:
        """Return the files that committed loads have loaded, rejected or skipped as duplicates."""
        recorded_loads = self.history.load_numbers()
        entries = self.history.scan().filter(
            col(LOAD_NO) <= max(recorded_loads, default=0)
        )
        return stack(
            entries.filter(
                (col("target_table") == name)
                & ~col(LOAD_NO).isin(recorded_loads - table.load_numbers())
            )
            for name, table in self.targets.items()
        )

    def refused(self) -> DataFrame:
        """Return the rejected files, each with the line number and reason for its first invalid record."""
        return self.files().filter(col("outcome") == "refused")

    def rows(self) -> DataFrame:
        """Return the union of all target tables, with each row tagged by ``target_table``."""
        return stack(
            table.read().select(lit(name).alias("target_table"), "*")
            for name, table in self.targets.items()
        )


def run(
    warehouse: Warehouse,
    stage_folder: str,
    file_name: str,
    spec: TableSpec,
    force: bool = False,
    verify: bool = False,
) -> StagedTables:
    """Load the files named ``file_name`` into the table defined by ``spec``, creating it if it does not exist.

    Fields map to columns by position, and the declared types, lengths, required columns and defaults are enforced.
    """
    target = warehouse.table(replace(spec, by_load=True))
    tables = StagedTables(
        {file_name: spec},
        {spec.short_name: target},
        open_history(warehouse, f"{spec.name}_files"),
    )
    load_folder(tables, stage_folder, force, verify)
    return tables


def open_history(warehouse: Warehouse, name: str) -> Table:
    """Open a load history table, which tracks the files processed by each load."""
    return warehouse.table(TableSpec(name, HISTORY_COLUMNS, by_load=True))


def load_folder(
    tables: StagedTables, stage_folder: str, force: bool = False, verify: bool = False
) -> None:
    """Idempotently load the new and changed files under ``stage_folder``.

    Files whose path, size and modification time match the load history are not read. ``verify`` reads every file and
    compares digests, which also detects changes that preserve size and modification time. ``force`` reloads all files.
    """
    skip_known_files = tables.history.last_write_no() and not force and not verify
    known_files = tables.files() if skip_known_files else None
    lines = stage.read_folder_lines(
        tables.history.spark, stage_folder, known_files, tables.formats
    )
    load_lines(tables, lines, force, copied=True)


def load_lines(
    tables: StagedTables, lines: DataFrame, force: bool = False, copied: bool = False
) -> None:
    """Load the new and changed files in ``lines``, or all files if ``force`` is set.

    Parsed records are materialized once and reused for validation and for every target table. If ``copied`` is set,
    the lines are already materialized and are re-parsed instead, to avoid storing two copies of the files.
    """
    parsed = csv_records.parse_records(lines, tables.formats).filter(
        col("target_table").isNotNull()
    )
    records = parsed if copied else materialize(parsed)
    files = last_per_key(
        csv_records.summarize_files(records, tables.formats),
        FILE_IDENTITY,
        DELIVERY_ORDER,
    )
    file_outcomes = files.withColumn("outcome", csv_records.new_file_outcome())
    history_entries = materialize(
        file_outcomes if force else _get_files_to_record(file_outcomes, tables.files())
    )
    if history_entries.isEmpty():
        return

    load_no = max(
        table.next_load_no() for table in (tables.history, *tables.targets.values())
    )
    loads.append(tables.history, history_entries, load_no)
    accepted_files = broadcast_if_small(
        history_entries.filter(col("outcome") == "loaded").select("file_id")
    )
    rows = records.filter("is_record").join(accepted_files, "file_id", "left_semi")
    append_jobs = [
        partial(
            loads.append, table, _select_table_rows(rows, name, tables.formats), load_no
        )
        for name, table in tables.targets.items()
    ]
    run_in_parallel(tables.history.spark, *append_jobs)


def _select_table_rows(
    records: DataFrame, table_name: str, formats: FileFormats
) -> DataFrame:
    """Select one table's rows as typed columns, plus ``file_path`` for tables that track lineage."""
    rows = records.filter(col("target_table") == table_name)
    if "file_name" in records.columns:
        # Unlike the ``target_table`` filter, this one is pushed down to the scan, which skips other tables' lines.
        rows = rows.filter(
            col("file_name").isin(
                [
                    name
                    for name, spec in formats.items()
                    if spec.short_name == table_name
                ]
            )
        )
    fields = f"record.{table_name}.*"
    return (
        rows.select(fields)
        if "file_path" in rows.select(fields).columns
        else rows.select("file_path", fields)
    )


def _get_files_to_record(files: DataFrame, history: DataFrame) -> DataFrame:
    """Return unrecorded files. New versions with known content are marked ``skipped`` so they are not read again."""
    known_digests = history.select(
        *FILE_IDENTITY, lit("skipped").alias("as_known")
    ).distinct()
    unrecorded_files = files.join(history, ["file_id", "digest"], "left_anti")
    joined = unrecorded_files.join(known_digests, list(FILE_IDENTITY), "left")
    return joined.withColumn("outcome", coalesce("as_known", "outcome"))
