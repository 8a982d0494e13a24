"""Helpers for building small inputs and for comparing results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import compress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import tables
from tickloom.sources.series import ENTRY_FIELDS, SERIES_MEMBER
from tickloom.statements import build_statement
from tickloom.warehouse import TableSpec, Warehouse

INPUT_TABLES = (
    tables.WATCHLIST,
    tables.SERIES_RESPONSES,
    tables.BAR_DOWNLOADS,
    tables.STAGE_FILES,
    *tables.RAW_TABLES,
)

# Spark settings that spread even a tiny input across many shuffle partitions.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}

at = datetime.fromisoformat


def to_struct_type(schema: TableSpec | str) -> StructType:
    return StructType.fromDDL(
        schema.schema if isinstance(schema, TableSpec) else schema
    )


def create_arrow_table(schema: TableSpec | str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), to_struct_type(schema)
    )


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write each input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(spec, rows_by_table.get(spec.short_name, [])),
            data_dir / f"{spec.short_name}.parquet",
        )
    return str(data_dir)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df`` as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every evaluation adds the number of rows read to the ``rows_read`` accumulator."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def entry(
    close: object = "10.5", volume: object = "100", open_price: object = "10"
) -> dict:
    return dict(zip(ENTRY_FIELDS, (open_price, "11", "9", close, volume)))


def make_response_body(entries: Mapping[str, object], **dump_options) -> str:
    return json.dumps(
        {"About": {"feed": "test"}, SERIES_MEMBER: entries}, **dump_options
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory, simulating a new session without a persistent catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"restarted_{uuid.uuid4().hex}")


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so that no job catches it."""


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject and expect a SimulatedCrash at a call to ``owner.name`` whose positional arguments satisfy ``when``."""
    original = getattr(owner, name)

    def call_or_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, call_or_crash)
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(data_dir) / f"{spec.short_name}.parquet"
        connection.execute(
            f"CREATE VIEW {spec.short_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(query: Callable, result_df: DataFrame, data_dir: str) -> None:
    """Assert that ``result_df`` matches the output of the SQL for ``query``, run in DuckDB over ``data_dir``."""
    assert_tables_equal(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(build_statement(query)).to_arrow_table(),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [
        (field.name, _normalise_type_name(field.type)) for field in actual.schema
    ] == [(field.name, _normalise_type_name(field.type)) for field in expected.schema]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalise_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_mask = [
        not pa.types.is_floating(data_type) for data_type in table.schema.types
    ]

    def sort_key(row: tuple) -> tuple[str, str]:
        non_float_values = list(compress(row, non_float_mask))
        return repr(non_float_values), repr(
            [
                f"{value + 0.0:.6e}" if isinstance(value, float) else None
                for value in row
            ]
        )

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
