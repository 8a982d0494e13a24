"""Warehouse catalog: tables under one root directory, grouped by layer and registered in the Spark catalog."""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import new_scratch_path
from tickloom.warehouse.folders import FileSystem, OutputFolders
from tickloom.warehouse.spec import TableSpec, quote_name, quote_sql_string
from tickloom.warehouse.table import Table

NAME_PART_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class Warehouse:
    """A collection of tables stored under ``root``.

    Table names have the form ``layer.table``. Spark's session catalog supports only one level of schemas, so
    ``raw_data.stock_data`` in the ``dev`` database is registered as ``dev_raw_data.stock_data``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "dev"):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.database = _validate_name_part(database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse on shared cluster storage, for running jobs against table copies."""
        return cls(
            spark, new_scratch_path(spark), database=f"scratch_{uuid.uuid4().hex[:12]}"
        )

    def catalog_name(self, name: str) -> str:
        """Return the qualified Spark catalog name for ``layer.table``."""
        layer, _, table = name.partition(".")
        return (
            f"{self.database}_{_validate_name_part(layer)}.{_validate_name_part(table)}"
        )

    def create_schema(self, layer: str) -> str:
        """Create the layer's schema if it does not exist and return its catalog name."""
        schema = f"{self.database}_{_validate_name_part(layer)}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_sql_string(f'{self.root}/{layer}')}"
        )
        return schema

    def table(self, spec: TableSpec, name: str | None = None) -> Table:
        """Open or create a table for writing, preserving existing rows. ``name`` overrides the name in the spec."""
        spec = spec.named(name)
        self.create_schema(spec.layer)
        table = self._stored(spec)
        table.open()
        return table

    def holds(self, name: str) -> bool:
        """Return whether the named table exists under the warehouse root."""
        return self._files.exists(self._home(name))

    def read(self, spec: TableSpec, name: str | None = None) -> DataFrame:
        """Read a warehouse table, linked external table or view without side effects. Raise if it does not exist."""
        spec = spec.named(name)
        if self.holds(spec.name):
            return self._stored(spec).read()
        return self.spark.table(self.catalog_name(spec.name)).select(
            *map(quote_name, spec.columns)
        )

    def read_result(self, name: str) -> DataFrame:
        """Read a table created by :meth:`replace_from_query`, inferring the schema from its files."""
        latest_output = OutputFolders(self.spark, self._home(name)).newest()
        if latest_output is None:
            raise FileNotFoundError(f"{name} has not been written under {self.root}")
        return self._stored(
            TableSpec.like(name, self.spark.read.parquet(latest_output.path))
        ).read()

    def link(self, spec: TableSpec, path: str) -> None:
        """Register external Parquet data in the catalog. Jobs cannot modify a linked table."""
        self.create_schema(spec.layer)
        location = quote_sql_string(FileSystem(self.spark, path).absolute(path))
        name = self.catalog_name(spec.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({spec.schema}) USING parquet LOCATION {location}"
        )

    def replace_from_query(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with the schema and rows of ``df`` and return the stored result."""
        table = self.table(TableSpec.like(name, df))
        table.replace(df)
        return table.read()

    def report(self, table_name: str, report_type: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's report with the latest job's rejected rows or findings and return the stored result."""
        return self.replace_from_query(self.report_name(table_name, report_type), df)

    @staticmethod
    def report_name(table_name: str, report_type: str) -> str:
        """Return the name of the report table for ``table_name`` and ``report_type``."""
        return f"reports.{table_name.replace('.', '_')}_{report_type}"

    def replace_view(
        self, name: str, source: TableSpec, columns: Sequence[str]
    ) -> DataFrame:
        """Create or replace a view over selected columns of a table. The view reflects later table updates."""
        if self.holds(source.name):
            self.table(source)
        projection = ", ".join(map(quote_name, columns))
        view = self.catalog_name(name)
        self.create_schema(name.partition(".")[0])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {projection} FROM {self.catalog_name(source.name)}"
        )
        return self.spark.table(view)

    def stream_checkpoint(self, table_name: str) -> str:
        """Return the checkpoint location for the stream that writes to ``table_name``."""
        return f"{self._home(table_name)}/stream"

    def unused_folders(self) -> Iterator[str]:
        """Yield the superseded output directories of all tables, for retention cleanup."""
        for layer in filter(NAME_PART_PATTERN.fullmatch, self._files.names(self.root)):
            for table in filter(
                NAME_PART_PATTERN.fullmatch, self._files.names(f"{self.root}/{layer}")
            ):
                for output in OutputFolders(
                    self.spark, self._home(f"{layer}.{table}")
                ).unused():
                    yield output.path

    def _stored(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, spec, self.catalog_name(spec.name), self._home(spec.name)
        )

    def _home(self, name: str) -> str:
        layer, _, table = name.partition(".")
        return f"{self.root}/{_validate_name_part(layer)}/{_validate_name_part(table)}"


def _validate_name_part(part: str) -> str:
    if not NAME_PART_PATTERN.fullmatch(part):
        raise ValueError(
            f"Names have the form layer.table, in lower-case letters, digits and '_': {part!r}"
        )
    return part
