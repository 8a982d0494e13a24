"""A Parquet table that is updated by writing a new directory and committing it with one catalog statement.

A failed or interrupted write therefore leaves the existing data intact, and a query can read the table that it
overwrites. The table is exposed as a view over one of two external backing tables. A single-statement change is
applied to the active table. Any other change is staged on the standby table, and the view is then switched to it.
Commits are thus atomic: wherever a run stops, SQL queries see either all of the old rows or all of the new ones.

The completed output directories are the source of truth. If the catalog is stale, or did not persist across sessions,
the next writer syncs it. Readers never modify the catalog, and read the directories directly until it is synced.
"""

import hashlib
import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tickloom.warehouse.folders import Output, OutputFolders, literal_path
from tickloom.warehouse.spec import (
    LOAD_NO,
    TableSpec,
    columns_to_ddl,
    quote_name,
    quote_sql_string,
)

HOME_PROPERTY = "tickloom.home"
COLUMNS_PROPERTY = "tickloom.columns"
OUTPUT_PROPERTY = "tickloom.output"
ENTRY_SUFFIXES = ("__a", "__b")
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Periods = Collection[str | None]


class Table:
    """A warehouse table. Obtain it from :meth:`Warehouse.table`, which creates it if it does not exist.

    These methods write rows without validation. :mod:`tickloom.warehouse.loads` applies the declared checks.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, catalog_name: str, base_path: str
    ):
        self.spark = spark
        self.spec = spec
        self.catalog_name = catalog_name
        self._outputs = OutputFolders(spark, base_path)
        self._is_open = False

    def open(self) -> None:
        """Create the table if it does not exist, and publish any outputs an earlier writer left unpublished."""
        if not self.spark.catalog.tableExists(self.catalog_name):
            initial_table = self.catalog_name + ENTRY_SUFFIXES[0]
            self._create(initial_table)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.catalog_name} AS SELECT * FROM {initial_table}"
            )
        self._publish()
        self._is_open = True

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the table, optionally filtered to the partitions in ``periods``."""
        df = self.scan()
        if periods is not None:
            period_col = col(self.spec.period.name)
            period_filter = period_col.isin([value for value in periods if value])
            df = df.filter(
                period_filter | period_col.isNull()
                if None in periods
                else period_filter
            )
        return df.select(*map(quote_name, self.spec.columns))

    def scan(self) -> DataFrame:
        """Read the table, including its partition columns."""
        if self._is_open or self._is_published():
            return self.spark.table(self.catalog_name)
        return self._scan_folders()

    def periods_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct periods in ``df`` as date strings. The result size is bounded by the date range."""
        return [
            row[0]
            for row in df.select(self.spec.period.value().cast("string"))
            .distinct()
            .collect()
        ]

    def load_numbers(self) -> set[int]:
        """Return the numbers of all loads added so far."""
        return {
            int(partition.rpartition(f"{LOAD_NO}=")[2])
            for partition in self._partitions(self._find_entries()[0])
        }

    def has_load(self, load_no: int) -> bool:
        """Return whether load ``load_no`` has been added."""
        return bool(self._partitions(self._find_entries()[0], f"{LOAD_NO}={load_no}"))

    def next_load_no(self) -> int:
        """Return the highest load number plus one. Rows from a full overwrite count as load 0."""
        return max(self.load_numbers(), default=0) + 1

    def last_write_no(self) -> int:
        """Return the sequence number of the latest write, or 0 if the table has never been written."""
        latest_output = self._outputs.newest()
        return latest_output.number if latest_output else 0

    def last_replacement_no(self) -> int:
        """Return the sequence number of the latest full overwrite, or 0 if there is none."""
        latest_output = self._outputs.newest(whole=True)
        return latest_output.number if latest_output else 0

    def last_label(self) -> str | None:
        """Return the label of the latest write. Jobs use labels as checkpoints to resume after a restart."""
        latest_output = self._outputs.newest()
        return latest_output.label if latest_output else None

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, self._outputs.begin(whole=True, label=label), load_no=0)

    def replace_periods(
        self, df: DataFrame, periods: Periods = (), label: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``periods`` that receive no rows."""
        partitions = [
            f"{self.spec.period.name}={value or NULL_PARTITION}" for value in periods
        ]
        self._write(df, self._outputs.begin(whole=False, label=label), partitions)

    def add_load(self, df: DataFrame, load_no: int) -> None:
        """Write ``df`` as load ``load_no``, overwriting any previous attempt at that load."""
        partitions = [] if self.spec.period else [f"{LOAD_NO}={load_no}"]
        self._write(df, self._outputs.begin(whole=False), partitions, load_no)

    def replace_files(
        self, df: DataFrame, periods: Periods | None, max_records_per_file: int
    ) -> None:
        """Rewrite the existing rows of the table, or only of ``periods``, with files following ``df``'s partitioning.

        Rows from numbered loads move to load 0. Their load numbers stay reserved, and the latest label is preserved.
        """
        partitions = self._partitions(self._find_entries()[0])
        if periods is not None:
            period_dirs = {
                f"{self.spec.period.name}={value or NULL_PARTITION}"
                for value in periods
            }
            partitions = {
                partition
                for partition in partitions
                if partition.partition("/")[0] in period_dirs
            }
        output = self._outputs.begin(whole=periods is None, label=self.last_label())
        self._write(df, output, partitions, 0, max_records_per_file)

    def _write(
        self,
        df: DataFrame,
        output: Output,
        partitions: Collection[str] = (),
        load_no: int | None = None,
        max_records_per_file: int | None = None,
    ) -> None:
        spec = self.spec
        df = df.select(
            *[
                col(quote_name(name)).cast(data_type)
                for name, data_type in spec.columns.items()
            ]
        )
        if spec.period:
            df = df.withColumn(spec.period.name, spec.period.value())
        if spec.period and not max_records_per_file:
            # Rebalance by period to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", spec.period.name)
        if spec.by_load:
            df = df.withColumn(LOAD_NO, lit(load_no))
        writer = (
            df.write.option("maxRecordsPerFile", max_records_per_file)
            if max_records_per_file
            else df.write
        )
        writer.partitionBy(*spec.partition_columns).parquet(output.path)
        for partition in partitions:
            self._outputs.files.make_folder(f"{output.path}/{partition}")
        self._outputs.finish(output)
        self._publish()

    def _create(self, backing_table: str) -> None:
        partition_columns = self.spec.partition_columns
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quote_name, partition_columns))})"
            if partition_columns
            else ""
        )
        empty_dir = f"{self._outputs.home}/empty"
        self._outputs.files.make_folder(empty_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({columns_to_ddl({**self.spec.columns, **partition_columns})})"
            f" USING parquet {partitioning} LOCATION {quote_sql_string(empty_dir)}"
            f" TBLPROPERTIES ('{HOME_PROPERTY}' = '{_hash_text(self._outputs.home)}',"
            f" '{COLUMNS_PROPERTY}' = '{_hash_text(self.spec.schema)}', '{OUTPUT_PROPERTY}' = '0')"
        )

    def _publish(self) -> None:
        """Sync the catalog with any completed outputs that are not yet registered."""
        active_table, standby_table = self._find_entries()
        if self._update(active_table, max_moves=1):
            return
        if not (
            self.spark.catalog.tableExists(standby_table)
            and self._update(standby_table)
        ):
            # The backing table is external, so dropping it does not delete any data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {standby_table}")
            self._create(standby_table)
            self._update(standby_table)
        self.spark.sql(
            f"ALTER VIEW {self.catalog_name} AS SELECT * FROM {standby_table}"
        )

    def _update(self, backing_table: str, max_moves: float = math.inf) -> bool:
        """Register pending outputs, or return False if that needs too many statements or a new backing table."""
        properties = self._properties(backing_table)
        last_published_no = int(properties[OUTPUT_PROPERTY])
        if not (pending := self._outputs.finished(after=last_published_no)):
            return True
        # A backing table with no published output may still have partitions from an interrupted publish.
        has_partitions = bool(
            self.spec.partition_columns
            and (last_published_no or self._partitions(backing_table))
        )
        schema_changed = properties[COLUMNS_PROPERTY] != _hash_text(self.spec.schema)
        if any(output.whole for output in pending) and (
            has_partitions or schema_changed
        ):
            return False
        alter_clauses = self._moves(backing_table, pending, has_partitions)
        if len(alter_clauses) > max_moves:
            return False
        for clause in (
            *alter_clauses,
            f"SET TBLPROPERTIES ('{OUTPUT_PROPERTY}' = '{pending[-1].number}')",
        ):
            self.spark.sql(f"ALTER TABLE {backing_table} {clause}")
        return True

    def _moves(
        self, backing_table: str, outputs: Sequence[Output], has_partitions: bool
    ) -> list[str]:
        """Build the ``ALTER TABLE`` clauses that point a backing table at the data in ``outputs``."""
        if not self.spec.partition_columns:
            return [f"SET LOCATION {quote_sql_string(outputs[-1].path)}"]
        locations = {
            name: quote_sql_string(f"{output.path}/{name}")
            for name, output in self._outputs.holders(outputs).items()
        }
        existing = {
            name
            for name in locations
            if has_partitions and self._partitions(backing_table, name)
        }
        clauses = [
            f"{_partition_clause(name)} SET LOCATION {locations[name]}"
            for name in existing
        ]
        if added := locations.keys() - existing:
            clauses.append(
                "ADD "
                + " ".join(
                    f"{_partition_clause(name)} LOCATION {locations[name]}"
                    for name in added
                )
            )
        return clauses

    def _find_entries(self) -> list[str]:
        """Return the names of the active and standby backing tables, in that order."""
        view_ddl = (
            self.spark.sql(f"SHOW CREATE TABLE {self.catalog_name}")
            .collect()[0][0]
            .strip()
        )
        backing_tables = [self.catalog_name + suffix for suffix in ENTRY_SUFFIXES]
        if not view_ddl.endswith(tuple(backing_tables)):
            raise self._name_is_taken()
        return sorted(backing_tables, key=view_ddl.endswith, reverse=True)

    def _properties(self, backing_table: str) -> dict[str, str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {backing_table}").collect()
        )
        if properties.get(HOME_PROPERTY) != _hash_text(self._outputs.home):
            raise self._name_is_taken()
        return properties

    def _name_is_taken(self) -> ValueError:
        return ValueError(
            f"{self.catalog_name} already names a table that is not kept in {self._outputs.home}"
        )

    def _is_published(self) -> bool:
        if not self.spark.catalog.tableExists(self.catalog_name):
            return False
        return (
            int(self._properties(self._find_entries()[0])[OUTPUT_PROPERTY])
            == self.last_write_no()
        )

    def _partitions(self, backing_table: str, path: str | None = None) -> set[str]:
        """List a backing table's partitions, optionally filtered by a ``column=value/...`` path."""
        if not self.spec.partition_columns:
            return set()
        return {
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {backing_table} {_partition_clause(path) if path else ''}"
            ).collect()
        }

    def _scan_folders(self) -> DataFrame:
        """Read the completed outputs directly, bypassing the catalog. Partition values are parsed from file paths."""
        outputs = self._outputs.finished()
        partition_columns = self.spec.partition_columns
        if partition_columns:
            paths = [
                f"{output.path}/{name}"
                for name, output in self._outputs.holders(outputs).items()
            ]
        else:
            paths = [output.path for output in outputs[-1:]]
        df = self.spark.read.schema(self.spec.schema).parquet(
            *map(literal_path, paths), recursiveFileLookup=True
        )
        return df.withColumns(
            {
                name: regexp_extract(
                    "_metadata.file_path", f".*/{name}=([^/]*)", 1
                ).try_cast(data_type)
                for name, data_type in partition_columns.items()
            }
        )


def _hash_text(text: str) -> str:
    """Hash text for use in a table property, because Spark redacts values that contain words such as "url"."""
    return hashlib.sha256(text.encode()).hexdigest()


def _partition_clause(partition_path: str) -> str:
    """Build the SQL ``PARTITION (...)`` clause for a ``column=value/...`` path."""
    assignments = []
    for segment in partition_path.split("/"):
        name, value = segment.split("=", 1)
        assignments.append(
            f"{quote_name(name)} = {'NULL' if value == NULL_PARTITION else quote_sql_string(value)}"
        )
    return f"PARTITION ({', '.join(assignments)})"
