"""Read tables with their declared schemas from a data directory of ``<table>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import run_in_parallel
from tickloom.warehouse import TableSpec, Warehouse
from tickloom.warehouse.folders import literal_path


def dataset_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{spec.short_name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.schema(spec.schema).parquet(dataset_path(data_dir, spec))


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a directory or a glob but not a plain file, so use a glob that matches only this path.
    escaped_path = literal_path(dataset_path(data_dir, spec))
    return reader.parquet(escaped_path.removesuffix(".parquet") + "[.]parquet")


def copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse with copies of the given tables from ``data_dir``, for jobs that modify them."""
    warehouse = Warehouse.scratch(spark)
    import_tables(warehouse, data_dir, *specs)
    return warehouse


def link_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse that links to the given tables in ``data_dir``, for jobs that only read them."""
    warehouse = Warehouse.scratch(spark)
    for spec in specs:
        warehouse.link(spec, dataset_path(data_dir, spec))
    return warehouse


def import_tables(warehouse: Warehouse, data_dir: str, *specs: TableSpec) -> None:
    """Overwrite warehouse tables with those in ``data_dir``, copying rows as is without validation."""

    def copy_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace(read_dataset(warehouse.spark, data_dir, spec))

    run_in_parallel(
        warehouse.spark, *[lambda spec=spec: copy_table(spec) for spec in specs]
    )
