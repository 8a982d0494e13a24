"""Lossless CSV exports in the staging file format, with one directory per date partition.

Spark's CSV writer cannot quote the literal ``\\N``, which readers of this format interpret as null. Lines are
therefore built with column expressions and written as text, with a header line prepended to each file.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.functions.text import csv_encode
from tickloom.operators.ordered import global_running_window
from tickloom.runtime import materialize
from tickloom.warehouse.folders import OutputFolders
from tickloom.warehouse.spec import TableSpec

ROWS_PER_FILE = 2_000_000


def export_csv(
    df: DataFrame, spec: TableSpec, base_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Write ``df`` as the current export under ``base_dir`` and return the output directory.

    The previous export remains current until this one is committed. Large date partitions are split across
    multiple files and tasks based on ``rows_per_file``.
    """
    period_col = spec.period.name
    line = concat_ws(
        ",",
        *[
            _encode_field(col(name), data_type)
            for name, data_type in spec.columns.items()
        ],
    )
    records_df = materialize(
        df.select(
            spec.period.value().alias(period_col),
            line.alias("line"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    layout_df = materialize(
        records_df.groupBy(col(period_col).alias("period"))
        .agg(ceil(count("*") / rows_per_file).alias("files"))
        .withColumn(
            "first_file",
            F.sum("files").over(global_running_window("period")) - col("files"),
        )
    )
    file_count = layout_df.agg(F.sum("files")).first()[0] or 1

    # The layout has one row per date partition, so it is small enough to broadcast.
    data_df = records_df.join(
        broadcast(layout_df), col(period_col).eqNullSafe(col("period"))
    ).select(
        period_col,
        (col("first_file") + pmod(xxhash64("serial"), col("files"))).alias("file_no"),
        lit(True).alias("is_record"),
        "line",
    )
    headers_df = layout_df.select(
        col("period").alias(period_col),
        explode(sequence("first_file", col("first_file") + col("files") - 1)).alias(
            "file_no"
        ),
        lit(False).alias("is_record"),
        lit(",".join(spec.columns)).alias("line"),
    )
    lines_df = (
        headers_df.unionByName(data_df)
        .repartitionById(file_count, col("file_no").cast("int"))
        .sortWithinPartitions(period_col, "is_record")
        .select(period_col, "line")
    )

    exports = OutputFolders(df.sparkSession, base_dir)
    output = exports.begin()
    lines_df.write.partitionBy(period_col).option("maxRecordsPerFile", 0).text(
        output.path
    )
    exports.finish(output)
    return output.path


def read_export(spark: SparkSession, spec: TableSpec, base_dir: str) -> DataFrame:
    """Read the latest committed export under ``base_dir``."""
    latest_export = OutputFolders(spark, base_dir).newest()
    if latest_export is None:
        raise FileNotFoundError(f"There is no finished export under {base_dir}")
    return spark.read.csv(
        latest_export.path,
        schema=spec.schema,
        header=True,
        escape='"',
        # With the default value, the parser drops a NUL character adjacent to a quote.
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep="\n",
        # Use a sentinel that matches no value, so an empty field parses as null and "" as an empty string.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def _encode_field(value: Column, data_type: str) -> Column:
    return (
        csv_encode(value)
        if data_type == "string"
        else coalesce(value.cast("string"), lit(""))
    )
