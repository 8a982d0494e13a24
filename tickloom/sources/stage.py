"""Staging area for CSV files awaiting load, stored either in a folder or as rows of a deliveries table.

Both sources are read into the same schema of numbered lines: ``file_id``, ``file_path``, ``modified_at``, ``line_no``,
``line`` and the line's ``ending``. :mod:`tickloom.sources.csv_records` parses these lines into records.
"""

import math
import re
import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_files
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    split,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from tickloom.operators.changes import stack
from tickloom.operators.ordered import running_window
from tickloom.operators.ranking import last_per_key
from tickloom.runtime import (
    broadcast_if_small,
    materialize,
    repartition_if_small,
    write_and_reread,
)
from tickloom.sources.csv_records import SESSION_FILES
from tickloom.warehouse.folders import FileSystem, literal_path

BYTE_ORDER_MARK = "\ufeff"
LARGE_DELIVERY_BYTES = 4 * 1024 * 1024
# One task reads at most 16 MB of small files, an eighth of Spark's default partition size.
SMALL_FILE_BYTES = 128 * 1024
SMALL_FILES_PER_TASK = 128
# Subfolder of the stage that holds the source metadata of unpacked deliveries.
ORIGINS_FOLDER = "origins.parquet"
ORIGINS_SCHEMA = "place string, file_path string, modified_at timestamp_ntz"
LISTING_SCHEMA = pa.schema(
    {"location": pa.string(), "size": pa.int64(), "millis": pa.int64()}
)


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode file contents stored in a table into one row per line. Null contents produce one null line.

    The lines of large deliveries are repartitioned so that they are parsed in parallel.
    """
    is_large = coalesce(octet_length("csv_text") > LARGE_DELIVERY_BYTES, lit(False))
    small_file_lines = repartition_if_small(
        _split_texts(deliveries.filter(~is_large)), "file_id", "line_no"
    )
    large_file_lines = _split_texts(deliveries.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    return _split_line_endings(small_file_lines.union(large_file_lines))


def read_folder_lines(
    spark: SparkSession,
    folder: str,
    known_files: DataFrame | None = None,
    file_names: Collection[str] = SESSION_FILES,
) -> DataFrame:
    """Recursively read the lines of the named files under ``folder``, including folders Spark treats as hidden.

    A ``file_id`` identifies one version of a file by its location, size and modification time. Versions in
    ``known_files`` are skipped, so the cost scales with new data rather than with the size of the stage.

    Large files are split across tasks. Line numbers come from cumulative per-block line counts, so no task
    ever holds a whole file. The lines are snapshotted once, because a file may be overwritten at any time.
    The result also includes ``file_name``; filtering on it reads only the matching part of the snapshot.
    """
    if hidden_names := [name for name in file_names if name.startswith(("_", "."))]:
        raise ValueError(
            f"Spark reads no file whose own name starts with '_' or a dot: {hidden_names}"
        )
    files = _list_files(spark, folder, file_names)
    if known_files is not None:
        files = files.join(known_files, "file_id", "left_anti")
    # Collect the listing to the driver, since Spark's reader needs the full list of paths anyway.
    files_to_read = files.toArrow()
    segments = write_and_reread(
        stack(
            _read_packed_segments(spark, files_to_read, name)
            for name in set(file_names)
        )
    )
    location = regexp_replace(
        url_decode(replace("address", lit("+"), lit("%2B"))), r"\A(\w+):///", "$1:/"
    )
    block_offsets = _compute_block_offsets(segments).withColumn("location", location)
    blocks_with_metadata = block_offsets.join(
        spark.createDataFrame(files_to_read, files.schema).drop("size"),
        "location",
        "left",
    )
    unlisted_file_error = raise_error(
        format_string("%s was read under a name that the listing lacks", "address")
    )
    blocks = materialize(
        blocks_with_metadata.withColumn(
            "file_id", coalesce("file_id", unlisted_file_error)
        )
    )
    segments_with_offsets = segments.join(
        broadcast_if_small(blocks), ["address", "block"]
    )
    line_no = col("serial") + col("offset")
    text = concat(
        when(col("has_mark") & (line_no == 1), BYTE_ORDER_MARK).otherwise(""), "text"
    )
    has_line_feed = line_no <= col("ended_lines")
    return _split_line_endings(
        segments_with_offsets.withColumns(
            {"line_no": line_no, "text": text, "ended": has_line_feed}
        ),
        "file_name",
    )


def unpack_deliveries(
    deliveries: DataFrame, folder: str, file_names: Collection[str] = SESSION_FILES
) -> None:
    """Write the files in a deliveries table to a stage folder from the executors.

    A table can hold several versions of one path, so each goes into a folder named by a hash of its path and contents.
    Identical deliveries map to one file, making task retries and reruns idempotent. Each delivery's original path
    and modification time are recorded in the stage and returned by :func:`read_folder_lines`.
    """
    fs = FileSystem(deliveries.sparkSession, folder)
    fs.make_folder(folder)
    location = re.sub(r"\As3[an]:", "s3:", fs.absolute(folder)).removeprefix("file:")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = arrow_files.FileSystem.from_uri(location)
        for batch in batches:
            for relative_path, text in zip(batch["place"].to_pylist(), batch["text"]):
                if not arrow_fs.get_file_info(f"{root}/{relative_path}").is_file:
                    arrow_fs.create_dir(f"{root}/{relative_path.partition('/')[0]}")
                    # Readers match only the final name, so they never see a partially written file.
                    temp_path = f"{root}/{relative_path}.{uuid.uuid4().hex}"
                    with arrow_fs.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    arrow_fs.move(temp_path, f"{root}/{relative_path}")
            yield batch.drop_columns("text")

    text = coalesce("csv_text", lit(""))
    name = substring_index("file_path", "/", -1)
    relative_path = concat_ws(
        "/", left(sha2(concat(sha2("file_path", 256), text), 256), lit(32)), name
    )
    versions = repartition_if_small(deliveries, "file_id").filter(
        name.isin(*file_names)
    )
    files_to_write = versions.select(
        relative_path.alias("place"), "file_path", "modified_at", text.alias("text")
    )
    origins = files_to_write.mapInArrow(write_partition, ORIGINS_SCHEMA)
    if (existing_origins := _read_origins(deliveries.sparkSession, folder)) is not None:
        origins = origins.join(existing_origins, origins.columns, "left_anti")
    origins.write.mode("append").parquet(f"{folder}/{ORIGINS_FOLDER}")


def _split_texts(deliveries: DataFrame) -> DataFrame:
    split_files = deliveries.select(
        "file_id", "file_path", "modified_at", split("csv_text", "\n").alias("pieces")
    )
    segments = split_files.withColumn("piece_count", array_size("pieces")).select(
        "file_id",
        "file_path",
        "modified_at",
        "piece_count",
        posexplode_outer("pieces").alias("index", "text"),
    )
    line_no = coalesce("index", lit(0)).cast("bigint") + 1
    return segments.withColumns(
        {"line_no": line_no, "ended": line_no < col("piece_count")}
    )


def _list_files(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> DataFrame:
    """List each file's ``location``, ``size`` and ``file_id``, with the ``file_path`` and ``modified_at`` to report."""
    listing = [
        dict(zip(LISTING_SCHEMA.names, file))
        for file in FileSystem(spark, folder).find(folder, file_names)
    ]
    files = spark.createDataFrame(pa.Table.from_pylist(listing, LISTING_SCHEMA))
    path = col("location")
    modified_at = expr("TIMESTAMP_NTZ '1970-01-01' + millis * INTERVAL 1 MILLISECOND")
    if (origins := _read_origins(spark, folder)) is not None:
        latest_origins = last_per_key(origins, ["place"], ["modified_at"])
        files = files.join(
            latest_origins, substring_index("location", "/", -2) == col("place"), "left"
        )
        path = coalesce("file_path", path)
        modified_at = coalesce("modified_at", modified_at)
    file_id = xxhash64(*LISTING_SCHEMA.names).alias("file_id")
    return files.select(
        "location",
        "size",
        file_id,
        path.alias("file_path"),
        modified_at.alias("modified_at"),
    )


def _read_origins(spark: SparkSession, folder: str) -> DataFrame | None:
    path = f"{folder}/{ORIGINS_FOLDER}"
    if not FileSystem(spark, path).exists(path):
        return None
    return spark.read.schema(ORIGINS_SCHEMA).parquet(literal_path(path))


def _read_packed_segments(spark: SparkSession, files: pa.Table, name: str) -> DataFrame:
    """Read the segments of the listed files called ``name``, coalescing small files into fewer partitions.

    Spark assigns every file an open cost of several megabytes. Without coalescing, small files would be copied into
    so many part files that task startup would dominate later scans. Larger files keep Spark's default partitioning.
    """
    matching_files = files.filter(pc.ends_with(files["location"], f"/{name}"))
    is_small = pc.field("size") <= SMALL_FILE_BYTES
    small_files = matching_files.filter(is_small)
    large_files = matching_files.filter(~is_small)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(len(small_files) / SMALL_FILES_PER_TASK),
    )
    return (
        _read_segments(spark, small_files)
        .coalesce(num_partitions)
        .union(_read_segments(spark, large_files))
        .withColumn("file_name", lit(name))
    )


def _read_segments(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Read each LF-delimited ``text`` segment with its file, block and a ``serial`` that increments in the block."""
    paths = [literal_path(location) for location in files["location"].to_pylist()]
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("address"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("text"),
    )


def _compute_block_offsets(segments: DataFrame) -> DataFrame:
    """Compute each block's offset from ``serial`` to line number, and its file's count of LF-terminated lines."""
    blocks = segments.groupBy("address", "file_size", "block").agg(
        F.min("serial").alias("first_serial"),
        count("*").alias("lines"),
        F.sum(octet_length("text") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("address")
    preceding_lines = F.sum("lines").over(
        running_window(file_window.orderBy("block"))
    ) - col("lines")
    # The byte count assumes one line feed per line, so it is one too high if the last line is unterminated.
    # It also excludes any byte order mark, which the reader silently strips.
    size_diff = F.sum("bytes").over(file_window) - col("file_size")
    unterminated_lines = size_diff.isin(1, 1 - len(BYTE_ORDER_MARK.encode())).cast(
        "int"
    )
    return blocks.select(
        "address",
        "block",
        (preceding_lines + 1 - col("first_serial")).alias("offset"),
        (F.sum("lines").over(file_window) - unterminated_lines).alias("ended_lines"),
        (size_diff < 0).alias("has_mark"),
    )


def _split_line_endings(segments: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Split each LF-delimited segment into its ``line`` and its ``ending``."""
    text = col("text")
    is_crlf = col("ended") & text.endswith("\r")
    return segments.select(
        "file_id",
        "file_path",
        "modified_at",
        "line_no",
        when(is_crlf, left(text, length(text) - 1)).otherwise(text).alias("line"),
        when(is_crlf, "\r\n")
        .when(col("ended"), "\n")
        .when(text.isNotNull(), "")
        .alias("ending"),
        *passthrough_columns,
    )
