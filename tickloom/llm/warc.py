"""Read and write sharded, compressed WARC archives. The output bytes depend only on the pages and the parameters.

Records are sorted by URL and partitioned into evenly sized ranges. The bounds come from exact running totals rather
than sampling, so neither input partitioning nor retries can move a record. One task writes each range, rolling over
to a new file whenever the compressed size would exceed a limit. Payloads are shuffled once, for this sort. Identical
rows share a sort key, so duplicates that would overflow a range are replaced by numbered *chunks*, which can be
assigned to different ranges.

Each file is written under a temporary name and renamed on completion. The manifest, which lists the files and their
digests, is committed the same way, and readers open only the files it lists. Archive commits are therefore atomic,
and task retries are idempotent.

The folder can be on any filesystem supported by both Spark and ``pyarrow.fs``, such as a shared mount, HDFS or S3.
"""

import hashlib
import io
import math
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.ranges import with_exclusive_running_sum
from tickloom.llm.texts import SLICE_SIZE, iter_bounded_slices, sliced_udf
from tickloom.llm.warc_records import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    Capture,
    CorruptArchiveError,
    parse_records,
    build_response_record,
    build_revisit_record,
)
from tickloom.operators.joins import join_lookup
from tickloom.runtime import write_and_reread
from tickloom.warehouse.folders import FileSystem

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, shard int, records bigint, bytes bigint, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, date string, "
    "original_record_id string, payload_bytes bigint, payload_digest string, payload binary"
)
HEADER_BYTES = 512
GZIP_FORMAT = 31


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication and compression settings for an archive.

    ``shard_bytes`` is the target uncompressed shard size, increased if needed to stay within ``max_shards``.
    ``file_bytes`` caps the compressed file size, unless a single record exceeds it. Identical payloads of at least
    ``min_revisit_bytes`` are stored once. Pages have no capture timestamp, so all records use ``date``.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 50_000
    file_bytes: int = 128 << 20
    min_revisit_bytes: int = 100
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row to ``folder`` and return the manifest. A committed archive is never overwritten.

    Payloads of at least ``layout.min_revisit_bytes`` are deduplicated: the row with the lowest integer id (nulls
    last) becomes the response, and all others, including duplicates of that row, become revisits of it. A null
    payload is written as empty, a null or empty URL as ``about:blank``, and a null id is omitted from its record.
    Empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    folder = fs.absolute(folder)
    if fs.exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"There is already an archive in {folder}.")

    records = _with_record_keys(pages, id_column, url_column, payload_column)
    index = write_and_reread(
        records.groupBy("order", "capture", "digest", "size").count()
    )
    total_bytes = index.agg(F.sum(_record_bytes() * col("count"))).first()[0] or 0
    range_bytes = max(layout.shard_bytes, math.ceil(total_bytes / layout.max_shards))
    index = _split_oversized_entries(index, range_bytes)
    bounds = _compute_range_bounds(index, range_bytes)
    # Each revisit lookup row sorts just before its records, which avoids a join against the payloads.
    rows = _with_duplicate_chunks(records, index, layout).unionByName(
        _build_revisit_lookup(index, layout), allowMissingColumns=True
    )
    sharded = rows.withColumn(
        "shard", _range_partition_id(spark, bounds)
    ).repartitionById(len(bounds) + 1, "shard")
    sorted_df = sharded.sortWithinPartitions("order", col("original").isNull())

    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(_iter_rows(batches), itemgetter("shard")):
            for file_number, members in groupby(
                _assign_file_numbers(
                    _iter_gzip_members(shard_rows, layout), layout.file_bytes
                ),
                itemgetter(0),
            ):
                yield pa.RecordBatch.from_pylist(
                    [_write_file(folder, shard, file_number, members)], schema
                )

    temp_path = f"{folder}/{MANIFEST}-{uuid.uuid4().hex}.tmp"
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(temp_path)
    fs.rename(temp_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """One row per record of a committed archive. Files are streamed; one that is cut off or altered fails the job.

    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) are measured on the stored payload. They are null for
    revisits, which :func:`resolve_revisits` fills in. ``with_payloads=False`` leaves the payloads in the tasks.
    """
    folder = FileSystem(spark, folder).absolute(folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(folder, entry):
                buffer.append(record if with_payloads else record | {"payload": None})
                buffered_bytes += HEADER_BYTES + len(buffer[-1]["payload"] or b"")
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder)
    last_shard = manifest.agg(F.max("shard")).first()[0] or 0
    records = manifest.repartitionById(last_shard + 1, "shard").mapInArrow(
        read_files, RECORD_SCHEMA
    )
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's page id as ``refers_to``."""
    records = write_and_reread(records)
    payload_columns = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    originals = records.where(col("record_type") == RESPONSE).select(
        col("record_id").alias("original_record_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    is_revisit = col("record_type") == REVISIT
    resolved = join_lookup(
        records.where(is_revisit).drop(*payload_columns),
        originals,
        ["original_record_id"],
        "left",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _with_record_keys(
    pages: DataFrame, id_column: str, url_column: str, payload_column: str
) -> DataFrame:
    """Return each row's payload with its ``capture`` struct (which sorts by id) and the archive sort key ``order``."""
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    normalized = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        coalesce(make_valid_utf8(url_column), lit("")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    hashed = normalized.withColumn(
        "name", md5(to_json(struct("page_id", "url", "digest")))
    )
    return hashed.select(
        concat_ws("\0", "url", "name").alias("order"),
        struct(
            col("page_id").isNull().alias("unnamed"), "page_id", "name", "url"
        ).alias("capture"),
        "digest",
        octet_length("payload").cast("bigint").alias("size"),
        "payload",
    )


def _record_bytes() -> Column:
    return col("size") + HEADER_BYTES


def _split_oversized_entries(index: DataFrame, range_bytes: int) -> DataFrame:
    """Split entries whose duplicates overflow a range into chunks that fit. Only chunks have a ``first_repeat``."""
    count = col("count")
    first_repeat = col("first_repeat")
    chunk_size = greatest(floor(range_bytes / _record_bytes()), lit(1))
    chunk_starts = when(count > chunk_size, sequence(lit(0), count - 1, chunk_size))
    return index.withColumn("first_repeat", explode_outer(chunk_starts)).withColumns(
        {
            "order": concat_ws("\0", "order", lpad(F.hex(first_repeat), 16, "0")),
            "count": least(chunk_size, count - zeroifnull(first_repeat)),
        }
    )


def _with_duplicate_chunks(
    records: DataFrame, index: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Replace oversized groups of duplicate records with their chunks. Revisit-only chunks need no payload."""
    chunks = index.where(col("first_repeat").isNotNull())
    if chunks.isEmpty():
        return records
    # Safe to broadcast: each of these groups overflows a range, so there are fewer than ``max_shards`` of them.
    chunked_names = broadcast(chunks.where("first_repeat = 0").select("capture.name"))
    same_name = col("capture.name") == col("name")
    payloads = (
        records.join(chunked_names, same_name)
        .groupBy("name")
        .agg(any_value("payload").alias("payload"))
    )
    keep_payload = (col("first_repeat") == 0) | (col("size") < layout.min_revisit_bytes)
    joined = (
        chunks.join(payloads, same_name)
        .withColumn("payload", when(keep_payload, col("payload")))
        .drop("name")
    )
    return records.join(chunked_names, same_name, "left_anti").unionByName(
        joined, allowMissingColumns=True
    )


def _build_revisit_lookup(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each record with a deduplicated payload to the ``original`` capture that stores the payload."""
    eligible = index.where(col("size") >= layout.min_revisit_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min("capture").alias("original"), F.sum("count").alias("copies")
    )
    return join_lookup(eligible, originals.where("copies > 1"), ["digest"]).select(
        "order", "original"
    )


def _compute_range_bounds(index: DataFrame, range_bytes: int) -> list[str]:
    """Return the lower bound of every range except the first. There are fewer than ``max_shards`` bounds."""
    weighted = index.select("order", (_record_bytes() * col("count")).alias("weight"))
    offsets = with_exclusive_running_sum(
        weighted, [], ["order"], col("weight"), "offset"
    )
    starts = offsets.groupBy(floor(col("offset") / range_bytes)).agg(
        F.min("order").alias("start")
    )
    return sorted(row.start for row in starts.collect())[1:]


def _range_partition_id(spark: SparkSession, bounds: list[str]) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast(bounds)

    def find_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(broadcast_bounds.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    return sliced_udf(find_partition_ids, "int")("order")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["payload"]):
            yield from batch[row_slice].to_pylist()


def _iter_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and gzip member of each record. One member per record lets other readers seek to any record."""

    def build_capture(fields: dict, repeat: int = 0) -> Capture:
        name = (
            hashlib.sha256(f"{fields['name']}/{repeat}".encode()).hexdigest()
            if repeat
            else fields["name"]
        )
        return Capture(name, fields["page_id"], fields["url"], layout.date)

    for row, repeat, original in _expand_repeats(rows):
        capture = build_capture(row["capture"], repeat)
        if original is None or original["name"] == capture.name:
            record = build_response_record(capture, row["payload"], row["digest"])
        else:
            record = build_revisit_record(
                capture, build_capture(original), row["size"], row["digest"]
            )
        yield capture.url, zlib.compress(record, layout.compression_level, GZIP_FORMAT)


def _expand_repeats(rows: Iterable[dict]) -> Iterator[tuple[dict, int, dict | None]]:
    """Yield each output record's row, repeat index and original capture (from the revisit lookup row, if any)."""
    for _, group in groupby(rows, itemgetter("order")):
        original, next_repeat = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
            elif (first_repeat := row.get("first_repeat")) is not None:
                for repeat in range(first_repeat, first_repeat + row["count"]):
                    yield row, repeat, original
            else:
                yield row, next_repeat, original
                next_repeat += 1


def _assign_file_numbers(
    members: Iterable[tuple[str, bytes]], max_file_bytes: int
) -> Iterator[tuple[int, str, bytes]]:
    """Tag each member with its output file number, rolling over when a file would exceed ``max_file_bytes``."""
    file_number = file_size = 0
    for url, member in members:
        if file_size and file_size + len(member) > max_file_bytes:
            file_number, file_size = file_number + 1, 0
        file_size += len(member)
        yield file_number, url, member


def _write_file(
    folder: str, shard: int, file_number: int, members: Iterable[tuple[int, str, bytes]]
) -> dict:
    """Write and commit one file, and return its manifest entry.

    The file name includes a digest prefix, so the rename can only overwrite a file with identical content.
    """
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/{uuid.uuid4().hex}.tmp"
    digest = hashlib.sha256()
    entry = {"shard": shard, "records": 0, "bytes": 0}
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_SIZE
    ) as stream:
        for _, url, member in members:
            stream.write(member)
            digest.update(member)
            entry.setdefault("first_url", url)
            entry.update(
                last_url=url,
                records=entry["records"] + 1,
                bytes=entry["bytes"] + len(member),
            )
    file_name = f"{shard:05d}-{file_number:05d}-{digest.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{path}/{file_name}")
    return entry | {"file": file_name, "sha256": digest.hexdigest()}


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, path = _resolve_filesystem(f"{folder}/{entry['file']}")
    record_count = 0
    with io.BufferedReader(
        fs.open_input_stream(path, compression="gzip"), SLICE_SIZE
    ) as stream:
        for headers, payload in parse_records(stream):
            record_count += 1
            has_payload, page_id = headers["warc-type"] != REVISIT, headers.get(
                PAGE_ID_FIELD.lower()
            )
            yield {
                "file": entry["file"],
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "page_id": None if page_id is None else int(page_id),
                "url": headers.get("warc-target-uri"),
                "date": headers["warc-date"],
                "original_record_id": headers.get("warc-refers-to"),
                "payload_bytes": len(payload) if has_payload else None,
                "payload_digest": (
                    hashlib.sha256(payload).hexdigest() if has_payload else None
                ),
                "payload": payload if has_payload else None,
            }
    if (record_count, fs.get_file_info(path).size) != (
        entry["records"],
        entry["bytes"],
    ):
        raise CorruptArchiveError(
            f"{entry['file']} does not have the records and bytes that the manifest lists."
        )


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI, which leaves special characters unescaped."""
    if location.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), location.removeprefix("file:")
    root, path = re.fullmatch(
        r"(\w+://[^/]*)(.*)", re.sub(r"^s3a:", "s3:", location)
    ).groups()
    fs, base_path = pyarrow.fs.FileSystem.from_uri(root)
    return fs, base_path.rstrip("/") + path
