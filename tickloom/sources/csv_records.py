"""Parse staged CSV files and validate each record against its table spec.

Line 1 is a header and every later non-empty line is a record. A field either contains no comma or double quote, or
is fully enclosed in double quotes with inner quotes doubled. Unquoted empty fields and unquoted ``\\N`` are null.
Whitespace is not trimmed.

Spark's CSV reader accepts malformed quoting and cannot distinguish a quoted ``\\N`` from a null, or an omitted field
from an empty one. Loads depend on all three checks, so fields are split with column expressions instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tickloom.functions.dates import parse_strict_date, parse_strict_timestamp
from tickloom.functions.evaluation import evaluate_once
from tickloom.functions.numbers import content_digest, is_finite
from tickloom.functions.text import csv_decode
from tickloom.operators.joins import join_lookup
from tickloom.runtime import materialize
from tickloom.tables import SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from tickloom.warehouse import TableSpec

# Maps a file name to the table spec its fields follow. The spec's short name is the ``target_table``.
FileFormats = Mapping[str, TableSpec]
SESSION_FILES: FileFormats = {
    f"{spec.short_name}.csv": spec for spec in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP)
}
FILE_IDENTITY = ("file_path", "digest")
DELIVERY_ORDER = ("modified_at", "file_id")
# Rejection reasons other than a column name.
GENERAL_REASONS = ("quoting", "field_count", "too_long")

FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
NUMBER_PATTERNS = {
    **dict.fromkeys(
        ["tinyint", "smallint", "int", "integer", "bigint", "long"], r"-?[0-9]+"
    ),
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    **dict.fromkeys(["float", "double"], r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"),
}


def target_table(path: Column | str, formats: FileFormats = SESSION_FILES) -> Column:
    """Return the target table for a path's file name, or null if the name is not recognized."""
    prefixed_path = concat(lit("/"), path)
    return coalesce(
        *[
            when(prefixed_path.endswith(f"/{name}"), spec.short_name)
            for name, spec in formats.items()
        ]
    )


def parse_records(lines: DataFrame, formats: FileFormats = SESSION_FILES) -> DataFrame:
    """Add ``target_table``, ``is_record``, the typed ``record`` and, for a bad record, its rejection ``reason``.

    ``record`` has one struct per table, and only the target table's is populated. The reason is ``quoting``,
    ``field_count``, or else the first field error from left to right: ``too_long``, or the name of a column that
    cannot be parsed or is required but null.
    """
    line = col("line")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )
    routed = lines.withColumn("target_table", target_table("file_path", formats))
    tokenized = routed.withColumn(
        "fields", evaluate_once(transform(fields, csv_decode))
    )

    specs = {spec.short_name: spec for spec in formats.values()}
    target = col("target_table")
    records = [
        when(target == table, _build_typed_record(spec)).alias(table)
        for table, spec in specs.items()
    ]
    reason = coalesce(
        *[
            when(target == table, _rejection_reason(spec))
            for table, spec in specs.items()
        ]
    )
    is_record = target.isNotNull() & (col("line_no") > 1) & (line != "")
    parsed = tokenized.withColumn("record", evaluate_once(struct(*records)))
    return parsed.withColumns(
        {"is_record": is_record, "reason": when(is_record, reason)}
    ).drop("fields")


def record_field(name: str, formats: FileFormats = SESSION_FILES) -> Column:
    """Extract a field from the parsed records, coalescing across the tables that define it."""
    tables = [spec.short_name for spec in formats.values() if name in spec.columns]
    return coalesce(*[col("record")[table][name] for table in tables]).alias(name)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return each rejected record's file id, line number, reason and raw text."""
    rejected = records.filter(col("reason").isNotNull())
    return rejected.select(
        "file_id", "line_no", "reason", col("line").alias("raw_line")
    )


def summarize_files(
    records: DataFrame, formats: FileFormats = SESSION_FILES
) -> DataFrame:
    """Return each file's content ``digest``, record counts, and the line number and reason of its first bad record."""
    bad_line_no = when(col("reason").isNotNull(), col("line_no"))
    # Aggregating a string would make each task sort all its lines, so encode the reason as its position in this list.
    reasons = lit(
        [
            *GENERAL_REASONS,
            *[name for spec in formats.values() for name in spec.columns],
        ]
    )
    reason_code = array_position(reasons, col("reason")).cast("int")
    return records.groupBy("file_id", "file_path", "modified_at", "target_table").agg(
        content_digest("line_no", "line", "ending").alias("digest"),
        count_if("is_record").alias("records"),
        count("reason").alias("bad_records"),
        F.min(bad_line_no).alias("first_bad_line"),
        element_at(reasons, min_by(reason_code, bad_line_no)).alias("first_reason"),
    )


def new_file_outcome() -> Column:
    """Return the load outcome of a new file from its summary. A single bad record rejects the whole file."""
    return when(col("bad_records") > 0, "refused").otherwise("loaded")


def classify_files(files: DataFrame) -> DataFrame:
    """Assign each summarized file an ``outcome``: ignored, skipped (duplicates an earlier file), refused or loaded."""
    files = materialize(files)
    first_deliveries = files.groupBy(*FILE_IDENTITY).agg(
        F.min(struct(*DELIVERY_ORDER))["file_id"].alias("first_id")
    )
    outcome = (
        when(col("target_table").isNull(), "ignored")
        .when(col("file_id") != col("first_id"), "skipped")
        .otherwise(new_file_outcome())
    )
    was_read = outcome.isin("refused", "loaded")
    return join_lookup(files, first_deliveries, FILE_IDENTITY).select(
        "file_id",
        "target_table",
        outcome.alias("outcome"),
        when(was_read, col("records")).alias("records"),
        when(was_read, col("bad_records")).alias("bad_records"),
        when(outcome == "loaded", col("records")).otherwise(0).alias("rows_loaded"),
    )


def _build_typed_record(spec: TableSpec) -> Column:
    return struct(
        *[
            _parse_field(_extract_field_text(spec, name), data_type).alias(name)
            for name, data_type in spec.columns.items()
        ]
    )


def _parse_field(text: Column, data_type: str) -> Column:
    """Strictly parse a field as ``data_type``, returning null if it is malformed or out of range."""
    match data_type.partition("(")[0]:
        case "string":
            return text
        case "date":
            return parse_strict_date(text)
        case "timestamp_ntz":
            return parse_strict_timestamp(text)
        case base_type if base_type in NUMBER_PATTERNS:
            number = text.try_cast(data_type)
            return when(
                text.rlike(rf"\A{NUMBER_PATTERNS[base_type]}\z")
                & is_finite(number.cast("double")),
                number,
            )
    raise ValueError(f"A staged file cannot hold a column of type {data_type}")


def _extract_field_text(spec: TableSpec, name: str) -> Column:
    """Return the field at a column's position, or the column's default if the record has too few fields."""
    index = list(spec.columns).index(name)
    return when(array_size("fields") > index, get("fields", index)).otherwise(
        spec.defaults.get(name)
    )


def _rejection_reason(spec: TableSpec) -> Column:
    """Return the reason a typed record fails validation against ``spec``, or null if it is valid."""
    min_fields = max(
        (
            position
            for position, name in enumerate(spec.columns, 1)
            if name not in spec.defaults
        ),
        default=1,
    )
    reason = when(col("fields").isNull(), "quoting")
    reason = reason.when(
        ~array_size("fields").between(min_fields, len(spec.columns)), "field_count"
    )
    for name, data_type in spec.columns.items():
        value = col("record")[spec.short_name][name]
        if name in spec.required:
            reason = reason.when(value.isNull(), name)
        elif data_type != "string":
            reason = reason.when(
                value.isNull() & _extract_field_text(spec, name).isNotNull(), name
            )
        if name in spec.max_lengths:
            reason = reason.when(length(value) > spec.max_lengths[name], "too_long")
    return reason
