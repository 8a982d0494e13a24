"""Parse and validate the daily-series JSON documents returned by the quote service.

Each response is decoded, truncated and validated within its own row, so no shuffle is needed and a malformed body
never fails a job. Decoding is stricter than ``from_json`` alone: trailing text invalidates the document, JSON numbers
are rejected as prices, and a duplicate key keeps its first position and its last value.

The steps are :func:`decode_documents`, :func:`validate_entries` and :func:`explode_bars`.
"""

import re
from collections.abc import Iterable
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    greatest,
    lit,
    map_entries,
    map_keys,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType

from tickloom.functions.dates import parse_strict_date
from tickloom.functions.evaluation import bind_once, evaluate_once
from tickloom.functions.numbers import all_of
from tickloom.tables import MEASURE_COLUMNS, PRICE_COLUMNS

# The service's JSON keys for the series and for the five fields of an entry.
SERIES_MEMBER = "Time Series (Daily)"
ENTRY_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

PRICE_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"
VOLUME_PATTERN = r"-?[0-9]++"
# Up to 18 digits always fit in a 64-bit integer.
SHORT_VOLUME_PATTERN = r"-?[0-9]{1,18}+"

ENTRY_LIMIT = 90
RESPONSE_ORDER = ("fetched_at", "response_id")
ENTRY_SCHEMA = ", ".join(f"`{name}` variant" for name in ENTRY_FIELDS)
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

KeepMode = Literal["all", "head", "tail", "latest"]


def decode_documents(responses: DataFrame) -> DataFrame:
    """Decode each response into ``entries`` (key and raw JSON, in document order) or a ``fault`` code.

    ``fault`` is ``bad_status``, ``bad_json`` or ``no_series``, or null for a valid response.
    """
    is_status_ok = col("http_status").eqNullSafe(200)
    bodies = responses.withColumns(
        {"answered": is_status_ok, "body": when(is_status_ok, col("body"))}
    )
    with_sentinel = bodies.withColumn("seal", xxhash64("body").cast("string"))
    # A string can only embed an entry's fields by escaping quotes, so bodies without a backslash need no prefixing.
    raw_body = col("body")
    prefixed_body = _prefix_string_values(col("body"))
    parsed_as_map = _parse_body(
        when(raw_body.contains("\\"), prefixed_body).otherwise(raw_body),
        "map<string,string>",
    )
    parsed = with_sentinel.withColumn("as_map", evaluate_once(parsed_as_map))
    # If the map parse fails, reparse accepting any value to distinguish malformed JSON from a schema mismatch.
    parsed = parsed.withColumn(
        "as_text",
        when(col("as_map.unread").isNotNull(), _parse_body(prefixed_body, "string")),
    )

    series = _extract_series("as_map")
    is_json = _is_fully_parsed("as_map") | _is_fully_parsed("as_text")
    is_object = series.isNotNull() & (
        _is_fully_parsed("as_map") | _extract_series("as_text").startswith("{")
    )
    fault = (
        when(~col("answered"), "bad_status")
        .when(~is_json, "bad_json")
        .when(~coalesce(is_object, lit(False)), "no_series")
    )
    passthrough_columns = responses.drop("http_status", "body").columns
    classified = parsed.select(
        *passthrough_columns, fault.alias("fault"), series.alias("series")
    )
    entries = when(col("fault").isNull(), _deduplicate_entries(col("series")))
    return classified.select(*passthrough_columns, "fault", entries.alias("entries"))


def validate_entries(
    documents: DataFrame, keep: KeepMode = "all", limit: int = ENTRY_LIMIT
) -> DataFrame:
    """Record the original ``entry_count``, then select the ``entries`` to keep and validate their fields.

    ``keep`` selects the first (``head``) or last (``tail``) ``limit`` entries in document order, or the ``latest`` by
    date. Use :func:`is_well_formed` and :func:`prices_in_range` to check the resulting entries.
    """
    validated = transform(_select_entries(col("entries"), keep, limit), _validate_entry)
    return documents.withColumn("entry_count", array_size("entries")).withColumn(
        "entries", evaluate_once(validated)
    )


def is_well_formed(entry: Column) -> Column:
    """Return whether a validated entry has a valid date and five valid fields."""
    return entry["trade_date"].isNotNull() & entry["all_valid"]


def first_malformed_position(entries: Column | str) -> Column:
    """Return the 1-based position of the first malformed entry in the validated ``entries``, or null if none."""
    return nullif(
        array_position(transform(entries, is_well_formed), False), lit(0)
    ).cast("int")


def prices_in_range(entry: Column, decimal_type: str) -> Column:
    """Return whether the prices of a well-formed entry are within the range of ``decimal_type``."""
    decimal = DataType.fromDDL(decimal_type)
    may_overflow = entry["fields"].rlike(
        f':"-?[0-9]{{{decimal.precision - decimal.scale}}}[^"]*+",'
    )

    def all_in_range(tokens: Column) -> Column:
        return all_of(
            _extract_measure(tokens, name, decimal_type).isNotNull()
            for name in PRICE_COLUMNS
        )

    return ~may_overflow | bind_once(split(entry["fields"], '"'), all_in_range)


def explode_bars(
    validated: DataFrame, price_type: str = "double", keep_empty: bool = False
) -> DataFrame:
    """Explode validated entries into typed rows with a 1-based ``entry_no``, keeping the other response columns.

    A measure is null if its field is invalid, or if it is a price that overflows ``price_type``. With
    ``keep_empty``, a response without entries produces one row with null entry values.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    passthrough_columns = validated.drop("entries").columns
    entries = validated.select(
        *passthrough_columns, explode_fn("entries").alias("index", "entry")
    )
    return entries.withColumn("pieces", split("entry.fields", '"')).select(
        *passthrough_columns,
        (col("index") + 1).alias("entry_no"),
        "entry.date_text",
        "entry.trade_date",
        *[
            _extract_measure(col("pieces"), name, price_type).alias(name)
            for name in MEASURE_COLUMNS
        ],
        is_well_formed(col("entry")).alias("well_formed"),
    )


def _prefix_string_values(body: Column) -> Column:
    """Prefix each JSON string value with a colon, unless it starts like a number and may be a measure.

    Members are read as raw JSON, so a string containing an object would otherwise be mistaken for that object.
    The regex consumes every string in order, so an embedded quote is never treated as the start of another string.
    """
    string_tail = r'(?:[^"\\]++|\\.)*+"?'
    numeric_start = r"[-0-9]|\\u00(?:2[dD]|3[0-9])"
    return regexp_replace(
        body,
        rf'(:)(\s*+")(?!{numeric_start})({string_tail})|("{string_tail})',
        "$1$2$1$3$4",
    )


def _parse_body(body: Column, series_type: str) -> Column:
    """Parse ``body`` followed by the ``seal`` sentinel, which is recovered only if the body is a single JSON value."""
    wrapped_json = concat(lit('{"parts":['), body, lit(',{"seal":'), "seal", lit("}]}"))
    schema = f"parts array<struct<`{SERIES_MEMBER}`: {series_type}, seal: string>>, unread string"
    return from_json(wrapped_json, schema, STRICT_JSON)


def _is_fully_parsed(parsed_column: str) -> Column:
    parts = col(f"{parsed_column}.parts")
    sentinel_matches = (
        (array_size(parts) == 2)
        & get(parts, 0).isNotNull()
        & (get(parts, 1)["seal"] == col("seal"))
    )
    return coalesce(
        col(f"{parsed_column}.unread").isNull() & sentinel_matches, lit(False)
    )


def _extract_series(parsed_column: str) -> Column:
    return get(f"{parsed_column}.parts", 0)[SERIES_MEMBER]


def _deduplicate_entries(series: Column) -> Column:
    """Deduplicate entries in document order. ``from_json`` keeps duplicate keys, which are rare and cost two sorts."""
    keys = map_keys(series)
    entries = map_entries(series)
    key_positions = transform(
        entries,
        lambda entry, position: struct(
            entry["key"].alias("key"), position.alias("place")
        ),
    )
    deduplicated = bind_once(
        entries,
        lambda bound_entries: bind_once(
            sort_array(key_positions), partial(_merge_duplicate_entries, bound_entries)
        ),
    )
    return when(
        array_size(array_distinct(keys)) < array_size(keys), deduplicated
    ).otherwise(entries)


def _merge_duplicate_entries(entries: Column, places_by_name: Column) -> Column:
    def get_boundary_positions(offset: int) -> Column:
        def is_key_boundary(item: Column, index: Column) -> Column:
            return ~item["key"].eqNullSafe(get(places_by_name, index + offset)["key"])

        return F.filter(places_by_name, is_key_boundary)["place"]

    spans = zip_with(
        get_boundary_positions(-1),
        get_boundary_positions(1),
        lambda first, last: array(first, last),
    )
    return transform(sort_array(spans), lambda span: get(entries, span[1]))


def _select_entries(entries: Column, keep: KeepMode, limit: int) -> Column:
    if limit < 1:
        raise ValueError("The entry limit must be at least 1")
    match keep:
        case "all":
            return entries
        case "head":
            return F.slice(entries, 1, limit)
        case "tail":
            return F.slice(
                entries, greatest(array_size(entries) - limit + 1, lit(1)), limit
            )
        case "latest":
            return F.slice(sort_array(entries, asc=False), 1, limit)
    raise ValueError(f"keep must be 'all', 'head', 'tail' or 'latest', not {keep!r}")


def _validate_entry(entry: Column) -> Column:
    """Return an entry's key, date and ``fields`` in canonical form: five strings in order, empty where invalid.

    Nearly every entry is already canonical, which a single regex match confirms much faster than a second parse.
    """
    key, raw_json = entry["key"], entry["value"]
    date_columns = (key.alias("date_text"), parse_strict_date(key).alias("trade_date"))

    def build_entry(fields: Column, all_valid: Column) -> Column:
        return struct(
            *date_columns, fields.alias("fields"), all_valid.alias("all_valid")
        )

    canonical_pattern = _format_json_members(
        map(re.escape, ENTRY_FIELDS),
        [PRICE_PATTERN] * len(PRICE_COLUMNS) + [SHORT_VOLUME_PATTERN],
    )
    canonical_json = bind_once(
        from_json(raw_json, ENTRY_SCHEMA, STRICT_JSON), _to_canonical_json
    )
    fallback_entry = bind_once(
        canonical_json, lambda fields: build_entry(fields, ~fields.contains('""'))
    )
    return when(
        raw_json.rlike(rf"\A\{{{canonical_pattern}\}}\z"),
        build_entry(raw_json, lit(True)),
    ).otherwise(fallback_entry)


def _extract_measure(tokens: Column, name: str, price_type: str) -> Column:
    """Extract one measure from canonical JSON that was split on double quotes (four tokens per field)."""
    return tokens[4 * MEASURE_COLUMNS.index(name) + 3].try_cast(
        price_type if name in PRICE_COLUMNS else "bigint"
    )


def _to_canonical_json(parsed: Column) -> Column:
    def extract_valid_string(field: str, pattern: str) -> Column:
        return regexp_extract(to_json(parsed[field]), rf'\A"({pattern})"\z', 1)

    prices = [extract_valid_string(field, PRICE_PATTERN) for field in ENTRY_FIELDS[:-1]]
    volume = (
        extract_valid_string(ENTRY_FIELDS[-1], VOLUME_PATTERN)
        .try_cast("bigint")
        .cast("string")
    )
    values = [coalesce(value, lit("")) for value in (*prices, volume)]
    return format_string(
        "{" + _format_json_members(ENTRY_FIELDS, ["%s"] * len(values)) + "}", *values
    )


def _format_json_members(names: Iterable[str], values: Iterable[str]) -> str:
    return ",".join(f'"{name}":"{value}"' for name, value in zip(names, values))
