"""Compare the decoders with pure-Python reference parsers. All response bodies, files and API keys are synthetic."""

import io
import json
import random
import re
import urllib.error
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
    substring_index,
)

from tests import odd_rows
from tests.support import (
    MANY_PARTITIONS_CONF,
    at,
    to_multiset,
    make_response_body,
    entry,
    create_df,
)
from tickloom import runtime
from tickloom.sources import csv_records, downloads, quote_service, series, stage
from tickloom.tables import (
    DECIMAL_PRICE_TYPE,
    MEASURE_COLUMNS,
    SERIES_RESPONSES,
    STAGE_FILES,
    STOCK_DATA,
)


def responses(spark, bodies):
    rows = [
        (index, "A", at("2025-01-01"), 200, body) for index, body in enumerate(bodies)
    ]
    return create_df(spark, SERIES_RESPONSES, rows)


def reference_parse_body(body: str | None) -> tuple[str | None, list[tuple]]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "bad_json", []
    if not isinstance(entries := parsed.get(series.SERIES_MEMBER), dict):
        return "no_series", []
    return None, [
        (entry_no, date_text, *reference_parse_measures(value))
        for entry_no, (date_text, value) in enumerate(entries.items(), 1)
    ]


def reference_parse_measures(fields: object) -> list:
    values = [
        fields.get(name) if isinstance(fields, dict) else None
        for name in series.ENTRY_FIELDS
    ]
    *prices, volume = [value if isinstance(value, str) else "" for value in values]
    is_valid_bigint = (
        re.fullmatch("-?[0-9]+", volume) and -(2**63) <= int(volume) < 2**63
    )
    return [
        float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
        for text in prices
    ] + [int(volume) if is_valid_bigint else None]


def corrupt_text(text: str, rng: random.Random) -> str:
    """Return ``text`` with a few random insertions, deletions or replacements."""
    fragments = [
        *'{}[]",:\\ \n0-.eN',
        "",
        "null",
        "NaN",
        '\\"',
        '"":',
        "}}",
        "/**/",
        f'"{series.SERIES_MEMBER}":',
    ]
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(fragments)
            + text[start + rng.choice([0, 0, 1, 1, 4]) :]
        )
    return text


JSON_LIKE_STRING_BODIES = [
    make_response_body({"2025-01-02": entry()})[:-1]
    + f', "{series.SERIES_MEMBER}": "{{x"}}',
    make_response_body({"2025-01-02": json.dumps(entry())}).replace('"{', '"\\u007B'),
    make_response_body(
        {
            "ends in a backslash\\": json.dumps(entry()),
            "colon": ":",
            "2025-01-03": entry(),
        }
    ),
    make_response_body({"2025-01-02": entry()}).replace('"10.5"', '"\\u00310.5"'),
]


def test_decoder_matches_json_module_on_corrupted_bodies(spark):
    rng = random.Random(1)
    seed_bodies = [
        odd_rows.make_series_body(2),
        make_response_body({"a": {}, "b": [1, {"c": None}]}),
        make_response_body([{}]),
        make_response_body({}),
    ]
    bodies = (
        odd_rows.RESPONSE_BODIES
        + JSON_LIKE_STRING_BODIES
        + [corrupt_text(rng.choice(seed_bodies), rng) for _ in range(20_000)]
    )
    documents_df = series.decode_documents(responses(spark, bodies))
    expected = [reference_parse_body(body) for body in bodies]

    errors_by_id = dict(documents_df.select("response_id", "fault").collect())
    assert [
        body
        for index, body in enumerate(bodies)
        if errors_by_id[index] != expected[index][0]
    ] == []
    bars_df = series.explode_bars(series.validate_entries(documents_df))
    entries = to_multiset(
        bars_df, "response_id", "entry_no", "date_text", *MEASURE_COLUMNS
    )
    assert entries == Counter(
        (index, *row) for index, (_, rows) in enumerate(expected) for row in rows
    )


@pytest.mark.parametrize(
    ("keep", "days"),
    [("head", [2, 4]), ("tail", [1, 3]), ("latest", [4, 3]), ("all", [2, 4, 1, 3])],
)
def test_entries_are_selected_by_document_order_or_date(spark, keep, days):
    body = make_response_body({f"2025-01-0{day}": entry() for day in (2, 4, 1, 3)})
    documents_df = series.decode_documents(responses(spark, [body]))
    bars_df = series.explode_bars(
        series.validate_entries(documents_df, keep, limit=2)
    ).orderBy("entry_no")
    assert [bar.trade_date.day for bar in bars_df.collect()] == days


def test_large_document_with_duplicate_keys_is_fully_parsed(spark):
    date_keys = [str(day) for day in odd_rows.days(30_000)]
    members = [
        f'"{date_key}": {json.dumps(entry(close=close))}'
        for close in "12"
        for date_key in date_keys
    ]
    documents_df = series.decode_documents(
        responses(spark, [odd_rows.make_raw_series_body(", ".join(members))])
    )
    bars_df = series.explode_bars(series.validate_entries(documents_df))
    assert to_multiset(bars_df, "entry_no", "date_text", "close_price") == Counter(
        (*bar, 2.0) for bar in enumerate(date_keys, 1)
    )


def test_decimal_prices_round_half_away_from_zero_and_overflow_to_null(spark):
    expected = {
        "1.23455": "1.2346",
        "-1.23455": "-1.2346",
        "999999.99994": "999999.9999",
        "999999.99995": None,
    }
    documents_df = series.decode_documents(
        responses(
            spark, [odd_rows.make_single_entry_body(close=text) for text in expected]
        )
    )
    bars_df = series.explode_bars(
        series.validate_entries(documents_df), DECIMAL_PRICE_TYPE
    ).orderBy("response_id")
    assert [bar.close_price for bar in bars_df.collect()] == [
        text and Decimal(text) for text in expected.values()
    ]


def parse_lines(spark, file_name, lines):
    delivery_df = create_df(
        spark,
        STAGE_FILES,
        [(1, file_name, at("2025-01-01"), "\n".join(["header", *lines, ""]))],
    )
    records_df = (
        csv_records.parse_records(stage.explode_delivery_lines(delivery_df))
        .filter("is_record")
        .orderBy("line_no")
    )
    return records_df.select(csv_records.record_field("channel"), "reason").collect()


def test_csv_parser_distinguishes_null_empty_and_omitted_fields(spark):
    channel_by_suffix = {
        "": "direct",
        ",": None,
        ",\\N": None,
        ',""': "",
        ',"\\N"': "\\N",
        ',"a,""b"""': 'a,"b"',
        ", x ": " x ",
    }
    records = parse_lines(
        spark, odd_rows.CHANNELS, [f"1,s{suffix}" for suffix in channel_by_suffix]
    )
    assert [(record.channel, record.reason) for record in records] == [
        (value, None) for value in channel_by_suffix.values()
    ]


def test_invalid_record_reports_first_applicable_reason(spark):
    long_session_id = "s" * 33
    reason_by_line = {
        f'x,{long_session_id},b,"': "quoting",
        f"x,{long_session_id},b,c": "field_count",
        f"x,{long_session_id}": "user_id",
        f"1,{long_session_id}": "too_long",
    }
    assert [
        record.reason
        for record in parse_lines(spark, odd_rows.CHANNELS, reason_by_line)
    ] == list(reason_by_line.values())
    assert all(
        record.reason
        for record in parse_lines(
            spark, odd_rows.CHANNELS, odd_rows.INVALID_CHANNEL_LINES
        )
    )
    assert all(
        record.reason
        for record in parse_lines(
            spark, odd_rows.TIMES, odd_rows.INVALID_TIMESTAMP_LINES
        )
    )


def test_very_long_lines_are_fully_validated(spark):
    repeat_count = 200_001
    reason_by_line = {
        '1,"' + 'a""' * repeat_count + '"': "too_long",
        "1" + ',"a"' * repeat_count: "field_count",
        '1,"' * repeat_count: "quoting",
    }
    assert [
        record.reason
        for record in parse_lines(spark, odd_rows.CHANNELS, reason_by_line)
    ] == list(reason_by_line.values())


def test_split_file_reads_match_whole_file_reads(spark, settings, tmp_path):
    rng = random.Random(2)
    line_endings = rng.choices(["\n", "\r\n", "\n\n"], k=400)
    body = "".join(
        f"{user_id},é{'x' * rng.randrange(40)}{ending}"
        for user_id, ending in enumerate(line_endings)
    )
    file_contents = {
        f"{index}/{odd_rows.CHANNELS}": f"h\n{body}{last_line}"
        for index, last_line in enumerate(["1,a", "1,a\r", "1,a\r\n"])
    }
    for path, text in file_contents.items():
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_bytes(text.encode())
    settings({"spark.sql.files.maxPartitionBytes": "1000"})

    relative_path = substring_index("file_path", "/", -2)
    split_file_df = stage.read_folder_lines(spark, str(tmp_path)).withColumn(
        "file_path", relative_path
    )
    deliveries = [
        (index, path, at("2025-01-01"), text)
        for index, (path, text) in enumerate(file_contents.items())
    ]
    whole_file_df = stage.explode_delivery_lines(
        create_df(spark, STAGE_FILES, deliveries)
    ).filter("line || ending <> ''")
    columns = ("file_path", "line_no", "line", "ending")
    assert to_multiset(split_file_df, *columns) == to_multiset(whole_file_df, *columns)


def test_small_files_share_partitions_and_large_file_is_split(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    cores = spark.sparkContext.defaultParallelism
    for index, line_count in enumerate([100_000, *[2] * 4 * cores]):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / odd_rows.CHANNELS).write_text(
            "".join(f"{n + 1}\n" for n in range(line_count))
        )
    lines_df = stage.read_folder_lines(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    correctly_numbered_count = count_if(
        col("line") == col("line_no").cast("string")
    ).alias("in_place")
    grouped_by_size = lines_df.groupBy(
        col("file_path").endswith(f"/0/{odd_rows.CHANNELS}").alias("is_large")
    )
    small_stats, large_stats = sorted(
        grouped_by_size.agg(
            correctly_numbered_count, count_distinct("task").alias("tasks")
        ).collect()
    )
    assert (small_stats.in_place, large_stats.in_place) == (8 * cores, 100_000)
    assert small_stats.tasks <= cores and large_stats.tasks >= 8


def test_summarize_files_does_not_sort_lines(spark, capsys):
    lines_df = stage.explode_delivery_lines(
        create_df(spark, STAGE_FILES, odd_rows.STAGE_FILES)
    )
    csv_records.summarize_files(csv_records.parse_records(lines_df)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_large_delivery_in_large_table_is_split_across_partitions(
    spark, settings, monkeypatch
):
    settings(MANY_PARTITIONS_CONF)
    monkeypatch.setattr(runtime, "SMALL_SHARE_BYTES", 0)
    monkeypatch.setattr(stage, "LARGE_DELIVERY_BYTES", 1000)
    deliveries = [
        (line_count, odd_rows.CHANNELS, at("2025-01-01"), "1,a\n" * line_count)
        for line_count in (100, 5000)
    ]
    lines_df = stage.explode_delivery_lines(
        create_df(spark, STAGE_FILES, deliveries)
    ).withColumn("task", spark_partition_id())
    per_file_df = lines_df.groupBy("file_id").agg(count("*"), count_distinct("task"))
    assert to_multiset(per_file_df) == Counter([(100, 101, 1), (5000, 5001, 24)])


def test_scan_day_filters_by_date_and_symbols(spark):
    bars_df = create_df(spark, STOCK_DATA, odd_rows.STOCK_DATA)
    day = date(2025, 1, 4)
    result_df = downloads.scan_day(bars_df, day, ["WALK", "GAPPY", "SAME"])
    assert to_multiset(result_df, "symbol", "trade_date") == Counter(
        [("WALK", day), ("GAPPY", day)]
    )
    assert downloads.scan_day(bars_df, day - timedelta(days=30)).count() == 0


def test_to_symbols_df_rejects_bare_string(spark):
    with pytest.raises(TypeError, match="letter by letter"):
        quote_service.to_symbols_df(spark, "AAA")


def test_http_transport_appends_api_key_and_returns_failures_as_responses():
    def fake_opener(url, timeout):
        if "slow" in url:
            raise TimeoutError
        response = urllib.error.HTTPError(
            url, 503 if "busy" in url else 200, "", {}, io.BytesIO(url.encode())
        )
        if response.status != 200:
            raise response
        return response

    transport = quote_service.http_transport("made up&key", opener=fake_opener)
    assert transport({"url": "x?symbol=A"}) == (200, "x?symbol=A&apikey=made+up%26key")
    assert transport({"url": "busy"}) == (503, "busy?apikey=made+up%26key")
    assert transport({"url": "slow"}) == (None, None)
