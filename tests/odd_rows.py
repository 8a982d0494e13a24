"""Small tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import at, make_response_body, entry

NAN, INF = float("nan"), float("inf")
LONGEST, SMALLEST = 2**63 - 1, -(2**63)
VALID_ENTRY_JSON = json.dumps(entry())


def days(count: int, start_date: date = date(2025, 1, 1)) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(count)]


def make_series_body(count: int, bad_at: int | None = None) -> str:
    ranked_days = enumerate(reversed(days(count)), 1)
    return make_response_body(
        {
            str(day): entry(close="n/a" if rank == bad_at else f"{rank}.25")
            for rank, day in ranked_days
        }
    )


def make_single_entry_body(**fields) -> str:
    return make_response_body({"2025-01-02": entry(**fields)})


def make_raw_series_body(members_json: str) -> str:
    return '{"Time Series (Daily)": {' + members_json + "}}"


RESPONSE_BODIES = [
    *(make_series_body(count) for count in (0, 1, 2, 89, 90, 91)),
    *(make_series_body(100, bad_at) for bad_at in (1, 10, 11, 90, 91)),
    *(
        make_single_entry_body(close=text)
        for text in ("1.23455", "-1.23455", "000000001")
    ),
    *(
        make_single_entry_body(close=text)
        for text in ("999999.99994", "999999.99995", "-1000000")
    ),
    *(
        make_single_entry_body(close=text)
        for text in (
            "",
            " 1",
            "1\n",
            "+1",
            "1.",
            ".5",
            "1e3",
            "1.5d",
            "NaN",
            "١٢",
            "1" * 50,
        )
    ),
    *(
        make_single_entry_body(close=value)
        for value in (None, 10.5, True, ["1"], {"1. open": "1"})
    ),
    *(
        make_single_entry_body(volume=value)
        for value in (
            "12.0",
            "-5",
            str(LONGEST),
            str(LONGEST + 1),
            str(SMALLEST),
            "0" * 30,
            7,
        )
    ),
    *(
        make_response_body({date_key: entry()})
        for date_key in (
            "2025-02-30",
            "2025-1-2",
            "2025-01-02 ",
            "0000-01-01",
            "2024-02-29",
            "",
        )
    ),
    *(
        make_response_body({"2025-01-01": value, "2025-01-02": entry()})
        for value in (None, 3, "x", [], [entry()], {}, VALID_ENTRY_JSON)
    ),
    make_response_body(
        {"2025-01-02": dict(reversed(entry().items())) | {"6. note": {"a": [1]}}},
        indent=2,
    ),
    make_raw_series_body(
        f'"2025-01-03": null, "2025-01-02": {VALID_ENTRY_JSON}, "2025-01-03": {VALID_ENTRY_JSON}'
    ),
    make_raw_series_body(f'"2025-01-02": {VALID_ENTRY_JSON[:-1]}, "4. close": "77"}}'),
    make_raw_series_body(f'"2025-01-02": {VALID_ENTRY_JSON[:-1]}, "4. close": 77}}'),
    make_raw_series_body(
        '"2025-01-0\\u0032": ' + VALID_ENTRY_JSON.replace('"10.5"', '"\\u00312"')
    ),
    make_single_entry_body()[:-1] + ', "Time Series (Daily)": {}}',
    make_single_entry_body()[:-1] + ', "Time Series (Daily)": 3}',
    '{"Time Series (Daily)": 3, ' + make_single_entry_body()[1:],
    *(
        make_single_entry_body() + suffix
        for suffix in (" \n", " x", "}", "{}", ",{}", "]}")
    ),
    *(make_single_entry_body()[:-trim_length] for trim_length in (1, 2, 20)),
    f"[{make_single_entry_body()}]",
    make_single_entry_body().replace('"', "'"),
    *(make_response_body(series) for series in (None, [], "", "{}", 5)),
    '{"time series (daily)": {}}',
    '{"seal": [], "parts": 1, "unread": "x", ' + make_single_entry_body()[1:],
    '{"Notice": "Time Series (Daily)", "Deep": {"Time Series (Daily)": {}}}',
    *("{}", "null", "7", '"text"', "", "<html>", None),
]
NOON = at("2025-03-08 12:00:00")
# This time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = at("2025-03-09 02:15:00")

API_CALLS = [
    *(
        (f"B{index}", NOON + timedelta(hours=7 * index), 200, body)
        for index, body in enumerate(RESPONSE_BODIES)
    ),
    ("FAIL", NOON, 200, make_single_entry_body()),
    ("FAIL", NOON, 503, make_single_entry_body()),
    ("FAIL", DST_GAP_TIMESTAMP, None, None),
    ("AAA", DST_GAP_TIMESTAMP, 200, make_single_entry_body(close="1")),
    ("AAA", NOON, 200, make_single_entry_body(close="1.0")),
    ("AAA", NOON, 200, make_single_entry_body(close="2")),
    ("SAME", NOON, 200, make_single_entry_body()),
    ("ZERO", NOON, 200, make_single_entry_body(close="0.0")),
    ("ZERO", DST_GAP_TIMESTAMP, 200, make_single_entry_body(close="-0.0")),
    *(
        (symbol, NOON, 200, make_series_body(4))
        for symbol in ("SIXSIX", "😀😀😀😀😀", '"Q"', "", "aaa", "AAA ")
    ),
    ("ELEVENCHARS", at("2025-05-01 00:00:00"), 200, make_single_entry_body()),
    ("AAA", at("1969-12-31 23:59:59.999999"), 500, None),
]
SERIES_RESPONSES = [(index, *call) for index, call in enumerate(API_CALLS)]
WATCHLIST = list(
    enumerate(
        [
            *(call[0] for call in API_CALLS if call[0] != "aaa"),
            None,
            "NEVER",
            "^A&B /%~*é\n",
        ]
    )
)


def _closes(symbol: str, closes: list, step: int = 1) -> list[tuple]:
    return [
        (symbol, day, 10.0, 12.0, 8.0, close, 100)
        for day, close in zip(days(step * len(closes))[::step], closes)
    ]


def _generate_random_walk(seed: int, count: int) -> list[float]:
    rng, price = random.Random(seed), 10.0
    return [price := round(price * rng.uniform(0.97, 1.03), 4) for _ in range(count)]


STOCK_DATA = [
    *_closes("WALK", _generate_random_walk(1, 400)),
    *_closes("GAPPY", _generate_random_walk(2, 60), step=3),
    *_closes(
        "WILD", [*_generate_random_walk(3, 5), 1e9, *_generate_random_walk(4, 130)]
    ),
    *_closes("FLAT", [5.0] * 140),
    *_closes("AAA", [10.0, NAN, None, 0.0, -1.0, INF, 12.0, 6.0, 12.0, 6.0, 13.0]),
    *_closes("TOOLONG", [10.0]),
    ("SAME", date(2025, 1, 2), 10.0, 11.0, 9.0, 10.5, 100),
    ("B1", date(2025, 1, 1), None, None, None, None, None),
    ("RULES", date(2025, 1, 5), 20.0, 8.0, 9.0, 1.0, -1),
    ("RULES", date(2025, 1, 6), -0.0, NAN, -INF, 1.0, None),
    ("RULES", date(1969, 12, 31), 0.0, INF, 2.0, 1.0, 0),
]


def _make_history_rows(
    symbol: str, closes: list, weekends: bool = False, hour: int = 0
) -> list[tuple]:
    dates = [day for day in days(3 * len(closes) + 3) if weekends or day.weekday() < 5]
    prices = [Decimal(str(close)) for close in closes]
    return [
        (symbol, datetime(*day.timetuple()[:3], hour), *[price] * 4, 100)
        for day, price in zip(dates, prices)
    ]


PRICE_HISTORY = [
    *_make_history_rows("WALK", _generate_random_walk(1, 60)),
    *_make_history_rows("WEEKEND", _generate_random_walk(5, 66), weekends=True, hour=2),
    *_make_history_rows("FLAT", [5] * 40),
    *_make_history_rows("LINE", [20 - step / 2 for step in range(40)]),
    *_make_history_rows("ZEROS", [0] * 38),
    *_make_history_rows("TEN", [1, 2, 4, 0, 3, 0, -2, 5, 1, 0]),
    *_make_history_rows('"Q"', [3, 2, 4]),
    *_make_history_rows("AAA", [10, 11]),
    *_make_history_rows("LONGER THAN TEN", [1]),
    *_make_history_rows("B3", _generate_random_walk(6, 12)) * 2,
    *_make_history_rows("B2", [1, 2]),
    ("B2", at("2025-01-02"), *map(Decimal, ("10", "11", "9", "1.25")), 100),
    ("SAME", at("2025-01-02"), *map(Decimal, ("10", "11", "9", "10.5")), 100),
]


def _make_bar_arrays(close: float | None = 10.5, **overrides) -> dict:
    defaults = {
        "opens": [10.0],
        "highs": [11.0],
        "lows": [9.0],
        "closes": [close],
        "adj_closes": None,
        "volumes": [100],
    }
    return defaults | overrides


DOWNLOADS = [
    ("AAA", "2025-01-06 02:30:00+00:00", NOON, _make_bar_arrays(1.0)),
    ("WALK", "2025-01-06 02:30:00+00:00", NOON, _make_bar_arrays(2.0)),
    ("AAA", "2025-01-06 22:30:00-07:00", DST_GAP_TIMESTAMP, _make_bar_arrays(3.0)),
    (
        "AAA",
        "2025-01-06 22:30:00-07:00",
        DST_GAP_TIMESTAMP,
        _make_bar_arrays(4.0, opens=[5.0, 6.0]),
    ),
    ("FLAT", "2025-01-06 02:30:00+00:00", at("2025-04-01"), _make_bar_arrays(NAN)),
    ("AAA", "2025-01-02", at("2025-04-01"), _make_bar_arrays(5.0)),
    ("AAA", "2025-01-03T00", NOON, _make_bar_arrays(6.0)),
    *(
        ("FLAT", "2025-02-27 02:30:00+00:00", NOON, _make_bar_arrays(close))
        for close in (5.0, 5.5, 5.5, 4.5)
    ),
    *(
        ("AAA", date_str, NOON, _make_bar_arrays())
        for date_str in ("2025-02-30 02:30:00", "2025-1-6 02:30:00", "", "yesterday")
    ),
    *(
        ("AAA", "2025-01-07", NOON, arrays)
        for arrays in (None, _make_bar_arrays(None), _make_bar_arrays(INF))
    ),
    *(
        ("AAA", "2025-01-07", NOON, arrays)
        for arrays in (_make_bar_arrays(volumes=[]), _make_bar_arrays(lows=None))
    ),
]
BAR_DOWNLOADS = [(index, *download) for index, download in enumerate(DOWNLOADS)]

STOCK_PRICE = [
    *[(date(2025, 1, 6), 1.0, 2.0, 3.0, 0.5, 10, "AAA[0]")] * 2,
    (date(2025, 1, 6), 1.0, 9.0, 3.0, 0.5, 10, "AAA"),
    (date(2025, 1, 6), 1.0, 2.0, 3.0, 0.5, 10, None),
    (date(2025, 1, 7), 1.0, NAN, 3.0, 0.5, 10, "AAA"),
    (date(2025, 1, 7), 1.0, INF, 3.0, 0.5, 10, "AAA"),
    (date(2025, 1, 7), 1.0, 99.0, 3.0, 0.5, None, "AAA"),
    (date(2025, 1, 9), 1.0, 2.0, 3.0, 0.5, 10, "AAA"),
    *((date(2025, 1, day), 1.0, 2.0, 3.0, 0.5, 0, "IDLE") for day in (8, 9)),
    *(
        (date(2025, 1, 8), 1.0, 5.000001, 3.0, 0.5, 10, symbol)
        for symbol in ("A[0][0]", "A[0]\n", "[0]", "FLAT")
    ),
    *[(None, 1.0, 2.0, 3.0, 0.5, 10, "AAA")] * 2,
    (None,) * 7,
]

EDGE_CASE_TEXTS = [
    *("", " x ", "a,b", 'say "hi"', '"', "\\N", "back\\"),
    *("a\nb", "a\r\nb", "a\r", "#c", "検索", "😀", "￿", "null"),
]
USER_SESSION_CHANNEL = [
    *[(1, "a", "web")] * 2,
    (1, "a", "ads"),
    (1, "b", None),
    (1, "c", "web"),
    (2, "b", "ads"),
    (2, "A", "web"),
    (3, "only-null", "web"),
    (4, "no-hits", "web"),
    (5, None, "web"),
    (6, None, "ads"),
    (LONGEST, "spring", "Web"),
    (SMALLEST, "spring", "web"),
    (SMALLEST, "old", "mail"),
    *((10 + index // 2, text, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    (30, "\\N", None),
    *(
        (user_id, f"link-{link}", "web")
        for link in range(12)
        for user_id in (100 + 7 * link % 13, 100 + 7 * (link + 1) % 13)
    ),
]
SESSION_TIMESTAMP = [
    *(
        ("a", at(ts))
        for ts in (
            "2024-10-21 00:00:00",
            "2024-10-20 23:59:59.999999",
            "2024-10-21 00:30:00",
        )
    ),
    ("a", at("2024-10-21 01:00:00.000001")),
    ("a", at("2024-10-21 01:50:00")),
    ("a", None),
    *[("b", at("2024-10-21 00:00:00"))] * 2,
    ("c", at("2024-10-21 01:25:00")),
    ("no-channel", at("2024-10-21 01:50:00")),
    ("only-null", None),
    (None, at("2024-10-21 00:00:00")),
    (None, None),
    *(
        ("spring", at(ts))
        for ts in ("2025-03-09 01:59:59", "2025-03-09 02:29:59", "2025-03-09 03:10:00")
    ),
    *(
        ("autumn", at(ts))
        for ts in ("2025-11-02 00:50:00", "2025-11-02 01:20:00", "2025-11-02 02:00:00")
    ),
    *(
        ("old", at(ts))
        for ts in ("1969-12-31 23:45:00", "1970-01-01 00:10:00", "1500-03-01 10:00:00")
    ),
    *(
        (text, at("2024-12-29 23:00:00.000123") + timedelta(days=5 * index))
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ),
]

CHANNELS = "user_session_channel.csv"
TIMES = "session_timestamp.csv"
VALID_CHANNEL_LINES = [
    *(
        "7,new",
        "7,new,",
        "7,new,\\N",
        '7,new,""',
        '7,new,"\\N"',
        '"7","a","a,""b"""',
        "7,,",
        "-0, a , b ",
    ),
    *(
        f"{LONGEST},{'😀' * 32},x",
        f'{SMALLEST},no-channel,"{"y" * 32}"',
        "007,new,a\rb",
    ),
]
INVALID_CHANNEL_LINES = [
    *('7,a"b,c', '7,"a,c', '7,"a"b,c', '7, "a",c', '"'),
    *("7", " ", "7,a,b,c", "7,a,b,", ",a", "\\N,a", '"",a', "+7,a", "7.0,a"),
    *(
        "7 ,a",
        f"{LONGEST + 1},a",
        f"7,{'s' * 33}",
        f"7,a,{'😀' * 33}",
        f"x,{'s' * 33}",
        f'7,"{"long, " * 20_000}',
    ),
]
VALID_TIMESTAMP_LINES = [
    *(
        "new,2025-03-09 02:30:00",
        'b,"2024-10-01 00:00:00.5"',
        "only-null,2024-02-29 23:59:59.999999",
    ),
    *("c,2030-01-01 00:00:00", "new,", ",\\N", ","),
]
INVALID_TIMESTAMP_LINES = [
    *(
        "a",
        "a,,",
        'a,""',
        "a,2025-02-30 00:00:00",
        "a,2025-01-01",
        "a,2025-01-01T00:00:00",
        "a,2025-01-01 24:00:00",
    ),
    *(
        "a,2025-01-01 00:00:60",
        "a,2025-01-01 00:00:00.",
        "a,2025-01-01 00:00:00.1234567",
        "a,2025-01-01 00:00:00Z",
    ),
    *("a,0000-01-01 00:00:00", "a,2025-01-01 00:00:00\r\r", f"{'s' * 33},never"),
]
FILES = [
    (f"day1/{CHANNELS}", "\n".join(['broken "header', *VALID_CHANNEL_LINES])),
    (f"day1/{TIMES}", "\r\n".join(["\ufeffid,ts", "", *VALID_TIMESTAMP_LINES, ""])),
    (
        f"bad/{CHANNELS}",
        "\n".join(["header", "8,lost", *INVALID_CHANNEL_LINES, "8,lost"]),
    ),
    (f"bad/{TIMES}", "\n".join(["header", *INVALID_TIMESTAMP_LINES, ""])),
    *[(f"again/{CHANNELS}", "h\n8,a\n9,a\n")] * 2,
    *(
        (f"again/{CHANNELS}", text)
        for text in (
            "h\n8,a\n9,a",
            "h\n9,a\n8,a\n",
            "h\r\n8,a\r\n9,a\r\n",
            "H\n8,a\n9,a\n",
        )
    ),
    *(
        (f"{folder}{CHANNELS}", "h\n8,a\n9,a\n")
        for folder in ("", "/", "../../", "_hidden/", "a b:%é*/")
    ),
    (f"{'x' * 300}/{CHANNELS}", "h\n8,a\n9,a\n"),
    *(
        (f"empty/{TIMES}", text)
        for text in (None, None, "", "\n", "header only", "\nnew,\n")
    ),
    *((f"return/{CHANNELS}", f"{bom}h\n8,c,x\r") for bom in ("", "\ufeff")),
    *[(f"return/{TIMES}", "h\nc,2020-01-01 00:00:00\r")] * 2,
    *(
        (path, "h\n1,a\n")
        for path in (
            f"old_{CHANNELS}",
            f"{CHANNELS}.bak",
            CHANNELS.upper(),
            f"{CHANNELS}/x",
            "",
        )
    ),
]
STAGE_FILES = [
    (index, path, NOON - timedelta(hours=index // 3), text)
    for index, (path, text) in enumerate(FILES)
]

ROWS_BY_TABLE = {
    "watchlist": WATCHLIST,
    "series_responses": SERIES_RESPONSES,
    "stock_data": STOCK_DATA,
    "price_history": PRICE_HISTORY,
    "bar_downloads": BAR_DOWNLOADS,
    "stock_price": STOCK_PRICE,
    "user_session_channel": USER_SESSION_CHANNEL,
    "session_timestamp": SESSION_TIMESTAMP,
    "stage_files": STAGE_FILES,
}
