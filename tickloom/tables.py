"""Specs for the landing and core warehouse tables. Report and state tables are defined alongside their jobs."""

from tickloom.warehouse.spec import Period, TableSpec

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "trade_date")
DECIMAL_PRICE_TYPE = "decimal(10,4)"

WATCHLIST = TableSpec(
    "landing.watchlist", {"entry_id": "bigint", "symbol": "string"}, key=("entry_id",)
)

SERIES_RESPONSES = TableSpec(
    "landing.series_responses",
    {
        "response_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
)

BAR_DOWNLOADS = TableSpec(
    "landing.bar_downloads",
    {
        "download_id": "bigint",
        "symbol": "string",
        "logical_ts": "string",
        "downloaded_at": "timestamp_ntz",
        "bars": "struct<opens:array<double>,highs:array<double>,lows:array<double>,closes:array<double>,"
        "adj_closes:array<double>,volumes:array<bigint>>",
    },
    key=("download_id",),
)

STAGE_FILES = TableSpec(
    "landing.stage_files",
    {
        "file_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "csv_text": "string",
    },
    key=("file_id",),
)

STOCK_DATA = TableSpec(
    "raw_data.stock_data",
    {
        "symbol": "string",
        "trade_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
    },
    key=BAR_KEY,
    required=BAR_KEY,
    max_lengths={"symbol": 5},
    period=Period("trade_month", "trade_date", "month"),
)

PRICE_HISTORY = TableSpec(
    "raw_data.price_history",
    {
        "symbol": "string",
        "trade_ts": "timestamp_ntz",
        **dict.fromkeys(PRICE_COLUMNS, DECIMAL_PRICE_TYPE),
        "volume": "bigint",
    },
    key=("symbol", "trade_ts"),
    required=("symbol", "trade_ts", *MEASURE_COLUMNS),
    max_lengths={"symbol": 10},
)

STOCK_PRICE = TableSpec(
    "raw_data.stock_price",
    {
        "trade_date": "date",
        "open_price": "double",
        "close_price": "double",
        "high_price": "double",
        "low_price": "double",
        "volume": "bigint",
        "symbol": "string",
    },
    period=Period("trade_date", "trade_date", "day"),
)

USER_SESSION_CHANNEL = TableSpec(
    "raw_data.user_session_channel",
    {"user_id": "bigint", "session_id": "string", "channel": "string"},
    key=("session_id",),
    required=("user_id",),
    max_lengths={"session_id": 32, "channel": 32},
    defaults={"channel": "direct"},
    by_load=True,
)

SESSION_TIMESTAMP = TableSpec(
    "raw_data.session_timestamp",
    {"session_id": "string", "ts": "timestamp_ntz"},
    key=("session_id",),
    max_lengths={"session_id": 32},
    by_load=True,
)

SESSION_SUMMARY = TableSpec(
    "analytics.session_summary",
    {
        **USER_SESSION_CHANNEL.columns,
        "session_timestamp": "timestamp_ntz",
        "session_week": "timestamp_ntz",
    },
    period=Period("week_start", "session_week", "week"),
)

FINAL_PREDICTION = TableSpec(
    "analytics.final_prediction",
    {
        "symbol": "string",
        "trade_ts": "timestamp_ntz",
        "actual": DECIMAL_PRICE_TYPE,
        "forecast": "double",
        "lower_bound": "double",
        "upper_bound": "double",
    },
)

RAW_TABLES = (
    STOCK_DATA,
    PRICE_HISTORY,
    STOCK_PRICE,
    USER_SESSION_CHANNEL,
    SESSION_TIMESTAMP,
)
PUBLISHED_TABLES = (*RAW_TABLES, FINAL_PREDICTION, SESSION_SUMMARY)
