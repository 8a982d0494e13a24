"""Rate-limited quote service client that runs on the executors."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickloom.functions.text import fill_url
from tickloom.runtime import broadcast_if_small, materialize

URL_TEMPLATE = (
    "https://quotes.example.invalid/query?function=TIME_SERIES_DAILY&symbol={symbol}"
)

# Takes a request row and returns the HTTP status and body; both are None if no response was received.
Transport = Callable[[Mapping[str, Any]], tuple[int | None, str | None]]
Symbols = DataFrame | Sequence[str]


@dataclass(frozen=True)
class RateLimit:
    """The service's request quota and the number of tasks that share it."""

    calls_per_minute: float = 60
    workers: int = 1

    def __post_init__(self) -> None:
        if self.calls_per_minute <= 0 or self.workers < 1:
            raise ValueError(
                "A rate limit needs a positive allowance and at least one worker"
            )


def to_symbols_df(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Return the non-null symbols from a list or a DataFrame's ``symbol`` column, keeping duplicates."""
    if isinstance(symbols, str):
        raise TypeError(
            "Pass a list of symbols: a bare string would be read letter by letter"
        )
    if not isinstance(symbols, DataFrame):
        symbols = spark.createDataFrame(
            pa.table({"symbol": pa.array(symbols, pa.string())})
        )
    return symbols.select("symbol").filter(col("symbol").isNotNull())


def filter_by_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter rows by symbol, using predicate pushdown for a list and a semi join for a DataFrame."""
    symbols_df = to_symbols_df(df.sparkSession, symbols)
    if isinstance(symbols, DataFrame):
        return df.join(
            broadcast_if_small(materialize(symbols_df.distinct())),
            "symbol",
            "left_semi",
        )
    return df.filter(col("symbol").isin(list(symbols)))


def plan_requests(symbols: DataFrame, template: str = URL_TEMPLATE) -> DataFrame:
    """Build one ``url`` per distinct symbol, with its occurrence count as ``listings``. URLs omit the access key."""
    symbol_counts = (
        to_symbols_df(symbols.sparkSession, symbols)
        .groupBy("symbol")
        .agg(count("*").alias("listings"))
    )
    return symbol_counts.select(
        "symbol", fill_url(template, "symbol").alias("url"), "listings"
    )


def http_transport(
    access_key: str,
    timeout_seconds: float = 30,
    opener: Callable = urllib.request.urlopen,
) -> Transport:
    """Create a transport that GETs the request's ``url``. The key stays in the closure, out of plans and tables."""

    def send_request(request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        separator = "&" if "?" in request["url"] else "?"
        url = (
            request["url"] + separator + urllib.parse.urlencode({"apikey": access_key})
        )
        try:
            try:
                response = opener(url, timeout=timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, http.client.HTTPException):
            return None, None

    return send_request


def call_service(
    requests: DataFrame, transport: Transport, rate_limit: RateLimit
) -> DataFrame:
    """Send each request once; return a unique ``call_no``, ``symbol``, ``fetched_at``, ``http_status`` and ``body``.

    Each action on the result resends the requests, so persist it before use. Time slots are assigned round-robin:
    each worker gets every ``workers``-th slot, so the overall rate limit holds even when tasks are retried.
    """
    slot_seconds = 60 / rate_limit.calls_per_minute
    num_workers = rate_limit.workers
    schema = pa.schema(
        {
            "call_no": pa.int64(),
            "symbol": pa.string(),
            "fetched_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_id = TaskContext.get().partitionId()
        for request_index, request in enumerate(
            row for batch in batches for row in batch.to_pylist()
        ):
            time.sleep(
                (worker_id * slot_seconds - time.time()) % (num_workers * slot_seconds)
            )
            sent_at = datetime.now(UTC).replace(tzinfo=None)
            response_row = (
                request_index * num_workers + worker_id,
                request["symbol"],
                sent_at,
                *transport(request),
            )
            yield pa.record_batch([[value] for value in response_row], schema=schema)

    schema_ddl = "call_no bigint, symbol string, fetched_at timestamp_ntz, http_status int, body string"
    return requests.repartition(num_workers, "symbol").mapInArrow(
        fetch_partition, schema_ddl
    )
