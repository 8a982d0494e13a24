"""Fetch the daily series for each requested symbol, and write each response to the landing table once."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickloom.operators.joins import anti_join
from tickloom.runtime import materialize
from tickloom.sources.quote_service import RateLimit, Transport, call_service
from tickloom.tables import SERIES_RESPONSES
from tickloom.warehouse import TableSpec, Warehouse, loads

FETCHED_RESPONSES = TableSpec(
    "landing.fetched_responses",
    {**SERIES_RESPONSES.columns, "run_id": "string"},
    by_load=True,
)
MINUTES_PER_WAVE = 10
CALLS_PER_LOAD_BITS = 32


def read_landed_responses(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read the responses already in the landing table for ``run_id``."""
    responses = warehouse.table(FETCHED_RESPONSES).read()
    return responses.filter(col("run_id") == run_id).select(*SERIES_RESPONSES.columns)


def run(
    warehouse: Warehouse,
    requests: DataFrame,
    transport: Transport,
    run_id: str,
    limit: RateLimit = RateLimit(),
    minutes_per_wave: float = MINUTES_PER_WAVE,
) -> DataFrame:
    """Send the requests that have no stored response for ``run_id``, and return all responses for the run.

    Failed calls are stored too, with a status if available; downstream loads validate them. Responses are written in
    batches, so an interruption or executor loss wastes only about ``minutes_per_wave`` minutes of API quota.
    """
    table = warehouse.table(FETCHED_RESPONSES)
    pending = materialize(
        anti_join(requests, read_landed_responses(warehouse, run_id), ["symbol"])
    )
    num_batches = math.ceil(
        pending.count() / max(limit.calls_per_minute * minutes_per_wave, 1)
    )
    for batch_no in range(num_batches):
        load_no = table.next_load_no()
        responses = call_service(
            pending.filter(pmod(xxhash64("symbol"), lit(num_batches)) == batch_no),
            transport,
            limit,
        )
        response_id = lit(load_no << CALLS_PER_LOAD_BITS) + col("call_no")
        loads.append(
            table,
            responses.withColumns({"response_id": response_id, "run_id": lit(run_id)}),
            load_no,
        )
    return read_landed_responses(warehouse, run_id)
