"""Registry of streaming jobs and their source tables in a data directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom import tables
from tickloom.forecasting import drift
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.streaming import models, prices, sessions
from tickloom.streaming.batches import TriggerInterval
from tickloom.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class StreamingJob:
    """A job and its source tables. Streaming inputs are passed first, followed by static inputs."""

    job: Callable[..., StreamingQuery]
    streamed: Sequence[TableSpec]
    static: Sequence[TableSpec] = ()

    def start(
        self,
        warehouse: Warehouse,
        data_dir: str,
        every: TriggerInterval = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the job, reading its inputs from ``data_dir``."""
        streams = [
            stream_dataset(warehouse.spark, data_dir, spec, files_per_batch)
            for spec in self.streamed
        ]
        lookups = [
            read_dataset(warehouse.spark, data_dir, spec) for spec in self.static
        ]
        return self.job(warehouse, *streams, *lookups, every=every)


def _alert_on_baseline(
    warehouse: Warehouse,
    downloads: DataFrame,
    history: DataFrame,
    every: TriggerInterval,
) -> StreamingQuery:
    return prices.alert_breaches(
        warehouse, downloads, drift.baseline_forecasts(history), every
    )


STREAMS = {
    "prices": StreamingJob(prices.upsert_prices, [tables.SERIES_RESPONSES]),
    "fetch-health": StreamingJob(prices.watch_fetch_health, [tables.SERIES_RESPONSES]),
    "bar-board": StreamingJob(prices.keep_bar_board, [tables.BAR_DOWNLOADS]),
    "breaches": StreamingJob(
        _alert_on_baseline, [tables.BAR_DOWNLOADS], [tables.PRICE_HISTORY]
    ),
    "models": StreamingJob(models.update_models, [tables.STOCK_DATA]),
    "stage": StreamingJob(sessions.load_deliveries, [tables.STAGE_FILES]),
    "summary": StreamingJob(
        sessions.keep_summary, [tables.USER_SESSION_CHANNEL, tables.SESSION_TIMESTAMP]
    ),
    "distinct-hits": StreamingJob(
        sessions.pass_distinct_hits, [tables.SESSION_TIMESTAMP]
    ),
    "hourly-hits": StreamingJob(
        sessions.count_hourly_hits,
        [tables.SESSION_TIMESTAMP],
        [tables.USER_SESSION_CHANNEL],
    ),
    "bursts": StreamingJob(sessions.keep_bursts, [tables.SESSION_TIMESTAMP]),
}
