"""Streaming results match the reference SQL with out-of-order input, multiple batches, a restart and a replay."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, reopen_warehouse
from tickloom import tables
from tickloom.sources.datasets import dataset_path, read_dataset
from tickloom.streaming import models, prices, queries, sessions
from tickloom.streaming.feeds import STREAMS
from tickloom.warehouse import TableSpec, Warehouse

NUM_BATCHES = 3


class BatchFeeder:
    """Writes the rows of a data directory to a stream's input directory in shuffled batches."""

    def __init__(self, data_dir: str, inbox: Path):
        self.data_dir, self.inbox = data_dir, str(inbox)

    def play(self, warehouse: Warehouse, stream_name: str) -> Warehouse:
        """Run a stream on all but the last batch, delete its latest commit, and restart it with the last batch."""
        feed = STREAMS[stream_name]
        for spec in feed.static:
            self._deliver(spec, range(NUM_BATCHES))
        for batch_ids in (range(NUM_BATCHES - 1), [NUM_BATCHES - 1]):
            for spec in feed.streamed:
                self._deliver(spec, batch_ids)
            feed.start(warehouse, self.inbox, files_per_batch=1).awaitTermination()
            self._forget_last_commit(warehouse)
            warehouse = reopen_warehouse(warehouse)
        return warehouse

    def check(self, query, result_df) -> None:
        assert not result_df.isEmpty()
        assert_matches_sql(query, result_df, self.data_dir)

    def _deliver(self, spec: TableSpec, batch_ids: Iterable[int]) -> None:
        rows = pq.read_table(dataset_path(self.data_dir, spec))
        shuffled_indices = random.Random(spec.name).sample(range(len(rows)), len(rows))
        folder = Path(dataset_path(self.inbox, spec))
        folder.mkdir(exist_ok=True)
        for batch_id in batch_ids:
            pq.write_table(
                rows.take(shuffled_indices[batch_id::NUM_BATCHES]),
                folder / f"{batch_id}.parquet",
            )

    @staticmethod
    def _forget_last_commit(warehouse: Warehouse) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        (commits_dir,) = Path(warehouse.root.removeprefix("file:")).glob(
            "*/*/stream/commits"
        )
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)


@pytest.fixture
def odd(odd_dir, tmp_path) -> BatchFeeder:
    return BatchFeeder(odd_dir, tmp_path)


@pytest.fixture(params=["odd", "sample"])
def any_rows(request, odd_dir, data_root, tmp_path) -> BatchFeeder:
    return BatchFeeder(
        odd_dir if request.param == "odd" else str(data_root / "sf0.001"), tmp_path
    )


def test_fetch_health(odd, warehouse):
    odd.check(
        queries.stream_fetch_health,
        odd.play(warehouse, "fetch-health").read(prices.FETCH_HEALTH),
    )


def test_bar_board(odd, warehouse):
    odd.check(
        queries.stream_daily_bars,
        odd.play(warehouse, "bar-board").read(prices.BAR_BOARD).drop("bars"),
    )


def test_breach_alerts(odd, warehouse):
    odd.check(
        queries.stream_forecast_breaches,
        odd.play(warehouse, "breaches").read(prices.BREACH_ALERTS),
    )


def test_models_with_late_bars(odd, warehouse):
    odd.check(
        queries.stream_model_update,
        models.read_usable_models(odd.play(warehouse, "models")),
    )


def test_models_with_in_order_bars_without_restart(spark, odd, warehouse):
    bars_df = read_dataset(spark, odd.data_dir, tables.STOCK_DATA)
    folder = dataset_path(odd.inbox, tables.STOCK_DATA)
    query = STREAMS["models"].start(warehouse, odd.inbox, every="100 milliseconds")
    try:
        for date_filter in (
            "< '2025-01-03'",
            "BETWEEN '2025-01-03' AND '2025-03-01'",
            "> '2025-03-01'",
        ):
            bars_df.filter(f"trade_date {date_filter}").write.mode("append").parquet(
                folder
            )
            query.processAllAvailable()
    finally:
        query.stop()
    odd.check(queries.stream_model_update, models.read_usable_models(warehouse))


def test_stage_load(odd, warehouse):
    loaded = sessions.staged_tables(odd.play(warehouse, "stage"))
    odd.check(queries.stream_stage_load, loaded.rows())
    assert loaded.refused().count() == 3


def test_distinct_hits(any_rows, warehouse):
    hits_df = any_rows.play(warehouse, "distinct-hits").read(sessions.DISTINCT_HITS)
    any_rows.check(queries.stream_timestamp_dedup, hits_df)


def test_hourly_hits(odd, warehouse):
    odd.check(
        queries.stream_hourly_channel_activity,
        odd.play(warehouse, "hourly-hits").read(sessions.HOURLY_HITS),
    )


def test_bursts(any_rows, warehouse):
    any_rows.check(
        queries.stream_session_bursts,
        any_rows.play(warehouse, "bursts").read(sessions.BURSTS),
    )
