"""Streaming jobs for session hits, channel rows and staged files."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.dates import HOUR, time_bucket_start, interval, time_bucket
from tickloom.operators.changes import stack
from tickloom.operators.intervals import merge_bursts
from tickloom.operators.joins import join_lookup, semi_join
from tickloom.plans import session_load, session_summary, stage_load
from tickloom.runtime import (
    broadcast_if_small,
    fits_broadcast,
    run_in_parallel,
    materialize,
)
from tickloom.sessions.hits import INACTIVITY_GAP, as_intervals
from tickloom.sessions.summary import valid_hits
from tickloom.sources.stage import explode_delivery_lines
from tickloom.streaming import batches
from tickloom.streaming.batches import TriggerInterval
from tickloom.tables import SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from tickloom.warehouse import Period, Table, TableSpec, Warehouse, loads

LIVE_SUMMARY = session_summary.Names(
    "live.user_session_channel", "live.session_starts", "live.session_summary"
)
DISTINCT_HITS = TableSpec(
    "live.distinct_hits",
    SESSION_TIMESTAMP.columns,
    period=Period("hit_week", "ts", "week"),
    by_load=True,
)
HOURLY_HITS = TableSpec(
    "live.hourly_channel_hits",
    {"hour_start": "timestamp_ntz", "channel": "string", "hits": "bigint"},
    key=("hour_start", "channel"),
    period=Period("hit_month", "hour_start", "month"),
)
BURSTS = TableSpec(
    "live.session_bursts",
    {
        "session_id": "string",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "hits": "bigint",
    },
    key=("session_id", "first_ts"),
    period=Period("end_week", "last_ts", "week"),
)


def staged_tables(warehouse: Warehouse) -> stage_load.StagedTables:
    """Open the two target tables of :func:`load_deliveries`. Each row includes its source file path."""
    lineage_specs = [
        replace(
            spec,
            name=f"staged.{spec.short_name}",
            columns={"file_path": "string", **spec.columns},
        )
        for spec in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP)
    ]
    return session_load.open_tables(warehouse, *lineage_specs)


def load_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, every: TriggerInterval = None
) -> StreamingQuery:
    """Load staged files as they arrive, using the file history to skip duplicate deliveries and replayed batches."""
    tables = staged_tables(warehouse)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        stage_load.load_lines(tables, explode_delivery_lines(batch_df))

    return batches.start(
        deliveries,
        load_batch,
        warehouse.stream_checkpoint(tables.history.spec.name),
        every,
    )


def keep_summary(
    warehouse: Warehouse,
    channels: DataFrame,
    timestamps: DataFrame,
    every: TriggerInterval = None,
) -> StreamingQuery:
    """Incrementally maintain the session summary from two streams, either of which may lag the other.

    Channel rows are appended as they arrive, while hits are reduced to the earliest per session in each micro-batch.
    The summary is then refreshed for the sessions in that batch.
    """
    channels_table = warehouse.table(USER_SESSION_CHANNEL, LIVE_SUMMARY.channels)
    starts_table = warehouse.table(SESSION_TIMESTAMP, LIVE_SUMMARY.timestamps)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        df_by_table = {
            channels_table: batch_df.filter("is_channel_row").filter(
                col("session_id").isNotNull()
            ),
            starts_table: valid_hits(batch_df)
            .groupBy("session_id")
            .agg(F.min("ts").alias("ts")),
        }
        run_in_parallel(
            warehouse.spark,
            *[
                partial(table.add_load, df, batch_id)
                for table, df in df_by_table.items()
            ],
        )
        session_summary.catch_up(warehouse, LIVE_SUMMARY)

    combined_df = stack([channels.withColumn("is_channel_row", lit(True)), timestamps])
    return batches.start(
        combined_df,
        update_summary,
        warehouse.stream_checkpoint(LIVE_SUMMARY.summary),
        every,
    )


def pass_distinct_hits(
    warehouse: Warehouse, timestamps: DataFrame, every: TriggerInterval = None
) -> StreamingQuery:
    """Deduplicate and append hits. Duplicates share a timestamp, so only the batch's week partitions are scanned."""
    table = warehouse.table(DISTINCT_HITS)

    def append_new_hits(batch_df: DataFrame, batch_id: int) -> None:
        hits_df = valid_hits(batch_df).distinct()
        if table.last_write_no():
            hits_df = materialize(hits_df)
            # Semi-join the table against the batch, rather than the reverse, to avoid shuffling the stored hits.
            seen_df = table.read(table.periods_of(hits_df)).join(
                broadcast_if_small(hits_df), hits_df.columns, "left_semi"
            )
            hits_df = hits_df.join(seen_df, hits_df.columns, "left_anti")
        loads.append(table, hits_df, batch_id)

    return batches.start(
        timestamps,
        append_new_hits,
        warehouse.stream_checkpoint(DISTINCT_HITS.name),
        every,
    )


def count_hourly_hits(
    warehouse: Warehouse,
    timestamps: DataFrame,
    channels: DataFrame,
    every: TriggerInterval = None,
) -> StreamingQuery:
    """Count hits by hour and channel, using each session's minimum channel in ``channels`` at stream startup."""
    table = warehouse.table(HOURLY_HITS)
    lookup_df = materialize(
        channels.groupBy("session_id").agg(F.min("channel").alias("channel"))
    )
    can_broadcast = fits_broadcast(lookup_df)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if label := batches.get_pending_batch_label(table, batch_id):
            batch_lookup_df = (
                broadcast(lookup_df)
                if can_broadcast
                else semi_join(lookup_df, batch_df, ["session_id"])
            )
            counts_df = materialize(_hourly_counts(batch_df, batch_lookup_df))
            total_hits = F.sum("hits").alias("hits")
            loads.rewrite_partitions(
                table,
                counts_df,
                lambda df: stack([df, counts_df])
                .groupBy(*HOURLY_HITS.key)
                .agg(total_hits),
                label,
            )

    return batches.start(
        timestamps, update_counts, warehouse.stream_checkpoint(HOURLY_HITS.name), every
    )


def keep_bursts(
    warehouse: Warehouse,
    timestamps: DataFrame,
    gap: timedelta = INACTIVITY_GAP,
    every: TriggerInterval = None,
) -> StreamingQuery:
    """Maintain each session's activity bursts, merging existing bursts when a late-arriving hit connects them."""
    table = warehouse.table(BURSTS)

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        label = batches.get_pending_batch_label(table, batch_id)
        incoming_df = as_intervals(valid_hits(batch_df))
        if not table.last_write_no():
            table.replace(merge_bursts(incoming_df, ["session_id"], gap), label)
        elif label:
            existing_df = _read_candidate_bursts(table, incoming_df, gap)
            loads.replace_rows(
                table,
                existing_df,
                merge_bursts(existing_df.unionByName(incoming_df), ["session_id"], gap),
                label,
            )

    return batches.start(
        timestamps, update_bursts, warehouse.stream_checkpoint(BURSTS.name), every
    )


def _hourly_counts(hits_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    bucketed_df = hits_df.filter(col("ts").isNotNull()).withColumn(
        "hour", time_bucket(col("ts"), HOUR)
    )
    counts_df = (
        join_lookup(bucketed_df, channels_df, ["session_id"], "left")
        .groupBy("hour", "channel")
        .count()
    )
    return counts_df.select(
        time_bucket_start(col("hour"), HOUR), "channel", "count"
    ).toDF(*HOURLY_HITS.columns)


def _read_candidate_bursts(
    table: Table, incoming_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the existing bursts for the incoming sessions.

    Week partitions that ended more than ``gap`` before the earliest incoming hit are pruned.
    """
    cutoff_date = (F.min("first_ts") - interval(gap)).cast("date")
    first_week = incoming_df.agg(trunc(cutoff_date, "week").cast("string")).first()[0]
    recent_df = table.scan().filter(
        col(BURSTS.period.name) >= lit(first_week).cast("date")
    )
    return semi_join(recent_df.select(*BURSTS.columns), incoming_df, ["session_id"])
