"""Publish the session summary, either as a full rebuild or as an incremental update from the latest loads.

Incremental updates avoid a full scan of the raw tables. A *session index* holds one narrow row per session with its
start time, plus the channel rows that have no matching hit yet. It is compacted every few loads and unioned with newer
loads on read. The start times of incoming sessions determine which weekly summary partitions need to be read.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from tickloom.functions.dates import week_start
from tickloom.operators.changes import diff_rows, stack
from tickloom.operators.joins import anti_join
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.sessions.summary import session_starts, summarize, valid_hits
from tickloom.tables import SESSION_SUMMARY, SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from tickloom.warehouse import LOAD_NO, Table, TableSpec, Warehouse, loads

# Rows with a non-null ``ts`` are session starts; the rest are channel rows.
INDEX_COLUMNS = {**USER_SESSION_CHANNEL.columns, **SESSION_TIMESTAMP.columns}
LOADS_PER_FOLD = 10

RawTables = tuple[Table, Table]


@dataclass(frozen=True)
class Names:
    """Names of the two raw tables and the summary table."""

    channels: str = USER_SESSION_CHANNEL.name
    timestamps: str = SESSION_TIMESTAMP.name
    summary: str = SESSION_SUMMARY.name


class LoadWatermark(NamedTuple):
    """A write's progress through the raw tables: the first unprocessed load and last replacement number of each."""

    channel_load: int
    timestamp_load: int
    channel_replacement: int
    timestamp_replacement: int

    @classmethod
    def now(cls, raw_tables: RawTables) -> Self:
        """Return the current watermark of the raw tables."""
        return cls(
            *[table.next_load_no() for table in raw_tables],
            *[table.last_replacement_no() for table in raw_tables],
        )

    @property
    def label(self) -> str:
        """This watermark serialized as a write label."""
        return "-".join(["before", *map(str, self)])

    def reached_by(self, table: Table) -> Self | None:
        """Return the stored watermark of ``table``, or None if it is unknown or a raw table was replaced since."""
        parts = (table.last_label() or "").split("-")[1:]
        watermark = type(self)(*map(int, parts)) if len(parts) == len(self) else None
        return watermark if watermark and watermark[2:] == self[2:] else None


class SessionRows(NamedTuple):
    """Channel or index rows, and hits. Kept separate so that channel row lookups do not scan the hits."""

    entries: DataFrame
    hits: DataFrame


class Snapshot(NamedTuple):
    """Channel rows and session start times, with the watermark label of the loads they cover."""

    channels: DataFrame
    starts: DataFrame
    label: str | None


def rebuild(
    warehouse: Warehouse, names: Names = Names(), snapshot: Snapshot | None = None
) -> DataFrame:
    """Rebuild the summary from the full raw tables, stored or linked, and return the written table.

    Pass an existing ``snapshot`` of the full tables to avoid rescanning the hits.
    """
    channels, starts, label = snapshot or _read_full_snapshot(warehouse, names)
    summary = warehouse.table(SESSION_SUMMARY, names.summary)
    summary.replace(summarize(channels, starts, reduced=True), label)
    return summary.read()


def catch_up(warehouse: Warehouse, names: Names = Names()) -> DataFrame:
    """Apply unprocessed loads to the summary, and return each changed row with its ``copies_change``.

    Only the affected weekly partitions are read and rewritten. The watermark is committed in the same write, so the
    job is safe to interrupt at any point. If a raw table was replaced rather than appended to, the summary is rebuilt.
    In that case the summary and the index share a single scan of the hits.
    """
    raw_tables = _open_raw_tables(warehouse, names)
    summary = warehouse.table(SESSION_SUMMARY, names.summary)
    index = warehouse.table(TableSpec(f"{names.summary}_index", INDEX_COLUMNS))
    raw_watermark = LoadWatermark.now(raw_tables)
    empty_df = summary.read().limit(0)
    summary_watermark = raw_watermark.reached_by(summary)
    index_watermark = raw_watermark.reached_by(index) if summary_watermark else None
    needs_compaction = (
        not index_watermark
        or max(
            latest - indexed for latest, indexed in zip(raw_watermark, index_watermark)
        )
        >= LOADS_PER_FOLD
    )
    snapshot = (
        _build_snapshot(
            _read_index_with_new_loads(
                raw_tables, index, index_watermark, raw_watermark
            ),
            raw_watermark.label,
        )
        if needs_compaction
        else None
    )
    if summary_watermark == raw_watermark:
        changes = diff_rows(empty_df, empty_df)
    elif summary_watermark:
        changes = _merge_increment(
            warehouse,
            summary,
            _read_index_with_new_loads(
                raw_tables, index, index_watermark, summary_watermark
            ),
            _read_loads_between(raw_tables, summary_watermark, raw_watermark),
            raw_watermark.label,
        )
    elif summary.last_write_no():
        rebuilt = materialize(
            summarize(snapshot.channels, snapshot.starts, reduced=True)
        )
        changes = warehouse.report(
            names.summary, "changes", diff_rows(summary.read(), rebuilt)
        )
        summary.replace(rebuilt, raw_watermark.label)
    else:
        changes = diff_rows(empty_df, rebuild(warehouse, names, snapshot))
    if needs_compaction:
        index.replace(_build_compacted_index(snapshot), raw_watermark.label)
    return changes


def _merge_increment(
    warehouse: Warehouse,
    summary: Table,
    existing: SessionRows,
    incoming: SessionRows,
    label: str,
) -> DataFrame:
    """Merge the ``incoming`` rows into a summary that already covers the ``existing`` rows."""
    incoming_sessions = materialize(
        stack(incoming).groupBy("session_id").agg(F.min("ts").alias("arriving_start"))
    )
    matched_rows = materialize(
        stack(existing).join(
            broadcast_if_small(incoming_sessions), "session_id", "left_semi"
        )
    )
    old_starts = matched_rows.groupBy("session_id").agg(F.min("ts").alias("old_start"))
    earliest_start = least("old_start", "arriving_start")
    starts = materialize(
        incoming_sessions.join(old_starts, "session_id", "left").withColumn(
            "ts", earliest_start
        )
    )

    backdated = starts.filter(col("ts") < col("old_start"))
    old_weeks = summary.periods_of(
        backdated.select(week_start(col("old_start")).alias("session_week"))
    )
    backdated = (
        broadcast_if_small(backdated.select("session_id"))
        if old_weeks
        else backdated.limit(0)
    )
    stale_rows = materialize(
        summary.read(old_weeks).join(backdated, "session_id", "left_semi")
    )
    pending_channels = _filter_channel_rows(matched_rows).join(
        starts.filter(col("old_start").isNull()), "session_id", "left_semi"
    )
    channels = stack(
        [
            stale_rows.select(pending_channels.columns),
            pending_channels,
            incoming.entries,
        ]
    )
    new_rows = materialize(summarize(channels, starts, reduced=True))

    changes = warehouse.report(
        summary.spec.name, "changes", diff_rows(stale_rows, new_rows)
    )
    loads.rewrite_partitions(
        summary,
        changes,
        lambda df: df.join(backdated, "session_id", "left_anti").unionByName(new_rows),
        label,
    )
    return changes


def _open_raw_tables(warehouse: Warehouse, names: Names) -> RawTables:
    return warehouse.table(USER_SESSION_CHANNEL, names.channels), warehouse.table(
        SESSION_TIMESTAMP, names.timestamps
    )


def _read_full_snapshot(warehouse: Warehouse, names: Names) -> Snapshot:
    """Read a current snapshot of the raw tables, whether stored or linked."""
    both_stored = warehouse.holds(names.channels) and warehouse.holds(names.timestamps)
    label = (
        LoadWatermark.now(_open_raw_tables(warehouse, names)).label
        if both_stored
        else None
    )
    channels = warehouse.read(USER_SESSION_CHANNEL, names.channels)
    timestamps = warehouse.read(SESSION_TIMESTAMP, names.timestamps)
    return Snapshot(channels, session_starts(timestamps), label)


def _read_loads_between(
    raw_tables: RawTables, since: LoadWatermark | None, until: LoadWatermark
) -> SessionRows:
    """Read the channel rows and hits loaded between two watermarks."""
    channels, timestamps = (
        table.scan().filter(col(LOAD_NO).between(start, stop - 1)).drop(LOAD_NO)
        for table, start, stop in zip(raw_tables, since or (0, 0), until)
    )
    return SessionRows(
        channels.filter(col("session_id").isNotNull()), valid_hits(timestamps)
    )


def _read_index_with_new_loads(
    raw_tables: RawTables,
    index: Table,
    index_watermark: LoadWatermark | None,
    until: LoadWatermark,
) -> SessionRows:
    """Read the index together with the loads since its last compaction."""
    index_rows = index.read() if index_watermark else index.read().limit(0)
    channels, hits = _read_loads_between(raw_tables, index_watermark, until)
    return SessionRows(stack([index_rows, channels]), hits)


def _build_snapshot(rows: SessionRows, label: str) -> Snapshot:
    """Build a snapshot of channel rows and materialized session start times."""
    return Snapshot(
        _filter_channel_rows(rows.entries),
        materialize(session_starts(stack(rows))),
        label,
    )


def _build_compacted_index(snapshot: Snapshot) -> DataFrame:
    """Return one start row per session, plus the channel rows of sessions with no start time."""
    return stack(
        [snapshot.starts, anti_join(snapshot.channels, snapshot.starts, ["session_id"])]
    )


def _filter_channel_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("ts").isNull()).drop("ts")
