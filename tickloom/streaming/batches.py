"""Helpers for processing micro-batches with ``foreachBatch`` and exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.warehouse import Table

# Processing-time trigger interval, such as "1 minute". None processes all available data and then stops.
TriggerInterval = str | None


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: TriggerInterval,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, batch_no)`` for each micro-batch, numbered from 1.

    On restart Spark replays the uncommitted batch with the same number and rows, so the callback must be idempotent:
    appends use the batch number as their load number, and merges that count rows use :func:`get_pending_batch_label`.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id + 1)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def get_pending_batch_label(table: Table, batch_no: int) -> str | None:
    """Return the label for writing a batch to ``table``, or None if the batch is already committed."""
    label = f"batch-{batch_no}"
    return None if table.last_label() == label else label
