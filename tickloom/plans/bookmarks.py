"""Bookmarks (high-water marks) for incremental loads from a feed whose rows are numbered in ingestion order.

The bookmark is stored as the label of the table's latest write, so it is committed together with the data. A write
without one, such as an import or a manual load, makes the next run reprocess the whole feed, which is slow but correct.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.warehouse import Table


@dataclass(frozen=True)
class IncrementalBatch:
    """The ``new`` rows of a feed (None for a full load), and the bookmark ``label`` to write with them."""

    new: DataFrame | None
    label: str | None


def unread(
    table: Table, feed_df: DataFrame, offset_column: str, feed: str | None
) -> IncrementalBatch:
    """Return the rows of ``feed_df`` past the bookmark of ``table``. The offset filter is pushed down to the scan."""
    if feed is None:
        return IncrementalBatch(None, None)
    prefix = f"feed-{hashlib.sha256(feed.encode()).hexdigest()[:12]}-through-"
    label = table.last_label() or ""
    committed_offset = (
        int(label.removeprefix(prefix)) if label.startswith(prefix) else None
    )
    new_df = (
        feed_df
        if committed_offset is None
        else feed_df.filter(col(offset_column) > committed_offset)
    )
    latest_offset = new_df.agg(
        coalesce(F.max(offset_column), lit(committed_offset))
    ).first()[0]
    return IncrementalBatch(
        None if committed_offset is None else new_df,
        None if latest_offset is None else f"{prefix}{latest_offset}",
    )
