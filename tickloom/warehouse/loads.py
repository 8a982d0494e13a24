"""The load modes: full refresh, append, upsert and replacement of a slice.

Each checks the batch against the table's declaration and then makes one write, so a batch is published wholly or
not at all. Tables with calendar partitions are read and rewritten only where the batch touches them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first, lit, raise_error, struct, when

from tickloom.functions.numbers import all_of
from tickloom.operators.changes import diff_rows
from tickloom.operators.joins import semi_join, anti_join
from tickloom.operators.ranking import last_per_key
from tickloom.runtime import materialize
from tickloom.warehouse.table import Table


def full_refresh(table: Table, batch: DataFrame) -> None:
    """Replace the table with the batch. An empty batch leaves an empty table."""
    table.replace(table.spec.conform(batch))


def append(table: Table, batch: DataFrame, load_no: int | None = None) -> None:
    """Add the batch's rows, matching columns by name.

    A table that is kept by load takes each ``load_no`` once: a repeated call with the same number does nothing.
    """
    batch = table.spec.conform(batch)
    if not table.spec.by_load:
        if load_no is not None:
            raise ValueError(
                f"{table.spec.name} is not kept by load, so it cannot recognise a load number"
            )
        batch = materialize(batch)
        rewrite_partitions(table, batch, lambda stored: stored.unionByName(batch))
    elif load_no is None:
        table.add_load(batch, table.next_load_no())
    elif not table.has_load(load_no):
        table.add_load(batch, load_no)


def upsert(table: Table, batch: DataFrame, order_by: Sequence[str] = ()) -> None:
    """Merge on the table's key: a match is overwritten, a miss is inserted and other rows stay.

    Of several batch rows for one key the last by ``order_by`` wins. Without ``order_by`` such rows fail the load,
    because a DataFrame has no order. A row with a null in its key matches nothing and is always inserted.
    """
    key = list(table.spec.key)
    if not key:
        raise ValueError(f"{table.spec.name} declares no key to merge on")
    nullable = [name for name in key if name not in table.spec.required]
    has_key = all_of([lit(True), *[col(name).isNotNull() for name in nullable]])
    winners = (
        last_per_key(batch.filter(has_key), key, order_by)
        if order_by
        else _assert_unique_keys(batch.filter(has_key), key)
    )
    merge(table, materialize(winners.unionByName(batch.filter(~has_key))))


def merge(table: Table, batch: DataFrame, label: str | None = None) -> None:
    """:func:`upsert` for a materialized batch that is known to have one row per key."""
    _validate_match_columns(table, table.spec.key)
    rows = table.spec.conform(batch)
    rewrite_partitions(
        table,
        rows,
        lambda stored: stored.join(rows, list(table.spec.key), "left_anti").unionByName(
            rows
        ),
        label,
    )


def replace_slice(
    table: Table, batch: DataFrame, scope: Sequence[str], label: str | None = None
) -> None:
    """Delete the stored rows that equal any batch row in the ``scope`` columns, and insert the batch."""
    _validate_match_columns(table, scope)
    if table.spec.period and list(scope) == [table.spec.period.name]:
        table.replace_periods(table.spec.conform(batch), label=label)
    else:
        rows = materialize(table.spec.conform(batch))
        rewrite_partitions(
            table,
            rows,
            lambda stored: anti_join(stored, rows, scope).unionByName(rows),
            label,
        )


def replace_rows(
    table: Table, old: DataFrame, new: DataFrame, label: str | None = None
) -> None:
    """Put ``new`` in place of the stored rows ``old``, rewriting only the partitions in which the two differ."""
    new = materialize(new)
    apply_changes(table, materialize(diff_rows(old, new)), new, label)


def apply_changes(
    table: Table, changes: DataFrame, new: DataFrame, label: str | None = None
) -> None:
    """Give every row listed in ``changes`` as many copies in the table as it has in ``new``."""
    columns = list(table.spec.columns)
    added = semi_join(new, changes, columns, nulls_match=True)
    rewrite_partitions(
        table,
        changes,
        lambda old: anti_join(old, changes, columns, nulls_match=True).unionByName(
            added
        ),
        label,
    )


def rewrite_partitions(
    table: Table,
    touched_by: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    label: str | None = None,
) -> None:
    """Replace the partitions that the rows of ``touched_by`` fall into with ``change`` of their stored rows.

    ``change`` must not return rows of other partitions. A table without partitions is rewritten whole.
    """
    if table.spec.by_load:
        raise ValueError(
            f"{table.spec.name} is kept by load and can only be appended to"
        )
    if table.spec.period:
        periods = table.periods_of(touched_by)
        table.replace_periods(change(table.read(periods)), periods, label)
    else:
        table.replace(change(table.read()), label)


def _validate_match_columns(table: Table, matched_on: Sequence[str]) -> None:
    """Only the batch's own partitions are searched, so rows that match must be sure to share a partition."""
    period = table.spec.period
    if period and period.source not in matched_on:
        raise ValueError(
            f"{table.spec.name} is partitioned by {period.source}, so rows must be matched on it too"
        )


def _assert_unique_keys(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """``batch``, failing the job if a key has several rows."""
    keys = batch.groupBy(*key).agg(
        count("*").alias("copies"), first(struct(*batch.columns)).alias("row")
    )
    refusal = raise_error(
        f"The batch repeats a key of {list(key)}; pass order_by to say which row wins"
    )
    return keys.select(
        when(col("copies") > 1, refusal).otherwise(col("row")).alias("row")
    ).select("row.*")
