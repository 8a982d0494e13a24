"""Upsert daily-series responses into the price table.

The first 90 entries of each response form one load, which is accepted or rejected as a whole. Applying the loads in
order is equivalent to taking each bar from its latest accepted response, so all loads are merged in a single write.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    forall,
    length,
    lit,
    struct,
    when,
)

from tickloom.functions.numbers import all_of
from tickloom.plans import bookmarks
from tickloom.runtime import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    repartition_if_small,
)
from tickloom.sources import series
from tickloom.sources.quote_service import Symbols, filter_by_symbols
from tickloom.sources.sightings import BarObservations
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS, STOCK_DATA
from tickloom.warehouse import Warehouse, loads


@dataclass(frozen=True)
class UpsertResult:
    """The merged table, the rejected responses, and the submitted bars with their occurrence counts (``sightings``)."""

    table: DataFrame
    refused: DataFrame
    submitted: DataFrame

    @property
    def submitted_rows(self) -> int:
        """The number of rows submitted by accepted responses, including rows that changed nothing."""
        return self.submitted.agg(F.sum("sightings")).first()[0] or 0


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``outcome`` and counts. ``entries`` is null unless the outcome is ``loaded``."""
    validated_df = series.validate_entries(
        series.decode_documents(repartition_if_small(responses, "response_id")),
        keep="head",
    )
    outcome = coalesce(
        "fault",
        when(length("symbol") > STOCK_DATA.max_lengths["symbol"], "long_symbol"),
        when(~forall("entries", series.is_well_formed), "bad_entry"),
        lit("loaded"),
    )
    return validated_df.withColumn("outcome", outcome).withColumns(
        {
            "submitted_rows": when(_is_loaded(), array_size("entries")).otherwise(0),
            "first_bad_entry": when(
                col("outcome") == "bad_entry",
                series.first_malformed_position("entries"),
            ),
            "entries": when(_is_loaded(), col("entries")),
        }
    )


def build_response_audit(validated_df: DataFrame) -> DataFrame:
    """Return one audit row per response, with its validation outcome and number of ``entries``."""
    return validated_df.select(*_audit_columns())


def count_loads(validated_df: DataFrame) -> DataFrame:
    """Count accepted loads, rejected loads and submitted rows per symbol, including rows that change nothing."""
    return validated_df.groupBy("symbol").agg(
        count_if(_is_loaded()).alias("accepted"),
        count_if(~_is_loaded()).alias("refused"),
        F.sum("submitted_rows").alias("submitted_rows"),
    )


def resolve_latest_bars(responses: DataFrame) -> BarObservations:
    """Return the latest version of each submitted bar, along with audit rows for the rejected responses."""
    entries_df = series.explode_bars(validate_responses(responses), keep_empty=True)
    return BarObservations.of(
        entries_df, rejection=when(~_is_loaded(), struct(*_audit_columns()))
    )


def preview_upsert(responses: DataFrame, target_df: DataFrame) -> DataFrame:
    """Dry-run the upsert, classifying each incoming bar as ``insert``, ``update`` or ``unchanged``."""
    existing_df = target_df.select(*BAR_KEY, struct(*MEASURE_COLUMNS).alias("old"))
    joined_df = (
        resolve_latest_bars(responses).bars().join(existing_df, list(BAR_KEY), "left")
    )
    is_unchanged = all_of(col(name) == col("old")[name] for name in MEASURE_COLUMNS)
    return joined_df.select(
        *BAR_KEY,
        when(col("old").isNull(), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
        .alias("merge_action"),
        "response_id",
        col("old.close_price").alias("old_close"),
        col("close_price").alias("new_close"),
    )


def run(
    warehouse: Warehouse,
    responses: DataFrame,
    target: str = STOCK_DATA.name,
    symbols: Symbols | None = None,
    strict: bool = False,
    feed: str | None = None,
) -> UpsertResult:
    """Upsert the responses into ``target``, optionally filtered by ``symbols``, and report the rejected ones.

    With ``strict``, any rejected response fails the job before anything is merged. The job is idempotent.
    If ``feed`` is set, only responses ingested since the last run are decoded, along with previously ingested
    ones that must still take precedence over them. If there are no new responses, nothing is written.
    """
    if feed and symbols is not None:
        raise ValueError(
            "A run for some symbols cannot move the bookmark of a whole feed"
        )
    spark = warehouse.spark
    table = warehouse.table(STOCK_DATA, target)
    increment = bookmarks.unread(table, responses, "response_id", feed)
    if symbols is not None:
        responses = filter_by_symbols(responses, symbols)
    elif increment.new is not None:
        if increment.label == table.last_label():
            empty_observations = resolve_latest_bars(responses.limit(0))
            return UpsertResult(
                table.read(), empty_observations.rejected(), empty_observations.bars()
            )
        responses = _get_responses_to_replay(responses, increment.new)
    lazy_observations = resolve_latest_bars(responses)
    observations = lazy_observations.materialized()
    # Delete the payload and entry shuffle files, which are no longer needed. Spark would keep them until a later GC.
    lazy_observations.rows.rdd.cleanShuffleDependencies()
    if strict and (rejection := observations.rejected().first()):
        raise ValueError(
            f"Response {rejection.response_id} for {rejection.symbol} is refused: {rejection.outcome}"
        )
    _, rejected_df = run_in_parallel(
        spark,
        lambda: loads.merge(table, observations.bars(), increment.label),
        lambda: warehouse.report(target, "refused", observations.rejected()),
    )
    return UpsertResult(table.read(), rejected_df, observations.bars())


def _get_responses_to_replay(
    responses: DataFrame, new_responses: DataFrame
) -> DataFrame:
    """Return each symbol's responses fetched at or after its oldest new one, so late data cannot overwrite newer bars."""
    oldest_new_df = materialize(
        new_responses.groupBy("symbol").agg(F.min("fetched_at").alias("oldest_new"))
    )
    min_fetched_at = lit(
        oldest_new_df.agg(F.min("oldest_new").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    recent_df = responses.filter(col("fetched_at") >= min_fetched_at).join(
        broadcast_if_small(oldest_new_df), "symbol"
    )
    return recent_df.filter(col("fetched_at") >= col("oldest_new")).select(
        responses.columns
    )


def _is_loaded() -> Column:
    return col("outcome") == "loaded"


def _audit_columns() -> list[Column | str]:
    entry_count = col("entry_count").alias("entries")
    return [
        "response_id",
        "symbol",
        "outcome",
        entry_count,
        "submitted_rows",
        "first_bad_entry",
    ]
