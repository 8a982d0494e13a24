"""Version history (SCD Type 2) of the bars returned by the quote service, with validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickloom.operators.ordered import (
    HOT_KEY_THRESHOLD,
    Timeline,
    apply_with_skew_handling,
)
from tickloom.runtime import repartition_if_small
from tickloom.sources import series
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS


def build_bar_versions(
    responses: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per bar version: the first observation and each one that differs from the previous one."""
    return apply_with_skew_handling(responses, "symbol", _compute_versions, busy_rows)


def _compute_versions(responses: DataFrame, split: bool) -> DataFrame:
    timeline = Timeline(BAR_KEY, series.RESPONSE_ORDER, split)
    documents = series.decode_documents(
        timeline.cut(repartition_if_small(responses, "response_id"), "symbol")
    )
    observations = series.explode_bars(series.validate_entries(documents)).filter(
        "well_formed"
    )
    with_previous = timeline.with_previous(
        observations.withColumn("bar", struct(*MEASURE_COLUMNS)), "bar", "previous_bar"
    )
    changes = with_previous.filter(~col("bar").eqNullSafe(col("previous_bar")))
    versions = timeline.with_next(
        timeline.with_number(changes, "version_no"), "fetched_at", "valid_to"
    )
    return versions.select(
        *BAR_KEY,
        col("version_no").cast("int"),
        "bar.*",
        col("fetched_at").alias("valid_from"),
        "valid_to"
    )
