"""Deduplicate entries across responses to one version per bar, retaining rejected records.

Decoding is the expensive step of a load, and entries far outnumber bars. Rejections therefore go through the same
aggregation as the bars, so a job decodes once and materializes only the small result for its multiple outputs.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickloom.runtime import materialize
from tickloom.sources.series import RESPONSE_ORDER
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS


@dataclass(frozen=True)
class BarObservations:
    """Aggregated entries, with one row per bar or rejection."""

    rows: DataFrame

    @classmethod
    def of(cls, entries: DataFrame, rejection: Column) -> Self:
        """Aggregate exploded entries. ``rejection`` is a struct describing a rejected row, or null for a valid one."""
        latest = F.max(struct(*RESPONSE_ORDER, *MEASURE_COLUMNS)).alias("latest")
        return cls(
            entries.groupBy(*BAR_KEY, rejection.alias("rejection")).agg(
                latest, count("*").alias("sightings")
            )
        )

    def materialized(self) -> Self:
        """Return a copy with the rows materialized to avoid recomputation."""
        return type(self)(materialize(self.rows))

    def bars(self) -> DataFrame:
        """Return the latest version of each bar, with its source response and observation count (``sightings``)."""
        valid_rows = self.rows.filter(
            col("rejection").isNull() & col("trade_date").isNotNull()
        )
        return valid_rows.select(*BAR_KEY, "latest.*", "sightings")

    def rejected(self) -> DataFrame:
        """Return the rejections with their struct fields flattened into columns."""
        return self.rows.filter(col("rejection").isNotNull()).select("rejection.*")
