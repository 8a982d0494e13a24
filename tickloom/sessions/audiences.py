"""Approximate distinct user counts from fixed-size sketches that can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from tickloom.operators.pairs import build_unique_pairs
from tickloom.sessions.activity import start_date

# The HLL and theta sketches both keep 2**14 entries, for a standard error of about 0.8%.
SKETCH_SIZE_BITS = 14
GRAINS = ("day", "week", "month")


def build_daily_sketches(summary: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per ``day``."""
    return summary.groupBy(start_date().alias("day")).agg(
        hll_sketch_agg("user_id", SKETCH_SIZE_BITS).alias("users")
    )


def active_users(sketches: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Estimate active users per calendar period at each grain by merging the daily sketches."""
    starts = {
        grain: col("day") if grain == "day" else trunc("day", grain) for grain in grains
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "users")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("active_users"))
    )


def estimate_channel_overlap(channels: DataFrame) -> DataFrame:
    """Estimate the union and intersection user counts for each channel pair, using one theta sketch per channel."""
    channel_sketches = (
        channels.filter(col("channel").isNotNull())
        .groupBy("channel")
        .agg(theta_sketch_agg("user_id", SKETCH_SIZE_BITS).alias("users"))
    )
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", SKETCH_SIZE_BITS)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return build_unique_pairs(channel_sketches, "channel").select(
        col("a.channel").alias("channel_a"),
        col("b.channel").alias("channel_b"),
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )
