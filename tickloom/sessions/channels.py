"""Session channel analytics: channel mix, attribution and user transitions between channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    struct,
    when,
)

from tickloom.operators.joins import join_lookup
from tickloom.operators.markov import project_shares
from tickloom.operators.ordered import (
    HOT_KEY_THRESHOLD,
    Timeline,
    apply_with_skew_handling,
)
from tickloom.runtime import materialize

# Indexed by Spark's grouping id over week and channel.
MIX_GRAINS = ("week_channel", "week", "channel", "all")
PROJECTED_STEPS = 20


def compute_weekly_mix(summary: DataFrame) -> DataFrame:
    """Count distinct sessions and users by week and channel, with all subtotals.

    ``grain`` distinguishes subtotal rows from rows with a null channel.
    """
    cube = summary.cube("session_week", "channel").agg(
        lit(list(MIX_GRAINS))[grouping_id().cast("int")].alias("grain"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("user_id").alias("user_count"),
    )
    return cube.filter(col("sessions") > 0).select(
        "grain", "session_week", "channel", "sessions", "user_count"
    )


def get_first_and_last_touch(summary: DataFrame) -> DataFrame:
    """Return the timestamp and channel of each user's first and latest session."""
    touch = struct("session_timestamp", "session_id", "channel")
    first_touch = F.min(touch)
    last_touch = F.max(touch)
    return summary.groupBy("user_id").agg(
        first_touch["session_timestamp"].alias("first_ts"),
        first_touch["channel"].alias("first_channel"),
        last_touch["session_timestamp"].alias("last_ts"),
        last_touch["channel"].alias("last_channel"),
        count_distinct("session_id").alias("sessions"),
    )


def count_transitions(
    summary: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Count channel transitions between consecutive sessions. ``to_channel`` is null for a user's last session."""

    def build_transitions(df: DataFrame, is_skewed: bool) -> DataFrame:
        timeline = Timeline(["user_id"], ["session_timestamp", "session_id"], is_skewed)
        with_next_channel = timeline.with_next(
            timeline.cut(df, "user_id"), "from_channel", "to_channel"
        )
        return with_next_channel.select("from_channel", "to_channel")

    user_sessions = (
        summary.filter(col("channel").isNotNull())
        .groupBy("user_id", "session_id", "session_timestamp")
        .agg(F.min("channel").alias("from_channel"))
    )
    transitions = apply_with_skew_handling(
        materialize(user_sessions), "user_id", build_transitions, busy_rows
    )
    return materialize(
        transitions.groupBy("from_channel", "to_channel").agg(
            count("*").alias("transitions")
        )
    )


def compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Normalize transition counts into probabilities per source channel, excluding rows with no next session."""
    outgoing = transitions.filter(col("to_channel").isNotNull())
    totals = outgoing.groupBy("from_channel").agg(F.sum("transitions").alias("total"))
    with_totals = join_lookup(outgoing, totals, ["from_channel"])
    return with_totals.withColumn(
        "probability", col("transitions") / col("total")
    ).drop("total")


def project_mix(transitions: DataFrame, steps: int = PROJECTED_STEPS) -> DataFrame:
    """Project each channel's user share, now and after each further session, from the observed transition rates."""
    current_users = transitions.groupBy("from_channel").agg(
        F.sum(when(col("to_channel").isNull(), col("transitions")).otherwise(0)).alias(
            "users"
        )
    )
    shares = current_users.select(
        "from_channel", col("users") / current_users.select(F.sum("users")).scalar()
    )
    matrix = (
        compute_transition_probabilities(transitions)
        .drop("transitions")
        .toDF("state", "next_state", "probability")
    )
    return project_shares(shares.toDF("state", "share"), matrix, steps).toDF(
        "step_no", "channel", "user_share"
    )
