"""Predict the probability that each known user is active in the week after a cutoff.

A logistic regression is trained on the last weeks before the cutoff. The features are each user's recency and
frequency as of the start of a week, and the label is whether the user was active during that week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    trunc,
    unix_date,
    when,
)

from tickloom.operators.linear import fit_logistic, linear_score
from tickloom.runtime import materialize
from tickloom.sessions.activity import start_date

TRAINING_WEEKS = 3
HALF_LIVES_DAYS = (7, 28, 91)
FEATURES = (
    "days_away",
    "tenure",
    "active_days",
    *[f"activity_{days}" for days in HALF_LIVES_DAYS],
)
PENALTY = 0.001


def get_relative_active_days(summary: DataFrame) -> DataFrame:
    """Return each user's active days as ``day_no``, relative to the Monday on or before the latest session start."""
    active_days = materialize(
        summary.select("user_id", start_date().alias("day")).distinct()
    )
    cutoff = active_days.agg(unix_date(trunc(F.max("day"), "week"))).first()[0] or 0
    return active_days.select("user_id", (unix_date("day") - cutoff).alias("day_no"))


def train(active_days: DataFrame, training_weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Fit the model using only activity before the cutoff, and return its weights.

    Each user contributes one labelled row for each of the last ``training_weeks``, with features from their full
    prior history. More weeks give more stable weights; fewer track a changing return rate more closely.
    """
    if training_weeks < 1:
        raise ValueError("Training needs at least one week")
    origins = [-7 * week for week in range(1, training_weeks + 1)]
    return fit_logistic(
        _build_examples_as_of(active_days.filter(col("day_no") < 0), origins),
        FEATURES,
        "came_back",
        PENALTY,
    )


def score(model: DataFrame, active_days: DataFrame) -> DataFrame:
    """Return the predicted ``probability`` and actual ``came_back`` label for each user seen before the cutoff."""
    probability = 1 / (1 + exp(-linear_score(model)))
    return _build_examples_as_of(active_days, [0]).select(
        "user_id", "came_back", probability.alias("probability")
    )


def _build_examples_as_of(active_days: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Build point-in-time features and a seven-day activity label for each origin day and user seen before it."""
    days_ago = col("origin") - col("day_no")
    past_days_ago = when(days_ago > 0, days_ago)

    def compute_decayed_activity(half_life: int) -> Column:
        return log(0.1 + F.sum(F.pow(0.5, past_days_ago / half_life)))

    examples = (
        active_days.withColumn("origin", explode(lit(list(origins))))
        .groupBy("user_id", "origin")
        .agg(
            bool_or(days_ago.between(-6, 0)).alias("came_back"),
            log(F.min(past_days_ago)).alias("days_away"),
            log(F.max(past_days_ago)).alias("tenure"),
            log(count(past_days_ago)).alias("active_days"),
            *[
                compute_decayed_activity(half_life).alias(f"activity_{half_life}")
                for half_life in HALF_LIVES_DAYS
            ],
        )
    )
    return examples.filter(col("days_away").isNotNull())
