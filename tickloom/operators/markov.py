"""Propagate a distribution through a Markov chain whose states and transitions are DataFrames of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.operators.changes import stack
from tickloom.runtime import materialize


def project_shares(
    shares: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Return ``step_no``, ``state`` and ``share`` for every state, from step 0 to ``num_steps``.

    ``shares`` holds the initial ``share`` of every ``state`` (a string). ``transitions`` holds the ``probability`` of
    moving from ``state`` to ``next_state``; a state with no outgoing transitions keeps its share. Each step costs
    one join and one aggregation.
    """
    # Add a self-loop to every state. Zero-probability loops keep states with no incoming transitions in the output.
    loops = shares.join(
        transitions.select("state", lit(0.0).alias("probability")).distinct(),
        "state",
        "left",
    )
    loops = loops.withColumns(
        {"next_state": col("state"), "probability": coalesce("probability", lit(1.0))}
    )
    chain = materialize(stack([loops, transitions]))
    history = [chain.filter(col("share").isNotNull()).select("state", "share")]
    for _ in range(num_steps):
        incoming = history[-1].join(chain.drop("share"), "state").groupBy("next_state")
        history.append(
            materialize(
                incoming.agg(F.sum(col("share") * col("probability"))).toDF(
                    "state", "share"
                )
            )
        )
    return stack(
        df.select(lit(step_no).alias("step_no"), "state", "share")
        for step_no, df in enumerate(history)
    )
