"""Stock split adjustment. The feeds deliver unadjusted prices, so splits look like crashes to indicators and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    log,
    product,
    when,
)

from tickloom.operators.ordered import before
from tickloom.prices.bars import symbol_date_window, filter_valid_closes

# New shares per old share for common splits and reverse splits.
SPLIT_RATIOS = (2.0, 3.0, 4.0, 5.0, 10.0, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10)
# Maximum log deviation of a price jump from the exact split ratio, to allow for normal daily movement.
DAY_TOLERANCE = 0.1


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Return each valid close with its ``adjusted_close`` and the ``split_ratio`` effective that day, if any.

    Detection is heuristic. A split is a price jump that matches a common ratio. The closes one bar further out on
    either side must match it too, which rules out a single bad tick. A jump on a symbol's latest bar has no later
    close to confirm it. It is still applied, but flagged ``provisional`` until the next close confirms or rejects it.
    """

    def matches_ratio(jump_col: str, ratio: float, tolerance: float) -> Column:
        return F.abs(log(col(jump_col) / ratio)) <= tolerance

    closes = filter_valid_closes(bars)
    price_jumps = closes.withColumn(
        "next_close", lead("close_price").over(symbol_date_window())
    ).withColumns(
        {
            "jump": lag("close_price").over(symbol_date_window()) / col("close_price"),
            "lasting_jump": lag("close_price", 2).over(symbol_date_window())
            / coalesce("next_close", "close_price"),
        }
    )
    ratio_matches = [
        when(
            matches_ratio("jump", ratio, DAY_TOLERANCE)
            & matches_ratio("lasting_jump", ratio, 2 * DAY_TOLERANCE),
            ratio,
        )
        for ratio in SPLIT_RATIOS
    ]
    adjustment_factor = product("split_ratio").over(
        before(Window.partitionBy("symbol").orderBy(desc("trade_date")))
    )
    return price_jumps.withColumn("split_ratio", coalesce(*ratio_matches)).select(
        *closes.columns,
        "split_ratio",
        (col("close_price") / coalesce(adjustment_factor, lit(1.0))).alias(
            "adjusted_close"
        ),
        (col("split_ratio").isNotNull() & col("next_close").isNull()).alias(
            "provisional"
        ),
    )
