"""Compare each symbol's daily returns with the overall market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    covar_pop,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.numbers import correlation, varies
from tickloom.operators.ranking import top_n_per_key

MOVERS_PER_SIDE = 10
BETA_MIN_RETURNS = 30


def get_top_movers(returns: DataFrame, count: int = MOVERS_PER_SIDE) -> DataFrame:
    """Return the top ``count`` gainers and losers for each day."""
    daily_return = col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "direction", when(daily_return > 0, "up").otherwise("down")
    )
    ranked = top_n_per_key(
        movers,
        ["trade_date", "direction"],
        [F.abs(daily_return).desc(), "symbol"],
        count,
    )
    return ranked.select("trade_date", "direction", "place", "symbol", "daily_return")


def with_market_mean(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the mean of ``input_col`` across all symbols on each date."""
    # The aggregate has only one row per date, so it is small enough to broadcast.
    return df.join(
        broadcast(df.groupBy("trade_date").agg(avg(input_col).alias(output_col))),
        "trade_date",
    )


def compute_betas(returns: DataFrame, min_returns: int = BETA_MIN_RETURNS) -> DataFrame:
    """Compute each symbol's beta (least-squares slope) and correlation against the equal-weighted market return."""
    beta = try_divide(
        covar_pop("daily_return", "market_return"), var_pop("market_return")
    )
    regression_stats = (
        with_market_mean(returns, "daily_return", "market_return")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            when(varies("market_return"), beta).alias("beta"),
            correlation("daily_return", "market_return").alias("correlation"),
        )
    )
    return regression_stats.filter(col("return_count") >= min_returns)
