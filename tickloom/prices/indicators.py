"""Technical indicators computed per symbol from valid close prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, try_divide, when

from tickloom.operators.moving import MovingStatistic, with_moving_statistics
from tickloom.operators.ordered import running_window
from tickloom.operators.smoothing import ExponentialAverage, with_exponential_averages
from tickloom.prices.bars import symbol_date_window, daily_return, filter_valid_closes
from tickloom.tables import BAR_KEY

MOVING_STATISTICS = {
    "average_7": MovingStatistic("mean", "close_price", 7),
    "average_90": MovingStatistic("mean", "close_price", 90),
    "volatility_30": MovingStatistic("stddev", "daily_return", 30),
}
EXPONENTIAL_AVERAGES = {
    "ema_12": ExponentialAverage("close_price", 2 / 13),
    "ema_26": ExponentialAverage("close_price", 2 / 27),
    "mean_gain": ExponentialAverage("gain", 1 / 14),
    "mean_loss": ExponentialAverage("loss", 1 / 14),
}


def compute_moving_indicators(bars: DataFrame) -> DataFrame:
    """Compute daily returns, 7- and 90-period moving averages and 30-period volatility; null until a window is full."""
    returns = filter_valid_closes(bars).withColumn("daily_return", daily_return())
    return with_moving_statistics(
        returns, symbol_date_window(), MOVING_STATISTICS
    ).drop("close_price")


def compute_trend_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages and the 14-period relative strength index (RSI)."""
    change = col("close_price") - lag("close_price").over(symbol_date_window())
    gains_and_losses = filter_valid_closes(bars).withColumns(
        {
            "gain": when(change < 0, 0.0).otherwise(change),
            "loss": when(change > 0, 0.0).otherwise(F.abs(change)),
        }
    )
    smoothed = with_exponential_averages(
        gains_and_losses, ["symbol"], "trade_date", EXPONENTIAL_AVERAGES
    )
    rsi = 100 * try_divide("mean_gain", col("mean_gain") + col("mean_loss"))
    return smoothed.select(*BAR_KEY, "ema_12", "ema_26", rsi.alias("rsi_14"))


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close = col("close_price")
    trade_date = col("trade_date")
    peaks = filter_valid_closes(bars).withColumn(
        "peak", F.max(close).over(running_window(symbol_date_window()))
    )
    # The minimum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown = struct((close / col("peak") - 1).alias("change"), trade_date, "peak")
    with_trough = peaks.withColumn(
        "trough", F.min(drawdown).over(Window.partitionBy("symbol"))
    )
    has_drawdown = col("trough.change") < 0
    at_or_above_peak = has_drawdown & (close >= col("trough.peak"))
    return with_trough.groupBy("symbol").agg(
        F.max(F.abs("trough.change")).alias("max_drawdown"),
        F.min(when(at_or_above_peak, trade_date)).alias("peak_date"),
        F.min(when(has_drawdown, col("trough.trade_date"))).alias("trough_date"),
        F.min(
            when(at_or_above_peak & (trade_date > col("trough.trade_date")), trade_date)
        ).alias("recovery_date"),
    )
