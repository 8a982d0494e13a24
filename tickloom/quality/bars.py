"""Data quality checks for stored prices, beyond what the schema enforces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tickloom.functions.numbers import all_of, is_finite
from tickloom.functions.text import strip_index_suffix
from tickloom.operators.joins import join_lookup, semi_join
from tickloom.prices.bars import symbol_date_window
from tickloom.runtime import materialize, repartition_if_small
from tickloom.sources.downloads import validate_downloads, get_expected_bars
from tickloom.sources.quote_service import to_symbols_df
from tickloom.sources.series import RESPONSE_ORDER, decode_documents
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Non-finite prices are reported only as ``missing``."""
    prices = open_price, high, low, close = [
        when(is_finite(col(name)), col(name)) for name in PRICE_COLUMNS
    ]
    rules = {
        "missing": ~all_of(value.isNotNull() for value in (*prices, col("volume"))),
        "not_positive": least(*prices) <= 0,
        "negative_volume": col("volume") < 0,
        "high_below_low": high < low,
        "outside_range": (greatest(open_price, close) > high)
        | (least(open_price, close) < low),
    }
    violated_rule = explode(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return bars.select(*BAR_KEY, violated_rule.alias("rule_name")).filter(
        col("rule_name").isNotNull()
    )


def find_stale_bars(daily_bars: DataFrame) -> DataFrame:
    """Find dates on which a bar with positive volume duplicates one from the symbol's previous stored date.

    Each distinct bar looks up the last date on which it appeared, which avoids comparing rows pairwise.
    """
    valid_bars = daily_bars.dropna().filter(
        all_of(is_finite(col(name)) for name in PRICE_COLUMNS)
    )
    normalized = valid_bars.withColumn("symbol", strip_index_suffix("symbol"))
    previous_dates = (
        normalized.select(*BAR_KEY)
        .distinct()
        .withColumn("previous_date", lag("trade_date").over(symbol_date_window()))
    )
    same_bar_window = Window.partitionBy("symbol", *MEASURE_COLUMNS).orderBy(
        "trade_date"
    )
    traded_bars = (
        normalized.filter(col("volume") > 0)
        .select(*BAR_KEY, *MEASURE_COLUMNS)
        .distinct()
    )
    last_seen = traded_bars.select(
        *BAR_KEY, lag("trade_date").over(same_bar_window).alias("previous_date")
    )
    return semi_join(previous_dates, last_seen, [*BAR_KEY, "previous_date"])


def compute_run_coverage(downloads: DataFrame) -> DataFrame:
    """Count runs and requested, delivered and missing symbols for each date from the first run to the last."""
    dated_downloads = validate_downloads(downloads).filter(
        col("trade_date").isNotNull()
    )
    count_exprs = {
        "runs": count_distinct("logical_ts"),
        "symbols_requested": count_distinct("symbol"),
        "symbols_delivered": count_distinct(when(col("fault").isNull(), col("symbol"))),
    }
    by_day = dated_downloads.groupBy(unix_date("trade_date").alias("day_no"))
    daily_counts = materialize(
        by_day.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    date_range = daily_counts.agg(
        F.min("day_no").alias("first"), F.max("day_no").alias("last")
    )
    date_spine = date_range.select(explode(sequence("first", "last")).alias("day_no"))
    missing_by_day = (
        get_expected_bars(downloads)
        .filter(~col("delivered"))
        .groupBy(unix_date("trade_date").alias("day_no"))
    )
    missing_counts = missing_by_day.agg(count("*").alias("symbols_missing"))
    coverage = (
        date_spine.join(daily_counts, "day_no", "left")
        .join(missing_counts, "day_no", "left")
        .fillna(0)
    )
    return coverage.select(
        date_from_unix_date("day_no").alias("run_date"), *count_exprs, "symbols_missing"
    )


def compute_freshness(
    watchlist: DataFrame, responses: DataFrame, bars: DataFrame
) -> DataFrame:
    """Report each watchlist symbol's lag in stored bars, last usable response and failure count since then."""
    order_key = struct(*RESPONSE_ORDER).alias("stamp")
    documents = decode_documents(repartition_if_small(responses, "response_id"))
    fetches = materialize(
        documents.select("symbol", order_key, isnull("fault").alias("usable"))
    )
    last_usable = (
        fetches.filter("usable")
        .groupBy("symbol")
        .agg(F.max("stamp").alias("last_usable"))
    )
    failure_counts = (
        join_lookup(fetches.filter("NOT usable"), last_usable, ["symbol"], "left")
        .filter(col("last_usable").isNull() | (col("stamp") > col("last_usable")))
        .groupBy("symbol")
        .agg(count("*").alias("failures"))
    )
    last_stored = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_stored"))
    report = to_symbols_df(watchlist.sparkSession, watchlist).distinct()
    for metrics in (last_stored, last_usable, failure_counts):
        report = report.join(metrics, "symbol", "left")
    return report.select(
        "symbol",
        "last_stored",
        datediff(bars.select(F.max("trade_date")).scalar(), "last_stored").alias(
            "days_behind"
        ),
        col("last_usable.fetched_at").alias("last_usable_at"),
        coalesce("failures", lit(0)).alias("failures_since"),
    )
