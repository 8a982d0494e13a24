"""Single-day downloads: bars in a columnar format, with one array per measure and no dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    get,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tickloom.functions.dates import is_weekend, format_next_day, run_date
from tickloom.functions.numbers import all_of, is_finite
from tickloom.runtime import materialize
from tickloom.tables import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS

ARRAY_COLUMN_BY_MEASURE = dict(
    zip(MEASURE_COLUMNS, ("opens", "highs", "lows", "closes", "volumes"))
)
DOWNLOAD_ORDER = ("downloaded_at", "download_id")


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Extract each download's first bar, date it with the run date, and set ``fault`` if it fails validation.

    ``fault`` is ``bad_run_date``, ``no_bar`` (all arrays are empty, as when the market is closed) or ``bad_measure``.
    """
    bars = downloads.select(
        "download_id",
        "symbol",
        "logical_ts",
        "downloaded_at",
        run_date("logical_ts").alias("trade_date"),
        *[
            get(f"bars.{column}", 0).alias(measure)
            for measure, column in ARRAY_COLUMN_BY_MEASURE.items()
        ],
    )
    error_code = (
        when(col("trade_date").isNull(), "bad_run_date")
        .when(all_of(col(name).isNull() for name in MEASURE_COLUMNS), "no_bar")
        .when(~_has_finite_measures(), "bad_measure")
    )
    return bars.withColumn("fault", error_code)


def get_complete_bars(downloads: DataFrame) -> DataFrame:
    """Return the bars from downloads that have a valid run date and five finite measures."""
    return validate_downloads(downloads).filter(col("fault").isNull()).drop("fault")


def filter_by_run_dates(
    downloads: DataFrame, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Filter downloads to an inclusive range of run dates.

    ``logical_ts`` is compared as a string to allow predicate pushdown.
    """
    if first_date:
        downloads = downloads.filter(col("logical_ts") >= first_date.isoformat())
    if last_date:
        downloads = downloads.filter(
            col("logical_ts") < (last_date + timedelta(days=1)).isoformat()
        )
    return downloads


def filter_by_matching_run_dates(downloads: DataFrame, batch: DataFrame) -> DataFrame:
    """Return downloads whose run date appears in ``batch``, plus the rows of ``batch`` with no valid run date."""
    date_col = run_date("logical_ts")
    dates = sorted(
        filter(
            None,
            (
                row[0]
                for row in batch.select(date_col.cast("string")).distinct().collect()
            ),
        )
    )
    # ``logical_ts`` is a date followed by an arbitrary suffix, so this range covers every value for these dates.
    in_range = (
        col("logical_ts").between(dates[0], dates[-1] + chr(0x10FFFF))
        if dates
        else lit(False)
    )
    return downloads.filter(in_range & date_col.cast("string").isin(dates)).union(
        batch.filter(date_col.isNull())
    )


def get_expected_bars(downloads: DataFrame) -> DataFrame:
    """Return each ``symbol`` and ``trade_date`` expected from the daily runs, and whether a bar was ``delivered``.

    A symbol is expected from the first run that requested it to the last, except on non-trading days: weekends and
    dates on which most downloads were empty.
    """
    dated_bars = validate_downloads(downloads).filter(col("trade_date").isNotNull())
    requested = materialize(
        dated_bars.groupBy(*BAR_KEY).agg(
            bool_or(col("fault").isNull()).alias("delivered"),
            F.sum(when(col("fault") == "no_bar", 1).otherwise(-1)).alias("more_empty"),
        )
    )
    holidays = (
        requested.groupBy("trade_date")
        .agg(F.sum("more_empty").alias("more_empty"))
        .filter("more_empty > 0")
    )
    spans = requested.groupBy("symbol").agg(
        sequence(*[unix_date(agg("trade_date")) for agg in (F.min, F.max)])
    )
    epoch_days = spans.toDF("symbol", "days").select(
        "symbol", explode("days").alias("day")
    )
    date_spine = epoch_days.select(
        "symbol", date_from_unix_date("day").alias("trade_date")
    )
    expected = date_spine.filter(~is_weekend(col("trade_date"))).join(
        holidays, "trade_date", "left_anti"
    )
    return expected.join(requested.drop("more_empty"), list(BAR_KEY), "left").fillna(
        {"delivered": False}
    )


def extract_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Look up each request's bar, setting ``fault`` to ``no_bar`` if it is missing or ``bad_measure`` if invalid.

    ``bars`` must be unique by symbol and date. The requested dates are collected (at most one row per calendar day)
    and pushed down to the scan.
    """
    epoch_days = [
        row[0] for row in requests.select(unix_date("run_date")).distinct().collect()
    ]
    filtered_bars = bars.filter(
        col("trade_date").isin([date_from_unix_date(lit(day)) for day in epoch_days])
    )
    request_keys = requests.select("symbol", col("run_date").alias("trade_date"))
    joined = request_keys.join(
        filtered_bars.select(*BAR_KEY, *MEASURE_COLUMNS, lit(True).alias("found")),
        list(BAR_KEY),
        "left",
    )
    error_code = when(col("found").isNull(), "no_bar").when(
        ~_has_finite_measures(), "bad_measure"
    )
    return joined.withColumn("fault", error_code).drop("found")


def scan_day(
    bars: DataFrame, day: date, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return stored bars from ``day`` up to but excluding the next day, optionally filtered to ``symbols``."""
    day_bars = bars.filter(
        (col("trade_date") >= day) & (col("trade_date") < day + timedelta(days=1))
    )
    return day_bars if symbols is None else day_bars.filter(col("symbol").isin(symbols))


def get_day_requests(downloads: DataFrame) -> DataFrame:
    """Return the distinct single-day request windows: ``symbol``, ``run_date`` and the exclusive ``end_date``."""
    requests = downloads.select(
        "symbol", run_date("logical_ts").alias("run_date")
    ).distinct()
    return requests.filter(col("run_date").isNotNull()).withColumn(
        "end_date", format_next_day(col("run_date"))
    )


def pack_day_batches(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each request to its bar, packed as one array per measure. ``bars`` must be unique by symbol and date."""
    stored_bars = bars.select(
        "symbol",
        col("trade_date").alias("run_date"),
        struct(*MEASURE_COLUMNS).alias("bar"),
    )
    matched_bars = array_compact(array("bar"))
    measure_arrays = [
        matched_bars[measure].alias(column)
        for measure, column in ARRAY_COLUMN_BY_MEASURE.items()
    ]
    return requests.join(stored_bars, ["symbol", "run_date"], "left").select(
        *requests.columns, *measure_arrays
    )


def _has_finite_measures() -> Column:
    is_valid = (
        all_of(is_finite(col(name)) for name in PRICE_COLUMNS)
        & col("volume").isNotNull()
    )
    return coalesce(is_valid, lit(False))
