"""Column expressions for dates and timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` convert a naive timestamp using the session time zone, which
shifts times that fall in a daylight saving transition. The functions here avoid them.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_add,
    expr,
    floor,
    least,
    lit,
    make_dt_interval,
    substring,
    trunc,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# yyyy-MM-dd, and HH:mm:ss with optional fractional seconds. The calendar has no year 0.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def parse_strict_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd``; return null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss[.ffffff]``; return null for anything else."""
    return when(
        text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def run_date(logical_ts: Column | str) -> Column:
    """Parse a run's logical date from the first ten characters of ``logical_ts``, ignoring any UTC offset."""
    return parse_strict_date(substring(logical_ts, 1, 10))


def format_next_day(day: Column) -> Column:
    """Format the calendar day after a date or date string as ``yyyy-MM-dd``."""
    return date_add(day.try_cast("date"), 1).cast("string")


def week_start(ts: Column) -> Column:
    """Truncate ``ts`` to the start of its week, Monday 00:00."""
    return trunc(ts.cast("date"), "week").cast("timestamp_ntz")


def is_weekend(ts: Column) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(ts.cast("date")) >= 5


def add_days(ts: Column, days: Column) -> Column:
    """Add calendar days to ``ts``, preserving the time of day."""
    return ts + make_dt_interval(days.cast("int"))


def add_weekdays(ts: Column, days: Column) -> Column:
    """Add ``days`` weekdays (Monday to Friday) to ``ts``. ``days`` must be at least 1."""
    weekday = F.weekday(ts.cast("date"))
    weekday_offset = least(weekday, lit(4)) + days
    return add_days(ts, weekday_offset + 2 * floor(weekday_offset / 5) - weekday)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, interval(MICROSECOND))


def time_bucket(ts: Column, duration: timedelta) -> Column:
    """Return the index of the bucket of width ``duration`` that contains ``ts``, counted from ``CALENDAR_START``."""
    return call_function("div", ts - expr(CALENDAR_START), interval(duration))


def time_bucket_start(bucket: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return expr(CALENDAR_START) + interval(duration) * bucket
