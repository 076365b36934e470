"""Date and timestamp parsing and arithmetic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    explode,
    floor,
    least,
    lit,
    regexp_extract,
    sequence,
    timestamp_add,
    trunc,
    unix_seconds,
)

from carelake.functions.numbers import rounded_ratio

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIMESTAMP_PREFIX_PATTERN = (
    r"^\s*((?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
)
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse the timestamp at the start of the text, returning null if there is none.

    Leading whitespace, unpadded fields and trailing text after the seconds are accepted.
    Date-only values, a `T` separator and invalid dates or times are rejected.
    """
    return regexp_extract(text, _TIMESTAMP_PREFIX_PATTERN, 1).try_cast("timestamp")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal. Naive values are UTC, regardless of the system time zone."""
    return lit(value.isoformat()).cast("timestamp")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return timestamp_add("SECOND", lit(seconds), timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`."""
    return unix_seconds(end) - unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from `start` to `end`, unrounded."""
    return seconds_between(start, end) / HOUR


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Return the hours from `start` to `end`, rounded half up to two decimals."""
    return rounded_ratio(seconds_between(start, end), lit(HOUR), 2)


def total_minutes(wait_seconds: Column, talk_seconds: Column) -> Column:
    """Return a call's wait plus talk time in minutes, rounded half up to two decimals."""
    return F.round((wait_seconds.cast("double") + talk_seconds) / MINUTE, 2)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp, "month")


def add_working_days(timestamp: Column | str, days: int) -> Column:
    """Return the date `days` working days (Monday to Friday) later, ignoring holidays."""
    weekday = least(F.weekday(timestamp), lit(4))
    weekends = floor((weekday + days) / 5).cast("int")
    return date_add(trunc(timestamp, "week"), weekday + days + 2 * weekends)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's `seconds`-wide bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
