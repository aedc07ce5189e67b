"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

HOUR = 3_600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def start_of_day(day: date | Column) -> Column:
    """Return midnight UTC at the start of the day. A literal date is constant-folded, allowing predicate pushdown."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * DAY)


def end_of_day(day: date | Column) -> Column:
    """Return the exclusive end of the day: midnight UTC on the following day."""
    return start_of_day(date_add(lit(day), 1))


def days_since(timestamp: Column | str, as_of: date) -> Column:
    """Return the number of calendar days from the timestamp's UTC date to `as_of`, negative if that date is later."""
    return datediff(lit(as_of), utc_day(timestamp))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add the given number of seconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND)
