"""Strict ISO date/time parsing and epoch-aligned windows. The session time zone must be UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tickloom.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The last millisecond of the year 9999; later timestamps do not fit a four-digit ISO year.
MAX_EPOCH_MILLIS = 253_402_300_799_999

ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Validate the format first: Spark casts "2026" to a timestamp and "10:30:00" to that time today.
_DATE_FRAGMENT = r"(?!0000)\d{4}-\d{2}-\d{2}"
DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
TIMESTAMP_PATTERN = (
    rf"\A{_DATE_FRAGMENT}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse a full ISO timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` string as a date, returning null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1970 to 9999."""
    return timestamp_millis(when(millis.between(0, MAX_EPOCH_MILLIS), millis))


def format_iso_timestamp(ts: Column) -> Column:
    """Format as an ISO string without a time zone, including microseconds only if nonzero."""
    return when(
        unix_micros(ts) % to_micros(SECOND) == 0,
        date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
    ).otherwise(date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def period_number(ts: Column | str, interval: timedelta) -> Column:
    """Return the epoch-based index of the window [start, start + interval) containing `ts`."""
    return floor_divide(unix_micros(ts), to_micros(interval))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` down to a multiple of `interval`."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def ceil_time(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` up to a multiple of `interval`."""
    micros = unix_micros(ts)
    return timestamp_micros(micros + pmod(-micros, lit(to_micros(interval))))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds, the unit of Spark timestamps."""
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def as_utc_or_now(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC, defaulting to the current time."""
    return as_utc(dt or datetime.now(timezone.utc))
