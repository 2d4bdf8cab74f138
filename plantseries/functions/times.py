"""Timestamp parsing, rounding and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = datetime(1899, 12, 30, tzinfo=UTC)

# Datetime formats for ledgers, historian requests, sample listings and file names.
LEDGER_FORMAT = "yyyy-MM-dd HH:mm:ss"
REQUEST_FORMAT = "MM/dd/yyyy"
SAMPLE_FORMAT = "MM/dd/yyyy HH:mm:ss.SSSSSS"
FILE_TIME_FORMAT = "yyyyMMdd_HHmmss"
FILE_DAY_FORMAT = "yyyyMMdd"

_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_US_DATE = r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})"
_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    return (
        as_utc(value) - EPOCH if isinstance(value, datetime) else value
    ) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def floor_datetime(dt: datetime, unit: timedelta) -> datetime:
    """Round ``dt`` down to a multiple of ``unit`` since the epoch."""
    return from_micros(to_micros(dt) // to_micros(unit) * to_micros(unit))


def as_timestamp_column(value: datetime | str) -> Column:
    """Return a timestamp column for a literal datetime or a column name."""
    return (
        F.col(value)
        if isinstance(value, str)
        else F.timestamp_micros(F.lit(to_micros(value)))
    )


def add_duration(ts: Column | str, duration: timedelta | Column) -> Column:
    """Add elapsed time, given as a timedelta or a column of microseconds, ignoring daylight saving."""
    return F.timestamp_micros(
        F.unix_micros(ts)
        + (to_micros(duration) if isinstance(duration, timedelta) else duration)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def floor_timestamp(
    ts: Column | str, unit: timedelta, origin: datetime | str = EPOCH
) -> Column:
    """Round ``ts`` down to the start of its bucket, using buckets of length ``unit`` aligned to ``origin``."""
    return add_duration(
        ts, -F.pmod(micros_between(as_timestamp_column(origin), ts), to_micros(unit))
    )


def round_timestamp(ts: Column | str, unit: timedelta) -> Column:
    """Round ``ts`` to the nearest multiple of ``unit`` since the epoch, rounding half to even."""
    unit_micros = to_micros(unit)
    remainder = F.pmod(F.unix_micros(ts), 2 * unit_micros)
    n_units = (
        F.when(remainder * 2 <= unit_micros, 0)
        .when(remainder * 2 < 3 * unit_micros, 1)
        .otherwise(2)
    )
    return add_duration(ts, n_units.cast("long") * unit_micros - remainder)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), to_micros(DAY)).cast("int")
    )


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone."""
    return F.when(
        F.isnotnull(ts),
        F.to_csv(F.struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )


def parse_ledger_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for any other input."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE} {_TIME_OF_DAY}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and zone offset, defaulting to UTC."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE}T{_TIME_OF_DAY}(?:\.\d+)?{_ZONE}?\z"),
        _parse_timestamp_default_utc(text),
    )


def to_utc(text: Column) -> Column:
    """Parse a user-entered date: a spreadsheet serial date, ``yyyy-MM-dd`` or ``M/d/yyyy``.

    A date may be followed by a time (default midnight) with an optional zone offset (default UTC).
    Any other input, including invalid dates, returns null. The text must already be stripped.
    """
    elapsed_micros = F.round(
        text.try_cast("decimal(26, 21)") * F.lit(to_micros(DAY)).cast("decimal(11, 0)")
    )
    year_first = F.regexp_replace(text, rf"\A{_US_DATE}", "$3-$1-$2")
    timestamp_text = F.regexp_replace(year_first, r"\A([\d-]+)\z", "$1 00:00:00")
    is_serial_date = text.rlike(r"\A\d{1,5}(?:\.\d+)?\z")
    is_date = text.rlike(
        rf"\A(?:{_ISO_DATE}|{_US_DATE})(?:[ T]{_TIME_OF_DAY}{_ZONE}?)?\z"
    )
    serial_date_ts = add_duration(
        as_timestamp_column(SPREADSHEET_EPOCH), elapsed_micros.cast("long")
    )
    return F.when(is_serial_date, serial_date_ts).when(
        is_date, _parse_timestamp_default_utc(timestamp_text)
    )


def _parse_timestamp_default_utc(text: Column) -> Column:
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.concat(text, F.when(has_zone, "").otherwise("Z")).try_cast("timestamp")
