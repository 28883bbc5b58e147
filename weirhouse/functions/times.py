"""Parse and format timestamps. Dates and strings without a time zone are UTC in every session."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.text import ColumnOrName, non_empty, trim_whitespace

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_EPOCH_MILLIS_PATTERN = r"^\d{1,13}\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
# Fast path for the format the source APIs nearly always use: it needs no offset or truncation.
_UTC_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})?(?:Z|\+0000)\z"
# Group 1 is the wall-clock time and group 2 the offset from UTC, if there is one.
_ISO_TIME_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?))"
    r"(?:Z|([+-]\d\d:?\d\d))?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    micros = (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def apply_utc_offset(local_time: Column, offset: Column) -> Column:
    """Convert a local time at offset '[+-]hh:mm' or '[+-]hhmm' to UTC, truncated to milliseconds.

    ``local_time`` is the wall-clock time parsed as if it were UTC. An empty offset means UTC.
    """
    hhmm = F.coalesce(F.replace(non_empty(offset), F.lit(":")).cast("bigint"), F.lit(0))
    offset_minutes = (hhmm / 100).cast("bigint") * 60 + hhmm % 100
    return F.timestamp_millis(F.unix_millis(local_time) - offset_minutes * 60_000)


def parse_time(text: ColumnOrName) -> Column:
    """Parse epoch millis or an ISO 8601 date or timestamp, truncated to millis; null if invalid."""
    value = trim_whitespace(text)
    # Spark resolves a time-only string to today, so append midnight only if a date matched.
    utc_suffix = F.when(value.rlike(_ISO_DATE_PATTERN), "T00:00:00Z").otherwise("Z")
    local_time = F.concat(
        F.regexp_extract(value, _ISO_TIME_PATTERN, 1), utc_suffix
    ).try_cast("timestamp")
    parsed_iso = apply_utc_offset(
        local_time, F.regexp_extract(value, _ISO_TIME_PATTERN, 2)
    )
    parsed_epoch = F.timestamp_millis(value.try_cast("bigint"))
    parsed_utc = F.replace(value, F.lit("+0000"), F.lit("Z")).try_cast("timestamp")
    return (
        F.when(value.rlike(_UTC_TIME_PATTERN), parsed_utc)
        .when(value.rlike(_EPOCH_MILLIS_PATTERN), parsed_epoch)
        .otherwise(parsed_iso)
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as 'YYYY-MM-DDThh:mm:ss+00:00', with a six-digit fraction if it is nonzero."""
    utc_text = F.replace(to_utc_ntz(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(utc_text.contains("."), F.rpad(utc_text, 26, "0")).otherwise(
        utc_text
    )
    return F.concat(padded, F.lit("+00:00"))


def subtract_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) - seconds * MICROS_PER_SECOND)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration in microseconds; negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)
