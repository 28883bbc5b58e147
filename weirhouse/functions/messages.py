"""Column expressions for a chat message's ID, timestamp and kind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.text import ColumnOrName, column, is_empty
from weirhouse.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY

TS_TYPE = "decimal(20,6)"
_NUMERIC_TS_PATTERN = r"^\d{1,11}(?:\.\d{1,6})?\z"


def message_id(channel: ColumnOrName, ts: ColumnOrName) -> Column:
    return F.concat(channel, F.lit(":"), ts)


def ts_value(ts: ColumnOrName) -> Column:
    """Parse an epoch-seconds string as an exact decimal; return null if malformed."""
    text = column(ts)
    return F.when(text.rlike(_NUMERIC_TS_PATTERN), text.try_cast(TS_TYPE))


def ts_micros(ts: ColumnOrName) -> Column:
    """Convert an epoch-seconds string to epoch microseconds."""
    return (ts_value(ts) * MICROS_PER_SECOND).cast("bigint")


def ts_date(ts: ColumnOrName) -> Column:
    """Return the UTC date a message was sent, or null if its ts is not numeric."""
    days = (ts_value(ts).cast("bigint") / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def message_kind(thread_ts: ColumnOrName) -> Column:
    return F.when(is_empty(thread_ts), "message").otherwise("thread_reply")


def cursor_label(cursor: ColumnOrName) -> Column:
    """Return a short, stable, filename-safe hash of a page cursor, or '0' for the first page."""
    return F.when(is_empty(cursor), "0").otherwise(F.substring(F.sha1(cursor), 1, 12))
