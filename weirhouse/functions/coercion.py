"""Coerce source strings to typed values. Malformed values become null and never fail a load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.lenient_times import parse_time_leniently
from weirhouse.functions.reuse import reusable
from weirhouse.functions.text import ColumnOrName, non_empty, trim_whitespace
from weirhouse.functions.times import format_iso_timestamp, parse_time
from weirhouse.model.objects import BOOL, DATETIME, FLOAT, INT, STRING, FieldType

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TRUE_PATTERN = r"(?i)^(?:true|1|yes)\z"

# Defaults that replace nulls in a warehouse without nullable columns.
_DEFAULTS = {
    STRING: "''",
    FLOAT: "0D",
    INT: "0",
    BOOL: "false",
    DATETIME: "timestamp_seconds(0)",
}


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal. A plain cast would also accept 'NaN', 'inf', '5d' and '0x1p3'."""
    value = trim_whitespace(text)
    number = value.try_cast("double")
    return F.when(
        value.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_int(text: ColumnOrName) -> Column:
    """Parse a decimal number and truncate it toward zero; return null on 32-bit overflow."""
    return parse_double(text).try_cast("int")


def parse_bool(text: ColumnOrName) -> Column:
    """Return true for 'true', '1' or 'yes' (case-insensitive), null if null or '', else false."""
    return trim_whitespace(non_empty(text)).rlike(_TRUE_PATTERN)


PARSERS = {
    STRING: non_empty,
    FLOAT: parse_double,
    INT: parse_int,
    BOOL: parse_bool,
    DATETIME: parse_time,
}


@reusable
def typed(name: str, field_type: FieldType, lenient_times: bool = False) -> Column:
    """Parse the string column ``name`` as ``field_type``, keeping its name."""
    if lenient_times and field_type is DATETIME:
        return parse_time_leniently(name).alias(name)
    return PARSERS[field_type](name).alias(name)


def coalesce_default(name: str, field_type: FieldType) -> Column:
    """Replace nulls with the type's default: '', 0, false or the Unix epoch."""
    return F.coalesce(name, F.expr(_DEFAULTS[field_type]))


def portable_type(field_type: FieldType) -> str:
    """Return a field's SQL type in landed files, which any loader must be able to read."""
    return {BOOL: "int", DATETIME: "string"}.get(field_type, field_type.value)


@reusable
def to_portable(name: str, field_type: FieldType) -> Column:
    """Convert a field to its landing format: booleans as 0 or 1, timestamps as ISO strings."""
    value = format_iso_timestamp(name) if field_type is DATETIME else F.col(name)
    return value.cast(portable_type(field_type)).alias(name)


@reusable
def from_portable(name: str, field_type: FieldType) -> Column:
    """Cast a landed column back to ``field_type``; the inverse of :func:`to_portable`."""
    return F.col(name).try_cast(field_type.value).alias(name)
