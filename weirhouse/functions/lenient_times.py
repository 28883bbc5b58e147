"""Lenient parsing of free-form and legacy timestamp formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.literals import typed_literal
from weirhouse.functions.text import ColumnOrName, non_empty, trim_whitespace
from weirhouse.functions.times import apply_utc_offset, parse_time

# English month names in calendar order.
MONTHS = (
    "january february march april may june july august september october november december"
).split()

# Time zone abbreviations with an unambiguous UTC offset.
ZONE_OFFSETS = {
    "z": "+0000",
    "utc": "+0000",
    "gmt": "+0000",
    "msk": "+0300",
    "msd": "+0400",
}

# Free-form values with a year outside this range are not treated as dates.
_YEAR_RANGE = (1900, 2299)

_MONTH_PATTERN = "(" + "|".join(f"{name}|{name[:3]}" for name in MONTHS) + r"|sept)\.?"
_DAY_PATTERN = r"(\d\d?)(?:st|nd|rd|th)?"
_WEEKDAY_PATTERN = r"^(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,? "
_DATE_REWRITE_RULES = (
    (r"^(\d{4})(\d\d)(\d\d)[t ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1-$2-$3 $4:$5:$6"),
    (r"^(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3"),
    (r"^(\d{4})[/.](\d\d?)[/.](\d\d?)", "$1-$2-$3"),
    (r"^(\d\d?)[/.-](0?[1-9]|1[0-2])[/.-](\d{4})", "$3-$2-$1"),
    (r"^(\d\d?)[/.-](\d\d)[/.-](\d{4})", "$3-$1-$2"),
    (rf"^{_DAY_PATTERN}[ /-]{_MONTH_PATTERN},?[ /-](\d{{4}})", "$3-$2-$1"),
    (rf"^{_MONTH_PATTERN} {_DAY_PATTERN},? (\d{{4}})", "$3-$1-$2"),
    (
        rf"^{_MONTH_PATTERN} {_DAY_PATTERN} (\d\d:\d\d:\d\d(?: [a-z]{{3}})?) (\d{{4}})",
        "$4-$1-$2 $3",
    ),
)
# Groups: year, month, day, hour, minute, seconds, am or pm, zone name, zone offset.
_NORMALIZED_TIME_PATTERN = (
    r"^(\d{4})-(\d\d?|" + _MONTH_PATTERN.replace("(", "(?:", 1) + r")-(\d\d?)"
    r"(?:(?:t|,? |,? at )(\d\d?):(\d\d)(?::(\d\d(?:\.\d{1,3})?)(?:(?<=\.\d{3})\d{1,6})?)?"
    r"(?: ?([ap])m)?(?: ?("
    + "|".join(ZONE_OFFSETS)
    + r"))?(?: ?([+-]\d\d(?::?\d\d)?))?)?\z"
)


def _normalize_time_text(text: Column) -> Column:
    """Lowercase the text and rewrite any recognized date format as year-month-day."""
    text = F.regexp_replace(
        F.regexp_replace(F.lower(text), r"\s+", " "), _WEEKDAY_PATTERN, ""
    )
    for pattern, replacement in _DATE_REWRITE_RULES:
        text = F.regexp_replace(text, pattern + r"(?!\d)", replacement)
    return text


def _parse_normalized_time(text: Column) -> Column:
    year, month, day, hour, minute, seconds, am_pm, zone, offset = (
        non_empty(F.regexp_extract(text, _NORMALIZED_TIME_PATTERN, group))
        for group in range(1, 10)
    )
    month_numbers = typed_literal(
        {name[:3]: n for n, name in enumerate(MONTHS, 1)}, "map<string,int>"
    )
    hour = F.coalesce(hour.cast("int"), F.lit(0))
    local_time = F.try_make_timestamp(
        F.when(year.cast("int").between(*_YEAR_RANGE), year.cast("int")),
        F.coalesce(month.try_cast("int"), month_numbers[F.substring(month, 1, 3)]),
        day.cast("int"),
        F.when(am_pm.isNull(), hour).when(
            hour.between(1, 12), hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
        ),
        F.coalesce(minute.cast("int"), F.lit(0)),
        F.coalesce(seconds, F.lit("0")).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    numeric_offset = F.rpad(F.translate(offset, ":", ""), 5, "0")
    zone_offset = typed_literal(ZONE_OFFSETS, "map<string,string>")[zone]
    return apply_utc_offset(local_time, F.coalesce(numeric_offset, zone_offset))


def parse_time_leniently(text: ColumnOrName) -> Column:
    """Parse a timestamp in any common format, to the millisecond; return null if none matches.

    In addition to the :func:`parse_time` formats, this accepts epoch seconds (nine or ten digits),
    compact, slash- and dot-separated dates, English month and weekday names, times without seconds,
    AM/PM, and the zone names in ``ZONE_OFFSETS``. An ambiguous '03/04/2026' is parsed day first.
    Invalid dates return null and are never rolled over.
    """
    value = trim_whitespace(text)
    millis = F.floor(value.try_cast("decimal(19,9)") * 1000).cast("bigint")
    # Bind the normalized text through a one-element array so it is evaluated once per value.
    free_form = F.transform(
        F.array(_normalize_time_text(value)), _parse_normalized_time
    )[0]
    return (
        F.when(value.rlike(r"^\d{9,10}(\.\d{1,9})?\z"), F.timestamp_millis(millis))
        .when(value.rlike(r"^\d{8}\z"), free_form)
        .otherwise(F.coalesce(parse_time(value), free_form))
    )
