"""String helpers for empty checks, trimming, name normalization and domain extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def is_empty(text: ColumnOrName) -> Column:
    """Return true for null or ''. The result is never null."""
    return null_to_empty(text) == ""


def all_non_empty(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Return true if no value is null or ''. Never returns null; supports predicate pushdown."""
    value = column(first)
    is_present = value.isNotNull() & (value != "")
    return is_present & all_non_empty(*others) if others else is_present


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    value = column(text)
    return F.when(value != "", value)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase the text to normalize manually entered values for comparison."""
    return F.lower(trim_whitespace(text))


def email_domain(email: ColumnOrName) -> Column:
    """Extract the domain after the last '@' of the normalized address; return null if missing."""
    address = folded(email)
    return F.when(address.contains("@"), non_empty(F.substring_index(address, "@", -1)))


def web_domain(domain: ColumnOrName) -> Column:
    """Normalize the domain and strip one leading 'www.'; return null if the result is empty."""
    return non_empty(F.regexp_replace(folded(domain), r"^www\.", ""))


def snake_case(name: ColumnOrName) -> Column:
    """Convert to snake case, e.g. 'AnnualRevenue' to 'annual_revenue'."""
    return F.lower(F.regexp_replace(name, r"(?s)(?<=.)([A-Z])", "_$1"))


def camel_case(name: ColumnOrName) -> Column:
    """Convert to upper camel case, e.g. 'annual_revenue' to 'AnnualRevenue'."""
    return F.translate(F.initcap(F.translate(name, "_", " ")), " ", "")


def count_occurrences(text: Column, term: Column) -> Column:
    """Count non-overlapping occurrences of the non-empty literal ``term`` in ``text``."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, term))
    return (removed_bytes / F.octet_length(term)).cast("int")
