"""Parse the CSV result pages of bulk exports.

Spark's CSV reader applies a single header to all of its input. Here each page has its own header,
with columns reordered, added or missing, and is stored in a column alongside its run and tenant.
Pages are therefore parsed with regular expressions, inside the JVM and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.literals import typed_literal
from weirhouse.functions.reuse import reusable
from weirhouse.functions.text import (
    ColumnOrName,
    all_non_empty,
    camel_case,
    column,
    snake_case,
)
from weirhouse.model.objects import SourceObject
from weirhouse.operators.shape import evaluate_once

# Maps a snake_case header to its field name where the two differ.
_FIELD_ALIASES = {"contract_term": "contract_term_months"}

# Possessive quantifiers prevent a stack overflow when matching long values.
# Lines end with LF or CRLF.
_CELL_PATTERN = r'(?:"[^"]*")*+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
# Fast paths: most lines are either unquoted or fully quoted, and contain no escapes.
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
_QUOTED_LINE_PATTERN = r'"[^"]*+"(?:,"[^"]*+")*+(?=\r?\n|\z)'
_LINE_PATTERN = rf"{_UNQUOTED_LINE_PATTERN}|{_QUOTED_LINE_PATTERN}|(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def _resolve_alias(name: Column, aliases: dict[str, str]) -> Column:
    return F.coalesce(typed_literal(aliases, "map<string,string>")[name], name)


def field_name(header: ColumnOrName) -> Column:
    """Convert a CSV header name to its field name."""
    return _resolve_alias(snake_case(header), _FIELD_ALIASES)


def header_name(field: ColumnOrName) -> Column:
    """Convert a field name to the CSV header name used in exports."""
    return camel_case(
        _resolve_alias(column(field), {v: k for k, v in _FIELD_ALIASES.items()})
    )


def header_line(body: ColumnOrName) -> Column:
    return F.regexp_extract(body, _LINE_PATTERN, 0)


def cells(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted values."""

    def unquote(cell: Column) -> Column:
        inner = F.substring(cell, 2, F.length(cell) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    text = column(line)
    raw_cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return (
        F.when(~text.contains('"'), F.split(text, ","))
        .when(
            text.rlike(rf"^{_QUOTED_LINE_PATTERN}\z"),
            F.regexp_extract_all(text, F.lit('"([^"]*+)"'), 1),
        )
        .otherwise(F.transform(raw_cells, unquote))
    )


@reusable
def _parse_page(
    objects: tuple[SourceObject, ...], names: tuple[str, ...]
) -> tuple[Column, Column, Column]:
    """Return expressions for a page's header fields, the indices of ``names``, and its records.

    Indices are zero-based, and null for fields missing from the page or its object. The header
    is reversed so that a duplicate column name resolves to its last occurrence.
    """
    snake_case_names = F.transform(cells(header_line("body")), snake_case)
    header = F.reverse(
        F.transform(snake_case_names, lambda name: _resolve_alias(name, _FIELD_ALIASES))
    )

    fields_by_object = {
        obj.name: [
            name if name == "id" or name in obj.fields else None for name in names
        ]
        for obj in objects
    }
    object_fields = typed_literal(fields_by_object, "map<string,array<string>>")[
        F.col("object_name")
    ]
    reverse_positions = F.transform(
        object_fields, lambda name: F.array_position("_header", name).cast("int")
    )
    column_indices = F.transform(
        reverse_positions, lambda pos: F.when(pos > 0, F.size("_header") - pos)
    )

    lines = F.regexp_extract_all("body", F.lit(_LINE_PATTERN), 0)
    return (
        header,
        column_indices,
        F.transform(F.filter(lines, lambda _, index: index > 0), cells),
    )


def text_rows(
    pages: DataFrame, objects: Sequence[SourceObject], fields: Sequence[str]
) -> DataFrame:
    """Parse CSV pages into one row per record, with ``id`` and ``fields`` as strings.

    See ``sources.records.parse_text_rows``.
    """
    names = ("id", *fields)
    header, column_indices, records = _parse_page(tuple(objects), names)
    page_columns = [name for name in pages.columns if name != "body"]
    return (
        evaluate_once(pages, "_header", header)
        .withColumns({"_slots": column_indices, "readable": all_non_empty("body")})
        .select(
            *page_columns,
            "readable",
            "_slots",
            F.posexplode_outer(records).alias("_index", "_cells"),
        )
        .selectExpr(
            *page_columns,
            "CAST(page_no AS string) AS page_key",
            "CAST(NULL AS string) AS next_cursor",
            "'full' AS mode",
            "readable",
            "_index + 1 AS position",
            *(
                f"get(_cells, _slots[{index}]) AS `{name}`"
                for index, name in enumerate(names)
            ),
        )
    )
