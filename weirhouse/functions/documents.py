"""Strict parsing of JSON documents."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.reuse import reusable

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The field name is random so that input documents cannot collide with it or spoof it.
_SENTINEL = f"_{secrets.token_hex(12)}"


def parse_json_objects(text: Column, members: str) -> Column:
    """Parse comma-separated JSON objects into structs of ``members``; return null if malformed.

    ``from_json`` stops at the end of the first value and ignores trailing content, such as an
    error page appended by a proxy. To detect this, the text is wrapped in an array that ends with
    a sentinel. The parser only finds the sentinel there if the text leaves the array intact.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{members}, {_SENTINEL} boolean>>"

    def strip_sentinel(values: Column) -> Column:
        is_valid = F.try_element_at(values, F.lit(-1))[_SENTINEL] & ~F.exists(
            values, F.isnull
        )
        payload = F.slice(values, 1, F.size(values) - 1)
        return F.when(
            is_valid, F.transform(payload, lambda value: value.dropFields(_SENTINEL))
        )

    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)[_SENTINEL]),
        strip_sentinel,
    )[0]


def get_single_element(objects: Column) -> Column:
    """Return the array's only element, or null if its size is not exactly one."""
    return F.transform(F.array(objects), lambda arr: F.when(F.size(arr) == 1, arr[0]))[
        0
    ]


@reusable
def parse_json_object(name: str, members: str) -> Column:
    """Parse column ``name`` into a struct of ``members``; null unless it is one JSON object."""
    return get_single_element(parse_json_objects(F.col(name), members))
