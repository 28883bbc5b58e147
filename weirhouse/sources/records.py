"""Parse typed records from bulk export or CRM pages.

Multiple objects from the same service are read in a single pass. The output has the union of
their fields, null where an object lacks a field, and ``object_name`` identifies each row's object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.coercion import typed
from weirhouse.functions.reuse import reusable
from weirhouse.functions.text import all_non_empty
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import (
    BULK,
    CRM,
    STRING,
    SourceObject,
    merge_fields,
    get_object_names,
    get_common_service,
)
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import only
from weirhouse.sources import bulk_csv, crm_json

LOAD_ORDER = ("page_id", "position")
RUN_KEY = ("run_id", "org_id", "object_name")
OBJECT_RECORD_KEY = ("object_name", TENANT, "id")

_READERS = {BULK: bulk_csv.text_rows, CRM: crm_json.text_rows}

Objects = Sequence[SourceObject]
FieldNames = Sequence[str] | None


def filter_pages_by_object(pages: DataFrame, objects: Objects) -> DataFrame:
    return only(pages, "object_name", get_object_names(objects))


def parse_text_rows(
    pages: DataFrame, objects: Objects, fields: FieldNames = None
) -> DataFrame:
    """Parse the objects' records as strings, reading only ``fields`` if given.

    Each row has its page's columns except the body; the page's ``page_key``, ``next_cursor``,
    ``mode`` and ``readable``; and the record's ``position``, ``id`` and fields. A page without
    records yields one row with a null position, so that it can still be tracked.
    """
    selected_fields = list(merge_fields(objects) if fields is None else fields)
    return _READERS[get_common_service(objects)](
        filter_pages_by_object(pages, objects), objects, selected_fields
    )


def parse_typed_rows(
    pages: DataFrame,
    objects: Objects,
    fields: FieldNames = None,
    lenient_times: bool = False,
) -> DataFrame:
    """Apply :func:`parse_text_rows`, cast the fields, and add the tenant and rank columns."""
    field_types = {"id": STRING, **merge_fields(objects)}
    selected_fields = field_types if fields is None else ["id", *fields]
    typed_columns = {
        name: typed(name, field_types[name], lenient_times) for name in selected_fields
    }
    metadata_columns = {TENANT: F.col("org_id"), "ranks_as": F.col("page_id")}
    return parse_text_rows(pages, objects, fields).withColumns(
        typed_columns | metadata_columns
    )


def is_object(obj: SourceObject) -> Column:
    return F.col("object_name") == obj.name


def object_has_field(objects: Objects, field: str) -> Column:
    """Check whether a row's object is one of ``objects`` and declares ``field``."""
    return F.col("object_name").isin(
        [obj.name for obj in objects if field in obj.fields]
    )


@reusable
def is_valid() -> Column:
    """Check whether a row from :func:`parse_typed_rows` is a record with a complete key."""
    return F.col("position").isNotNull() & all_non_empty("id", TENANT)


def is_invalid() -> Column:
    """Check whether a row from :func:`parse_typed_rows` is a record missing its id or tenant."""
    return F.col("position").isNotNull() & ~all_non_empty("id", TENANT)


def get_valid_records(
    pages: DataFrame, objects: Objects, fields: FieldNames = None
) -> DataFrame:
    """Return all valid record versions, including duplicates from refetched pages."""
    return parse_typed_rows(pages, objects, fields).filter(is_valid())


def current_records(
    pages: DataFrame, objects: Objects, fields: FieldNames = None
) -> DataFrame:
    """Return the latest valid record for each object, tenant and id, by load order.

    Fields are not merged across versions.
    """
    return latest(
        get_valid_records(pages, objects, fields), OBJECT_RECORD_KEY, LOAD_ORDER
    )


def get_latest_readable_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest readable fetch of each page."""
    return latest(pages.filter("readable"), [*RUN_KEY, "page_key"], ["page_id"])


def table_name(service: str) -> Column:
    """Return the target table name for a row's ``object_name``."""
    return F.concat(F.lit(f"bronze_{service}_"), F.lower("object_name"))


def record_json(objects: Objects, *extra_columns: str) -> Column:
    """Serialize a record's typed fields and ``extra_columns`` to a JSON object, omitting nulls."""
    return F.to_json(
        F.struct("id", *extra_columns, *merge_fields(objects)), {"timeZone": "UTC"}
    )
