"""Parse the CRM's JSON result pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.documents import parse_json_object
from weirhouse.model.datasets import to_ddl, string_columns
from weirhouse.model.objects import SourceObject
from weirhouse.operators.shape import evaluate_once

_MODIFIED_PROPERTY = "hs_lastmodifieddate"


def _build_page_schema(fields: Sequence[str]) -> str:
    """Build a page schema with only the required properties, so the parser skips the rest."""
    properties = string_columns(
        _MODIFIED_PROPERTY, *(name for name in fields if name != "updated_at")
    )
    result_schema = (
        f"id string, updatedAt string, properties struct<{to_ddl(properties)}>"
    )
    return f"results array<struct<{result_schema}>>, paging struct<next struct<after string>>"


def _field_text_sql(name: str, objects: Sequence[SourceObject]) -> str:
    """Build SQL for a field's string value. A property is null unless the object declares it."""
    if name == "updated_at":
        modified_sql = f"_result.properties.{_MODIFIED_PROPERTY}"
        return f"if({modified_sql} != '', {modified_sql}, _result.updatedAt)"
    declaring_objects = [f"'{obj.name}'" for obj in objects if name in obj.fields]
    value_sql = f"_result.properties.`{name}`"
    if len(declaring_objects) == len(objects):
        return value_sql
    return f"if(object_name IN ({', '.join(declaring_objects)}), {value_sql}, NULL)"


def text_rows(
    pages: DataFrame, objects: Sequence[SourceObject], fields: Sequence[str]
) -> DataFrame:
    """Parse JSON pages into one row per record, with ``id`` and ``fields`` as strings.

    See ``sources.records.parse_text_rows``.
    """
    page_columns = [name for name in pages.columns if name != "body"]
    parsed_df = evaluate_once(
        pages, "_page", parse_json_object("body", _build_page_schema(fields))
    )
    enriched_df = parsed_df.selectExpr(
        *page_columns,
        "coalesce(page_cursor, '') AS page_key",
        "nullif(_page.paging.next.after, '') AS next_cursor",
        "if(endpoint = 'search', 'incremental', 'full') AS mode",
        "_page.results IS NOT NULL AS readable",
        "_page.results AS _results",
    )
    metadata_columns = enriched_df.columns[:-1]
    results_df = enriched_df.select(
        *metadata_columns, F.posexplode_outer("_results").alias("_index", "_result")
    )
    return results_df.selectExpr(
        *metadata_columns,
        "_index + 1 AS position",
        "_result.id AS id",
        *(f"{_field_text_sql(name, objects)} AS `{name}`" for name in fields),
    )
