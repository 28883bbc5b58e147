"""Extracts of current records for systems with row limits or no null support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.coercion import coalesce_default
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import (
    BULK,
    BULK_CONTACTS,
    CRM,
    LINE_ITEMS,
    PIPELINES,
    RECORD_KEY,
    SourceObject,
    merge_fields,
    get_objects_by_name,
)
from weirhouse.operators.ordered import group_size, row_position, scan
from weirhouse.session import materialize
from weirhouse.sources.raw import open_tables
from weirhouse.sources.records import OBJECT_RECORD_KEY, object_has_field

MAX_ROWS_PER_TENANT = 10_000


def limit_per_tenant(df: DataFrame, cap: int) -> DataFrame:
    """Return each tenant's first ``cap`` rows by id.

    Adds the row number as ``position`` and the tenant's truncated row count as ``left_out``.
    """
    numbered = scan(
        materialize(df),
        [TENANT],
        ["id"],
        position=row_position(),
        left_out=group_size(),
    )
    return numbered.filter(F.col("position") <= cap).withColumns(
        {
            "position": F.col("position").cast("int"),
            "left_out": F.greatest(F.col("left_out") - cap, F.lit(0)),
        }
    )


def bulk_capped_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    object_name: str = BULK_CONTACTS.name,
    fields: Sequence[str] | None = None,
    cap: int = MAX_ROWS_PER_TENANT,
) -> DataFrame:
    """Extract selected fields of one bulk object, applying the source query's per-tenant row limit.

    Each row includes the number of its tenant's records that the limit excluded.
    """
    (obj,) = get_objects_by_name(BULK, [object_name])
    current = open_tables(spark, data_dir).latest(obj.table)
    return limit_per_tenant(current.select(*RECORD_KEY, *(fields or obj.fields)), cap)


def fill_defaults(df: DataFrame, objects: Sequence[SourceObject]) -> DataFrame:
    """Replace nulls with type defaults and count the replacements in ``filled``.

    Fields that do not belong to a record's object stay null.
    """
    fields = merge_fields(objects)
    has_field = {name: object_has_field(objects, name) for name in fields}
    null_flags = [
        (has_field[name] & F.col(name).isNull()).cast("int") for name in fields
    ]
    return df.select(
        *OBJECT_RECORD_KEY,
        *(
            F.when(has_field[name], coalesce_default(name, dtype)).alias(name)
            for name, dtype in fields.items()
        ),
        sum(null_flags).alias("filled"),
    )


def bronze_default_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = CRM,
    objects: Sequence[str] = (LINE_ITEMS.name, PIPELINES.name),
) -> DataFrame:
    """Replace nulls with '', 0, false or the epoch for a warehouse with non-nullable columns.

    Defaults are applied after the merge, so an older version never supplies a value.
    """
    selected_objects = get_objects_by_name(service, objects)
    return fill_defaults(
        open_tables(spark, data_dir).records(selected_objects), selected_objects
    )
