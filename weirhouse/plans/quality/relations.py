"""Referential integrity checks between object tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.model import objects as model
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import SourceObject
from weirhouse.operators.shape import union_all
from weirhouse.sources.raw import open_tables


class Relation(NamedTuple):
    """A foreign key: ``field`` on ``source`` references a ``target`` id within the same tenant."""

    source: SourceObject
    field: str
    target: SourceObject


RELATIONS = (
    Relation(model.BULK_CONTACTS, "account_id", model.ACCOUNTS),
    Relation(model.OPPORTUNITIES, "account_id", model.ACCOUNTS),
    Relation(model.CASES, "account_id", model.ACCOUNTS),
    Relation(model.CONTRACTS, "account_id", model.ACCOUNTS),
    Relation(model.ASSETS, "account_id", model.ACCOUNTS),
    Relation(model.TASKS, "who_id", model.BULK_CONTACTS),
    Relation(model.PRICEBOOK_ENTRIES, "product_id", model.PRODUCTS),
    Relation(model.DEALS, "company_id", model.COMPANIES),
    Relation(model.DEALS, "pipeline", model.PIPELINES),
    Relation(model.TICKETS, "pipeline", model.PIPELINES),
    Relation(model.LINE_ITEMS, "deal_id", model.DEALS),
    Relation(model.ENGAGEMENTS, "deal_id", model.DEALS),
    Relation(model.ENGAGEMENTS, "contact_id", model.CRM_CONTACTS),
)


def _objects_in(relations: Sequence[Relation]) -> list[SourceObject]:
    return list(dict.fromkeys(obj for r in relations for obj in (r.source, r.target)))


def _references_sql(obj: SourceObject, relations: Sequence[Relation]) -> str:
    """Build a SQL array of a record's foreign key references.

    If ``obj`` is a relation target, also include the record's own id with a null ``field_name``.
    """
    references = [
        (f"'{r.field}'", r.target, r.field) for r in relations if r.source is obj
    ]
    if any(r.target is obj for r in relations):
        references.append(("string(NULL)", obj, "id"))
    structs = (
        f"struct({field_sql} AS field_name, '{target.name}' AS target, `{id_col}` AS target_id)"
        for field_sql, target, id_col in references
    )
    return f"array({', '.join(structs)})"


def count_references(records: DataFrame, relations: Sequence[Relation]) -> DataFrame:
    """Count null and dangling foreign keys in a single pass over a service's current records.

    References are pre-aggregated by relation and id, so each window partition stays small even
    when the foreign keys are heavily skewed.
    """
    when_clauses = (
        f"WHEN '{obj.name}' THEN {_references_sql(obj, relations)}"
        for obj in _objects_in(relations)
    )
    reference_counts = (
        records.selectExpr(
            TENANT,
            "object_name",
            f"inline(CASE object_name {' '.join(when_clauses)} END)",
        )
        .groupBy(TENANT, "object_name", "field_name", "target", "target_id")
        .agg(F.count("*").alias("times"))
    )
    target_exists = F.bool_or(F.isnull("field_name")).over(
        Window.partitionBy("target_id", "target", TENANT)
    )
    return (
        reference_counts.withColumn(
            "dangling", F.isnotnull("target_id") & ~target_exists
        )
        .filter("field_name IS NOT NULL")
        .groupBy(TENANT, "object_name", "field_name")
        .agg(
            F.sum("times").alias("records"),
            F.expr("sum(if(target_id IS NULL, times, 0)) AS empty_refs"),
            F.expr("sum(if(dangling, times, 0)) AS dangling_refs"),
            F.count_if("dangling").alias("missing_ids"),
        )
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and dangling references between the object tables, per tenant and relation."""
    tables = open_tables(spark, data_dir)
    reports = []
    for service in model.OBJECTS:
        relations = [r for r in RELATIONS if r.source.service == service]
        records = tables.records(
            _objects_in(relations), sorted({r.field for r in relations})
        )
        counts = count_references(records, relations)
        reports.append(counts.select(F.lit(service).alias("service"), "*"))
    return union_all(reports)
