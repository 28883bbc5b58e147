"""Catalog of queryable views: each table's latest view and the curated views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.literals import typed_literal
from weirhouse.model.chat import CHAT_TABLES
from weirhouse.model.datasets import Table
from weirhouse.model.objects import BULK_OBJECTS, CRM_OBJECTS
from weirhouse.operators.shape import union_all
from weirhouse.plans.views.curated import VIEWS, publish_latest
from weirhouse.sources.raw import Tables, open_tables

ALL_TABLES = (*(obj.table for obj in (*BULK_OBJECTS, *CRM_OBJECTS)), *CHAT_TABLES)


def register_views_for_query(tables: Tables, query: str) -> None:
    """Register only the views a ``spark.sql`` query references, as publishing can be expensive."""
    for name in set(re.findall(r"\bv_\w+", query.lower())):
        find_table_or_view(tables, name)


def find_table_or_view(tables: Tables, name: str) -> DataFrame | None:
    """Publish the named table or view and return its current rows, or None if it does not exist.

    The lookup is case-insensitive.
    """
    normalized_name = name.lower().replace("-", "_")
    for table in ALL_TABLES:
        if normalized_name in (table.name, table.view_name):
            return publish_latest(tables, table)
    return next(
        (view.publish(tables) for view in VIEWS if view.name == normalized_name), None
    )


def _get_dependent_views(tables: Tables, table: Table) -> DataFrame:
    dependent_views = [
        {"view_name": view.name, "description": view.description}
        for view in VIEWS
        if table in view.sources
    ]
    # Count distinct keys to avoid reading the other columns or ordering the versions.
    row_count = tables.versions(table).select(*table.key).distinct().groupBy().count()
    return row_count.select(
        F.inline(
            typed_literal(
                dependent_views, "array<struct<view_name string, description string>>"
            )
        ),
        F.lit(table.name).alias("source_table"),
        F.col("count").alias("source_rows"),
    )


def view_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the curated views with their source tables and each table's current row count."""
    tables = open_tables(spark, data_dir)
    sources = dict.fromkeys(table for view in VIEWS for table in view.sources)
    return union_all(_get_dependent_views(tables, table) for table in sources).select(
        "view_name", "source_table", "source_rows", "description"
    )
