"""Pagination completeness checks for CRM runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.objects import CRM, CRM_OBJECTS
from weirhouse.operators.graphs import find_reachable_nodes
from weirhouse.operators.shape import union_all
from weirhouse.session import materialize
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import (
    RUN_KEY,
    get_latest_readable_fetches,
    filter_pages_by_object,
    parse_text_rows,
)


def resolve_cursor_chains(fetches: DataFrame) -> DataFrame:
    """Traverse the cursor chain of each run, tenant and object, and return its outcome."""
    record_counts = (
        parse_text_rows(fetches, CRM_OBJECTS, fields=[])
        .groupBy(*RUN_KEY, "page_id", "page_key", "next_cursor", "readable")
        .agg(F.count("position").alias("records"))
    )
    pages = materialize(
        get_latest_readable_fetches(record_counts).selectExpr(
            *RUN_KEY, "page_key AS node", "next_cursor AS successor", "records"
        )
    )
    cursors = find_reachable_nodes(
        pages.filter("node = ''"), pages.filter("successor IS NOT NULL"), RUN_KEY
    )
    # A reachable cursor with no matching page marks a gap in the chain.
    page_reachability = pages.join(
        cursors.withColumn("reached", F.lit(True)), [*RUN_KEY, "node"], "full"
    )
    runs = filter_pages_by_object(fetches, CRM_OBJECTS).select(*RUN_KEY)
    outcome = """
        CASE WHEN count(reached) = 0 THEN 'no_start'
             WHEN bool_or(reached AND records IS NULL) THEN 'broken'
             WHEN bool_or(reached AND successor IS NULL) THEN 'complete'
             ELSE 'loop' END AS outcome
    """
    return (
        union_all([page_reachability, runs])
        .groupBy(*RUN_KEY)
        .agg(
            F.expr(outcome),
            F.expr("max(node) FILTER (WHERE records IS NULL) AS missing_cursor"),
            F.expr("count(records) FILTER (WHERE reached) AS pages_reached"),
            F.expr("count(records) FILTER (WHERE reached IS NULL) AS pages_unreached"),
            F.expr(
                "coalesce(sum(records) FILTER (WHERE reached), 0) AS records_reached"
            ),
        )
    )


def crm_cursor_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each CRM run's cursors from its first page to verify completeness or locate the gap.

    The outcome is 'complete', 'broken' (a cursor has no readable page), 'loop' (the cursors form
    a cycle) or 'no_start' (there is no readable first page).
    """
    return resolve_cursor_chains(RawLogs(spark, data_dir).pages(CRM))
