"""Compaction of data lake tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.literals import create_literal_df
from weirhouse.ingest import backfill, backlog, incremental, live, marks
from weirhouse.ingest.ledger import Ledger
from weirhouse.model.datasets import Table
from weirhouse.model.objects import BULK, CHAT, CRM
from weirhouse.plans.views.catalog import ALL_TABLES
from weirhouse.session import run_concurrently
from weirhouse.storage.lake import Lake
from weirhouse.streaming import (
    bounded_dedup,
    counters,
    crm_pages,
    live_chat,
    pause_resume,
    timeline_feed,
)

_REPORT_SCHEMA = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
}


def compactable_tables(lake: Lake) -> list[Table]:
    """Return the existing tables that accumulate files or row versions with every load."""
    ledgers = [Ledger(lake, service) for service in (BULK, CRM, CHAT)]
    tables = (
        *ALL_TABLES,
        *(table for ledger in ledgers for table in ledger.tables),
        *(
            marks.WATERMARKS,
            incremental.PLANS,
            backfill.HISTORY_PAGES,
            backfill.CHECKPOINTS,
        ),
        *(
            live.COUNTED_MESSAGES,
            live.CHANNEL_WATERMARKS,
            live.DEAD_LETTERS,
            backlog.BACKLOG,
        ),
        *(counters.ARRIVALS, counters.VOLUME, counters.DELIVERED_WATERMARKS),
        *(pause_resume.RECEIPTS, timeline_feed.FEED, crm_pages.COMPANY_REVENUE),
        *(live_chat.STATES, bounded_dedup.EMITTED_DELIVERIES),
    )
    return [table for table in tables if lake.exists(table)]


def _compact_table(lake: Lake, table: Table) -> tuple[str, int, int]:
    rows_before = lake.versions(table).count()
    lake.compact(table)
    return table.name, rows_before, lake.versions(table).count()


def compact(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] | None = None
) -> DataFrame:
    """Compact the given tables (default: all), dropping superseded rows and merging small files.

    The tables must have no concurrent writers during compaction.
    """
    lake = Lake(spark, data_dir)
    by_name = {table.name: table for table in compactable_tables(lake)}
    names = sorted(by_name if tables is None else set(tables))
    if unknown := [name for name in names if name not in by_name]:
        raise ValueError(
            f"the lake has no tables {unknown}; choose from {sorted(by_name)}"
        )
    counts = run_concurrently(
        spark, [partial(_compact_table, lake, by_name[name]) for name in names]
    )
    return create_literal_df(spark, _REPORT_SCHEMA, counts)
