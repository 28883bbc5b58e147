"""Incremental CRM sync: ingest only the records modified since the stored watermarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.ingest import marks, objects
from weirhouse.ingest.ledger import Ledger
from weirhouse.ingest.marks import WATERMARK_KEY, OVERLAP_SECONDS
from weirhouse.model.datasets import Table, string_columns
from weirhouse.model.objects import CRM, CRM_OBJECTS, SourceObject
from weirhouse.sources.records import filter_pages_by_object
from weirhouse.storage.lake import Lake

PLANS = Table(
    name="hubspot_sync_plans",
    columns={
        "load_no": "bigint",
        "full_refresh": "boolean",
        **string_columns(*WATERMARK_KEY, "mode"),
        "since": "timestamp",
    },
    key=("load_no", "full_refresh", *WATERMARK_KEY),
)


def sync_crm(
    lake: Lake,
    pages: DataFrame,
    runs: DataFrame,
    crm_objects: Sequence[SourceObject] = CRM_OBJECTS,
    full_refresh: bool = False,
    overlap_seconds: int = OVERLAP_SECONDS,
    replace_loaded: bool = False,
    lenient_times: bool = False,
) -> DataFrame:
    """Sync the CRM objects from ``pages`` and return the sync plan used.

    Pages processed by an earlier sync are skipped. A ``full_refresh`` ignores the watermarks and
    reprocesses pages that were filtered by a cutoff. Records from later pages take precedence;
    with ``replace_loaded``, incoming records supersede all loaded ones regardless of page id.

    Watermarks advance last and only for completed ``runs``, so a failed sync or an incomplete run
    never causes the next sync to skip records.
    """
    ledger = Ledger(lake, CRM)
    pending = ledger.unread(
        filter_pages_by_object(pages, crm_objects), wholly=full_refresh
    )
    with ledger.failures_of(pending):
        load_no = ledger.next_load_no()
        plan = _save_plan(
            lake, pending, crm_objects, load_no, full_refresh, overlap_seconds
        )
    max_page_id = (
        ledger.pages().agg(F.max("page_id")).first()[0] if replace_loaded else None
    )
    read_options = objects.ReadOptions(
        lenient_times, None if full_refresh else plan, max_page_id
    )
    objects.sync_pending_pages(lake, crm_objects, pending, runs, read_options)
    loaded_pages = lake.versions(ledger.page_table)
    marks.advance_watermarks(
        lake, marks.compute_run_watermarks(loaded_pages, "max_updated_at", runs)
    )
    return plan


def _save_plan(
    lake: Lake,
    pending: DataFrame,
    crm_objects: Sequence[SourceObject],
    load_no: int,
    full_refresh: bool,
    overlap_seconds: int,
) -> DataFrame:
    """Save the sync mode and cutoff per tenant and object. A resumed load reuses saved values."""
    watermarks = filter_pages_by_object(marks.get_current_watermarks(lake), crm_objects)
    proposed_plan = (
        pending.select(*WATERMARK_KEY)
        .distinct()
        .join(watermarks, list(WATERMARK_KEY), "full")
        .withColumns({"load_no": F.lit(load_no), "full_refresh": F.lit(full_refresh)})
        .withColumn(
            "since",
            marks.incremental_cutoff("mark", F.col("full_refresh"), overlap_seconds),
        )
        .withColumn("mode", marks.sync_mode("since"))
    )
    if load_no > 1 and pending.isEmpty():
        return proposed_plan
    lake.insert_new(PLANS, proposed_plan)
    return read_saved_plan(lake, load_no, full_refresh)


def read_saved_plan(lake: Lake, load_no: int, full_refresh: bool = False) -> DataFrame:
    """Return the mode and cutoff per tenant and object for the sync that began at ``load_no``."""
    matches_load = (F.col("load_no") == load_no) & (
        F.col("full_refresh") == full_refresh
    )
    return lake.versions(PLANS).filter(matches_load)
