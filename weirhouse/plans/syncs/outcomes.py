"""Sync all three services and mark runs with missing pages as failed."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ingest import marks
from weirhouse.ingest.backfill import backfill
from weirhouse.ingest.ledger import LOADED, FAILURE_RECORDED_NOTE, Ledger, format_error
from weirhouse.ingest.marks import WATERMARK_KEY
from weirhouse.ingest.objects import ReadOptions, sync_pages
from weirhouse.model.logs import CHAT_HISTORY
from weirhouse.model.objects import CHAT, CRM, OBJECTS
from weirhouse.model.runs import COMPLETED, FAILED
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.shape import only, union_all
from weirhouse.plans.runs.logs import get_ledgers
from weirhouse.session import materialize, run_concurrently
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import RUN_KEY, parse_text_rows
from weirhouse.storage.lake import Lake

logger = logging.getLogger(__name__)


@contextmanager
def _suppress_recorded_failures() -> Iterator[None]:
    """Log and suppress failures recorded in the ledger so other runs continue; re-raise the rest."""
    try:
        yield
    except Exception as exc:
        if FAILURE_RECORDED_NOTE not in getattr(exc, "__notes__", ()):
            raise
        logger.error("some runs failed: %s", format_error(exc))


def _summarize_page_fetches(pages: DataFrame, service: str) -> DataFrame:
    """Return the ``first`` fetch and ``final`` readable fetch (null if none) per run and page."""
    fetches = parse_text_rows(pages, OBJECTS[service], fields=[]).filter(
        "coalesce(position, 1) = 1"
    )
    return fetches.groupBy(*RUN_KEY, "page_key").agg(
        F.min("page_id").alias("first"),
        F.expr("max(page_id) FILTER (WHERE readable) AS final"),
    )


def sync_whole_runs(lake: Lake, service: str, pages: DataFrame) -> None:
    """Sync the last readable fetch of each page, and fail runs in which a page has none.

    Bulk exports are all-or-nothing, so an incomplete run loads nothing. A CRM run loads the pages
    before the first gap, and a later sync resumes from there once the page is readable.
    """
    fetch_summary = materialize(_summarize_page_fetches(pages, service))
    first_gap = F.min(F.struct("first", "page_key"))
    gaps = (
        fetch_summary.filter("final IS NULL")
        .groupBy(*RUN_KEY)
        .agg(first_gap.alias("gap"))
    )
    is_loadable = F.col("gap").isNull() | F.lit(service == CRM) & (
        F.col("final") < F.col("gap.first")
    )
    loadable_ids = (
        join_dimension(fetch_summary, gaps, RUN_KEY)
        .filter(is_loadable)
        .selectExpr("final AS page_id")
    )
    loadable_pages = pages.join(materialize(loadable_ids), "page_id", "semi")
    with _suppress_recorded_failures():
        sync_pages(
            lake, OBJECTS[service], loadable_pages, reading=ReadOptions(unfinished=gaps)
        )
    error = F.format_string("no fetch of page '%s' could be read", "gap.page_key")
    _fail_incomplete_runs(
        Ledger(lake, service), gaps.select(*RUN_KEY, error.alias("error"))
    )


def _fail_incomplete_runs(
    ledger: Ledger, runs_with_gaps: DataFrame | None = None
) -> None:
    """Mark runs as failed if they have gaps or their resume cursor points to an unfetched page."""
    runs = ledger.runs()
    error = F.format_string(
        "the page after cursor '%s' was never fetched", "resume_cursor"
    )
    failed_runs = only(runs, "stage", LOADED).select(*RUN_KEY, error.alias("error"))
    if runs_with_gaps is not None:
        failed_runs = failed_runs.join(runs_with_gaps, list(RUN_KEY), "anti").union(
            runs_with_gaps
        )
    new_failures = failed_runs.join(only(runs, "status", FAILED), list(RUN_KEY), "anti")
    ledger.record(new_failures.withColumn("stage", F.lit(FAILED)))


def _backfill_complete_runs(lake: Lake, history: DataFrame) -> None:
    with _suppress_recorded_failures():
        backfill(lake, history)
    _fail_incomplete_runs(Ledger(lake, CHAT))


def get_run_outcomes(lake: Lake) -> DataFrame:
    """Return each run in the lake's ledgers with the stored watermark for its tenant and object."""
    runs = union_all(
        ledger.runs().withColumn("service", F.lit(ledger.service))
        for ledger in get_ledgers(lake)
    )
    watermarks = marks.get_current_watermarks(lake).withColumn("service", F.lit(CRM))
    return join_dimension(runs, watermarks, ["service", *WATERMARK_KEY]).select(
        "service", *RUN_KEY, "status", "error", "row_count", "dead_letters", "mark"
    )


def sync_run_outcomes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Sync all three services, including legacy pages, and report each run's outcome.

    A run with a missing page or a rejected load is marked FAILED with its error. It does not block
    other runs or advance any watermark. Rerunning the job resumes it and clears the error.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    syncs = [
        partial(
            sync_whole_runs,
            lake,
            service,
            raw.pages(service).union(raw.legacy_pages(service)),
        )
        for service in OBJECTS
    ]
    run_concurrently(
        spark, [*syncs, partial(_backfill_complete_runs, lake, raw.read(CHAT_HISTORY))]
    )
    completed_runs = only(Ledger(lake, CRM).runs(), "status", COMPLETED)
    run_watermarks = completed_runs.selectExpr(
        *WATERMARK_KEY, "max_updated_at AS mark", "updated_at AS ended_at"
    )
    marks.advance_watermarks(lake, run_watermarks.filter("mark IS NOT NULL"))
    return get_run_outcomes(lake)
