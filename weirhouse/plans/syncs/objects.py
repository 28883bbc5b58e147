"""Sync jobs for bulk-export and CRM objects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import timestamp_literal
from weirhouse.ingest import objects as ingest
from weirhouse.ingest.incremental import read_saved_plan, sync_crm
from weirhouse.ingest.ledger import Ledger
from weirhouse.ingest.marks import WATERMARK_KEY, OVERLAP_SECONDS, reset_watermarks
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import SYNC_REQUESTS, SYNC_RUNS
from weirhouse.model.objects import (
    BULK,
    BULK_OBJECTS,
    CRM,
    CRM_OBJECTS,
    DATETIME,
    OBJECTS,
    RECORD_KEY,
    SourceObject,
    merge_fields,
    get_objects_by_name,
)
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.shape import only, union_all
from weirhouse.plans.views.curated import publish_latest
from weirhouse.session import materialize, run_concurrently
from weirhouse.settings import get_datetime_setting
from weirhouse.sources import records
from weirhouse.sources.raw import LEGACY_ID_OFFSET, RawLogs
from weirhouse.sources.records import OBJECT_RECORD_KEY, RUN_KEY
from weirhouse.storage.lake import Lake


def _read_published_records(lake: Lake, objects: Sequence[SourceObject]) -> DataFrame:
    run_concurrently(
        lake.spark, [partial(publish_latest, lake, obj.table) for obj in objects]
    )
    return lake.records(objects).select(
        *OBJECT_RECORD_KEY, "page_id", *merge_fields(objects)
    )


def bulk_export_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    objects: Sequence[str] | None = None,
    tenants: Sequence[str] | None = None,
    lenient_times: bool = False,
) -> DataFrame:
    """Sync bulk exports from CSV pages into one typed, deduplicated table per object.

    Valid records are landed as JSON and upserted by tenant and id; invalid ones are quarantined.
    Records missing from later exports are not deleted. With ``lenient_times``, free-form
    timestamps are also parsed. Returns the union of the tables, with each record's page id.
    """
    selected_objects = get_objects_by_name(BULK, objects)
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    pages = only(raw.pages(BULK), "org_id", tenants)
    ingest.sync_pages(
        lake,
        selected_objects,
        pages,
        raw.read(SYNC_RUNS),
        ingest.ReadOptions(lenient_times),
    )
    return _read_published_records(lake, selected_objects)


def bulk_sync_restart(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Simulate a crash: stop a bulk sync after landing, then resume using only the lake's state.

    Returns the run ledger, whose counts match those of an uninterrupted sync.
    """
    raw = RawLogs(spark, data_dir)
    interrupted_lake = Lake(spark, lake_dir)
    ingest.land_new_pages(
        interrupted_lake, BULK_OBJECTS, raw.pages(BULK), raw.read(SYNC_RUNS)
    )

    restarted_lake = Lake(spark, interrupted_lake.root)
    ingest.load_landed(restarted_lake, BULK)
    runs = Ledger(restarted_lake, BULK).runs()
    return runs.select(*RUN_KEY, "run_date", "pages", "row_count", "dead_letters")


def crm_full_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    objects: Sequence[str] | None = None,
    tenants: Sequence[str] | None = None,
    full_refresh: bool = True,
    lenient_times: bool = False,
) -> DataFrame:
    """Sync CRM objects from JSON pages into one typed, deduplicated table per object.

    By default all records are loaded and stored watermarks are ignored. Without ``full_refresh``,
    operator resets are applied first and the load is incremental from the remaining watermarks.
    Deduplication keeps the most recently fetched version, regardless of its modification time.
    With ``lenient_times``, free-form timestamps are also parsed. Returns the union of the tables,
    with each record's page id.
    """
    selected_objects = get_objects_by_name(CRM, objects)
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    pages = only(raw.pages(CRM), "org_id", tenants)
    if not full_refresh and raw.has(SYNC_REQUESTS):
        reset_watermarks(lake, raw.read(SYNC_REQUESTS))
    sync_crm(
        lake,
        pages,
        raw.read(SYNC_RUNS),
        selected_objects,
        full_refresh,
        lenient_times=lenient_times,
    )
    return _read_published_records(lake, selected_objects)


def crm_incremental_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_load_end: datetime | None = None,
    overlap_seconds: int = OVERLAP_SECONDS,
) -> DataFrame:
    """Load the CRM pages fetched before ``first_load_end``, then load the rest incrementally.

    The second sync loads records modified since the first sync's watermarks minus the overlap.
    Returns each record's key, the load it came from and the cutoff that applied to it.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    pages, runs = raw.pages(CRM), raw.read(SYNC_RUNS)
    in_first_load = F.col("fetched_at") < timestamp_literal(
        first_load_end or get_datetime_setting(spark, "first_load_end")
    )
    sync_crm(lake, pages.filter(in_first_load), runs, overlap_seconds=overlap_seconds)
    incremental_pages = pages.filter(~in_first_load)
    plan = sync_crm(
        lake,
        incremental_pages,
        runs,
        overlap_seconds=overlap_seconds,
        replace_loaded=True,
    )
    # If a previous call already loaded these pages, the sync was a no-op, so report the saved plan.
    loaded_pages = Ledger(lake, CRM).pages().join(incremental_pages, "page_id", "semi")
    if load_no := loaded_pages.agg(F.min("load_no")).first()[0]:
        plan = read_saved_plan(lake, load_no)

    current = lake.records(CRM_OBJECTS).withColumn("org_id", F.col(TENANT))
    with_plan = join_dimension(
        current, plan.withColumnRenamed("load_no", "planned_for"), WATERMARK_KEY
    )
    return with_plan.selectExpr(
        *OBJECT_RECORD_KEY,
        "page_id",
        "updated_at",
        "if(load_no >= planned_for, mode, 'first') AS loaded_by",
        "since",
    )


def legacy_pages_sync(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load legacy pages from an earlier release, parsing their free-form timestamps leniently.

    Current pages always take precedence, so legacy pages only add missing records. Returns the
    records whose current version comes from a legacy page, each with its object's timestamp field.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)

    def sync_service(service: str) -> DataFrame:
        objects = OBJECTS[service]
        read_options = ingest.ReadOptions(lenient_times=True)
        ingest.sync_pages(
            lake, objects, raw.legacy_pages(service), reading=read_options
        )
        timestamp_cols = [
            name for name, dtype in merge_fields(objects).items() if dtype is DATETIME
        ]
        legacy_records = lake.records(objects, timestamp_cols).filter(
            F.col("page_id") < LEGACY_ID_OFFSET // 2
        )
        return legacy_records.select(
            records.table_name(service).alias("table_name"),
            *RECORD_KEY,
            (F.col("page_id") - LEGACY_ID_OFFSET).alias("page_id"),
            F.coalesce(*timestamp_cols).alias("record_time"),
        )

    return union_all(
        run_concurrently(spark, [partial(sync_service, service) for service in OBJECTS])
    )


def _read_dead_letters(lake: Lake, pages: DataFrame, service: str) -> DataFrame:
    objects = OBJECTS[service]
    rows = records.parse_typed_rows(pages, objects)
    # Also keep each page's first row, which indicates that the fetch was readable.
    invalid_or_first_rows = materialize(
        rows.filter(records.is_invalid() | F.expr("coalesce(position, 1) = 1"))
    )
    ingest.quarantine(lake, objects, invalid_or_first_rows, invalid_or_first_rows)
    return Ledger(lake, service).dead_letters()


def record_dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Quarantine bulk and CRM records missing an id or tenant, with their origin and the reason.

    The job is idempotent, and a page that was fetched twice is quarantined only once.
    Returns the dead-letter table, optionally filtered by ``run_id``.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    dead_letters = run_concurrently(
        spark,
        [
            partial(_read_dead_letters, lake, raw.pages(service), service)
            for service in OBJECTS
        ],
    )
    return only(union_all(dead_letters), "run_id", run_id)
