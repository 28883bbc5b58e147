"""Tests for bulk and CRM syncs across runs, crashes and watermark resets, on synthetic data."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at_minute,
    make_bulk_page,
    make_crm_page,
    make_crm_result,
    make_log_df,
    make_sync_run,
)
from tests.compare import collect_sorted_rows
from tests.conftest import configured
from tests.crashes import Crash, WriteFailingLake, run_with_restarts
from weirhouse.ingest import marks
from weirhouse.ingest.incremental import sync_crm
from weirhouse.ingest.ledger import Ledger, batch_name
from weirhouse.ingest.objects import land_new_pages, sync_pages
from weirhouse.maintenance import compactable_tables
from weirhouse.model import logs
from weirhouse.model.objects import ACCOUNTS, BULK, CRM, DEALS, PIPELINES
from weirhouse.operators.sizing import BYTES_PER_BATCH
from weirhouse.plans.syncs.marks import crm_sync_marks
from weirhouse.plans.syncs.objects import (
    bulk_export_sync,
    crm_full_sync,
    crm_incremental_sync,
    record_dead_letters,
)
from weirhouse.storage.lake import Lake

EXPORT_PAGES = [
    make_bulk_page(1, "Id,Name\n1,Old\n,Lost\n2,Two\n"),
    make_bulk_page(2, "Name,Id\nNew,1\nNameless,\n"),
    make_bulk_page(3, "Id,Name\n1,Other tenant\n", org_id="org2", run_id=2),
]
RESET_REQUEST = {
    "org_id": "org1",
    "object_name": "Deals",
    "action": "reset_mark",
    "requested_at": at_minute(1500),
}


def landed_files(lake, suffix):
    return sorted(Path(lake.root, "landing").rglob(f"part-*.{suffix}"))


def make_deal_pages(run_id, modified_minutes):
    """Build a run's pages, ten deals each, from a mapping of deal ID to modification minute."""
    results = [
        make_crm_result(str(deal_id), at_minute(minute))
        for deal_id, minute in modified_minutes.items()
    ]
    return [
        make_crm_page(
            100 * run_id + start // 10,
            results[start : start + 10],
            after=str(start + 10) if start + 10 < len(results) else None,
            page_cursor=str(start) if start else None,
            run_id=run_id,
        )
        for start in range(0, len(results), 10)
    ]


def sync_deals(lake, pages, runs, **options):
    pages = make_log_df(lake.spark, logs.CRM_PAGES, pages)
    runs = make_log_df(lake.spark, logs.SYNC_RUNS, runs)
    plan_df = sync_crm(lake, pages, runs, [DEALS], overlap_seconds=0, **options)
    return collect_sorted_rows(plan_df, "mode", "since")


def read_watermarks(lake):
    return [
        watermark
        for (watermark,) in collect_sorted_rows(
            marks.get_current_watermarks(lake), "mark"
        )
    ]


def test_unknown_objects_are_rejected_before_any_write(spark, lake, empty_dir):
    for job in (bulk_export_sync, crm_full_sync):
        with pytest.raises(ValueError, match="unknown"):
            job(spark, empty_dir, lake_dir=lake.root, objects=["Contacts", "contacts"])
    assert not lake.exists()


def test_tenants_can_be_synced_separately_without_reprocessing(spark, lake, make_logs):
    raw_logs = make_logs(
        bulk_pages=EXPORT_PAGES, sync_runs=[make_sync_run(1, created_at=at_minute(-1))]
    )
    options = {"lake_dir": lake.root, "objects": ["Accounts"]}
    assert (
        bulk_export_sync(spark, raw_logs.folder, tenants=["org1"], **options).count()
        == 2
    )
    for _ in range(2):
        bulk_export_sync(spark, raw_logs.folder, **options)

    published_df = spark.table("v_bronze_salesforce_accounts_latest")
    assert collect_sorted_rows(published_df, "name") == [
        ("New",),
        ("Other tenant",),
        ("Two",),
    ]
    assert lake.versions(ACCOUNTS.table).count() == 4
    assert [file.parts[-4:-1] for file in landed_files(lake, "json")] == [
        ("object_name=Accounts", "organisation_id=org1", "run_date=2026-01-31"),
        ("object_name=Accounts", "organisation_id=org2", "run_date=2026-02-01"),
    ]


def test_landing_records_landed_stage_without_loading_tables(spark, lake):
    land_new_pages(lake, [ACCOUNTS], make_log_df(spark, logs.BULK_PAGES, EXPORT_PAGES))
    assert collect_sorted_rows(Ledger(lake, BULK).runs(), "run_id", "stage") == [
        (1, "LANDED"),
        (2, "LANDED"),
    ]
    assert not lake.exists(ACCOUNTS.table)


def test_sync_recovers_from_crash_after_every_write_without_loss_or_duplicates(
    spark, lake
):
    pages_df = make_log_df(spark, logs.BULK_PAGES, EXPORT_PAGES)
    assert (
        run_with_restarts(lake, lambda lake: sync_pages(lake, [ACCOUNTS], pages_df))
        >= 4
    )

    ledger = Ledger(lake, BULK)
    assert collect_sorted_rows(
        ledger.runs(), "run_id", "stage", "pages", "row_count", "dead_letters"
    ) == [
        (1, "COMPLETED", 2, 3, 2),
        (2, "COMPLETED", 1, 1, 0),
    ]
    assert ("COMPLETED: 2 pages, 3 rows",) in collect_sorted_rows(
        ledger.audit_entries(), "detail"
    )
    assert lake.versions(ledger.dead_letter_table).count() == 2
    assert (
        sum(len(file.read_text().splitlines()) for file in landed_files(lake, "json"))
        == 4
    )
    assert collect_sorted_rows(lake.latest(ACCOUNTS.table), "name") == [
        ("New",),
        ("Other tenant",),
        ("Two",),
    ]


def test_page_refetched_in_later_load_replaces_its_counts_and_dead_letters(spark, lake):
    refetched_page = make_bulk_page(9, "Id,Name\n,Still lost\n", page_no=1)
    for pages in ([EXPORT_PAGES[0]], [EXPORT_PAGES[0], refetched_page]):
        sync_pages(lake, [ACCOUNTS], make_log_df(spark, logs.BULK_PAGES, pages))
    ledger = Ledger(lake, BULK)
    assert collect_sorted_rows(ledger.runs(), "pages", "row_count", "dead_letters") == [
        (1, 0, 1)
    ]
    ((record,),) = collect_sorted_rows(ledger.dead_letters(), "record")
    assert json.loads(record) == {"organisation_id": "org1", "name": "Still lost"}


def test_latest_page_takes_precedence_when_loaded_out_of_order(spark, lake):
    for page in (
        make_bulk_page(9, "Id,Name\n1,New\n"),
        make_bulk_page(2, "Id,Name\n1,Old\n"),
    ):
        sync_pages(lake, [ACCOUNTS], make_log_df(spark, logs.BULK_PAGES, [page]))
    assert collect_sorted_rows(lake.latest(ACCOUNTS.table), "name") == [("New",)]


def test_large_sync_commits_in_batches_and_retries_only_the_failed_batch(spark, lake):
    class SecondBatchFailingLake(Lake):
        def land(self, area, batch, df):
            if batch == batch_name(2):
                raise Crash
            super().land(area, batch, df)

    pages_df = make_log_df(
        spark, logs.BULK_PAGES, [make_bulk_page(n, f"Id\n{n}\n") for n in range(4)]
    )
    with configured(spark, {BYTES_PER_BATCH: "10"}):
        with pytest.raises(Crash):
            sync_pages(SecondBatchFailingLake(spark, lake.root), [ACCOUNTS], pages_df)
        assert collect_sorted_rows(
            Ledger(lake, BULK).runs(), "status", "row_count"
        ) == [("FAILED", 2)]
        sync_pages(lake, [ACCOUNTS], pages_df)
    assert collect_sorted_rows(Ledger(lake, BULK).runs(), "status", "row_count") == [
        ("COMPLETED", 4)
    ]
    assert collect_sorted_rows(lake.versions(ACCOUNTS.table), "load_no") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_cursor_is_checkpointed_only_after_its_page_is_loaded(spark, lake):
    pages_df = make_log_df(
        spark, logs.CRM_PAGES, [make_crm_page(1, [make_crm_result("1")], after="next")]
    )
    checkpoint_columns = "row_count", "resume_cursor"
    with pytest.raises(Crash):
        sync_pages(WriteFailingLake(lake, DEALS.table), [DEALS], pages_df)
    assert collect_sorted_rows(Ledger(lake, CRM).runs(), *checkpoint_columns) == [
        (0, None)
    ]
    sync_pages(lake, [DEALS], pages_df)
    assert collect_sorted_rows(Ledger(lake, CRM).runs(), *checkpoint_columns) == [
        (1, "next")
    ]


def test_full_refresh_backfills_records_before_cutoff_and_is_idempotent(lake):
    pages = make_deal_pages(1, {1: 10}) + make_deal_pages(2, {2: 5})
    runs = [make_sync_run(1), make_sync_run(2)]

    def get_lake_state():
        tables = compactable_tables(lake)
        return [lake.versions(table).count() for table in tables], landed_files(
            lake, "parquet"
        )

    for available_pages in (pages[:1], pages):
        sync_deals(lake, available_pages, runs)
    assert collect_sorted_rows(lake.versions(DEALS.table), "id") == [("1",)]
    sync_deals(lake, pages, runs, full_refresh=True)
    assert collect_sorted_rows(lake.versions(DEALS.table), "id") == [("1",), ("2",)]
    state_before = get_lake_state()
    sync_deals(lake, pages, runs, full_refresh=True)
    assert get_lake_state() == state_before


def test_recording_dead_letters_again_adds_no_duplicates(spark, lake, make_logs):
    raw_logs = make_logs(bulk_pages=EXPORT_PAGES)
    assert record_dead_letters(
        spark, raw_logs.folder, lake_dir=lake.root, run_id=2
    ).isEmpty()
    dead_letters_df = record_dead_letters(spark, raw_logs.folder, lake_dir=lake.root)
    assert collect_sorted_rows(dead_letters_df, "page_id", "position") == [
        (1, 2),
        (2, 2),
    ]


def test_landed_crm_files_use_portable_types(spark, lake):
    page = make_crm_page(
        1,
        [make_crm_result("p", at_minute(0.5), active="true")],
        object_name="Pipelines",
    )
    sync_pages(lake, [PIPELINES], make_log_df(spark, logs.CRM_PAGES, [page]))
    (file,) = landed_files(lake, "parquet")
    (record,) = pq.ParquetFile(file).read().to_pylist()
    assert file.parts[-5:-1] == (
        "organisation_id=org1",
        "object_name=Pipelines",
        "year=2026",
        "month=2",
    )
    assert (repr(record["active"]), record["updated_at"]) == (
        "1",
        "2026-02-01T00:00:30+00:00",
    )


def test_incremental_sync_reads_from_watermark_and_full_refresh_reads_all_records(lake):
    initial_deals = {deal_id: deal_id for deal_id in range(47)}
    updated_deals = {
        **initial_deals,
        3: 100,
        7: 101,
        **{deal_id: deal_id for deal_id in range(47, 52)},
    }
    pages = make_deal_pages(1, initial_deals)
    runs = [make_sync_run(run_id) for run_id in (1, 2, 3, 4)]
    assert sync_deals(lake, pages, runs) == [("full", None)]
    initial_files = landed_files(lake, "parquet")

    pages += make_deal_pages(2, updated_deals)
    assert sync_deals(lake, pages, runs) == [("incremental", at_minute(46))]
    assert sync_deals(lake, pages + make_deal_pages(3, updated_deals), runs) == [
        ("incremental", at_minute(101))
    ]
    assert sync_deals(
        lake, make_deal_pages(4, updated_deals), runs, full_refresh=True
    ) == [("full", None)]

    # Run 2 loads two updated records, five new ones and the one exactly at the watermark.
    # Run 3 loads only the record at the new watermark.
    assert dict(
        collect_sorted_rows(Ledger(lake, CRM).runs(), "run_id", "row_count")
    ) == {
        1: 47,
        2: 8,
        3: 1,
        4: 52,
    }
    assert dict(collect_sorted_rows(lake.latest(DEALS.table), "id", "updated_at")) == {
        str(deal_id): at_minute(minute) for deal_id, minute in updated_deals.items()
    }
    assert all(file.exists() for file in initial_files)


def test_watermarks_advance_only_for_loaded_and_completed_runs(lake):
    pages = [
        make_crm_page(
            1, [make_crm_result("1", at_minute(5)), make_crm_result(None, at_minute(9))]
        )
    ]
    with pytest.raises(Crash):
        sync_deals(WriteFailingLake(lake, DEALS.table), pages, [make_sync_run(1)])
    assert read_watermarks(lake) == []
    sync_deals(lake, pages, [make_sync_run(1, "PAUSED")])
    assert read_watermarks(lake) == [] and lake.latest(DEALS.table).count() == 1
    sync_deals(lake, pages, [make_sync_run(1)])
    assert read_watermarks(lake) == [at_minute(9)]


def test_resumed_sync_keeps_its_original_cutoff(spark, lake):
    runs = [make_sync_run(1), make_sync_run(2)]
    sync_deals(lake, make_deal_pages(1, {1: 10}), runs)
    second_run_pages = make_deal_pages(2, {2: 5, 3: 20})
    with pytest.raises(Crash):
        sync_deals(
            WriteFailingLake(lake, Ledger(lake, CRM).page_table), second_run_pages, runs
        )

    marks.reset_watermarks(
        lake, make_log_df(spark, logs.SYNC_REQUESTS, [RESET_REQUEST])
    )
    assert read_watermarks(lake) == []
    assert sync_deals(lake, second_run_pages, runs) == [("incremental", at_minute(10))]
    assert collect_sorted_rows(lake.latest(DEALS.table), "id") == [("1",), ("3",)]
    assert read_watermarks(lake) == [at_minute(20)]


def test_sync_ignores_watermarks_set_by_other_jobs_or_manually_reset(
    spark, lake, make_logs
):
    runs = [make_sync_run(1), make_sync_run(2)]
    options = {"lake_dir": lake.root, "full_refresh": False}
    first_logs = make_logs(crm_pages=make_deal_pages(1, {1: 10, 2: 90}), sync_runs=runs)
    crm_sync_marks(spark, first_logs.folder, lake_dir=lake.root)
    assert crm_full_sync(spark, first_logs.folder, **options).count() == 2

    second_logs = make_logs(
        crm_pages=make_deal_pages(2, {3: 5}),
        sync_runs=runs,
        sync_requests=[RESET_REQUEST],
    )
    assert crm_full_sync(spark, second_logs.folder, **options).count() == 3


def test_replaying_initial_and_incremental_loads_is_idempotent(spark, lake, make_logs):
    pages = make_deal_pages(1, {1: 10}) + make_deal_pages(2, {2: 9, 3: 8, 4: 50})
    raw_logs = make_logs(
        crm_pages=pages, sync_runs=[make_sync_run(1), make_sync_run(2)]
    )
    for _ in range(2):
        loaded_df = crm_incremental_sync(
            spark, raw_logs.folder, lake_dir=lake.root, first_load_end=at_minute(150)
        )
        assert collect_sorted_rows(loaded_df, "id", "loaded_by", "since") == [
            ("1", "first", at_minute(9)),
            ("2", "incremental", at_minute(9)),
            ("4", "incremental", at_minute(9)),
        ]
    assert lake.versions(DEALS.table).count() == 3
