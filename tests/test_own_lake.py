"""Tests for monitoring, purging and rebuilding a lake written by sync jobs, on synthetic data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    at_minute,
    make_bulk_page,
    make_crm_page,
    make_crm_result,
    make_log_df,
    make_sync_run,
)
from tests.compare import get_query_plan, collect_sorted_rows
from tests.crashes import Crash
from weirhouse.ingest.ledger import Ledger
from weirhouse.ingest.objects import sync_pages
from weirhouse.model import logs
from weirhouse.model.objects import ACCOUNTS, BULK, COMPANIES, CONTRACTS, DEALS
from weirhouse.plans.landing.browse import landed_file_listing
from weirhouse.plans.landing.rebuild import (
    DIFFERENCES,
    UNREADABLE_FILES,
    lake_rebuild_from_landing,
)
from weirhouse.plans.landing.rewrite import landed_files_reload
from weirhouse.plans.quality.profiles import bronze_version_counts
from weirhouse.plans.runs.audit import run_audit_trail, run_transition_check
from weirhouse.plans.runs.monitoring import run_list, run_statistics
from weirhouse.plans.runs.retention import purge_runs, run_history_purge
from weirhouse.plans.syncs.everything import verify
from weirhouse.plans.syncs.marks import stored_marks
from weirhouse.plans.syncs.outcomes import sync_run_outcomes
from weirhouse.storage.lake import Lake

TENANT = "a+b/c %41"


def test_failed_runs_report_errors_do_not_block_other_runs_and_are_resumed(
    spark, lake, make_logs, monkeypatch
):
    first_results, last_results = (
        [make_crm_result(name, at_minute(minute))]
        for name, minute in (("a", 5), ("b", 9))
    )
    pages = [
        make_crm_page(1, first_results, after="2"),
        {**make_crm_page(2, [], page_cursor="2"), "body": "<html>"},
        make_crm_page(3, first_results, object_name="Companies", run_id=2),
        make_crm_page(4, first_results, object_name="Tickets", run_id=3),
    ]
    original_append = Lake.append

    def failing_append(self, table, df, **options):
        if table is COMPANIES.table:
            raise OSError("disk full")
        original_append(self, table, df, **options)

    def sync_and_collect_outcomes():
        outcomes_df = sync_run_outcomes(
            spark, make_logs(crm_pages=pages).folder, lake_dir=lake.root
        )
        return collect_sorted_rows(
            outcomes_df, "run_id", "status", "error", "row_count", "mark"
        )

    with monkeypatch.context() as patch:
        patch.setattr(Lake, "append", failing_append)
        assert sync_and_collect_outcomes() == [
            (1, "FAILED", "no fetch of page '2' could be read", 1, None),
            (2, "FAILED", "OSError: disk full", 0, None),
            (3, "COMPLETED", None, 1, at_minute(5)),
        ]
    assert ("status", "FAILED", 2, 1) in collect_sorted_rows(
        run_statistics(spark, lake.root)
    )

    pages.append(make_crm_page(5, last_results, page_cursor="2"))
    assert sync_and_collect_outcomes()[:2] == [
        (1, "COMPLETED", None, 2, at_minute(9)),
        (2, "COMPLETED", None, 1, at_minute(5)),
    ]
    assert collect_sorted_rows(
        run_list(spark, lake.root, service="hubspot", run_id=2), "retry_count"
    ) == [(1,)]
    assert run_list(spark, lake.root, service="slack").isEmpty()
    assert [
        row[1:]
        for row in collect_sorted_rows(
            run_audit_trail(spark, lake.root, run_id=2), "step", "event", "to_status"
        )
    ] == [
        ("CREATED", None),
        ("STATUS_CHANGE", "RUNNING"),
        ("CHECKPOINT", None),
        ("ERROR", None),
        ("STATUS_CHANGE", "FAILED"),
        ("STATUS_CHANGE", "RUNNING"),
        ("CHECKPOINT", None),
        ("STATUS_CHANGE", "COMPLETED"),
    ]
    assert run_transition_check(spark, lake.root).isEmpty()
    assert (DEALS.table.name, "org1", 2, 2, 0, 1) in collect_sorted_rows(
        bronze_version_counts(spark, lake.root)
    )
    assert [
        stored_marks(spark, lake.root, tenant=name).count() for name in ("org1", "x")
    ] == [3, 0]


def test_lake_landing_zone_can_be_listed_and_reloaded(spark, lake):
    pages = [
        make_crm_page(
            n, [make_crm_result("1", at_minute(n), stage=f"s{n}")], org_id=TENANT
        )
        for n in (2, 1)
    ]
    for page in pages:
        sync_pages(lake, [DEALS], make_log_df(spark, logs.CRM_PAGES, [page]))
    listing_df = landed_file_listing(spark, lake.root)
    assert (
        collect_sorted_rows(listing_df, "service", "org_id", "dataset")
        == [("hubspot", TENANT, "Deals")] * 2
    )
    reloaded_df = landed_files_reload(spark, lake.landing_zone)
    assert collect_sorted_rows(
        reloaded_df, "organisation_id", "stage", "updated_at"
    ) == [(TENANT, "s2", at_minute(2))]


def test_rebuild_reports_corrupt_files_and_missing_rows(spark, lake, tmp_path):
    export_pages = [
        make_bulk_page(n, "Id,Name\n1,One\n2,Two\n", org_id=t)
        for n, t in enumerate(["org1", TENANT])
    ]
    sync_pages(lake, [ACCOUNTS], make_log_df(spark, logs.BULK_PAGES, export_pages))
    # Truncate one landed file to simulate corruption.
    (file,) = Path(lake.landing_zone).rglob("organisation_id=org1/*/part-*.json")
    file.write_bytes(file.read_bytes()[:-9])
    file.with_name(f".{file.name}.crc").unlink()

    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    options = {"tables": [ACCOUNTS.table.name]}
    for _ in range(2):
        stats_df = lake_rebuild_from_landing(
            spark, lake.root, lake_dir=rebuilt_lake.root, **options
        )
        assert collect_sorted_rows(
            stats_df, "organisation_id", "row_count", "landed_files"
        ) == [
            (TENANT, 2, 1),
            ("org1", 1, 1),
        ]
    assert rebuilt_lake.versions(ACCOUNTS.table).count() == 3
    assert collect_sorted_rows(rebuilt_lake.versions(DIFFERENCES)) == [
        (ACCOUNTS.table.name, "org1", "2", "first")
    ]
    assert collect_sorted_rows(rebuilt_lake.versions(UNREADABLE_FILES), "path") == [
        (str(file.relative_to(lake.landing_zone)),)
    ]


def test_rebuild_validates_landing_area_in_one_scan_and_diffs_only_mismatched_tables(
    spark, lake, tmp_path, monkeypatch
):
    export_pages = [
        make_bulk_page(1, "Id,Name\n1,One\n2,Two\n"),
        make_bulk_page(2, "Id\n1\n", "Contracts"),
    ]
    sync_pages(
        lake, [ACCOUNTS, CONTRACTS], make_log_df(spark, logs.BULK_PAGES, export_pages)
    )
    # Append a version that was never landed. It shifts a value to the next column, which
    # leaves the summary statistics unchanged.
    shifted_df = lake.latest(ACCOUNTS.table).filter("id = '1'")
    shifted_df = shifted_df.withColumns(
        {"industry": shifted_df["name"], "ranks_as": shifted_df["ranks_as"] + 1}
    )
    lake.append(ACCOUNTS.table, shifted_df.drop("name"))

    query_plans = {}
    original_insert_new = Lake.insert_new

    def insert_new_spy(self, table, df):
        query_plans[table] = get_query_plan(df, "simple")
        original_insert_new(self, table, df)

    monkeypatch.setattr(Lake, "insert_new", insert_new_spy)
    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    tables = [ACCOUNTS.table.name, CONTRACTS.table.name]
    lake_rebuild_from_landing(
        spark, lake.root, lake_dir=rebuilt_lake.root, tables=tables
    )
    assert collect_sorted_rows(rebuilt_lake.versions(DIFFERENCES)) == [
        (ACCOUNTS.table.name, "org1", "1", side) for side in ("first", "rebuilt")
    ]
    assert query_plans[UNREADABLE_FILES].count("FileScan json") == 1
    assert query_plans[DIFFERENCES].count("FileScan parquet") == 2


def test_verify_detects_missing_page_and_result_does_not_rescan_inputs(lake, make_logs):
    raw_logs = make_logs(
        bulk_pages=[make_bulk_page(n, f"Id,Name\n{n},x\n") for n in (1, 2)]
    )
    sync_pages(lake, [ACCOUNTS], raw_logs.pages(BULK).filter("page_id = 1"))
    checks_df = verify(lake, raw_logs)
    assert collect_sorted_rows(checks_df) == [("org1", "table_rows", 2, 1, False)]
    assert not [
        file
        for file in checks_df.inputFiles()
        if raw_logs.folder in file or lake.root in file
    ]


def test_interrupted_purge_completes_on_retry_and_sync_does_not_restore_the_run(
    spark, lake
):
    class AuditRewriteFailingLake(Lake):
        def rewrite(self, table, keep):
            if table.name.endswith("_audit"):
                raise Crash
            super().rewrite(table, keep)

    pages_df = make_log_df(
        spark,
        logs.BULK_PAGES,
        [make_bulk_page(n, f"Id,Name\n{n},\n,x\n", run_id=n) for n in (1, 2)],
    )
    sync_pages(lake, [ACCOUNTS], pages_df)
    with pytest.raises(Crash):
        purge_runs(AuditRewriteFailingLake(spark, lake.root), run_ids=[1])
    assert collect_sorted_rows(run_history_purge(spark, lake.root, run_ids=[1])) == [
        (1, False, 5, 0, 0, 0),
        (2, True, 5, 5, 1, 1),
    ]
    table_dirs = [lake.folder(table) for table in Ledger(lake, BULK).tables]
    sync_pages(lake, [ACCOUNTS], pages_df)
    purge_runs(lake, before=datetime(2000, 1, 1))
    assert table_dirs == [lake.folder(table) for table in Ledger(lake, BULK).tables]
    assert collect_sorted_rows(run_list(spark, lake.root), "run_id") == [(2,)]
    assert lake.versions(ACCOUNTS.table).count() == 2


def test_only_completed_or_cancelled_runs_strictly_before_cutoff_are_purged(
    spark, make_logs
):
    outcomes = [("COMPLETED", 9), ("CANCELLED", 9), ("FAILED", 9), ("COMPLETED", 10)]
    runs = [
        make_sync_run(n, status, updated_at=at_minute(minute))
        for n, (status, minute) in enumerate(outcomes)
    ]
    report_df = run_history_purge(
        spark, make_logs(sync_runs=runs).folder, purge_before=at_minute(10)
    )
    assert collect_sorted_rows(report_df, "run_id", "in_ledger") == [
        (0, False),
        (1, False),
        (2, True),
        (3, True),
    ]
