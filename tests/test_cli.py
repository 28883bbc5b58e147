"""Tests for the CLI and for reports run against a lake loaded through it."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import (
    assert_tables_equal,
    get_query_plan,
    collect_sorted_rows,
    run_statement,
)
from weirhouse.cli import build_parser, main
from weirhouse.jobs import JOBS
from weirhouse.maintenance import compact
from weirhouse.model.objects import DEALS
from weirhouse.storage.lake import Lake


@pytest.fixture(scope="module")
def lake_dir(spark, awkward_dir, tmp_path_factory):
    lake_path = str(tmp_path_factory.mktemp("lake"))
    main(["sync_all_and_verify", awkward_dir, "--lake-dir", lake_path], spark)
    return lake_path


def test_cli_options_match_job_parameters():
    def parse_options(command_line):
        return vars(build_parser().parse_args(command_line.split()))

    sync_options = parse_options(
        "crm_full_sync logs --objects Deals Owners --no-full-refresh"
    )
    assert (sync_options["objects"], sync_options["full_refresh"]) == (
        ["Deals", "Owners"],
        False,
    )
    assert "tenants" not in sync_options
    recovery_options = parse_options("crash_recovery_plan logs --now 2026-03-01T10:00")
    assert recovery_options["now"] == datetime(2026, 3, 1, 10)
    with pytest.raises(SystemExit):
        parse_options("webhook_signature_check logs --signing-key made-up")


@pytest.mark.parametrize(
    "name",
    [
        "compliance_timeline",
        "client_360_deals",
        "table_profile",
        "dangling_references",
        "chat_message_edits",
    ],
)
def test_lake_report_matches_raw_log_report(spark, lake_dir, awkward_dir, name):
    assert_tables_equal(JOBS[name](spark, lake_dir), run_statement(name, awkward_dir))


def test_sql_command_queries_published_views(spark, lake_dir, awkward_dir, tmp_path):
    query = """
        SELECT organisation_id, message_kind, count(*) AS messages
        FROM v_slack_compliance_timeline GROUP BY ALL
    """
    output_path = str(tmp_path / "result")
    main(["sql", lake_dir, "--query", query, "--output", output_path], spark)
    assert_tables_equal(
        spark.read.parquet(output_path),
        run_statement("message_kind_counts", awkward_dir),
    )

    timestamps = (
        spark.table("v_slack_compliance_timeline").toArrow()["message_ts"].to_pylist()
    )
    assert timestamps == sorted(timestamps, reverse=True)
    tenant_df = spark.table("v_hubspot_deal_pipeline").filter("organisation_id = '007'")
    assert get_query_plan(tenant_df).count("PartitionFilters") == 3


def test_inspect_table_resolves_names_and_reports_missing_tables(
    spark, lake_dir, awkward_dir
):
    table_names = [
        "Bronze-Salesforce-Contacts",
        "no_such_table",
        "v_bronze_hubspot_deals_latest",
    ]
    result_df = JOBS["inspect_table"](spark, lake_dir, names=table_names, tenant="007")
    version_counts = run_statement("bronze_version_counts", awkward_dir)
    row_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            version_counts, "table_name", "organisation_id", "current_rows"
        )
    }
    assert collect_sorted_rows(result_df, "table_name", "exists", "row_count") == [
        (table_names[0], True, row_counts["bronze_salesforce_contacts", "007"]),
        (table_names[1], False, 0),
        (table_names[2], True, row_counts["bronze_hubspot_deals", "007"]),
    ]


def test_capped_extract_reports_truncated_row_count(spark, lake_dir, awkward_dir):
    all_rows = collect_sorted_rows(
        run_statement("bulk_capped_extract", awkward_dir),
        "organisation_id",
        "id",
        "email",
    )
    expected = []
    for tenant in sorted({row[0] for row in all_rows}):
        tenant_rows = [row for row in all_rows if row[0] == tenant]
        expected += [
            (*row, position, len(tenant_rows) - 2)
            for position, row in enumerate(tenant_rows[:2], 1)
        ]
    extract_df = JOBS["bulk_capped_extract"](spark, lake_dir, fields=["email"], cap=2)
    assert collect_sorted_rows(extract_df) == expected


def test_compacted_lake_passes_verification_and_resync_adds_no_rows(
    spark, lake_dir, awkward_dir
):
    with pytest.raises(ValueError, match="no_such_table"):
        compact(spark, lake_dir, tables=["no_such_table"])
    row_counts = {
        name: counts for name, *counts in collect_sorted_rows(compact(spark, lake_dir))
    }
    count_before, count_after = row_counts[DEALS.table.name]
    assert count_before > count_after

    checks_df = JOBS["sync_all_and_verify"](spark, awkward_dir, lake_dir=lake_dir)
    assert_tables_equal(checks_df, run_statement("sync_all_and_verify", awkward_dir))
    assert Lake(spark, lake_dir).versions(DEALS.table).count() == count_after
