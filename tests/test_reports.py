"""Tests for report jobs on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.builders import (
    at_minute,
    make_bulk_page,
    make_crm_page,
    make_crm_result,
    make_delivery,
    make_signed_request,
    state_change,
    make_sync_run,
)
from tests.compare import collect_sorted_rows
from weirhouse.jobs import JOBS
from weirhouse.settings import spark_conf_key, env_var_name


def test_transition_check_flags_illegal_transitions_repeats_and_gaps(spark, make_logs):
    details = [
        "PENDING -> RUNNING.",
        "PENDING -> RUNNING.",
        "PAUSED -> CANCELLED.",
        "CANCELLED -> RUNNING.",
    ]
    audit_entries = [
        {
            "audit_id": n,
            "run_id": 1,
            "event": "STATUS_CHANGE" if n else "CREATED",
            "detail": detail,
            "created_at": at_minute(n),
        }
        for n, detail in enumerate([None, *details])
    ]
    findings_df = JOBS["run_transition_check"](
        spark, make_logs(legacy_run_audit=audit_entries).folder
    )
    assert collect_sorted_rows(findings_df, "audit_id", "finding") == [
        (2, "repeated"),
        (3, "gap"),
        (4, "illegal"),
    ]


def test_sync_request_is_incremental_only_between_completed_run_and_watermark_reset(
    spark, make_logs
):
    actions = [
        (9, "sync"),
        (10, "sync"),
        (11, "full_refresh"),
        (12, "reset_mark"),
        (12, "sync"),
    ]
    requests = [
        {
            "request_id": n,
            "org_id": "org1",
            "object_name": "Deals",
            "action": action,
            "requested_at": at_minute(minute),
        }
        for n, (minute, action) in enumerate(actions)
    ]
    raw_logs = make_logs(
        crm_pages=[make_crm_page(1, [make_crm_result("1", at_minute(5))])],
        sync_runs=[make_sync_run(1, updated_at=at_minute(10))],
        sync_requests=[
            *requests,
            {**requests[1], "request_id": 5, "object_name": "deals"},
        ],
    )
    assert collect_sorted_rows(
        JOBS["crm_sync_plan"](spark, raw_logs.folder), "request_id", "mode", "since"
    ) == [
        (0, "full", None),
        (1, "incremental", at_minute(4)),
        (2, "full", None),
        (4, "full", None),
        (5, "refused", None),
    ]


def test_late_arriving_change_is_missed_only_if_older_than_overlap_window(
    spark, make_logs
):
    first_results = [
        make_crm_result("known", at_minute(1)),
        make_crm_result("mark", at_minute(10)),
    ]
    second_results = [
        *first_results,
        make_crm_result("missed", at_minute(8)),
        make_crm_result("on the edge", at_minute(9)),
    ]
    pages = [
        make_crm_page(11, first_results),
        make_crm_page(30, second_results, run_id=2),
    ]
    raw_logs = make_logs(
        crm_pages=pages, sync_runs=[make_sync_run(1, updated_at=at_minute(20))]
    )
    missed_df = JOBS["crm_missed_changes"](spark, raw_logs.folder)
    assert collect_sorted_rows(missed_df, "id", "mark", "seconds_behind") == [
        ("missed", at_minute(10), 120)
    ]


def test_sync_health_counts_failures_since_last_success(spark, make_logs):
    status_by_run = {1: "COMPLETED", 2: "FAILED", 3: "COMPLETED", 4: "FAILED"}
    runs = [
        make_sync_run(n, status, updated_at=at_minute(n), error=f"e{n}")
        for n, status in status_by_run.items()
    ]
    health_df = JOBS["sync_health"](spark, make_logs(sync_runs=runs).folder)
    columns = (
        "org_id",
        "failed_runs",
        "failures_since",
        "last_error",
        "median_seconds",
    )
    assert collect_sorted_rows(health_df, *columns) == [("org1", 2, 1, "e4", 120)]


def test_webhook_routing_covers_every_route(spark, make_logs):
    body = make_delivery(0, "1.0")["body"]
    # These bodies are intentionally malformed.
    malformed_bodies = [
        f'{body},"x":1',
        f'{body},"whole":true}}<html>',
        f"{body},{body}",
    ]
    other_bodies = [json.dumps({"type": "url_verification"}), "{}", *malformed_bodies]
    requests = [
        *(make_delivery(minute, "1.0") for minute in (0, 1, 2, 3)),
        {**make_delivery(4, "1.0"), "signature": "v0=0"},
        make_delivery(5, "1.0", bot_id="B1"),
        make_delivery(6, None),
        *(
            make_signed_request(minute, text, at_minute(minute))
            for minute, text in enumerate(other_bodies, 7)
        ),
    ]
    state_changes = map(
        state_change, (1, 2, 3, 4), ("RUNNING", "PAUSED", "CANCELLED", "RUNNING")
    )
    raw_logs = make_logs(chat_webhooks=requests, stream_states=list(state_changes))
    assert [
        route
        for _, route in collect_sorted_rows(
            JOBS["webhook_routing"](spark, raw_logs.folder), "delivery_id", "route"
        )
    ] == [
        *(
            "no_stream",
            "accepted",
            "buffered",
            "no_stream",
            "rejected",
            "not_plain",
            "incomplete",
        ),
        *("challenge", "unsupported", "unreadable", "unreadable", "unreadable"),
    ]


def test_message_edit_is_detected_despite_64_bit_hash_collision(spark, make_logs):
    texts = ["sell now quietly", "exrsurtkDTGBI2pi"]
    raw_logs = make_logs(
        chat_webhooks=[
            make_delivery(n, "1.0", text=text) for n, text in enumerate(texts)
        ]
    )
    edits_df = JOBS["chat_message_edits"](spark, raw_logs.folder)
    assert collect_sorted_rows(edits_df, "first_text", "last_text") == [tuple(texts)]


def test_table_profile_resolves_views_by_name_and_reports_unknown_names_as_absent(
    spark, make_logs
):
    pages = [
        make_crm_page(1, [make_crm_result("1", amount="5")]),
        make_crm_page(2, [make_crm_result("1")], org_id="org2"),
    ]
    names = ["v_hubspot_deal_pipeline", "no_such_table"]
    profile = collect_sorted_rows(
        JOBS["table_profile"](spark, make_logs(crm_pages=pages).folder, names=names)
    )
    assert profile[0] == (names[1], None, None, "absent", 0, 0, 0, 0)
    assert (names[0], "deal_amount", 5, "float", 2, 1, 1, 0) in profile and len(
        profile
    ) == 14


def test_load_handles_crlf_and_parses_free_form_timestamps_when_lenient(
    spark, make_logs
):
    body = 'Id,Name,CreatedDate\r\n\r\n1,"a\r\nb",4 Mar 2026 3:30 PM\r\n'
    log_dir = make_logs(bulk_pages=[make_bulk_page(1, body)]).folder
    for lenient, expected_time in ((False, None), (True, datetime(2026, 3, 4, 15, 30))):
        loaded_df = JOBS["bulk_export_sync"](
            spark, log_dir, objects=["Accounts"], lenient_times=lenient
        )
        assert collect_sorted_rows(loaded_df, "name", "created_date") == [
            ("a\r\nb", expected_time)
        ]
    assert collect_sorted_rows(
        JOBS["best_effort_time_parse"](spark, log_dir), "outcome"
    ) == [("recovered",)]


def test_job_raises_when_required_timestamp_is_not_configured(
    spark, empty_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set(spark_conf_key("mark"), "")
    monkeypatch.delenv(env_var_name("mark"), raising=False)
    with pytest.raises(ValueError, match="spark.weirhouse.mark"):
        JOBS["crm_modified_since"](session, empty_dir)
