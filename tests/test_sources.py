"""Tests for parsing raw payloads. All page bodies and messages are synthetic."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    START,
    at_minute,
    make_bulk_page,
    make_crm_page,
    make_log_df,
    make_log_table,
    to_parquet_bytes,
    make_signed_request,
)
from tests.compare import get_query_plan, collect_sorted_rows
from weirhouse.model import logs
from weirhouse.model.chat import CHANNELS, FILES, REACTIONS, USERS
from weirhouse.model.objects import ACCOUNTS, CONTRACTS, DEALS
from weirhouse.plans.chat.activity import message_kind_counts
from weirhouse.plans.chat.deliveries import webhook_signature_check
from weirhouse.plans.chat.supervision import compliance_search
from weirhouse.plans.landing.browse import landed_file_listing, landed_file_preview
from weirhouse.plans.views.curated import deal_overview
from weirhouse.sources import history, webhooks
from weirhouse.sources.chat_pages import users_from_pages
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import parse_typed_rows, get_valid_records


def test_csv_writer_output_round_trips(spark):
    rng = Random(5)
    tokens = ['"', '""', ",", "\n", "\r", "\\", " ", "é", "😀", "a", "\0", " "]
    names = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(500)]
    names.append('long, "quoted"\n' * 50_000)
    pages = []
    for page_id, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        body = io.StringIO()
        writer = csv.writer(body, lineterminator="\n", quoting=quoting)
        writer.writerows(
            [("Name", "Other", "Id"), *((name, name, "1") for name in names)]
        )
        pages.append(make_bulk_page(page_id, body.getvalue()))
    records = get_valid_records(make_log_df(spark, logs.BULK_PAGES, pages), [ACCOUNTS])
    assert [
        row[-1] for row in collect_sorted_rows(records, "page_id", "position", "name")
    ] == names * 2


def test_parses_ragged_rows_unbalanced_quotes_and_header_aliases(spark):
    body = 'Id,Status,ContractTerm\n1,5" disk,12.9,surplus\n\n2\n3,"never closed,7\n,,'
    rows = parse_typed_rows(
        make_log_df(spark, logs.BULK_PAGES, [make_bulk_page(1, body, "Contracts")]),
        [CONTRACTS],
    )
    assert collect_sorted_rows(rows, "position", "id", "contract_term_months") == [
        (1, "1", 12),
        (2, "2", None),
        (3, "3", 7),
        (4, None, None),
    ]
    assert collect_sorted_rows(rows.filter("id = '1'"), "status") == [('5" disk',)]


def test_csv_rows_with_mixed_quoting_are_not_truncated(spark):
    expected_by_line = {
        "1,bare": "bare",
        "1,lone\rreturn": "lone\rreturn",
        '1,"a,\nb"': "a,\nb",
        '"1","a,\nb"': "a,\nb",
        '"1","a"",""b"': 'a","b',
        '"1",bare': "bare",
        '"1",""': None,
    }
    page = make_bulk_page(1, "\r\n".join(["Id,Name", *expected_by_line]))
    records = get_valid_records(make_log_df(spark, logs.BULK_PAGES, [page]), [ACCOUNTS])
    assert collect_sorted_rows(records, "position", "name") == list(
        enumerate(expected_by_line.values(), 1)
    )


def test_falls_back_to_envelope_timestamp_only_when_property_is_empty(spark):
    results = [
        {
            "id": name,
            "properties": {"hs_lastmodifieddate": value},
            "updatedAt": START.isoformat(),
        }
        for name, value in {
            "blank": "",
            "junk": "tbd",
            "null": None,
            "set": "1769904060000",
        }.items()
    ]
    records = get_valid_records(
        make_log_df(spark, logs.CRM_PAGES, [make_crm_page(1, results)]), [DEALS]
    )
    expected = {"blank": START, "junk": None, "null": START, "set": at_minute(1)}
    assert dict(collect_sorted_rows(records, "id", "updated_at")) == expected


def test_signature_check_enforces_replay_window_and_signing_key(spark, make_logs):
    key, sent_at = "another-made-up-key", "1769904000"
    arrival_times = [at_minute(5), at_minute(-5), at_minute(5 + 1e-6 / 60)]
    requests = [
        make_signed_request(n, "x", time, timestamp=sent_at, key=key)
        for n, time in enumerate(arrival_times)
    ]
    raw = make_logs(chat_webhooks=[*requests, make_signed_request(3, "x", START)])
    results = collect_sorted_rows(
        webhook_signature_check(spark, raw.folder, signing_key=key)
    )
    assert [row[-1] for row in results] == [
        "genuine",
        "genuine",
        "stale",
        "bad_signature",
    ]


def test_signing_key_prefers_session_config_over_environment(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setenv("WEIRHOUSE_SIGNING_SECRET", "made-up-environment-key")
    session.conf.set("spark.weirhouse.signingSecret", "made-up-session-key")
    assert webhooks.get_signing_key(session) == "made-up-session-key"
    session.conf.set("spark.weirhouse.signingSecret", "")
    assert webhooks.get_signing_key(session) == "made-up-environment-key"
    monkeypatch.delenv("WEIRHOUSE_SIGNING_SECRET")
    with pytest.raises(ValueError, match="signingSecret"):
        webhooks.get_signing_key(session)


def test_flat_chat_logs_can_be_derived_from_raw_responses(spark, tmp_path):
    parent = {"ts": "1.0", "thread_ts": "1.0", "user": "U1", "files": [{"id": "F1"}]}
    reply = {
        "ts": "2.0",
        "thread_ts": "1.0",
        "bot_id": "B1",
        "reactions": [{"name": "ok", "users": ["U1"]}],
    }
    responses = [
        (
            "history",
            None,
            {"messages": [parent], "response_metadata": {"next_cursor": "more"}},
        ),
        ("history", "1.0", {"messages": [parent, reply]}),
        ("history", None, {"ok": False}),
        ("users", None, {"members": [{"id": "U1", "name": "ada"}]}),
        (
            "channels",
            None,
            {"channels": [{"id": "C1", "name": "old"}, {"id": "C1", "name": "new"}]},
        ),
    ]
    request = {"run_id": 1, "org_id": "org1", "channel_id": "C1", "fetched_at": START}
    pages = [
        {
            **request,
            "page_id": n,
            "content": content,
            "parent_ts": parent_ts,
            "body": json.dumps(body),
        }
        for n, (content, parent_ts, body) in enumerate(responses)
    ]
    pq.write_table(
        make_log_table(logs.CHAT_PAGES, pages), tmp_path / "chat_pages.parquet"
    )
    raw = RawLogs(spark, str(tmp_path))

    messages = history.message_rows(raw.read(logs.CHAT_HISTORY))
    assert collect_sorted_rows(
        messages, "message_id", "user_id", "thread_ts", "next_cursor"
    ) == [
        ("C1:1.0", "U1", None, "more"),
        ("C1:2.0", "B1", "1.0", "more"),
    ]
    assert collect_sorted_rows(raw.latest(FILES), "file_id", "message_id", "size") == [
        ("F1", "C1:1.0", 0)
    ]
    assert collect_sorted_rows(raw.latest(REACTIONS), "message_id", "emoji") == [
        ("C1:2.0", "ok")
    ]
    assert collect_sorted_rows(raw.latest(USERS), "user_id", "real_name") == [
        ("U1", "")
    ]
    assert collect_sorted_rows(raw.latest(CHANNELS), "channel_id", "name") == [
        ("C1", "new")
    ]


def test_rejects_chat_page_whose_entry_ids_would_overflow(spark):
    page = {"page_id": 2**43, "body": json.dumps({"members": [{"id": "U1"}]})}
    with pytest.raises(Exception, match="cannot be numbered"):
        users_from_pages(make_log_df(spark, logs.CHAT_PAGES, [page])).collect()


def test_lists_and_previews_files_on_disk(spark, tmp_path):
    files = {
        "hubspot/org 1/deals/year=2026/part%1.parquet": to_parquet_bytes(
            [{"amount": float("nan")}] * 7
        ),
        "salesforce/Accounts/org1/2026-02-01/part.json": b'[{"id": "1"}]',
        "slack/_hidden/org1/.dot": b"x",
        "slack/realtime/org1/a/b/c/d/empty.parquet": b"",
    }
    for name, content in files.items():
        Path(tmp_path, name).parent.mkdir(parents=True)
        Path(tmp_path, name).write_bytes(content)

    listing = landed_file_listing(spark, str(tmp_path))
    assert collect_sorted_rows(listing, "path", "size_bytes") == [
        (name, len(data)) for name, data in files.items()
    ]
    deal_files = landed_file_listing(spark, str(tmp_path), dataset="deals")
    assert collect_sorted_rows(deal_files, "org_id") == [("org 1",)]
    preview = landed_file_preview(spark, str(tmp_path), prefix="hubspot/", limit=1)
    assert collect_sorted_rows(preview, "num_rows", "first_rows") == [
        (7, '[{"amount": "NaN"}]')
    ]
    with pytest.raises(ValueError, match="1 to 50"):
        landed_file_preview(spark, str(tmp_path), limit=51)


def test_file_over_size_limit_is_not_previewed(spark, tmp_path):
    (tmp_path / "large.json").write_bytes(b" " * (25 * 1024 * 1024 + 1))
    preview = landed_file_preview(spark, str(tmp_path))
    assert collect_sorted_rows(preview, "status", "num_rows") == [("too_large", None)]


def test_object_filters_are_pushed_down_and_pages_are_parsed_once(spark, sample_dir):
    plan = get_query_plan(deal_overview(spark, sample_dir))
    assert "EqualTo(object_name,Deals)" in plan
    assert plan.count("from_json(") == 3
    assert "Python" not in plan


def test_reports_prune_columns_and_push_down_tenant_filter(spark, sample_dir):
    scans = [
        line
        for line in get_query_plan(message_kind_counts(spark, sample_dir)).splitlines()
        if "ReadSchema" in line
    ]
    assert len(scans) == 2 and not any(
        "text:" in scan or "files:" in scan for scan in scans
    )
    plan = get_query_plan(compliance_search(spark, sample_dir, tenant="org2"))
    assert plan.count("EqualTo(org_id,org2)") == plan.count("ReadSchema") == 4
