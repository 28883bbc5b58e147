"""Tests for landing zone preview, reload and compaction, using synthetic files (some truncated)."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    at_minute,
    make_crm_page,
    make_crm_result,
    make_landed_file,
    make_log_df,
    to_parquet_bytes,
)
from tests.compare import collect_sorted_rows
from weirhouse.ingest.objects import sync_pages
from weirhouse.model import logs
from weirhouse.model.objects import BULK, DEALS
from weirhouse.plans.landing.browse import landed_file_preview
from weirhouse.plans.landing.rebuild import UNREADABLE_FILES
from weirhouse.plans.landing.rewrite import (
    compacted_zone,
    landed_files_reload,
    realtime_file_compaction,
)

FOLDER = "slack/realtime/org1/channel_id=C1/processing_date=2026-02-01"


def make_message_file(name, message_id, minute):
    row = {
        "message_id": message_id,
        "channel_id": "C9",
        "text": name,
        "inserted_at": at_minute(minute),
    }
    return make_landed_file(f"{FOLDER}/{name}.parquet", to_parquet_bytes([row]))


def test_preview_counts_and_validates_json_records_beyond_limit(spark, make_logs):
    records = [
        {"z": None, "id": {"é": [n, 1.5, "漢\n"]}, "a": "5", "n": n} for n in range(300)
    ]
    json_lines = "\r\n\n".join(
        json.dumps(record, ensure_ascii=False) for record in records
    )
    valid_files = {
        "array.json": (json.dumps(records, indent=1, ensure_ascii=False), records),
        "lines.jsonl": (json_lines, records),
        "object.json": (json.dumps(records[0], indent=1), records[:1]),
        "bare.json": ("{}", [{}]),
        "none.json": ("[ ]", []),
        "blank.json": (" \n", []),
    }
    corrupt_files = {
        "cut.jsonl": json_lines[:-1],
        "mixed.json": json.dumps([*records, 7]),
        "not.json": b"\xff",
    }
    contents = {
        path: content for path, (content, _) in valid_files.items()
    } | corrupt_files
    raw_logs = make_logs(
        landed_files=[make_landed_file(*file) for file in contents.items()]
    )
    previews = (
        landed_file_preview(spark, raw_logs.folder, limit=2).toArrow().to_pylist()
    )
    assert {p["path"] for p in previews if p["status"] == "unreadable"} == set(
        corrupt_files
    )
    assert {
        p["path"]: (p["num_rows"], p["column_names"], json.loads(p["first_rows"]))
        for p in previews
        if p["status"] == "ok"
    } == {
        path: (len(rows), list(rows[0] if rows else []), rows[:2])
        for path, (_, rows) in valid_files.items()
    }


def test_reload_inserts_missing_records_without_overwriting_fetched_records(
    spark, lake, make_logs
):
    page = make_crm_page(1, [make_crm_result("1", stage="fetched")])
    sync_pages(lake, [DEALS], make_log_df(spark, logs.CRM_PAGES, [page]))
    restored_records = [
        {"id": deal_id, "organisation_id": "org1", "stage": "old"} for deal_id in "12"
    ]
    files = [
        make_landed_file(
            "hubspot/org1/deals/a.parquet",
            to_parquet_bytes(restored_records),
            minute=9999,
        ),
        make_landed_file(
            "hubspot/org1/deals/cut.json", '{"id":"3","organisation_id":"org1"}\n{"id'
        ),
    ]
    raw_logs = make_logs(landed_files=files)
    for _ in range(2):
        deals_df = landed_files_reload(spark, raw_logs.folder, lake_dir=lake.root)
        assert collect_sorted_rows(deals_df, "id", "stage") == [
            ("1", "fetched"),
            ("2", "old"),
        ]
    assert collect_sorted_rows(lake.versions(UNREADABLE_FILES), "path") == [
        ("hubspot/org1/deals/cut.json",)
    ]


def test_reloads_specified_object_from_path_prefix(spark, make_logs):
    files = [
        make_landed_file(
            f"{zone}/Products/a.json",
            f'[{{"id":"{zone}","organisation_id":"t",{json_field}}}]',
        )
        for zone, json_field in (
            ("old", '"is_active":true'),
            ("older", '"is_active":0'),
            ("new", '"a":1'),
        )
    ]
    data_dir = make_logs(landed_files=files).folder
    products_df = landed_files_reload(
        spark, data_dir, service=BULK, object_name="Products", prefix="old"
    )
    assert collect_sorted_rows(products_df, "id", "is_active") == [
        ("old", True),
        ("older", False),
    ]


def test_recompaction_retains_messages_from_expired_source_files(
    spark, lake, make_logs
):
    zone_snapshots = [
        [
            make_message_file("a", "m1", 1),
            make_message_file("b", "m1", 1),
            make_message_file("c", "m2", 1),
        ],
        [
            make_message_file("d", "m2", 2),
            make_landed_file(f"{FOLDER}/empty.parquet", b""),
        ],
    ]
    for files in zone_snapshots:
        realtime_file_compaction(
            spark, make_logs(landed_files=files).folder, lake_dir=lake.root
        )

    (compacted_file,) = Path(compacted_zone(lake)).rglob("*.parquet")
    assert compacted_file.parent == Path(compacted_zone(lake), FOLDER)
    compacted_table = pq.ParquetFile(compacted_file).read()
    assert collect_sorted_rows(
        compacted_table, "message_id", "channel_id", "text", "inserted_at"
    ) == [
        ("m1", "C9", "b", at_minute(1)),
        ("m2", "C9", "d", at_minute(2)),
    ]
    assert lake.versions(UNREADABLE_FILES).count() == 1
