"""Tests for backfill, directory sync and recovery across loads and crashes, using synthetic data."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import (
    START,
    at_minute,
    make_delivery,
    make_history_row,
    make_log_df,
)
from tests.compare import get_query_plan, collect_sorted_rows
from tests.crashes import Crash, WriteFailingLake, run_with_restarts
from weirhouse.ingest import backfill, backlog, directory, live, recovery
from weirhouse.ingest.ledger import Ledger, batch_name
from weirhouse.model import logs
from weirhouse.model.chat import FILES, MESSAGES, REACTIONS, USERS
from weirhouse.model.objects import CHAT
from weirhouse.operators.sizing import ROWS_PER_BATCH
from weirhouse.plans.syncs.chat import chat_message_merge, get_recovery_summary
from weirhouse.sources.webhooks import live_deliveries
from weirhouse.storage.lake import Lake

FIRST_PAGES = [
    make_history_row(
        1, "3.0", next_cursor="more", files=[{"id": "F1", "name": "a.txt"}]
    ),
    make_history_row(2, "9.0", "C2", reactions=[{"name": "ok", "users": ["U1", "U2"]}]),
]
LAST_PAGE = [
    make_history_row(n, f"{n - 2}.0", page_cursor="more", fetched_at=at_minute(1))
    for n in (3, 4)
]


def make_messages_df(spark, *deliveries):
    return live_deliveries(make_log_df(spark, logs.CHAT_WEBHOOKS, deliveries))


def make_history_df(spark, *seconds):
    return make_log_df(
        spark, logs.CHAT_HISTORY, [make_history_row(n, f"{n}.0") for n in seconds]
    )


def read_watermarks(lake):
    return dict(
        collect_sorted_rows(lake.latest(live.CHANNEL_WATERMARKS), "channel_id", "mark")
    )


def read_checkpoints(lake):
    columns = ("channel_id", "pages", "row_count", "resume_cursor", "completed")
    return collect_sorted_rows(lake.latest(backfill.CHECKPOINTS), *columns)


def test_counts_distinct_messages_per_page_with_one_shuffle(spark):
    history_rows = [
        make_history_row(n, ts) for n, ts in enumerate(["1.0", "2.0", "1.0", ""])
    ]
    history_df = make_log_df(spark, logs.CHAT_HISTORY, history_rows).withColumnRenamed(
        "page_cursor", "page_key"
    )
    counts_df = backfill._page_counts(history_df)
    assert get_query_plan(counts_df, "simple").count("Exchange") == 1
    assert collect_sorted_rows(counts_df, "row_count", "last_row_id") == [(2, 3)]


def test_resumed_backfill_reads_only_incomplete_channel(spark, lake):
    backfill.backfill(lake, make_log_df(spark, logs.CHAT_HISTORY, FIRST_PAGES))
    assert read_checkpoints(lake) == [
        ("C1", 1, 1, "more", False),
        ("C2", 1, 1, None, True),
    ]
    assert collect_sorted_rows(Ledger(lake, CHAT).runs(), "stage", "row_count") == [
        ("LOADED", 2)
    ]

    full_history_df = make_log_df(spark, logs.CHAT_HISTORY, FIRST_PAGES + LAST_PAGE)
    assert (
        run_with_restarts(lake, lambda lake: backfill.backfill(lake, full_history_df))
        >= 4
    )
    assert read_checkpoints(lake) == [
        ("C1", 2, 3, None, True),
        ("C2", 1, 1, None, True),
    ]
    assert collect_sorted_rows(Ledger(lake, CHAT).runs(), "stage", "row_count") == [
        ("COMPLETED", 4)
    ]
    resumed_batch_df = lake.landed(backfill.LANDING_AREAS[MESSAGES], batch_name(2))
    assert collect_sorted_rows(resumed_batch_df, "message_id") == [
        ("C1:1.0",),
        ("C1:2.0",),
    ]
    assert [lake.latest(table).count() for table in (MESSAGES, FILES, REACTIONS)] == [
        4,
        1,
        2,
    ]


def test_late_and_same_timestamp_pages_are_loaded_once(spark, lake):
    pages = [
        make_history_row(n, f"{n}.0", page_cursor=f"c{n}", fetched_at=at_minute(minute))
        for n, minute in enumerate([5, 4, 5])
    ]
    for available_pages in (pages[:1], pages, pages):
        backfill.backfill(lake, make_log_df(spark, logs.CHAT_HISTORY, available_pages))
    assert read_checkpoints(lake) == [("C1", 3, 3, None, True)]
    assert lake.versions(MESSAGES).count() == 3


def test_backfill_fails_on_write_error_and_completes_on_retry(spark, lake):
    with pytest.raises(Crash):
        backfill.backfill(WriteFailingLake(lake, FILES), make_history_df(spark, 1))
    outcomes = collect_sorted_rows(Ledger(lake, CHAT).runs(), "status", "error")
    assert outcomes == [("FAILED", "Crash: slack_files")]
    backfill.backfill(lake, make_history_df(spark, 1))
    assert collect_sorted_rows(Ledger(lake, CHAT).runs(), "status", "error") == [
        ("COMPLETED", None)
    ]


def test_recovery_counts_all_messages_despite_crashes_at_every_write(spark, lake):
    live.store(
        lake,
        live.with_arrival_metadata(
            make_messages_df(spark, make_delivery(1, "1.0")), live.DIRECTLY
        ),
    )
    run_with_restarts(
        lake, lambda lake: recovery.recover(lake, make_history_df(spark, 1, 2, 3, 4, 5))
    )
    assert collect_sorted_rows(
        get_recovery_summary(lake), "caught_up", "row_count", "mark"
    ) == [(4, 5, Decimal(5))]


def test_message_merge_is_idempotent(spark, lake, make_logs):
    raw_logs = make_logs(
        chat_history=FIRST_PAGES, chat_webhooks=[make_delivery(1, "3.0")]
    )
    for _ in range(2):
        assert (
            chat_message_merge(spark, raw_logs.folder, lake_dir=lake.root).count() == 2
        )
    assert lake.versions(MESSAGES).count() == 3


def test_directory_sync_overwrites_landed_snapshot_and_upserts_users(spark, lake):
    def sync_users(*listings):
        columns = ("listing_id", "org_id", "id", "name")
        rows = [
            dict(zip(columns, listing, strict=True), fetched_at=START)
            for listing in listings
        ]
        empty_channels_df = make_log_df(spark, logs.CHAT_CHANNELS, [])
        directory.sync_directory(
            lake, make_log_df(spark, logs.CHAT_USERS, rows), empty_channels_df
        )

    sync_users(
        (1, "org1", "U1", "ada"), (2, "org1", "U2", "left"), (3, "org2", "U1", "other")
    )
    sync_users((4, "org1", "U1", "renamed"))
    snapshot_df = lake.landed(directory.LANDING[USERS], directory.SNAPSHOT)
    assert collect_sorted_rows(snapshot_df, "name") == [("other",), ("renamed",)]
    assert collect_sorted_rows(lake.latest(USERS), "name") == [
        ("left",),
        ("other",),
        ("renamed",),
    ]


def test_catch_up_advances_watermarks_only_after_load_and_is_idempotent(spark, lake):
    live.store(
        lake,
        live.with_arrival_metadata(
            make_messages_df(spark, make_delivery(1, "9.0")), live.DIRECTLY
        ),
    )
    history_df = make_history_df(spark, *range(1, 20))
    with pytest.raises(Crash):
        recovery.catch_up(WriteFailingLake(lake, MESSAGES), history_df)
    assert read_watermarks(lake) == {"C1": Decimal(9)}

    assert recovery.catch_up(lake, history_df).count() == 10
    assert recovery.catch_up(lake, history_df).isEmpty()
    assert read_watermarks(lake) == {"C1": Decimal(19)}
    assert (
        lake.versions(MESSAGES).count()
        == lake.versions(live.COUNTED_MESSAGES).count()
        == 11
    )
    assert collect_sorted_rows(Ledger(lake, CHAT).audit_entries(), "detail") == [
        ("caught up 10 from history",)
    ]


def test_failed_recovery_preserves_backlog_and_retry_drains_it(spark, lake):
    live.store(
        lake,
        live.with_arrival_metadata(
            make_messages_df(spark, make_delivery(1, "1.0")), live.DIRECTLY
        ),
    )
    backlog.buffer_messages(
        lake,
        make_messages_df(
            spark,
            make_delivery(2, "1.0"),
            make_delivery(3, "2.0"),
            make_delivery(4, "2.0"),
        ),
    )
    backlog.buffer_messages(lake, make_messages_df(spark, make_delivery(5, "2.0")))
    assert lake.versions(backlog.BACKLOG).count() == 2

    with pytest.raises(Crash):
        recovery.recover(
            WriteFailingLake(lake, MESSAGES), make_history_df(spark, 1, 2, 3)
        )
    assert backlog.get_pending_entries(lake).count() == 2 and read_watermarks(lake) == {
        "C1": Decimal(1)
    }

    for _ in range(2):
        recovery.recover(lake, make_history_df(spark, 1, 2, 3))
        assert collect_sorted_rows(get_recovery_summary(lake)) == [
            ("org1", "C1", 1, 2, 1, 1, 3, Decimal(3))
        ]
    assert (
        backlog.get_pending_entries(lake).isEmpty()
        and lake.latest(MESSAGES).count() == 3
    )
    audit_entries = collect_sorted_rows(
        Ledger(lake, CHAT).audit_entries(), "created_at", "detail"
    )
    assert [detail for _, detail in audit_entries] == [
        f"RUNNING -> FAILED. recovery failed: {MESSAGES.name}",
        "drained 2, caught up 1 from history",
    ]


def test_large_backlog_drains_oldest_first_and_retains_unloaded_entries(spark, lake):
    class FailAfterFirstBatchLake(Lake):
        def append(self, table, df, **options):
            if table is MESSAGES and self.exists(table):
                raise Crash
            super().append(table, df, **options)

    session = spark.newSession()
    session.conf.set(ROWS_PER_BATCH, "2")
    backlog.buffer_messages(
        lake,
        make_messages_df(spark, *(make_delivery(n, f"{9 - n}.0") for n in range(1, 5))),
    )
    with pytest.raises(Crash):
        recovery.recover(
            FailAfterFirstBatchLake(session, lake.root), make_history_df(session)
        )
    assert collect_sorted_rows(lake.latest(MESSAGES), "inserted_at") == [
        (at_minute(1),),
        (at_minute(2),),
    ]
    assert collect_sorted_rows(backlog.get_pending_entries(lake), "inserted_at") == [
        (at_minute(3),),
        (at_minute(4),),
    ]
