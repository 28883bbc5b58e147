"""End-to-end live stream tests on synthetic data: batch boundaries, failures and follow mode."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at_minute,
    make_delivery,
    make_history_row,
    make_log_df,
    make_log_table,
    state_change,
)
from tests.compare import collect_sorted_rows
from tests.crashes import run_with_restarts
from weirhouse.ingest import backlog
from weirhouse.ingest.ledger import Ledger
from weirhouse.model import logs
from weirhouse.model.chat import MESSAGES
from weirhouse.model.objects import CHAT
from weirhouse.operators.shape import union_all
from weirhouse.plans.chat.deliveries import stream_backlog_size
from weirhouse.plans.landing.rebuild import rebuild
from weirhouse.plans.syncs.chat import resume_tenant
from weirhouse.plans.syncs.marks import stored_marks
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.webhooks import classified
from weirhouse.storage.lake import Lake
from weirhouse.streaming import counters, live_chat, pause_resume


def ts_at_minute(minute):
    return f"{1769904000 + 60 * minute}.0"


DELIVERIES = [
    make_delivery(1, ts_at_minute(1)),
    make_delivery(11, ts_at_minute(11)),
    make_delivery(20, ts_at_minute(18)),
    make_delivery(41, "x"),
]
STATUS_BY_MINUTE = {
    0: "RUNNING",
    10: "PAUSED",
    20: "RUNNING",
    30: "RUNNING",
    40: "FAILED",
}
CHANGES = [state_change(minute, status) for minute, status in STATUS_BY_MINUTE.items()]
HISTORY = [
    *(make_history_row(minute, ts_at_minute(minute)) for minute in (5, 12, 18, 26, 31)),
    make_history_row(19, ts_at_minute(19), parent_ts=ts_at_minute(12)),
    make_history_row(25, ts_at_minute(25), parent_ts=ts_at_minute(12)),
]
# Not ingested: 5 is below the post-drain watermark, 25 replies to a thread below the watermark,
# and 31 has not been sent yet at the last catch-up.
EXPECTED_ROUTES = [
    (f"C1:{ts_at_minute(1)}", "live", at_minute(1)),
    (f"C1:{ts_at_minute(11)}", "drained", at_minute(20)),
    *(
        (f"C1:{ts_at_minute(minute)}", "caught_up", at_minute(20))
        for minute in (12, 18, 19)
    ),
    (f"C1:{ts_at_minute(26)}", "caught_up", at_minute(30)),
    ("C1:x", "buffered", None),
]


def run_batch(lake, deliveries, state_changes, batch_id):
    sources = (logs.CHAT_WEBHOOKS, deliveries), (logs.STREAM_STATES, state_changes)
    events_df = classified(
        union_all(make_log_df(lake.spark, *source) for source in sources)
    )
    history_df = make_log_df(lake.spark, logs.CHAT_HISTORY, HISTORY)
    live_chat.run_batch(lake, lambda: history_df, events_df, batch_id)


def read_routes(lake):
    return collect_sorted_rows(
        live_chat.get_first_ingestion_routes(lake), "message_id", "route", "ingested_at"
    )


def test_batch_lands_and_counts_duplicates_once_despite_crashes_at_every_write(
    spark, lake
):
    run_batch(lake, DELIVERIES[:2], CHANGES[:2], 0)
    run_with_restarts(
        lake,
        lambda crashing_lake: run_batch(
            crashing_lake, DELIVERIES[2:] * 2, CHANGES[2:] * 2, 1
        ),
    )
    assert read_routes(lake) == EXPECTED_ROUTES
    watermarks_df = stored_marks(spark, lake.root, tenant="org1")
    assert collect_sorted_rows(watermarks_df) == [
        ("slack", "org1", "C1", at_minute(26))
    ]
    assert collect_sorted_rows(stream_backlog_size(spark, lake.root)) == [
        ("org1", "FAILED", 1, at_minute(41), 1)
    ]

    rebuilt_lake = Lake(spark)
    rebuild(rebuilt_lake, lake.landing_zone, [MESSAGES.name])
    assert collect_sorted_rows(rebuilt_lake.latest(MESSAGES)) == collect_sorted_rows(
        lake.latest(MESSAGES)
    )
    assert rebuilt_lake.latest(MESSAGES).count() == 6


def test_load_failure_buffers_affected_tenant_and_allows_independent_resume(
    spark, lake, make_logs
):
    class TenantWriteFailingLake(Lake):
        def append(self, table, df, **options):
            if (
                table is MESSAGES
                and not df.filter("organisation_id = 'org2'").isEmpty()
            ):
                raise OSError("disk full")
            super().append(table, df, **options)

    status_by_tenant = {1: "RUNNING", 2: "RUNNING", 3: "PAUSED"}
    deliveries = [
        {**make_delivery(10 + n, "7.0"), "org_id": f"org{n}"} for n in status_by_tenant
    ]
    state_changes = [
        {**state_change(n, status), "org_id": f"org{n}"}
        for n, status in status_by_tenant.items()
    ]
    run_batch(TenantWriteFailingLake(spark, lake.root), deliveries, state_changes, 0)

    def read_routes_ordered_by_tenant():
        return [
            route
            for _, route in collect_sorted_rows(
                live_chat.get_first_ingestion_routes(lake), "organisation_id", "route"
            )
        ]

    assert read_routes_ordered_by_tenant() == ["live", "buffered", "buffered"]
    assert collect_sorted_rows(
        Ledger(lake, CHAT).audit_entries(), "org_id", "event"
    ) == [("org2", "ERROR")]

    raw_logs = make_logs(
        chat_history=[
            make_history_row(n, "8.0", org_id=f"org{n}") for n in status_by_tenant
        ]
    )
    summary_df = resume_tenant(
        spark, raw_logs.folder, lake_dir=lake.root, tenant="org2"
    )
    assert collect_sorted_rows(summary_df) == [
        ("org2", "C1", 0, 1, 1, 1, 2, Decimal(8))
    ]
    assert read_routes_ordered_by_tenant() == [
        "live",
        "caught_up",
        "drained",
        "buffered",
    ]


def add_log_file(data_dir, log, row):
    """Atomically add a single-row Parquet file to the log's directory."""
    staging_path = Path(data_dir, "staged")
    log_dir = Path(data_dir, f"{log.name}.parquet")
    pq.write_table(make_log_table(log, [row]), staging_path)
    log_dir.mkdir(exist_ok=True)
    staging_path.rename(log_dir / f"{row[log.key[0]]}.parquet")


@pytest.mark.parametrize("stream", [live_chat.live_stream, pause_resume.routing_stream])
def test_follow_mode_drains_backlog_on_resume_without_new_delivery(
    spark, lake, tmp_path, stream
):
    pq.write_table(
        make_log_table(logs.CHAT_HISTORY, []), tmp_path / "chat_history.parquet"
    )
    add_log_file(tmp_path, logs.STREAM_STATES, state_change(0, "PAUSED"))
    add_log_file(tmp_path, logs.CHAT_WEBHOOKS, make_delivery(1, "1.0"))
    query = stream(lake, RawLogs(spark, str(tmp_path))).follow(
        RawLogs(spark, str(tmp_path)), "0 seconds"
    )
    try:
        query.processAllAvailable()
        assert (
            backlog.get_pending_entries(lake).count(),
            lake.latest(MESSAGES).count(),
        ) == (1, 0)
        add_log_file(tmp_path, logs.STREAM_STATES, state_change(2, "RUNNING"))
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        backlog.get_pending_entries(lake).count(),
        lake.latest(MESSAGES).count(),
    ) == (0, 1)


def test_follow_mode_after_replay_does_not_double_count(spark, lake, make_logs):
    raw_logs = make_logs(
        chat_webhooks=[make_delivery(1, "1.0"), make_delivery(2, "1.0")],
        stream_states=CHANGES[:1],
    )
    for stream in (
        counters.volume_stream(lake),
        pause_resume.routing_stream(lake, raw_logs),
    ):
        stream.run(raw_logs)
        query = stream.follow(raw_logs, "0 seconds")
        query.processAllAvailable()
        query.stop()
        assert sum(progress.numInputRows for progress in query.recentProgress) >= 2
    assert collect_sorted_rows(
        counters.volume_by(lake, "channel_id"), "deliveries", "messages"
    ) == [(2, 1)]
    assert collect_sorted_rows(
        pause_resume.get_delivery_outcomes(lake), "deliveries"
    ) == [(2,)]
    assert lake.versions(MESSAGES).count() == 2
