"""Streaming tests for replays, out-of-order data, pauses and restarts. All data is synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at_minute,
    make_crm_page,
    make_crm_result,
    make_delivery,
    make_log_df,
    make_log_table,
    state_change,
)
from tests.compare import collect_sorted_rows
from tests.crashes import WriteFailingLake, run_with_restarts
from weirhouse.ingest import backlog, live
from weirhouse.ingest.objects import sync_pages
from weirhouse.model import logs
from weirhouse.model.chat import MESSAGES
from weirhouse.model.objects import DEALS
from weirhouse.sources.webhooks import classified, live_deliveries
from weirhouse.streaming import (
    bounded_dedup,
    counters,
    crm_pages,
    pause_resume,
    realtime,
)
from weirhouse.streaming.timeline_feed import FEED, append_feed_batch

# The ts of a message sent at minute 0.
MESSAGE_TS = "1769904000.000000"


@pytest.fixture
def logged(spark):
    return lambda *deliveries: make_log_df(spark, logs.CHAT_WEBHOOKS, deliveries)


@pytest.fixture
def batch(logged):
    return lambda *deliveries: live_deliveries(logged(*deliveries))


def test_batch_replayed_after_each_write_is_stored_and_counted_once(lake, logged):
    forged = {**make_delivery(4, None), "signature": "v0=0"}
    requests = classified(
        logged(
            make_delivery(1, "300"),
            make_delivery(2, "300", text="new"),
            make_delivery(3, None),
            forged,
        )
    )
    assert (
        run_with_restarts(lake, lambda lake: realtime.ingest_batch(lake, requests, 0))
        >= 2
    )
    out_of_order = logged(make_delivery(5, "99"), make_delivery(0, "300", text="old"))
    realtime.ingest_batch(lake, classified(out_of_order), 1)

    assert collect_sorted_rows(lake.latest(MESSAGES), "message_ts", "text") == [
        ("300", "new"),
        ("99", "hi"),
    ]
    assert lake.versions(live.COUNTED_MESSAGES).count() == 2
    assert collect_sorted_rows(lake.versions(live.DEAD_LETTERS), "delivery_id") == [
        (3,)
    ]
    assert collect_sorted_rows(
        lake.latest(live.CHANNEL_WATERMARKS), "mark", "reached_at"
    ) == [(Decimal(300), at_minute(0))]
    assert lake.landed(live.LANDING_AREA, "batch-000000000").count() == 2


def test_file_stream_resumes_from_checkpoint_after_failure(lake, tmp_path):
    def write_input_file(*deliveries):
        name = f"{deliveries[0]['delivery_id']}.parquet"
        pq.write_table(make_log_table(logs.CHAT_WEBHOOKS, deliveries), tmp_path / name)
        (tmp_path / name).rename(input_dir / name)

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_input_file(make_delivery(1, "1.0"))
    with pytest.raises(StreamingQueryException):
        realtime.ingest_stream(WriteFailingLake(lake, MESSAGES)).start(
            str(input_dir)
        ).awaitTermination()

    query = realtime.ingest_stream(lake).start(str(input_dir), every="100 milliseconds")
    try:
        write_input_file(make_delivery(2, "2.0"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(lake.versions(MESSAGES), "message_ts") == [
        ("1.0",),
        ("2.0",),
    ]


def test_replaying_appended_log_into_same_lake_processes_only_new_rows(
    spark, lake, make_logs
):
    log = [make_delivery(1, MESSAGE_TS), make_delivery(2, MESSAGE_TS)]
    for deliveries in (log[:1], log, log):
        raw = make_logs(chat_webhooks=deliveries)
        counts = counters.stream_message_counts(spark, raw.folder, lake_dir=lake.root)
    assert collect_sorted_rows(counts) == [("org1", "C1", 2, 1, 1)]


def test_counts_handle_replays_and_out_of_order_deliveries(lake, batch):
    def get_hourly_totals():
        return collect_sorted_rows(
            counters.volume_by(lake, "hour_start").drop("org_id")
        )

    counters.recompute_batch_counts(
        lake, batch(make_delivery(6, MESSAGE_TS), make_delivery(9000, MESSAGE_TS))
    )
    assert get_hourly_totals() == [(at_minute(0), 2, 1, 1)]
    for minute in (5, 5, 7):
        counters.recompute_batch_counts(lake, batch(make_delivery(minute, MESSAGE_TS)))
    assert get_hourly_totals() == [(at_minute(0), 4, 1, 0)]


def test_paused_stream_buffers_across_batches_and_drains_on_resume(spark, lake, batch):
    state_changes = [state_change(0, "RUNNING"), state_change(10, "PAUSED")]

    def route_messages(lake, messages):
        states = make_log_df(spark, logs.STREAM_STATES, state_changes)
        pause_resume.route_batch(lake, states, messages, states)

    def count_stored_and_pending():
        return lake.latest(MESSAGES).count(), backlog.get_pending_entries(lake).count()

    route_messages(lake, batch(make_delivery(1, "1"), make_delivery(11, "2")))
    route_messages(lake, batch(make_delivery(12, "2"), make_delivery(13, "3")))
    assert count_stored_and_pending() == (1, 2)

    state_changes += [state_change(20, "RUNNING"), state_change(30, "FAILED")]
    next_batch = batch(
        make_delivery(21, "4"), make_delivery(31, "5"), make_delivery(32, "2")
    )
    run_with_restarts(lake, lambda lake: route_messages(lake, next_batch))
    assert count_stored_and_pending() == (4, 2)

    state_changes.append(state_change(40, "RUNNING"))
    route_messages(lake, batch())
    assert (
        count_stored_and_pending() == (5, 0)
        and lake.versions(live.COUNTED_MESSAGES).count() == 5
    )
    outcomes = pause_resume.get_delivery_outcomes(lake)
    assert collect_sorted_rows(
        outcomes, "message_id", "deliveries", "outcome", "ingested_at"
    ) == [
        ("C1:1", 1, "live", at_minute(1)),
        ("C1:2", 3, "drained", at_minute(20)),
        ("C1:3", 1, "drained", at_minute(20)),
        ("C1:4", 1, "live", at_minute(21)),
        ("C1:5", 1, "drained", at_minute(40)),
    ]


def test_bounded_dedup_drops_duplicates_only_within_window(lake, logged):
    stream = bounded_dedup.dedup_stream(lake)
    stream.replay(logged(make_delivery(0, "1"), make_delivery(59, "1")))
    stream.replay(logged(make_delivery(500, "2"), make_delivery(501, "1")))
    assert collect_sorted_rows(
        lake.versions(bounded_dedup.EMITTED_DELIVERIES), "sequence"
    ) == [(0,), (500,), (501,)]


def test_bounded_dedup_emits_late_first_delivery_exactly_once(lake, batch):
    for minute, ts in ((5000, "1"), (1430, "2"), (1430, "2"), (1450, "2"), (1400, "2")):
        bounded_dedup.deduplicate_batch(
            lake, batch(make_delivery(minute, ts)), bounded_dedup.DEDUP_WINDOW_SECONDS
        )
    assert collect_sorted_rows(
        lake.versions(bounded_dedup.EMITTED_DELIVERIES), "sequence"
    ) == [(1430,), (5000,)]


def test_feed_rows_are_unchanged_by_renames_redeliveries_or_replays(spark, lake, batch):
    def append_to_feed(channel_name, *deliveries):
        listing = {
            "listing_id": 1,
            "org_id": "org1",
            "fetched_at": at_minute(0),
            "id": "C1",
            "name": channel_name,
        }
        channels = make_log_df(spark, logs.CHAT_CHANNELS, [listing])
        append_feed_batch(
            lake, make_log_df(spark, logs.CHAT_USERS, []), channels, batch(*deliveries)
        )

    append_to_feed("general", make_delivery(1, "pending"), make_delivery(2, MESSAGE_TS))
    append_to_feed(
        "renamed",
        make_delivery(1, "pending"),
        make_delivery(3, MESSAGE_TS, text="edited"),
        make_delivery(4, "7"),
    )
    assert collect_sorted_rows(
        lake.versions(FEED), "received_at", "channel_name", "text"
    ) == [
        (at_minute(1), "general", "hi"),
        (at_minute(2), "general", "hi"),
        (at_minute(4), "renamed", "hi"),
    ]


def test_revenue_reflects_reassigned_deal_regardless_of_page_order(spark, lake):
    def refresh_and_collect_revenue(batch_id, *pages):
        crm_pages.refresh_revenue(
            lake, make_log_df(spark, logs.CRM_PAGES, pages), batch_id
        )
        totals = lake.latest(crm_pages.COMPANY_REVENUE).filter("deals > 0")
        return collect_sorted_rows(
            totals, "company_id", "company_name", "won_amount", "open_amount"
        )

    def make_deal_page(page_id, company_id, stage):
        return make_crm_page(
            page_id,
            [make_crm_result("d", company_id=company_id, stage=stage, amount="10")],
        )

    company_page = make_crm_page(
        4, [make_crm_result("b", name="Bee")], object_name="Companies"
    )
    sync_pages(
        lake,
        [DEALS],
        make_log_df(spark, logs.CRM_PAGES, [make_deal_page(2, "a", "open")]),
    )
    assert refresh_and_collect_revenue(0, make_deal_page(2, "a", "open")) == [
        ("a", None, 0, 10)
    ]
    for _ in range(2):
        assert refresh_and_collect_revenue(1, make_deal_page(3, "b", "closedwon")) == [
            ("b", None, 10, 0)
        ]
    assert refresh_and_collect_revenue(
        2, make_deal_page(1, "c", "open"), company_page
    ) == [("b", "Bee", 10, 0)]
    assert collect_sorted_rows(lake.latest(DEALS.table), "company_id", "stage") == [
        ("b", "closedwon")
    ]
