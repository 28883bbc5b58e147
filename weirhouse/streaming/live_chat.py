"""The end-to-end live chat pipeline, run as one stream of webhook requests and state changes.

Each micro-batch first determines everything it will ingest and writes that to the landing area.
The landed files act as a write-ahead log: a replayed batch reloads them instead of recomputing
its contents from watermarks that it may already have advanced.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import ts_date
from weirhouse.ingest import backlog, live, recovery
from weirhouse.ingest.ledger import format_error
from weirhouse.ingest.resumes import get_catch_up_arrivals
from weirhouse.model.chat import MESSAGE_KEY
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import CHAT_HISTORY, CHAT_WEBHOOKS, STREAM_STATES
from weirhouse.operators.joins import semi_join
from weirhouse.operators.shape import conform_to_schema, union_all
from weirhouse.session import materialize, run_concurrently, scratch_scope
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.stream_states import filter_resume_events, route_messages
from weirhouse.sources.webhooks import classified, filter_message_deliveries
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream

logger = logging.getLogger(__name__)

# The state changes processed so far, with the batch in which each took effect.
STATES = replace(
    STREAM_STATES, name="slack_stream_states", lineage={"batch_id": "bigint"}
)

# Bisection of a failed load stops at 1 / 2 ** 8 of its tenants, which bounds the retries.
_MAX_BISECT_DEPTH = 8


def run_batch(
    lake: Lake, history: Callable[[], DataFrame], events: DataFrame, batch_id: int
) -> None:
    """Process classified requests and state changes. ``history`` is only read on a resume."""
    batch_name = f"stream-{batch_id:09d}"
    with scratch_scope():
        if not lake.has_landed(live.LANDING_AREA, batch_name):
            events = materialize(events.dropDuplicates(["delivery_id", "change_id"]))
            state_changes = events.filter("change_id IS NOT NULL").withColumn(
                "batch_id", F.lit(batch_id)
            )
            run_concurrently(
                lake.spark,
                [
                    partial(live.quarantine, lake, events),
                    partial(lake.insert_new, STATES, state_changes),
                ],
            )
            live.land(
                lake, _prepare_ingest_batch(lake, history, events, batch_id), batch_name
            )
        messages = lake.landed(live.LANDING_AREA, batch_name).withColumn(
            "message_date", ts_date("message_ts")
        )
        _load_or_buffer(lake, messages, _MAX_BISECT_DEPTH)


def _prepare_ingest_batch(
    lake: Lake, history: Callable[[], DataFrame], events: DataFrame, batch_id: int
) -> DataFrame:
    """Buffer messages for non-running streams; return the live, drained and catch-up messages."""
    states = semi_join(lake.versions(STATES), events, ["org_id"])
    resume_events = filter_resume_events(states.filter(F.col("batch_id") == batch_id))
    routed = materialize(route_messages(filter_message_deliveries(events), states))
    messages = live.with_arrival_metadata(routed.filter("NOT buffered"), live.DIRECTLY)
    if resume_events.isEmpty() and routed.filter("buffered").isEmpty():
        return messages

    entries_to_drain = backlog.buffer_until_resume(
        lake, routed.filter("buffered"), states, resume_events
    )
    messages = conform_to_schema(
        union_all([messages, backlog.to_arrivals(entries_to_drain)]),
        live.LANDING_AREA.columns,
    )
    if resume_events.isEmpty():
        return messages
    watermarks = lake.versions(live.CHANNEL_WATERMARKS)
    return union_all(
        [
            messages,
            get_catch_up_arrivals(resume_events, messages, watermarks, history()),
        ]
    )


def _load_or_buffer(lake: Lake, messages: DataFrame, remaining_depth: int) -> None:
    """Load messages. On failure, bisect to isolate the failing tenants and buffer their messages."""
    try:
        live.store(lake, messages)
    except Exception as exc:
        tenant_hashes = messages.select(F.hash(TENANT).alias("draw")).distinct()
        median_hash, max_hash = tenant_hashes.selectExpr(
            "percentile_approx(draw, 0.5)", "max(draw)"
        ).first()
        if remaining_depth and median_hash != max_hash:
            in_lower_half = F.hash(TENANT) <= median_hash
            for half in (
                messages.filter(in_lower_half),
                messages.filter(~in_lower_half),
            ):
                _load_or_buffer(lake, half, remaining_depth - 1)
        else:
            logger.error(
                "a load failed and its messages are buffered: %s", format_error(exc)
            )
            backlog.buffer_messages(lake, messages)
            detail = F.lit(f"load failed, messages buffered: {format_error(exc)}")
            recovery.audit(lake, messages.select(TENANT).distinct(), "ERROR", detail)
    else:
        backlog.mark_drained(lake, messages)


def live_stream(lake: Lake, raw: RawLogs) -> Stream:
    process_batch = partial(run_batch, lake, partial(raw.read, CHAT_HISTORY))
    return Stream(
        lake, "live_chat", [CHAT_WEBHOOKS, STREAM_STATES], process_batch, classified
    )


def get_first_ingestion_routes(lake: Lake) -> DataFrame:
    """Return how and when each message was first ingested, or 'buffered' if it is still pending."""
    ingested = lake.versions(live.COUNTED_MESSAGES).selectExpr(
        *MESSAGE_KEY, "arrived AS route", "ingested_at"
    )
    pending = backlog.get_pending_entries(lake).select(
        *MESSAGE_KEY, F.lit("buffered").alias("route")
    )
    return union_all(
        [ingested, pending.distinct().join(ingested, list(MESSAGE_KEY), "anti")]
    )


def chat_stream_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Run the live chat pipeline: verify, quarantine, land, load, buffer, drain and catch up.

    A tenant's messages are buffered while its stream is not running, or if their load fails. When
    it resumes, its backlog is drained and its channels catch up from history. Returns one row per
    message: its first ingestion route ('live', 'drained' or 'caught_up') and time, or 'buffered'.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    live_stream(lake, raw).run(raw, follow)
    return get_first_ingestion_routes(lake)
