"""A live stream that tenants can pause and resume without losing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ingest import backlog
from weirhouse.model.chat import MESSAGE_KEY
from weirhouse.model.datasets import Table, string_columns
from weirhouse.model.logs import CHAT_WEBHOOKS, STREAM_STATES
from weirhouse.operators.joins import semi_join
from weirhouse.session import materialize, scratch_scope
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.stream_states import filter_resume_events, route_messages
from weirhouse.sources.webhooks import classified, filter_message_deliveries
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream

# One row per accepted delivery.
RECEIPTS = Table(
    name="slack_receipts",
    columns={
        **string_columns(*MESSAGE_KEY),
        "delivery_id": "bigint",
        "received_at": "timestamp",
        "buffered": "boolean",
        "processing_date": "date",
    },
    key=("delivery_id",),
    partition_by=("processing_date",),
)


def route_batch(
    lake: Lake, states: DataFrame, messages: DataFrame, state_changes: DataFrame
) -> None:
    """Ingest or buffer messages by stream state, and drain streams resumed in ``state_changes``."""
    with scratch_scope():
        routed = materialize(route_messages(materialize(messages), states))
        routed = routed.join(
            lake.versions_near(RECEIPTS, routed), "delivery_id", "anti"
        )
        entries_to_drain = backlog.buffer_until_resume(
            lake, routed.filter("buffered"), states, filter_resume_events(state_changes)
        )
        backlog.drain(lake, entries_to_drain, alongside=routed.filter("NOT buffered"))
        lake.append(RECEIPTS, routed.dropDuplicates(["delivery_id"]))


def routing_stream(lake: Lake, raw: RawLogs) -> Stream:
    """Stream webhooks and state changes, so a resume drains without waiting for a delivery."""

    def process_batch(events: DataFrame, _: int) -> None:
        events = materialize(events)
        states = semi_join(raw.read(STREAM_STATES), events, ["org_id"])
        route_batch(lake, states, filter_message_deliveries(events), events)

    return Stream(
        lake, "pause_resume", [CHAT_WEBHOOKS, STREAM_STATES], process_batch, classified
    )


def get_delivery_outcomes(lake: Lake) -> DataFrame:
    """Return the outcome of each message's first delivery, based on the receipts and backlog."""
    first_delivery = F.min(F.struct("received_at", "delivery_id", "buffered")).alias(
        "first"
    )
    receipt_summary = (
        lake.versions(RECEIPTS)
        .groupBy(*MESSAGE_KEY)
        .agg(F.count("*").alias("deliveries"), first_delivery)
    )
    backlog_by_message = lake.versions(backlog.BACKLOG).groupBy(*MESSAGE_KEY)
    drain_times = backlog_by_message.agg(F.min("drained_at").alias("drained_at"))
    return receipt_summary.join(drain_times, list(MESSAGE_KEY), "left").selectExpr(
        *MESSAGE_KEY,
        "first.delivery_id",
        "deliveries",
        """CASE WHEN NOT first.buffered THEN 'live'
                WHEN drained_at IS NOT NULL THEN 'drained'
                ELSE 'buffered' END AS outcome""",
        "if(first.buffered, drained_at, first.received_at) AS ingested_at",
    )


def chat_realtime_pause_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Buffer messages while a tenant's stream is pending, paused or failed; drain them on resume.

    Messages for a cancelled or missing stream are ignored. Returns one row per remaining message:
    whether its first delivery was ingested 'live', 'drained' later or is still 'buffered'.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    routing_stream(lake, raw).run(raw, follow)
    return get_delivery_outcomes(lake)
