"""Deduplication of the live stream within a bounded time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    subtract_seconds,
    to_utc_date,
)
from weirhouse.model.chat import MESSAGE_KEY, MESSAGES
from weirhouse.model.datasets import Table
from weirhouse.model.logs import CHAT_WEBHOOKS
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.latest import first_per_key
from weirhouse.operators.shape import conform_to_schema
from weirhouse.session import materialize
from weirhouse.sources.messages import ARRIVAL_ORDER
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.webhooks import live_deliveries
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream

DEDUP_WINDOW_SECONDS = 3600

EMITTED_DELIVERIES = Table(
    name="slack_passed_deliveries",
    columns=MESSAGES.stored_columns,
    key=(*MESSAGE_KEY, "sequence"),
    partition_by=("processing_date",),
)


def deduplicate_batch(lake: Lake, messages: DataFrame, memory_seconds: int) -> None:
    """Emit each message's first delivery in a batch, unless one was emitted within the window.

    The deduplication state is the part of the table within ``memory_seconds`` of the batch, so it
    grows with the message rate rather than the age of the stream. A watermark would also bound
    the state, but would drop late-arriving first deliveries.
    """
    first_deliveries = materialize(
        first_per_key(
            conform_to_schema(messages, EMITTED_DELIVERIES.columns),
            MESSAGE_KEY,
            ARRIVAL_ORDER,
        )
    )
    window_start, window_end = (
        subtract_seconds("inserted_at", s) for s in (memory_seconds, -memory_seconds)
    )
    partition_dates = first_deliveries.select(
        F.explode(F.sequence(to_utc_date(window_start), to_utc_date(window_end))).alias(
            "processing_date"
        )
    )
    cutoff_micros = first_deliveries.agg(F.unix_micros(F.min(window_start))).first()[0]
    already_emitted = (
        lake.versions_near(EMITTED_DELIVERIES, partition_dates)
        .filter(F.col("inserted_at") >= F.timestamp_micros(F.lit(cutoff_micros)))
        .select(
            F.struct(*MESSAGE_KEY).alias("message"),
            F.col("inserted_at").alias("passed_at"),
        )
    )
    is_same_message = F.struct(*MESSAGE_KEY) == F.col("message")
    is_duplicate = is_same_message & F.col("passed_at").between(
        window_start, window_end
    )
    lake.append(
        EMITTED_DELIVERIES, first_deliveries.join(already_emitted, is_duplicate, "anti")
    )


def dedup_stream(lake: Lake, memory_seconds: int = DEDUP_WINDOW_SECONDS) -> Stream:
    def process_batch(messages: DataFrame, _: int) -> None:
        deduplicate_batch(lake, messages, memory_seconds)

    return Stream(
        lake, "bounded_dedup", [CHAT_WEBHOOKS], process_batch, live_deliveries
    )


def dedup_report(
    messages: DataFrame, emitted: DataFrame, memory_seconds: int
) -> DataFrame:
    """Count each message's deliveries: total, too late for guaranteed deduplication, and emitted."""
    arrivals = materialize(messages.select(*MESSAGE_KEY, "received_at"))
    first_arrivals = arrivals.groupBy(*MESSAGE_KEY).agg(
        F.min("received_at").alias("first_at")
    )
    is_late = (
        micros_between("first_at", "received_at") >= memory_seconds * MICROS_PER_SECOND
    )
    delivery_counts = (
        join_dimension(arrivals, first_arrivals, MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_late).alias("late_deliveries"),
        )
    )
    emitted_counts = emitted.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("emitted"))
    return delivery_counts.join(emitted_counts, list(MESSAGE_KEY), "left").fillna(
        0, ["emitted"]
    )


def stream_bounded_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
    memory_seconds: int = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Drop duplicate deliveries within a time window, one hour by default.

    No message is lost, but a redelivery outside the window may be emitted again. The result shows,
    per message, how often that could and did happen.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    dedup_stream(lake, memory_seconds).run(raw, follow)
    return dedup_report(
        raw.live_deliveries(), lake.versions(EMITTED_DELIVERIES), memory_seconds
    )
