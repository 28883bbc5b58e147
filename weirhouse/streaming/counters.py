"""Running metrics for the live stream: channel counts, high-water marks and hourly volume."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import ts_micros
from weirhouse.functions.times import MICROS_PER_SECOND
from weirhouse.ingest import live
from weirhouse.model.chat import CHANNEL_KEY, MESSAGE_KEY
from weirhouse.model.datasets import TENANT, Table, string_columns
from weirhouse.model.logs import CHAT_WEBHOOKS
from weirhouse.operators.joins import semi_join
from weirhouse.operators.shape import union_all
from weirhouse.session import cached, run_concurrently
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.webhooks import live_deliveries
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream

LATE_AFTER_SECONDS = 300

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_AGGREGATION_KEY = (*CHANNEL_KEY, "hour_start")
_METRIC_COLUMNS = ("deliveries", "messages", "late_messages")

# The durable record of counted messages: one row per delivery.
ARRIVALS = Table(
    name="slack_arrivals",
    columns={
        **string_columns(*MESSAGE_KEY),
        "message_date": "date",
        "hour_start": "timestamp",
        "delivery_id": "bigint",
        "late": "boolean",
    },
    key=("delivery_id",),
    partition_by=("message_date",),
)

# Totals per channel and event-time hour. Messages with a non-numeric ts have a null hour.
VOLUME = Table(
    name="slack_message_volume",
    columns={
        **string_columns(*CHANNEL_KEY),
        "hour_start": "timestamp",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    },
    key=_AGGREGATION_KEY,
    version=("deliveries",),
    is_state=True,
)

DELIVERED_WATERMARKS = replace(live.CHANNEL_WATERMARKS, name="slack_delivered_marks")


def _distinct_arrivals(messages: DataFrame) -> DataFrame:
    sent_micros = ts_micros("message_ts")
    is_late = (
        F.unix_micros("received_at") - sent_micros
        > LATE_AFTER_SECONDS * MICROS_PER_SECOND
    )
    hour_start = F.timestamp_micros(sent_micros - sent_micros % _MICROS_PER_HOUR)
    arrivals = messages.withColumns({"hour_start": hour_start, "late": is_late})
    return arrivals.select(*ARRIVALS.columns).distinct()


def recompute_batch_counts(lake: Lake, messages: DataFrame) -> None:
    """Recompute counts from distinct deliveries for the channels and hours that a batch touches.

    Totals are recomputed rather than incremented, so replaying deliveries is idempotent.
    """
    with cached(_distinct_arrivals(messages)) as batch_arrivals:
        # Joining on a struct is null-safe, so keys with a null hour still match.
        join_key = F.struct(*_AGGREGATION_KEY).alias("cell")
        stored_arrivals = lake.versions_near(ARRIVALS, batch_arrivals)
        prior_arrivals = semi_join(
            stored_arrivals.select("*", join_key),
            batch_arrivals.select(join_key),
            ["cell"],
        ).drop("cell")
        totals = (
            union_all([batch_arrivals, prior_arrivals])
            .groupBy(*_AGGREGATION_KEY, "message_id")
            .agg(
                F.expr("count(DISTINCT delivery_id) AS deliveries"),
                F.bool_and("late").alias("late"),
            )
            .groupBy(*_AGGREGATION_KEY)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.count("*").alias("messages"),
                F.count_if("late").alias("late_messages"),
            )
        )
        new_arrivals = batch_arrivals.join(prior_arrivals, "delivery_id", "anti")
        run_concurrently(
            lake.spark,
            [
                partial(lake.append, ARRIVALS, new_arrivals),
                partial(lake.append, VOLUME, totals),
            ],
        )


def volume_stream(lake: Lake) -> Stream:
    def process_batch(messages: DataFrame, _: int) -> None:
        recompute_batch_counts(lake, messages)

    return Stream(lake, "volume", [CHAT_WEBHOOKS], process_batch, live_deliveries)


def volume_by(lake: Lake, dimension: str) -> DataFrame:
    """Roll up the stored totals by tenant and ``dimension`` ('channel_id' or 'hour_start')."""
    totals = lake.latest(VOLUME).withColumnRenamed(TENANT, "org_id")
    return totals.groupBy("org_id", dimension).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


def stream_message_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Count each channel's live messages exactly once, no matter how late they are redelivered."""
    lake = Lake(spark, lake_dir)
    volume_stream(lake).run(RawLogs(spark, data_dir), follow)
    return volume_by(lake, "channel_id").selectExpr(
        "org_id",
        "channel_id",
        "deliveries",
        "messages",
        "deliveries - messages AS duplicates",
    )


def stream_hourly_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Track message volume and late arrivals per tenant and event-time hour (UTC).

    There is no watermark: a message is always counted in the hour it was sent. It is considered
    late if its first delivery took more than five minutes.
    """
    lake = Lake(spark, lake_dir)
    volume_stream(lake).run(RawLogs(spark, data_dir), follow)
    hourly_volume = volume_by(lake, "hour_start").filter("hour_start IS NOT NULL")
    return hourly_volume.select(
        "org_id", "hour_start", "messages", "deliveries", "late_messages"
    )


def stream_channel_marks(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Track each channel's high-water mark (the latest delivered ts) and when it first arrived.

    The high-water marks are monotonic even if messages arrive out of order. They only track
    delivery; the watermarks that a catch-up starts from are advanced solely by ingestion.
    """
    lake = Lake(spark, lake_dir)

    def process_batch(messages: DataFrame, _: int) -> None:
        lake.append(DELIVERED_WATERMARKS, live.compute_channel_watermarks(messages))

    stream = Stream(
        lake, "channel_marks", [CHAT_WEBHOOKS], process_batch, live_deliveries
    )
    stream.run(RawLogs(spark, data_dir), follow)
    watermarks = lake.latest(DELIVERED_WATERMARKS)
    return watermarks.select(
        F.col(TENANT).alias("org_id"), "channel_id", "mark", "reached_at"
    )
