"""An append-only compliance feed of live messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import message_kind
from weirhouse.model.chat import CHANNEL_KEY, MESSAGE_KEY, USER_KEY
from weirhouse.model.datasets import Table, string_columns
from weirhouse.model.logs import CHAT_CHANNELS, CHAT_USERS, CHAT_WEBHOOKS
from weirhouse.operators.as_of import with_max_as_of
from weirhouse.operators.joins import semi_join
from weirhouse.operators.latest import first_per_key
from weirhouse.session import materialize, scratch_scope
from weirhouse.sources.directory import channel_listings, user_listings
from weirhouse.sources.messages import ARRIVAL_ORDER
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.webhooks import live_deliveries
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream

FEED = Table(
    name="slack_timeline_feed",
    columns={
        **string_columns(*MESSAGE_KEY, "channel_name", "user_id", "user_name"),
        **string_columns("text", "message_ts", "thread_ts", "message_kind"),
        "received_at": "timestamp",
    },
    key=MESSAGE_KEY,
    partition_by=("message_date",),
    lineage={"message_date": "date"},
)


def _lookup_name_as_of_arrival(
    messages: DataFrame,
    listings: DataFrame,
    join_keys: Sequence[str],
    name_col: str,
    output_col: str,
) -> DataFrame:
    """Return, for each delivery, the name from the latest listing fetched as of its arrival."""
    events = semi_join(listings, messages, join_keys).select(
        *join_keys,
        F.col("fetched_at").alias("received_at"),
        F.struct("listing_id", name_col).alias(output_col),
    )
    arrivals = messages.select(*join_keys, "received_at", "delivery_id")
    as_of_df = with_max_as_of(
        arrivals, events, join_keys, "received_at", "delivery_id", output_col
    )
    return as_of_df.select("delivery_id", F.col(output_col)[name_col].alias(output_col))


def append_feed_batch(
    lake: Lake, users: DataFrame, channels: DataFrame, messages: DataFrame
) -> None:
    """Append the first delivery of each message that is not already in the feed."""
    with scratch_scope():
        first_deliveries = materialize(
            first_per_key(messages, MESSAGE_KEY, ARRIVAL_ORDER)
        )
        channel_names = _lookup_name_as_of_arrival(
            first_deliveries,
            channel_listings(channels),
            CHANNEL_KEY,
            "name",
            "channel_name",
        )
        user_names = _lookup_name_as_of_arrival(
            first_deliveries, user_listings(users), USER_KEY, "real_name", "user_name"
        )
        enriched_df = first_deliveries.join(channel_names, "delivery_id", "left").join(
            user_names, "delivery_id", "left"
        )
        entries = materialize(
            enriched_df.withColumn("message_kind", message_kind("thread_ts"))
        )
        lake.insert_new(FEED, entries)


def stream_timeline_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Write each new live message once to a compliance table, with names as of its arrival.

    Unlike the timeline view, the feed is never changed by a later rename or redelivery.
    """
    lake = Lake(spark, lake_dir)
    raw_logs = RawLogs(spark, data_dir)

    def process_batch(messages: DataFrame, _: int) -> None:
        append_feed_batch(
            lake, raw_logs.read(CHAT_USERS), raw_logs.read(CHAT_CHANNELS), messages
        )

    Stream(lake, "timeline_feed", [CHAT_WEBHOOKS], process_batch, live_deliveries).run(
        raw_logs, follow
    )
    return lake.versions(FEED).select(*FEED.columns)
