"""Sync jobs for chat history, directories and the message table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import ts_value
from weirhouse.functions.times import timestamp_literal
from weirhouse.ingest import backlog, live, recovery
from weirhouse.ingest.backfill import CHECKPOINTS, backfill
from weirhouse.ingest.directory import sync_directory
from weirhouse.model.chat import (
    CHANNEL_KEY,
    CHANNELS,
    HISTORICAL,
    MESSAGE_KEY,
    MESSAGES,
    REALTIME,
    USERS,
)
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import CHAT_CHANNELS, CHAT_HISTORY, CHAT_USERS, SYNC_RUNS
from weirhouse.operators.ordered import group_aggregate, row_position, scan
from weirhouse.operators.shape import split_into_batches, only, union_all
from weirhouse.plans.views.curated import publish_latest
from weirhouse.session import cached
from weirhouse.settings import get_datetime_setting
from weirhouse.sources.history import message_versions
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.lake import Lake


def chat_history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill channel history and thread replies into the message, file and reaction tables.

    Returns the message table, deduplicated to the most recently fetched version of each
    message.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    history = only(raw.read(CHAT_HISTORY), "org_id", tenants)
    for batch in split_into_batches(history, "fetched_at", at_least=1):
        backfill(lake, batch, raw.read(SYNC_RUNS))
    return publish_latest(lake, MESSAGES)


def chat_backfill_resume(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Backfill in batches, stopping after each and resuming from the channel checkpoints.

    Returns the final checkpoints: pages, messages, cursor and completion per run and channel.
    The result does not depend on the batch boundaries.
    """
    root = Lake(spark, lake_dir).root
    history = RawLogs(spark, data_dir).read(CHAT_HISTORY)
    for batch in split_into_batches(history, "fetched_at"):
        backfill(Lake(spark, root), batch)
    return Lake(spark, root).latest(CHECKPOINTS).select(*CHECKPOINTS.columns)


def chat_directory_sync(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load every workspace's users and channels, and return the union of both lookup tables."""
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    sync_directory(lake, raw.read(CHAT_USERS), raw.read(CHAT_CHANNELS))
    entries = union_all(
        lake.latest(table)
        .withColumnRenamed(f"{kind}_id", "id")
        .withColumn("kind", F.lit(kind))
        for kind, table in (("user", USERS), ("channel", CHANNELS))
    )
    return entries.select("kind", TENANT, "id", "name", "real_name", "listing_id")


def _load_all_versions(lake: Lake, raw: RawLogs) -> None:
    """Idempotently insert one message version per history fetch and per live delivery."""
    sources = [message_versions(raw.read(CHAT_HISTORY)), raw.live_deliveries()]
    lake.insert_versions(MESSAGES, union_all(sources))


def chat_message_merge(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge backfilled and live messages into one table, using row-level last-write-wins.

    Returns the last ingested version of each message, with the sources it appeared in.
    """
    lake = Lake(spark, lake_dir)
    _load_all_versions(lake, RawLogs(spark, data_dir))
    publish_latest(lake, MESSAGES)
    value_columns = [name for name in MESSAGES.columns if name not in MESSAGE_KEY]
    return (
        lake.versions(MESSAGES)
        .groupBy(*reversed(MESSAGE_KEY))
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*MESSAGES.version)).alias(
                "winner"
            ),
            F.bool_or(F.col("source") == HISTORICAL).alias("in_history"),
            F.bool_or(F.col("source") == REALTIME).alias("in_stream"),
        )
        .select(*MESSAGE_KEY, "winner.*", "in_history", "in_stream")
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compact the message table to the latest version of each message across all partitions.

    The table is loaded first if it does not exist. Returns the row count of each date partition
    before and after compaction, computed from the data files.
    """
    lake = Lake(spark, lake_dir)
    if not lake.exists(MESSAGES):
        _load_all_versions(lake, RawLogs(spark, data_dir))
    before_df = lake.versions(MESSAGES).select(
        "processing_date", F.lit(True).alias("before")
    )
    lake.compact(MESSAGES)
    after_df = lake.versions(MESSAGES).select(
        "processing_date", F.lit(False).alias("before")
    )
    return (
        before_df.union(after_df)
        .groupBy("processing_date")
        .agg(
            F.count_if("before").alias("rows_before"),
            F.count_if(~F.col("before")).alias("rows_after"),
        )
    )


def chat_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    stopped_at: datetime | None = None,
) -> DataFrame:
    """Catch up a stopped stream from history newer than each channel's watermark.

    Deliveries from before the stop are stored first and set the watermarks. Returns the recovered
    messages, numbered oldest first per channel, with the channel's old and new watermark.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    stopped_at = stopped_at or get_datetime_setting(spark, "stopped_at")
    with cached(
        raw.live_deliveries().filter(
            F.col("received_at") < timestamp_literal(stopped_at)
        )
    ) as deliveries:
        live.store(lake, live.with_arrival_metadata(deliveries, live.DIRECTLY))
    recovered_messages = recovery.catch_up(lake, raw.read(CHAT_HISTORY))

    numbered = scan(
        recovered_messages.withColumn("sent", ts_value("message_ts")),
        CHANNEL_KEY,
        ["sent", "message_ts"],
        ingest_order=row_position(),
        new_mark=group_aggregate(F.max, "sent"),
    )
    return numbered.selectExpr(
        *MESSAGE_KEY,
        *("user_id", "text", "message_ts", "thread_ts", "source"),
        *("ingest_order", "mark AS old_mark", "new_mark"),
    )


def get_recovery_summary(lake: Lake) -> DataFrame:
    """Return message counts by ingestion path, the total and the watermark per live channel."""
    ingest_paths = {
        "ingested": live.DIRECTLY,
        "drained_new": live.FROM_BACKLOG,
        "caught_up": live.FROM_HISTORY,
    }
    drained = lake.versions(backlog.BACKLOG).filter("drained_at IS NOT NULL")
    summary_inputs = [
        lake.versions(live.COUNTED_MESSAGES).select(*CHANNEL_KEY, "arrived"),
        drained.select(*MESSAGE_KEY).distinct(),
        lake.versions(live.CHANNEL_WATERMARKS).select(*CHANNEL_KEY, "mark"),
    ]
    return (
        union_all(summary_inputs)
        .groupBy(F.col(TENANT).alias("org_id"), "channel_id")
        .agg(
            *(
                F.count_if(F.col("arrived") == path).alias(name)
                for name, path in ingest_paths.items()
            ),
            F.count("message_id").alias("drained"),
            F.count("arrived").alias("row_count"),
            F.max("mark").alias("mark"),
        )
        .select(
            *(
                "org_id",
                "channel_id",
                "ingested",
                "drained",
                "drained_new",
                "caught_up",
            ),
            *("row_count", "mark"),
        )
    )


def chat_stream_recover(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    paused_at: datetime | None = None,
    crashed_at: datetime | None = None,
) -> DataFrame:
    """Recover a stream that was paused and then crashed, counting each message exactly once.

    Deliveries are ingested before the pause, buffered until the crash, and lost after it.
    Recovery drains the backlog and then catches up from history. Returns the counts per channel.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    paused_at = paused_at or get_datetime_setting(spark, "paused_at")
    crashed_at = crashed_at or get_datetime_setting(spark, "crashed_at")
    before_pause = F.col("received_at") < timestamp_literal(paused_at)
    deliveries = raw.live_deliveries().filter(
        F.col("received_at") < timestamp_literal(crashed_at)
    )
    with cached(deliveries):
        live.store(
            lake,
            live.with_arrival_metadata(deliveries.filter(before_pause), live.DIRECTLY),
        )
        backlog.buffer_messages(lake, deliveries.filter(~before_pause))
    recovery.recover(lake, raw.read(CHAT_HISTORY))
    return get_recovery_summary(lake)


def resume_tenant(
    spark: SparkSession, data_dir: str, *, lake_dir: str, tenant: str
) -> DataFrame:
    """Drain one tenant's backlog in an existing lake and catch up; other tenants are unaffected."""
    lake = Lake(spark, lake_dir)
    recovery.recover(lake, RawLogs(spark, data_dir).read(CHAT_HISTORY), [tenant])
    return only(get_recovery_summary(lake), "org_id", tenant)
