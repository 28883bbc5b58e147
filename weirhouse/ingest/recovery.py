"""Recover a live stream after a pause, a crash or downtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.messages import ts_value
from weirhouse.functions.text import is_empty
from weirhouse.ingest import backlog, live
from weirhouse.ingest.ledger import Ledger
from weirhouse.model.chat import CHANNEL_KEY, MESSAGE_KEY, MESSAGES, REALTIME
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import CHAT
from weirhouse.model.runs import FAILED, RUNNING
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import only, union_all
from weirhouse.session import materialize
from weirhouse.sources.history import message_rows
from weirhouse.storage.lake import Lake

SYNC_EVENT = "REALTIME_SYNC"


def thread_floor() -> Column:
    """Return the ts that must exceed the watermark to read a history row; null if it is never read.

    Replies are fetched with their parent, so they are skipped if it is at or below the watermark.
    """
    message_ts = ts_value("ts")
    parent_ts = ts_value("parent_ts")
    return F.when(is_empty("parent_ts") | (message_ts <= parent_ts), message_ts).when(
        parent_ts < message_ts, parent_ts
    )


def filter_above_watermarks(history: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return history messages above their channel's watermark, skipping channels without one."""
    joined = join_dimension(message_rows(history), watermarks, CHANNEL_KEY, "inner")
    above_watermark = joined.filter(thread_floor() > F.col("mark"))
    messages = latest(above_watermark, MESSAGE_KEY, MESSAGES.version).withColumn(
        "source", F.lit(REALTIME)
    )
    return messages.select(*MESSAGES.stored_columns, "message_date", "mark")


def catch_up(lake: Lake, history: DataFrame) -> DataFrame:
    """Backfill each channel from its watermark and return the messages with that watermark."""
    backfilled = _load_gap(lake, history)
    counts = backfilled.groupBy(TENANT).count()
    audit(
        lake, counts, SYNC_EVENT, F.format_string("caught up %d from history", "count")
    )
    return backfilled


def recover(
    lake: Lake, history: DataFrame, tenants: Sequence[str] | None = None
) -> None:
    """Drain the backlog for ``tenants`` (all by default), then backfill them from history.

    If a load fails, undrained entries stay in the backlog for the next recovery to retry, and
    the error is written to the audit log and re-raised.
    """
    pending = only(backlog.get_pending_entries(lake), TENANT, tenants)
    entries = materialize(pending.withColumn("drained_at", F.current_timestamp()))
    try:
        backlog.drain(lake, entries)
        backfilled = _load_gap(lake, only(history, "org_id", tenants))
    except Exception as error:
        streams = (
            union_all([entries, lake.versions(live.CHANNEL_WATERMARKS)])
            .select(TENANT)
            .distinct()
        )
        detail = F.lit(f"{RUNNING} -> {FAILED}. recovery failed: {error}")
        audit(lake, only(streams, TENANT, tenants), "STATUS_CHANGE", detail)
        raise
    counts = (
        union_all(
            [entries.select(TENANT, "drained_at"), backfilled.select(TENANT, "mark")]
        )
        .groupBy(TENANT)
        .agg(F.count("drained_at").alias("drained"), F.count("mark").alias("caught_up"))
    )
    detail = F.format_string(
        "drained %d, caught up %d from history", "drained", "caught_up"
    )
    audit(lake, counts, SYNC_EVENT, detail)


def _load_gap(lake: Lake, history: DataFrame) -> DataFrame:
    """Backfill the whole gap before advancing the watermarks, as history arrives newest first."""
    watermarks = materialize(
        lake.latest(live.CHANNEL_WATERMARKS).select(*CHANNEL_KEY, "mark")
    )
    backfilled = materialize(filter_above_watermarks(history, watermarks))
    arrivals = live.with_arrival_metadata(backfilled, live.FROM_HISTORY)
    live.land(lake, arrivals)
    live.store(lake, arrivals)
    return backfilled


def audit(lake: Lake, tenants: DataFrame, event: str, detail: Column) -> None:
    """Write an audit entry for each tenant's live stream."""
    streams = tenants.withColumns(
        {"org_id": F.col(TENANT), "object_name": F.lit(REALTIME)}
    )
    Ledger(lake, CHAT).audit(streams, event, detail)
