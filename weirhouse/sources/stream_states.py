"""Look up a tenant's live stream status when a request arrived, and the stream's next resume time.

These functions scan ``deliveries`` more than once, so materialize it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.model.datasets import TENANT
from weirhouse.model.runs import LIVE_STATUSES, RUNNING
from weirhouse.operators.as_of import with_max_as_of, with_next_event_time


def _as_events(states: DataFrame) -> DataFrame:
    return states.withColumns(
        {TENANT: F.col("org_id"), "inserted_at": F.col("changed_at")}
    )


def with_stream_status(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``stream_status``: the tenant's status as of the arrival time, or null if it had none."""
    changes_df = _as_events(states).withColumn(
        "_change", F.struct("changed_at", "change_id", "status")
    )
    as_of_df = with_max_as_of(
        deliveries, changes_df, [TENANT], "inserted_at", "sequence", "_change"
    )
    return as_of_df.withColumn("stream_status", F.col("_change.status")).drop("_change")


def route_messages(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Keep messages whose tenant had a live stream, setting ``buffered`` if it was not running."""
    status = F.col("stream_status")
    accepted_df = with_stream_status(messages, states).filter(
        status.isin(*LIVE_STATUSES)
    )
    return accepted_df.withColumn("buffered", status != RUNNING)


def filter_resume_events(states: DataFrame) -> DataFrame:
    """Return the state changes that start or resume a stream."""
    return _as_events(states.filter(F.col("status") == RUNNING))


def with_resume_time(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``resumes_at``: when the tenant's stream next started running, or null if it has not."""
    resume_events_df = filter_resume_events(states)
    return with_next_event_time(
        deliveries, resume_events_df, [TENANT], "inserted_at", "sequence", "resumes_at"
    )
