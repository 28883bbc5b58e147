"""Compute the history catch-up for a series of stream resumes in a single pass.

Each resume reads the messages above a channel's watermark that were sent by the resume time, which
advances the watermark for the next resume. Watermarks never decrease, so a message that is not
above the watermark at its first resume can be ruled out for all later ones. This reduces the
problem to a short per-channel recurrence over one summary row per resume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.messages import TS_TYPE, ts_micros, ts_value
from weirhouse.functions.times import to_utc_date
from weirhouse.ingest import live
from weirhouse.ingest.recovery import thread_floor
from weirhouse.model.chat import CHANNEL_KEY, MESSAGE_KEY, MESSAGES, REALTIME
from weirhouse.model.datasets import TENANT
from weirhouse.operators.joins import semi_join, join_dimension
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import union_all
from weirhouse.session import materialize
from weirhouse.sources.history import message_rows
from weirhouse.sources.stream_states import with_resume_time

_RESUME_KEY = (*CHANNEL_KEY, "resumes_at")

# Folds over a channel's resumes in time order to compute the starting watermark of each one.
_RUNNING_WATERMARKS_SQL = f"""inline(aggregate(
    sort_array(resumes),
    (CAST(NULL AS {TS_TYPE}) AS mark,
     CAST(array() AS array<struct<resumes_at timestamp, mark {TS_TYPE}>>) AS marks),
    (done, next) -> (
        greatest(done.mark, next.mark, array_max(
            filter(next.threads, thread -> thread.floor > greatest(done.mark, next.mark)).sent
        )) AS mark,
        array_append(done.marks, (next.resumes_at AS resumes_at,
                                  greatest(done.mark, next.mark) AS mark)) AS marks),
    done -> done.marks
))"""


def get_catch_up_arrivals(
    resumes: DataFrame, ingested: DataFrame, watermarks: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the messages each resume reads from history, as arrivals at the resume time.

    ``resumes`` holds the transitions to RUNNING, ``watermarks`` the initial channel watermarks, and
    ``ingested`` the live and backlog arrivals around the resumes. A resume drains the backlog
    before catching up, and is ordered before deliveries with the same timestamp.
    """
    delivery_watermarks = materialize(
        _compute_delivery_watermarks(resumes, ingested, watermarks)
    )
    first_resumes = delivery_watermarks.groupBy(*CHANNEL_KEY).agg(
        F.min(F.struct("resumes_at", "mark")).alias("first")
    )
    # A message becomes eligible once it has been sent and its channel has a watermark.
    eligible_at_micros = F.greatest(ts_micros("ts"), F.unix_micros("first.resumes_at"))
    new_messages = (
        join_dimension(
            message_rows(history), materialize(first_resumes), CHANNEL_KEY, "inner"
        )
        .withColumns(
            {
                "floor": thread_floor(),
                "inserted_at": _previous_microsecond(eligible_at_micros),
            }
        )
        .filter("floor > first.mark")
        .select(
            *MESSAGES.stored_columns,
            "fetched_at",
            "floor",
            ts_value("ts").alias("sent"),
        )
    )
    candidates = materialize(
        with_resume_time(materialize(new_messages), resumes).dropna(subset="resumes_at")
    )
    above_watermark = join_dimension(
        candidates,
        _compute_resume_watermarks(delivery_watermarks, candidates),
        _RESUME_KEY,
    ).filter("floor > mark")
    time_columns = {
        "inserted_at": F.col("resumes_at"),
        "processing_date": to_utc_date("resumes_at"),
    }
    messages = latest(
        above_watermark, MESSAGE_KEY, ["fetched_at", "sequence"]
    ).withColumns(time_columns)
    return live.with_arrival_metadata(
        messages.withColumn("source", F.lit(REALTIME)), live.FROM_HISTORY
    )


def _previous_microsecond(micros: Column) -> Column:
    return F.timestamp_micros(micros - 1)


def _compute_delivery_watermarks(
    resumes: DataFrame, ingested: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the maximum non-catch-up ts seen since the previous resume, per channel and resume."""
    is_drained = F.col("arrived") == live.FROM_BACKLOG
    drained_at = F.when(is_drained, _previous_microsecond(F.unix_micros("ingested_at")))
    arrivals = [
        watermarks.select(
            *CHANNEL_KEY, "mark", F.timestamp_seconds(F.lit(0)).alias("inserted_at")
        ),
        ingested.select(
            *CHANNEL_KEY,
            ts_value("message_ts").alias("mark"),
            drained_at.otherwise(F.col("ingested_at")).alias("inserted_at"),
        ),
    ]
    resumed_arrivals = semi_join(
        union_all(arrivals).filter("mark IS NOT NULL"), resumes, [TENANT]
    )
    resumed_arrivals = materialize(
        resumed_arrivals.withColumn("sequence", F.xxhash64("channel_id", "mark"))
    )
    return (
        with_resume_time(resumed_arrivals, resumes)
        .dropna(subset="resumes_at")
        .groupBy(*_RESUME_KEY)
        .agg(F.max("mark").alias("mark"))
    )


def _compute_resume_watermarks(
    delivery_watermarks: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the watermark at which catch-up starts, per channel and resume.

    Any non-empty catch-up includes the newest thread. Only that thread and threads with later
    replies can determine the resulting watermark, so the rest are left out of the recurrence.
    """
    threads = candidates.groupBy(*_RESUME_KEY, "floor").agg(F.max("sent").alias("sent"))
    newest_threads = candidates.groupBy(*_RESUME_KEY).agg(
        F.max("floor").alias("newest")
    )
    relevant_threads = join_dimension(threads, newest_threads, _RESUME_KEY).filter(
        "sent >= newest"
    )
    return (
        union_all(
            [
                delivery_watermarks,
                relevant_threads.select(
                    *_RESUME_KEY, F.struct("floor", "sent").alias("thread")
                ),
            ]
        )
        .groupBy(*_RESUME_KEY)
        .agg(F.max("mark").alias("mark"), F.collect_list("thread").alias("threads"))
        .groupBy(*CHANNEL_KEY)
        .agg(F.collect_list(F.struct("resumes_at", "mark", "threads")).alias("resumes"))
        .selectExpr(*CHANNEL_KEY, _RUNNING_WATERMARKS_SQL)
    )
