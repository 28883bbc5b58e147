"""Reports on the webhook endpoint: signatures, routing, backlog and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import ts_micros
from weirhouse.functions.times import MICROS_PER_SECOND
from weirhouse.ingest.backlog import BACKLOG
from weirhouse.model.chat import CHANNEL_KEY, MESSAGE_KEY
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import STREAM_STATES
from weirhouse.model.runs import BUFFERING_STATUSES, LIVE_STATUSES, RUNNING
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import only
from weirhouse.session import materialize
from weirhouse.sources import webhooks
from weirhouse.sources.messages import ARRIVAL_ORDER
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.stream_states import with_resume_time, with_stream_status
from weirhouse.storage.lake import Lake
from weirhouse.streaming.live_chat import STATES

_PERCENTILES = (50, 95, 99)


def webhook_signature_check(
    spark: SparkSession, data_dir: str, *, signing_key: str | None = None
) -> DataFrame:
    """Verify the signature and the five-minute replay window of every logged request."""
    requests = RawLogs(spark, data_dir).webhooks()
    status = webhooks.verification_status(spark, signing_key)
    return requests.select("delivery_id", "org_id", status.alias("verdict"))


def route_deliveries(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Assign a route to each request. Stream state affects only plain user messages."""
    requests = webhooks.classified(deliveries).select(
        TENANT, *ARRIVAL_ORDER, "kind", "message_id"
    )
    kind = F.col("kind")
    status = F.col("stream_status")
    has_stream = status.isNotNull() & status.isin(*LIVE_STATUSES)
    route = (
        F.when(~kind.isin("message", "incomplete"), kind)
        .when(~has_stream, "no_stream")
        .when(kind == "incomplete", kind)
        .when(status == RUNNING, "accepted")
        .otherwise("buffered")
    )
    return with_stream_status(materialize(requests), states).select(
        F.col("sequence").alias("delivery_id"),
        F.col(TENANT).alias("org_id"),
        status,
        route.alias("route"),
        F.when(has_stream & (kind == "message"), F.col("message_id")).alias(
            "message_id"
        ),
    )


def webhook_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request was accepted or buffered, or why it was not ingested."""
    raw = RawLogs(spark, data_dir)
    return route_deliveries(raw.webhooks(), raw.read(STREAM_STATES))


def buffered_deliveries(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Return buffered deliveries with their stream's resume time in ``resumes_at``."""
    deliveries = with_stream_status(
        materialize(messages.select(*MESSAGE_KEY, *ARRIVAL_ORDER)), states
    )
    buffered = materialize(only(deliveries, "stream_status", BUFFERING_STATUSES))
    return with_resume_time(buffered, states)


def backlog_sizes(buffered: DataFrame, states: DataFrame) -> DataFrame:
    """Return the current and peak backlog size for each tenant with a stream.

    Messages with the same resume time form one backlog.
    """
    backlog_stats = (
        buffered.groupBy(F.col(TENANT).alias("org_id"), "resumes_at")
        .agg(
            F.count_distinct("channel_id", "message_id").alias("messages"),
            F.min("inserted_at").alias("oldest"),
        )
        .groupBy("org_id")
        .agg(
            F.expr("max(messages) FILTER (WHERE resumes_at IS NULL) AS backlog"),
            F.expr(
                "min(oldest) FILTER (WHERE resumes_at IS NULL) AS oldest_received_at"
            ),
            F.max("messages").alias("peak_backlog"),
        )
    )
    streams = latest(states, ["org_id"], ["changed_at", "change_id"]).select(
        "org_id", "status"
    )
    return streams.join(backlog_stats, "org_id", "full").fillna(0)


def stream_backlog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current and peak number of buffered messages for each tenant's stream.

    If ``data_dir`` is a lake, read the stored backlog; otherwise derive it from the raw logs.
    """
    lake = Lake(spark, data_dir)
    raw = RawLogs(spark, data_dir)
    if lake.exists():
        backlog = lake.latest(BACKLOG).withColumnRenamed("drained_at", "resumes_at")
        return backlog_sizes(backlog, lake.versions(STATES))
    states = raw.read(STREAM_STATES)
    return backlog_sizes(buffered_deliveries(raw.live_deliveries(), states), states)


def delivery_latency(messages: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of delivery latency per tenant.

    Percentiles come from a mergeable sketch with a rank error of about 1 in 10,000.
    """
    latencies = (
        messages.withColumn(
            "delay", F.unix_micros("received_at") - ts_micros("message_ts")
        )
        .groupBy(*CHANNEL_KEY, "message_ts")
        .agg((F.min("delay") / MICROS_PER_SECOND).alias("seconds"))
        .filter("seconds IS NOT NULL")
    )
    quantiles = F.percentile_approx("seconds", [pct / 100 for pct in _PERCENTILES])
    return latencies.groupBy(F.col(TENANT).alias("org_id")).agg(
        F.count("*").alias("messages"),
        F.max("seconds").alias("max_seconds"),
        *(quantiles[i].alias(f"p{pct}_seconds") for i, pct in enumerate(_PERCENTILES)),
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's median and tail latency from message send to first receipt."""
    return delivery_latency(RawLogs(spark, data_dir).live_deliveries())
