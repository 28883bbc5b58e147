"""Ingestion of signed message webhooks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirhouse.ingest import live
from weirhouse.model.chat import MESSAGES
from weirhouse.model.logs import CHAT_WEBHOOKS
from weirhouse.session import cached, run_concurrently
from weirhouse.sources import webhooks
from weirhouse.sources.messages import landing_date
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream


def ingest_batch(
    lake: Lake, requests: DataFrame, batch_id: int, urgent: bool = True
) -> None:
    """Process classified requests: quarantine invalid ones and land, load and count the messages.

    An ``urgent`` batch is latency-sensitive, so it is loaded first and without a shuffle. This
    suits recent deliveries, which span few date partitions; a replay spans many.
    """
    with cached(live.filter_requests_to_store(requests)) as requests_to_store:
        messages = live.with_arrival_metadata(
            webhooks.filter_message_deliveries(requests_to_store), live.DIRECTLY
        )
        if urgent:
            lake.append(MESSAGES, messages, rebalance=False)
        run_concurrently(
            lake.spark,
            [
                partial(live.quarantine, lake, requests_to_store),
                partial(live.land, lake, messages, f"batch-{batch_id:09d}"),
                partial(live.account_for if urgent else live.store, lake, messages),
            ],
        )


def ingest_stream(lake: Lake, urgent: bool = True) -> Stream:
    process_batch = partial(ingest_batch, lake, urgent=urgent)
    return Stream(lake, "realtime", [CHAT_WEBHOOKS], process_batch, webhooks.classified)


def chat_realtime_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Ingest message webhooks so that each message is stored and counted once.

    Returns the message table: the latest delivery of each message, no matter how late it arrived,
    with its landing date.
    """
    lake = Lake(spark, lake_dir)
    ingest_stream(lake, urgent=bool(follow)).run(RawLogs(spark, data_dir), follow)
    return lake.latest(MESSAGES).select(
        *MESSAGES.columns, landing_date().alias("message_date")
    )


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Dead-letter authenticated requests that cannot be ingested; load the batch's valid messages.

    Returns one row per dead-lettered delivery, with the reason and the raw request body.
    """
    lake = Lake(spark, lake_dir)

    def process_batch(requests: DataFrame, _: int) -> None:
        live.load_or_divert(lake, requests)

    stream = Stream(
        lake, "dead_letters", [CHAT_WEBHOOKS], process_batch, webhooks.classified
    )
    stream.run(RawLogs(spark, data_dir), follow)
    return lake.versions(live.DEAD_LETTERS).select(*live.DEAD_LETTERS.columns)
