"""Store live messages. Delivery is at-least-once, so every step tolerates duplicates."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.messages import TS_TYPE, ts_value
from weirhouse.functions.text import all_non_empty
from weirhouse.model.chat import CHANNEL_KEY, MESSAGE_KEY, MESSAGES, REALTIME
from weirhouse.model.datasets import TENANT, LandingArea, Table, string_columns
from weirhouse.model.objects import CHAT
from weirhouse.operators.latest import latest
from weirhouse.session import cached, run_concurrently
from weirhouse.sources import webhooks
from weirhouse.sources.messages import landing_date
from weirhouse.storage.lake import Lake

# Ingestion routes, in tie-break order for arrivals with the same timestamp.
FROM_BACKLOG, FROM_HISTORY, DIRECTLY = ROUTES = "drained", "caught_up", "live"

_ARRIVAL_COLUMNS = {
    "arrived": "string",
    "ingested_at": "timestamp",
    "message_date": "date",
}

LANDING_AREA = LandingArea(
    folder=f"{CHAT}/{REALTIME}",
    columns={**MESSAGES.stored_columns, **_ARRIVAL_COLUMNS},
    partition_by=(TENANT, "message_date"),
)

# One row per message ever counted. Stored in a table rather than streaming state because it must
# outlive any redelivery and is shared with the backlog drain and the history catch-up. Each batch
# reads only the date partitions of its own messages.
COUNTED_MESSAGES = Table(
    name="slack_counted_messages",
    columns={**string_columns(*MESSAGE_KEY), **_ARRIVAL_COLUMNS},
    key=MESSAGE_KEY,
    partition_by=("message_date",),
)

# Rows are versioned by watermark, so no write can move it backwards.
CHANNEL_WATERMARKS = Table(
    name="slack_channel_marks",
    columns={
        **string_columns(*CHANNEL_KEY),
        "mark": TS_TYPE,
        "reached_at": "timestamp",
    },
    key=CHANNEL_KEY,
    version=("mark", "earliness"),
    lineage={"earliness": "bigint"},
    is_state=True,
)

DEAD_LETTERS = Table(
    name="slack_delivery_dead_letters",
    columns={
        "delivery_id": "bigint",
        "org_id": "string",
        "received_at": "timestamp",
        **string_columns("reason", "record"),
    },
    key=("delivery_id",),
    partition_by=("processing_date",),
    lineage={"processing_date": "date"},
)


def filter_requests_to_store(requests: DataFrame) -> DataFrame:
    """Return the classified requests to load or quarantine. Only the latter keep their ``body``."""
    return (
        requests.filter("kind IN ('message', 'unreadable', 'incomplete')")
        .withColumn("body", F.expr("if(kind = 'message', NULL, body)"))
        .drop("signature", "request_timestamp")
    )


def quarantine(lake: Lake, requests: DataFrame) -> None:
    """Dead-letter classified requests that are authentic but malformed. Forged ones are dropped."""
    is_missing_key = (F.col("kind") == "incomplete") & ~all_non_empty(
        "channel_id", "ts"
    )
    reason = F.when(F.col("kind") == "unreadable", "unreadable body").when(
        is_missing_key, "missing channel or ts"
    )
    dead_letters = requests.withColumns({"reason": reason, "record": F.col("body")})
    dead_letters = dead_letters.filter("reason IS NOT NULL")
    if not dead_letters.isEmpty():
        lake.insert_new(DEAD_LETTERS, dead_letters)


def land(lake: Lake, messages: DataFrame, batch: str | None = None) -> None:
    """Land messages under ``batch``, overwriting any earlier attempt. Defaults to a new folder."""
    batch = batch or f"resume-{uuid.uuid4().hex}"
    lake.land(LANDING_AREA, batch, messages.withColumn("message_date", landing_date()))


def compute_channel_watermarks(messages: DataFrame) -> DataFrame:
    """Return one watermark row per channel with its maximum ts, compared numerically."""
    candidates = messages.withColumns(
        {
            "mark": ts_value("message_ts"),
            "reached_at": F.col("inserted_at"),
            "earliness": -F.unix_micros("inserted_at"),
        }
    ).filter("mark IS NOT NULL")
    return latest(candidates, CHANNEL_WATERMARKS.key, CHANNEL_WATERMARKS.version)


def with_arrival_metadata(
    messages: DataFrame, route: str, time_column: str = "inserted_at"
) -> DataFrame:
    """Add the ingestion route and timestamp columns required by :func:`store`."""
    return messages.withColumns(
        {"arrived": F.lit(route), "ingested_at": F.col(time_column)}
    )


def get_first_arrivals(messages: DataFrame) -> DataFrame:
    """Return each message's first route and time. Packing both into one integer avoids a sort."""
    route_index = F.array_position(F.lit(list(ROUTES)), F.col("arrived")) - 1
    first_arrival = F.min(F.unix_micros("ingested_at") * 4 + route_index)
    return messages.groupBy(*MESSAGE_KEY, "message_date").agg(
        F.get(F.lit(list(ROUTES)), F.pmod(first_arrival, F.lit(4)).cast("int")).alias(
            "arrived"
        ),
        F.timestamp_micros(F.shiftright(first_arrival, 2)).alias("ingested_at"),
    )


def store(lake: Lake, messages: DataFrame) -> None:
    """Merge messages into their table, count the new ones, then advance the watermarks.

    ``messages`` is read several times; pass it cached or materialized.
    """
    lake.append(MESSAGES, messages)
    account_for(lake, messages)


def account_for(lake: Lake, loaded: DataFrame) -> None:
    """Count new messages and advance the watermarks last, as catch-up never rereads below them."""
    lake.insert_new(COUNTED_MESSAGES, get_first_arrivals(loaded))
    lake.append(CHANNEL_WATERMARKS, compute_channel_watermarks(loaded), rebalance=False)


def load_or_divert(lake: Lake, requests: DataFrame) -> None:
    """Load messages from classified requests and quarantine malformed ones, without counting."""
    with cached(filter_requests_to_store(requests)) as requests_to_store:
        run_concurrently(
            lake.spark,
            [
                partial(quarantine, lake, requests_to_store),
                partial(
                    lake.insert_versions,
                    MESSAGES,
                    webhooks.filter_message_deliveries(requests_to_store),
                ),
            ],
        )
