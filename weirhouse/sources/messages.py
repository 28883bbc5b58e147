"""Normalize history rows and live events to a common message schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.messages import message_id, ts_date
from weirhouse.functions.reuse import reusable
from weirhouse.functions.text import non_empty, null_to_empty
from weirhouse.functions.times import to_utc_date
from weirhouse.model.datasets import TENANT

# Sort key that orders live deliveries by arrival at the endpoint.
ARRIVAL_ORDER = ("inserted_at", "sequence")


def with_message_fields(
    df: DataFrame, source: str, time: str, sequence: str
) -> DataFrame:
    """Add the message table's columns and ``message_date``, the date the message was sent.

    ``df`` must have org_id, channel_id, ts, thread_ts, user_id, bot_id and text as sent by the
    chat service. The SQL expression ``sequence`` breaks ties between versions with the same
    ``time``; the higher value takes precedence.
    """
    return df.withColumns(_message_fields(source, time, sequence))


@reusable
def _message_fields(source: str, time: str, sequence: str) -> dict[str, Column]:
    return {
        TENANT: F.col("org_id"),
        "message_id": message_id("channel_id", "ts"),
        "message_ts": F.col("ts"),
        "user_id": F.coalesce(
            non_empty("user_id"), non_empty("bot_id"), F.lit("unknown")
        ),
        "text": null_to_empty("text"),
        "thread_ts": F.expr("if(thread_ts IN ('', ts), NULL, thread_ts)"),
        "source": F.lit(source),
        "inserted_at": F.col(time),
        "processing_date": to_utc_date(time),
        "message_date": ts_date("ts"),
        "sequence": F.expr(sequence),
    }


def landing_date() -> Column:
    """Return a live message's partition date: its send date, or else its processing date.

    Using the send date puts a redelivery in the same partition as the original.
    """
    return F.coalesce(ts_date("message_ts"), "processing_date")
