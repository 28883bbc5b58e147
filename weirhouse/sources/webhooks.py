"""Verify and classify signed webhook requests, and extract their messages.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.documents import parse_json_object
from weirhouse.functions.signing import hmac_sha256
from weirhouse.model.chat import REALTIME
from weirhouse.operators.shape import evaluate_once
from weirhouse.settings import get_setting
from weirhouse.sources.messages import with_message_fields

# Spark redacts settings whose name contains 'secret' from its logs.
SIGNING_SECRET = "signing_secret"

REPLAY_WINDOW_SECONDS = 300

_ENVELOPE_SCHEMA = """
    type string,
    event struct<type string, channel string, user string, text string, ts string,
                 thread_ts string, subtype string, bot_id string>
"""

_HEADER_ERROR_SQL = rf"""
    CASE
        WHEN coalesce(request_timestamp, '') = '' OR coalesce(signature, '') = ''
            THEN 'missing_header'
        WHEN request_timestamp RLIKE '[^0-9]' THEN 'bad_timestamp'
        WHEN (try_multiply(try_cast(request_timestamp AS bigint), 1000000)
              BETWEEN unix_micros(received_at) - {REPLAY_WINDOW_SECONDS} * 1000000L
                  AND unix_micros(received_at) + {REPLAY_WINDOW_SECONDS} * 1000000L) IS NOT TRUE
            THEN 'stale'
    END
"""

_REQUEST_KIND_SQL = """
    CASE
        WHEN verdict != 'genuine' THEN 'rejected'
        WHEN _envelope IS NULL THEN 'unreadable'
        WHEN _envelope.type = 'url_verification' THEN 'challenge'
        WHEN _envelope.type IS DISTINCT FROM 'event_callback' THEN 'unsupported'
        WHEN _envelope.event.type IS DISTINCT FROM 'message'
            OR _envelope.event.subtype != '' OR _envelope.event.bot_id != '' THEN 'not_plain'
        WHEN org_id != '' AND _envelope.event.channel != '' AND _envelope.event.ts != ''
            THEN 'message'
        ELSE 'incomplete'
    END
"""


def get_signing_key(spark: SparkSession) -> str:
    """Return the signing key from the session or the environment. Verification requires it."""
    return get_setting(spark, SIGNING_SECRET)


def verification_status(spark: SparkSession, signing_key: str | None = None) -> Column:
    """Return the result of verifying a request's timestamp and signature.

    The status is 'missing_header', 'bad_timestamp', 'stale', 'bad_signature' or 'genuine'.
    Request age is measured against ``received_at``, so a log can be verified at any time.
    """
    signed_text = F.expr("concat('v0:', request_timestamp, ':', body)")
    digest = hmac_sha256(spark, signing_key or get_signing_key(spark), signed_text)
    signature_matches = F.col("signature") == F.concat(F.lit("v0="), digest)
    return F.coalesce(
        F.expr(_HEADER_ERROR_SQL),
        F.when(signature_matches, "genuine").otherwise("bad_signature"),
    )


def classified(deliveries: DataFrame, signing_key: str | None = None) -> DataFrame:
    """Classify each request by ``kind`` and add the message fields of 'message' requests.

    The other kinds are 'rejected' (forged or stale), 'unreadable', 'challenge' (a handshake),
    'unsupported', 'not_plain' (edits, bots and other events) and 'incomplete' (a plain message
    missing its tenant, channel or ts).
    """
    verified_df = deliveries.withColumn(
        "verdict", verification_status(deliveries.sparkSession, signing_key)
    )
    events_df = evaluate_once(
        verified_df, "_envelope", parse_json_object("body", _ENVELOPE_SCHEMA)
    ).selectExpr(
        *deliveries.columns,
        f"{_REQUEST_KIND_SQL} AS kind",
        "_envelope.event.channel AS channel_id",
        "_envelope.event.user AS user_id",
        *(f"_envelope.event.{name}" for name in ("ts", "thread_ts", "bot_id", "text")),
    )
    return with_message_fields(events_df, REALTIME, "received_at", "delivery_id")


def filter_message_deliveries(requests: DataFrame) -> DataFrame:
    """Keep requests classified as messages and drop the columns used for verification."""
    return requests.filter("kind = 'message'").drop(
        "body", "signature", "request_timestamp"
    )


def live_deliveries(deliveries: DataFrame, signing_key: str | None = None) -> DataFrame:
    """Return all verified deliveries of plain user messages, including redeliveries."""
    return filter_message_deliveries(classified(deliveries, signing_key))
