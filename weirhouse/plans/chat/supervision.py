"""Compliance audits of the chat timeline: watchlist terms, edits and missing messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import ts_micros, ts_value
from weirhouse.functions.text import is_empty, count_occurrences
from weirhouse.functions.times import timestamp_literal
from weirhouse.model.chat import (
    CHANNEL_KEY,
    CHANNELS,
    HISTORICAL,
    MESSAGE_KEY,
    MESSAGES,
    USERS,
)
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import CHAT_HISTORY
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.latest import latest, top_n_per_key
from weirhouse.operators.shape import only
from weirhouse.plans.views.curated import with_channel_name, with_user_name
from weirhouse.session import materialize
from weirhouse.settings import get_datetime_setting
from weirhouse.sources.history import message_rows
from weirhouse.sources.raw import RawLogs, open_tables

WATCHED_TERMS = ("confidential", "guarantee", "off the record")


def search_messages(versions: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per message and term found in its latest version, ignoring case.

    All versions are searched before deduplication, so only texts that contain a match are
    shuffled.
    """
    if not terms or not all(terms):
        raise ValueError("give at least one term, and no empty one")
    search_terms = F.lit(sorted({term.lower() for term in terms}))
    matched_terms = F.filter(search_terms, lambda term: F.col("lowered").contains(term))
    searched = (
        versions.withColumn("lowered", F.lower("text"))
        .withColumn("terms", matched_terms)
        .withColumn("text", F.expr("if(size(terms) > 0, text, NULL)"))
    )
    hits = latest(searched, MESSAGE_KEY, MESSAGES.version).withColumn(
        "term", F.explode("terms")
    )
    return hits.withColumn("hits", count_occurrences(F.lower("text"), F.col("term")))


def compliance_search(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = WATCHED_TERMS,
    tenant: str | None = None,
) -> DataFrame:
    """Search all messages for watchlist terms, and return each hit with its channel and sender.

    Terms are matched as literal substrings, so they can match inside a longer word.
    """
    tables = open_tables(spark, data_dir)
    hits = search_messages(only(tables.versions(MESSAGES), TENANT, tenant), terms)
    enriched = with_user_name(
        with_channel_name(hits, tables.latest(CHANNELS)), tables.latest(USERS)
    )
    return enriched.select(
        *MESSAGE_KEY,
        "term",
        "hits",
        "channel_name",
        "user_id",
        "user_name",
        "message_ts",
        "text",
    )


def message_edits(versions: DataFrame) -> DataFrame:
    """Return one row per message that has more than one distinct text across its versions."""
    # Edits are rare. Detect them by hash to avoid shuffling the text of unedited messages.
    edited_keys = (
        versions.withColumn("digest", F.unhex(F.sha2("text", 256)))
        .groupBy(*MESSAGE_KEY)
        .agg(F.expr("min(digest) != max(digest) AS differs"))
        .filter("differs")
    )
    versions = versions.join(materialize(edited_keys), list(MESSAGE_KEY), "semi")

    # Count each delivery as an observation, but deduplicate repeats within one history fetch.
    delivery_id = F.when(F.col("source") != HISTORICAL, F.col("sequence"))
    observations = latest(
        versions.withColumn("delivery", delivery_id),
        [*MESSAGE_KEY, "inserted_at", "delivery"],
        ["sequence"],
    )
    version = F.struct(*MESSAGES.version)
    text_stats = materialize(
        observations.groupBy(*MESSAGE_KEY, "text").agg(
            F.count("*").alias("sightings"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
    )
    edit_summary = text_stats.groupBy(*MESSAGE_KEY).agg(
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("texts"),
        F.min_by("text", "first").alias("first_text"),
        F.max_by("text", "last").alias("last_text"),
    )
    first_edits = top_n_per_key(text_stats, MESSAGE_KEY, ["first"], 2, "nth").filter(
        "nth = 2"
    )
    first_edit_times = first_edits.selectExpr(
        *MESSAGE_KEY, "first.inserted_at AS first_changed_at"
    )
    return edit_summary.filter("texts > 1").join(first_edit_times, list(MESSAGE_KEY))


def chat_message_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose text changed between ingestions, which the latest view would hide."""
    return message_edits(open_tables(spark, data_dir).versions(MESSAGES))


def find_stream_gaps(
    history: DataFrame, delivered: DataFrame, streams_began: datetime
) -> DataFrame:
    """Return plain user messages in history sent since ``streams_began`` but never delivered."""
    recent = message_rows(history).filter(
        ts_micros("ts") >= F.unix_micros(timestamp_literal(streams_began))
    )
    is_user_message = is_empty("subtype") & is_empty("bot_id")
    expected = latest(recent, MESSAGE_KEY, MESSAGES.version).filter(is_user_message)
    delivered = materialize(delivered.select(*MESSAGE_KEY, "message_ts"))
    watermarks = delivered.groupBy(*CHANNEL_KEY).agg(
        F.max(ts_value("message_ts")).alias("mark")
    )
    missing = expected.join(
        delivered.select(*MESSAGE_KEY).distinct(), list(MESSAGE_KEY), "anti"
    )

    watermark = F.col("mark")
    cause = (
        F.when(watermark.isNull(), "no_mark")
        .when(ts_value("message_ts") <= watermark, "below_mark")
        .when(ts_value("thread_ts") <= watermark, "old_thread")
        .otherwise("recoverable")
    )
    return join_dimension(missing, watermarks, CHANNEL_KEY).select(
        *MESSAGE_KEY, "message_ts", "mark", cause.alias("cause")
    )


def realtime_gap_audit(
    spark: SparkSession, data_dir: str, *, streams_began: datetime | None = None
) -> DataFrame:
    """List messages that exist in history but were never delivered by the live stream.

    A catch-up finds only the 'recoverable' ones. The rest need a backfill: their channel has no
    high watermark ('no_mark'), or the message ('below_mark') or its thread root ('old_thread')
    is at or below the watermark.
    """
    raw = RawLogs(spark, data_dir)
    streams_began = streams_began or get_datetime_setting(spark, "streams_began")
    return find_stream_gaps(
        raw.read(CHAT_HISTORY), raw.live_deliveries(), streams_began
    )
