"""Chat activity reports by user and channel. Messages are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import TS_TYPE, message_kind, ts_date, ts_value
from weirhouse.model.chat import (
    CHANNEL_KEY,
    FILES,
    MESSAGES,
    REACTIONS,
    USER_KEY,
    USERS,
)
from weirhouse.model.datasets import TENANT
from weirhouse.operators.latest import latest, top_n_per_key
from weirhouse.plans.views.curated import with_user_name
from weirhouse.session import materialize
from weirhouse.sources.raw import open_tables


def chat_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files shared in each channel, attributing a reshared file to its latest message."""
    return open_tables(spark, data_dir).latest(FILES).select(*FILES.columns)


def chat_reaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reaction ever ingested, as one row per message, emoji and reacting user."""
    return open_tables(spark, data_dir).latest(REACTIONS).select(*REACTIONS.columns)


def message_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's top-level messages and thread replies."""
    messages = open_tables(spark, data_dir).latest(MESSAGES)
    by_kind = messages.groupBy(TENANT, message_kind("thread_ts").alias("message_kind"))
    return by_kind.agg(F.count("*").alias("messages"))


def user_activity(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate daily activity per user, excluding messages with a non-numeric ts (no date)."""
    daily_activity = (
        messages.withColumn("message_date", ts_date("message_ts"))
        .filter("message_date IS NOT NULL")
        .groupBy(*USER_KEY, "message_date")
        .agg(
            F.count("*").alias("messages"),
            F.count("thread_ts").alias("replies"),
            F.count_distinct("channel_id").alias("channels"),
        )
    )
    return with_user_name(daily_activity, users).select(
        *USER_KEY, "message_date", "user_name", "messages", "replies", "channels"
    )


def chat_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's messages, replies and channels by UTC send date."""
    tables = open_tables(spark, data_dir)
    return user_activity(tables.latest(MESSAGES), tables.latest(USERS))


def summarize_threads(messages: DataFrame) -> DataFrame:
    """Return one row per thread with replies, even if its root message was never loaded."""
    # Emit each message as a potential thread root and, if it is a reply, also under its parent
    # thread. The aggregation then finds the roots in the same pass, avoiding a self-join.
    thread_messages = messages.select(
        *CHANNEL_KEY,
        "user_id",
        "message_ts",
        F.explode(F.array("message_ts", "thread_ts")).alias("thread_ts"),
    ).filter("thread_ts IS NOT NULL")
    is_reply = F.col("message_ts") != F.col("thread_ts")
    reply_ts = F.when(is_reply, ts_value("message_ts"))
    return (
        thread_messages.groupBy(*CHANNEL_KEY, "thread_ts")
        .agg(
            F.max(F.when(~is_reply, F.col("user_id"))).alias("root_user_id"),
            F.count_if(is_reply).alias("replies"),
            F.count_distinct(F.when(is_reply, F.col("user_id"))).alias("repliers"),
            F.min(reply_ts).alias("first_reply_ts"),
            F.max(reply_ts).alias("last_reply_ts"),
        )
        .filter("replies > 0")
        .withColumn(
            "first_reply_seconds",
            (F.col("first_reply_ts") - ts_value("thread_ts")).cast(TS_TYPE),
        )
    )


def chat_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the thread table: replies, participants and time to the first reply."""
    return summarize_threads(open_tables(spark, data_dir).latest(MESSAGES))


def get_latest_messages(versions: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` messages per channel.

    Ranking uses only the key columns, so text is shuffled only for the selected messages.
    """
    key_cols = [*CHANNEL_KEY, "message_ts"]
    keys = versions.select(*key_cols).distinct()
    channel_counts = keys.groupBy(*CHANNEL_KEY).agg(
        F.count("*").alias("channel_messages")
    )
    top_n = top_n_per_key(keys, CHANNEL_KEY, [F.desc("message_ts")], limit, "position")
    selected = versions.join(
        materialize(top_n.join(channel_counts, list(CHANNEL_KEY))), key_cols
    )
    return latest(selected, key_cols, MESSAGES.version).select(
        *CHANNEL_KEY,
        *(
            "position",
            "message_id",
            "message_ts",
            "user_id",
            "text",
            "source",
            "channel_messages",
        ),
    )


def timeline_newest_messages(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """List each channel's latest messages in timeline order: ts descending, sorted as a string."""
    return get_latest_messages(open_tables(spark, data_dir).versions(MESSAGES), limit)
