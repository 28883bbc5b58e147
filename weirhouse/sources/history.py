"""Extract messages, files and reactions from fetched channel history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.reuse import reusable
from weirhouse.functions.text import all_non_empty, null_to_empty
from weirhouse.model.chat import HISTORICAL, MESSAGE_KEY
from weirhouse.operators.latest import latest
from weirhouse.sources.messages import with_message_fields


@reusable
def is_usable() -> Column:
    """Check that a row has a complete key and is not a thread parent repeated in its replies."""
    return all_non_empty("org_id", "channel_id", "ts") & F.expr("NOT ts <=> parent_ts")


def message_rows(history: DataFrame) -> DataFrame:
    """Return the usable history rows with message fields added.

    Within a fetch, the first occurrence of a message takes precedence in later deduplication.
    """
    usable_df = history.filter(is_usable())
    return with_message_fields(usable_df, HISTORICAL, "fetched_at", "~row_id")


def message_versions(history: DataFrame) -> DataFrame:
    """Deduplicate history to one row per message and fetch."""
    return latest(message_rows(history), [*MESSAGE_KEY, "inserted_at"], ["sequence"])


def file_rows(history: DataFrame) -> DataFrame:
    """Return one row per occurrence of a file, skipping files without an id."""
    return (
        message_rows(history)
        .select("*", F.posexplode("files").alias("position", "_file"))
        .filter(all_non_empty("_file.id"))
        .withColumns(
            {
                "file_id": F.col("_file.id"),
                "file_name": null_to_empty("_file.name"),
                "file_type": null_to_empty("_file.filetype"),
                "size": F.coalesce("_file.size", F.lit(0)),
            }
        )
    )


def reaction_rows(history: DataFrame) -> DataFrame:
    """Return one row per occurrence of a user's reaction; ``user_id`` is the reacting user."""
    return (
        message_rows(history)
        .withColumn("_reaction", F.explode("reactions"))
        .withColumn("emoji", F.col("_reaction.name"))
        .withColumn("user_id", F.explode("_reaction.users"))
        .filter(all_non_empty("emoji", "user_id"))
    )
