"""Normalize the user and channel listings of chat workspaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirhouse.functions.text import all_non_empty, null_to_empty
from weirhouse.model.datasets import TENANT


def _normalize_keys(listings: DataFrame, id_column: str) -> DataFrame:
    valid_df = listings.filter(all_non_empty("org_id", "id"))
    return valid_df.withColumnsRenamed({"org_id": TENANT, "id": id_column})


def user_listings(listings: DataFrame) -> DataFrame:
    """Convert listings with a complete key into row versions for the user table."""
    return _normalize_keys(listings, "user_id").withColumn(
        "real_name", null_to_empty("real_name")
    )


def channel_listings(listings: DataFrame) -> DataFrame:
    """Convert listings with a complete key into row versions for the channel table."""
    return _normalize_keys(listings, "channel_id")
