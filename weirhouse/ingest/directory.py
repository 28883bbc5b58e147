"""Load the user and channel lists of chat workspaces."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from weirhouse.model.chat import CHANNELS, USERS
from weirhouse.model.datasets import TENANT, LandingArea, Table
from weirhouse.model.objects import CHAT
from weirhouse.operators.joins import semi_join
from weirhouse.operators.latest import latest
from weirhouse.session import run_concurrently
from weirhouse.sources.directory import channel_listings, user_listings
from weirhouse.storage.lake import Lake

SNAPSHOT = "snapshot"
LANDING = {
    USERS: LandingArea(f"{CHAT}/metadata/users", USERS.stored_columns, (TENANT,)),
    CHANNELS: LandingArea(
        f"{CHAT}/metadata/channels", CHANNELS.stored_columns, (TENANT,)
    ),
}


def sync_directory(lake: Lake, users: DataFrame, channels: DataFrame) -> None:
    """Overwrite the listed tenants' landed snapshots and upsert their users and channels.

    Rows missing from a later snapshot are retained, since old messages still reference them.
    """
    run_concurrently(
        lake.spark,
        [
            partial(_sync_snapshot, lake, USERS, user_listings(users)),
            partial(_sync_snapshot, lake, CHANNELS, channel_listings(channels)),
        ],
    )


def _sync_snapshot(lake: Lake, table: Table, listings: DataFrame) -> None:
    lake.land_partitions(
        LANDING[table], SNAPSHOT, latest(listings, table.key, table.version)
    )
    lake.insert_versions(
        table, semi_join(lake.landed(LANDING[table], SNAPSHOT), listings, [TENANT])
    )
