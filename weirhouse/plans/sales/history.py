"""Deal version history and weekly snapshots, reconstructed from fetched CRM pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.text import null_to_empty
from weirhouse.functions.times import to_utc_date
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import CRM, DEALS, RECORD_KEY
from weirhouse.operators.latest import latest
from weirhouse.operators.ordered import collapse_episodes
from weirhouse.session import materialize
from weirhouse.settings import get_datetime_setting
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import LOAD_ORDER, get_valid_records

TRACKED_FIELDS = ("deal_name", "stage", "amount", "pipeline", "company_id")
SNAPSHOT_WEEKS = 6


def version_history(loads: DataFrame) -> DataFrame:
    """Collapse consecutive loads of a deal with identical tracked fields into one version."""
    loads = materialize(
        loads.select(*RECORD_KEY, *LOAD_ORDER, *TRACKED_FIELDS, "fetched_at")
    )
    return collapse_episodes(
        loads, RECORD_KEY, LOAD_ORDER, TRACKED_FIELDS, "fetched_at"
    ).selectExpr(
        TENANT,
        "id AS deal_id",
        "CAST(episode AS int) AS version",
        *TRACKED_FIELDS,
        "fetched_at AS valid_from",
        "ended_at AS valid_to",
        "episode_rows AS loads",
        "is_last AS is_current",
    )


def deal_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each deal, with a validity interval per version.

    Reverting to an earlier state creates a new version; a new modification time alone does not.
    """
    return version_history(
        get_valid_records(RawLogs(spark, data_dir).pages(CRM), [DEALS])
    )


def weekly_snapshots(loads: DataFrame, first_snapshot: date, weeks: int) -> DataFrame:
    """Compute deal counts and revenue by stage for ``weeks`` weekly snapshots at 00:00 UTC.

    Loads are first deduplicated by deal and week, so no window partition exceeds ``weeks`` rows.
    """
    day_offset = F.date_diff(to_utc_date("fetched_at"), F.lit(first_snapshot))
    effective_week = F.greatest(F.floor(day_offset / 7) + 1, F.lit(0)).cast("int")
    in_range = loads.withColumn("week", effective_week).filter(F.col("week") < weeks)
    weekly_loads = latest(in_range, [*RECORD_KEY, "week"], LOAD_ORDER)

    deal_window = Window.partitionBy(*RECORD_KEY).orderBy("week")
    states = weekly_loads.select(
        TENANT,
        F.max(F.struct(*LOAD_ORDER, "stage", "amount"))
        .over(deal_window)
        .alias("state"),
        F.sequence("week", F.lead("week", default=weeks).over(deal_window) - 1).alias(
            "shown_in"
        ),
    ).withColumn("week", F.explode("shown_in"))
    return states.groupBy(
        F.date_add(F.lit(first_snapshot), F.col("week") * 7).alias("snapshot_date"),
        TENANT,
        null_to_empty("state.stage").alias("stage"),
    ).agg(
        F.count("*").alias("deals"),
        F.expr("coalesce(sum(state.amount), 0) AS total_amount"),
    )


def deal_weekly_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_snapshot: date | None = None,
    weeks: int = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Report deal counts and revenue by stage as of the start of each week."""
    first_snapshot = (
        first_snapshot or get_datetime_setting(spark, "first_snapshot").date()
    )
    loads = get_valid_records(
        RawLogs(spark, data_dir).pages(CRM), [DEALS], ["stage", "amount"]
    )
    return weekly_snapshots(loads, first_snapshot, weeks)
