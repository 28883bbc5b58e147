"""Change counts per CRM run, and detection of records deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import SYNC_RUNS
from weirhouse.model.objects import CRM, CRM_OBJECTS, merge_fields
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.latest import latest
from weirhouse.operators.ordered import lag_value, scan
from weirhouse.session import materialize
from weirhouse.sources import records
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import LOAD_ORDER, OBJECT_RECORD_KEY, RUN_KEY
from weirhouse.sources.runs import completed_runs


def run_change_counts(pages: DataFrame) -> DataFrame:
    """Count changes by comparing each run's latest version of a record with the previous one."""
    fields = merge_fields(CRM_OBJECTS)
    versions = latest(
        records.get_valid_records(pages, CRM_OBJECTS), [*RUN_KEY, "id"], LOAD_ORDER
    )
    versions = materialize(
        versions.select(*RUN_KEY, "id", *LOAD_ORDER, F.struct(*fields).alias("now"))
    )
    with_previous = scan(
        versions, ["id", "org_id", "object_name"], LOAD_ORDER, before=lag_value("now")
    )
    return with_previous.groupBy(*RUN_KEY).agg(
        F.expr("count_if(before IS NULL) AS inserted"),
        F.expr("count_if(before != now) AS changed"),
        F.expr("count_if(before = now) AS unchanged"),
        F.expr("count_if(now.updated_at < before.updated_at) AS stale"),
    )


def crm_run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged records in each CRM run.

    Typed values are compared, so a reformatted number or timestamp is not a change. A change also
    counts as stale if its modification time is earlier than the previous version's.
    """
    return run_change_counts(RawLogs(spark, data_dir).pages(CRM))


def find_missing_from_full_refresh(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return records last loaded before their object's latest completed full refresh started."""
    object_key = ["object_name", TENANT]
    list_rows = records.parse_typed_rows(
        pages.filter("endpoint = 'list'"), CRM_OBJECTS, fields=[]
    )
    full_refreshes = (
        list_rows.filter("readable")
        .groupBy(*object_key, "run_id")
        .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page"))
        .join(completed_runs(runs), "run_id", "semi")
    )
    latest_refreshes = latest(
        full_refreshes, object_key, ["last_page"]
    ).withColumnRenamed("run_id", "refresh_run_id")
    latest_records = records.current_records(pages, CRM_OBJECTS, ["updated_at"])
    return (
        join_dimension(latest_records, latest_refreshes, object_key, "inner")
        .filter("page_id < first_page")
        .selectExpr(
            *OBJECT_RECORD_KEY,
            "page_id AS last_page_id",
            "updated_at AS last_updated_at",
            "refresh_run_id",
        )
    )


def crm_refresh_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRM records deleted at the source, which incremental syncs cannot detect.

    A record counts as deleted if it was previously loaded but appears in neither the latest full
    refresh nor any later page.
    """
    raw = RawLogs(spark, data_dir)
    return find_missing_from_full_refresh(raw.pages(CRM), raw.read(SYNC_RUNS))
