"""Readers for the run log and audit log, from a scheduler's raw logs or from a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ingest.ledger import Ledger
from weirhouse.model.logs import RUN_AUDIT, SYNC_RUNS
from weirhouse.model.objects import BULK, CHAT, CRM
from weirhouse.model.runs import COMPLETED
from weirhouse.operators.shape import conform_to_schema, union_all
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.lake import Lake


def get_ledgers(lake: Lake) -> list[Ledger]:
    return [Ledger(lake, service) for service in (BULK, CRM, CHAT)]


def read_stored_runs(lake: Lake) -> DataFrame:
    """Read the runs in a lake's ledgers, plus any scheduler runs stored in the lake."""
    checkpoint = F.struct(
        "mode", "resume_cursor", (F.col("status") == COMPLETED).alias("completed")
    )
    derived_columns = {
        "checkpoint": F.to_json(checkpoint),
        "heartbeat_at": F.col("updated_at"),
    }
    ledger_runs = (
        ledger.runs().withColumns({**derived_columns, "service": F.lit(ledger.service)})
        for ledger in get_ledgers(lake)
    )
    return conform_to_schema(
        union_all([lake.versions(SYNC_RUNS), *ledger_runs]), SYNC_RUNS.columns
    )


def read_stored_audit(lake: Lake) -> DataFrame:
    """Read the audit entries for :func:`read_stored_runs`. Ledger entries have ``service`` set."""
    ledger_entries = (
        ledger.audit_entries().withColumn("service", F.lit(ledger.service))
        for ledger in get_ledgers(lake)
    )
    return union_all([lake.versions(RUN_AUDIT), *ledger_entries]).select(
        *RUN_AUDIT.columns, "service"
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return (
        read_stored_runs(lake)
        if lake.exists()
        else RawLogs(spark, data_dir).read(SYNC_RUNS)
    )


def read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    if lake.exists():
        return read_stored_audit(lake).filter("run_id IS NOT NULL")
    return (
        RawLogs(spark, data_dir)
        .read(RUN_AUDIT)
        .withColumn("service", F.lit(None).cast("string"))
    )
