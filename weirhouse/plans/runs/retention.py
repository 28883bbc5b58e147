"""Purge finished runs from a lake, along with their audit entries and dead letters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import timestamp_literal
from weirhouse.model.datasets import Table
from weirhouse.model.logs import RUN_AUDIT, SYNC_RUNS
from weirhouse.model.runs import CANCELLED, COMPLETED
from weirhouse.operators.shape import only, union_all
from weirhouse.plans.runs.logs import get_ledgers, read_stored_audit, read_stored_runs
from weirhouse.plans.syncs.objects import record_dead_letters
from weirhouse.session import materialize, run_concurrently
from weirhouse.settings import get_datetime_setting
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.lake import Lake


def purge_runs(
    lake: Lake, before: datetime | None = None, run_ids: Sequence[int] | None = None
) -> None:
    """Delete completed or cancelled runs, filtered by end time (``before``), ``run_ids`` or both.

    Run tables are purged last, so retrying an interrupted purge selects the same runs. Loaded
    tables, landed files, watermarks and the record of processed pages are retained.
    """
    if before is None and run_ids is None:
        raise ValueError("name a cut-off or the runs to remove")
    is_purgeable = F.col("status").isin(COMPLETED, CANCELLED)
    if before is not None:
        is_purgeable &= F.col("updated_at") < timestamp_literal(before)
    runs = only(read_stored_runs(lake), "run_id", run_ids).groupBy("run_id")
    ids_to_purge = materialize(
        runs.agg(F.bool_and(is_purgeable).alias("over")).filter("over").drop("over")
    )

    def purge_table(table: Table) -> None:
        if not lake.versions(table).join(ids_to_purge, "run_id", "semi").isEmpty():
            lake.rewrite(table, lambda df: df.join(ids_to_purge, "run_id", "anti"))

    ledgers = get_ledgers(lake)
    child_tables = [
        RUN_AUDIT,
        *(
            t
            for ledger in ledgers
            for t in (ledger.audit_table, ledger.dead_letter_table)
        ),
    ]
    for tables in (
        child_tables,
        [SYNC_RUNS, *(ledger.run_table for ledger in ledgers)],
    ):
        run_concurrently(
            lake.spark,
            [partial(purge_table, table) for table in tables if lake.exists(table)],
        )


def _store_history(lake: Lake, raw: RawLogs) -> None:
    """Store a scheduler's logs and dead letters. The run log is written last to mark completion."""
    if not lake.exists(SYNC_RUNS):
        record_dead_letters(lake.spark, raw.folder, lake_dir=lake.root)
        lake.insert_new(RUN_AUDIT, raw.read(RUN_AUDIT))
        lake.append(SYNC_RUNS, raw.read(SYNC_RUNS))


def _snapshot_inventory(lake: Lake, phase: str) -> DataFrame:
    """Return one row per stored run, audit entry and dead letter, labelled by kind and phase."""
    dfs_by_kind = {
        "ledger": read_stored_runs(lake),
        "audit": read_stored_audit(lake),
        "dead_letters": union_all(
            ledger.dead_letters() for ledger in get_ledgers(lake)
        ),
    }
    return union_all(
        df.select("run_id", F.lit(f"{kind}_{phase}").alias("what"))
        for kind, df in dfs_by_kind.items()
    )


def run_history_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    purge_before: datetime | None = None,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Purge old or specified finished runs, along with their audit entries and dead letters.

    If ``data_dir`` is a lake, it is purged in place; raw logs are first loaded into a lake.
    Returns, per run, whether it is still in the ledger, and its audit entry and dead letter
    counts before and after the purge.
    """
    if run_ids is None:
        purge_before = purge_before or get_datetime_setting(spark, "purge_before")
    lake = Lake(spark, data_dir)
    if not lake.exists():
        lake = Lake(spark, lake_dir)
        _store_history(lake, RawLogs(spark, data_dir))
    inventory_before = _snapshot_inventory(lake, "before")
    purge_runs(lake, purge_before, run_ids)

    count_columns = [
        f"{kind}_{phase}"
        for kind in ("audit", "dead_letters")
        for phase in ("before", "after")
    ]
    return (
        inventory_before.union(_snapshot_inventory(lake, "after"))
        .filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.bool_or(F.col("what") == "ledger_after").alias("in_ledger"),
            *(F.count_if(F.col("what") == name).alias(name) for name in count_columns),
        )
    )
