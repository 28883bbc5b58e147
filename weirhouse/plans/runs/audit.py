"""Reports on the run audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.literals import typed_literal
from weirhouse.functions.text import non_empty
from weirhouse.functions.times import MICROS_PER_SECOND, micros_between
from weirhouse.model.logs import LEGACY_RUN_AUDIT
from weirhouse.model.runs import ALLOWED_PREVIOUS_STATUSES, PENDING
from weirhouse.operators.ordered import collapse_episodes, lag_value, row_position, scan
from weirhouse.operators.shape import only, union_all
from weirhouse.plans.runs.logs import read_audit, read_runs
from weirhouse.sources.raw import RawLogs

_ENTRY_ORDER = ("created_at", "audit_id")
_STATUS_CHANGE = r"^([A-Z]+) -> ([A-Z]+)\."


def with_status_change(entries: DataFrame) -> DataFrame:
    """Add ``from_status`` and ``to_status``; both are null unless the entry is a status change."""
    change_detail = F.when(F.col("event") == "STATUS_CHANGE", F.col("detail"))
    return entries.withColumns(
        {
            "from_status": non_empty(
                F.regexp_extract(change_detail, _STATUS_CHANGE, 1)
            ),
            "to_status": non_empty(F.regexp_extract(change_detail, _STATUS_CHANGE, 2)),
        }
    )


def audit_trail(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the audit entries of known runs, numbered oldest first within each run."""
    steps = scan(entries, ["run_id"], _ENTRY_ORDER, step=row_position())
    run_services = runs.selectExpr("run_id", "service AS owner").distinct()
    matched_entries = steps.join(run_services, "run_id").filter(
        "coalesce(service, owner) = owner"
    )
    return with_status_change(matched_entries).selectExpr(
        *("audit_id", "run_id", "owner AS service", "CAST(step AS int) AS step"),
        *("event", "detail", "created_at", "from_status", "to_status"),
    )


def run_audit_trail(
    spark: SparkSession, data_dir: str, *, run_id: int | None = None
) -> DataFrame:
    """Return the audit trail of one or all runs, with the old and new status of each transition."""
    entries = only(read_audit(spark, data_dir), "run_id", run_id)
    return audit_trail(entries, read_runs(spark, data_dir))


def _state_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that set a run's ``status``; a newly created run is pending."""
    new_status = F.when(F.col("event") == "CREATED", PENDING).otherwise(
        F.col("to_status")
    )
    return (
        with_status_change(entries)
        .withColumn("status", new_status)
        .filter("status IS NOT NULL")
    )


def state_durations(entries: DataFrame) -> DataFrame:
    """Sum the time between transitions per run and status; the last interval counts as zero."""
    intervals = collapse_episodes(
        _state_entries(entries), ["run_id"], _ENTRY_ORDER, ["status"], "created_at"
    )
    duration_micros = F.coalesce(micros_between("created_at", "ended_at"), F.lit(0))
    return intervals.groupBy("run_id", "status").agg(
        F.count("*").alias("visits"),
        (F.sum(duration_micros) / MICROS_PER_SECOND).alias("seconds"),
        F.bool_or("is_last").alias("is_last"),
    )


def run_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each run spent pending, running, paused or failed."""
    return state_durations(read_audit(spark, data_dir))


def find_invalid_transitions(entries: DataFrame) -> DataFrame:
    """Return the status transitions that are disallowed or inconsistent with the previous entry."""
    transition = F.struct("from_status", "status")
    with_previous = scan(
        _state_entries(entries), ["run_id"], _ENTRY_ORDER, before=lag_value(transition)
    )
    allowed_previous = typed_literal(
        ALLOWED_PREVIOUS_STATUSES, "map<string,array<string>>"
    )[F.col("to_status")]
    is_allowed = F.array_contains(
        F.coalesce(allowed_previous, F.array()), F.col("from_status")
    )
    finding = (
        F.when(~is_allowed, "illegal")
        .when(transition == F.col("before"), "repeated")
        .when(~F.col("from_status").eqNullSafe(F.col("before.status")), "gap")
    )
    return with_previous.select(
        *("audit_id", "run_id", "created_at", "from_status", "to_status"),
        F.col("before.status").alias("status_before"),
        finding.alias("finding"),
    ).filter("to_status IS NOT NULL AND finding IS NOT NULL")


def run_transition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the audit trail against the run state machine and return the invalid transitions.

    A transition is 'illegal' if it is never allowed, 'repeated' if it was logged twice, and a
    'gap' if it does not start from the last recorded status, for example after a lost entry.
    The legacy audit log is also checked, if present.
    """
    raw = RawLogs(spark, data_dir)
    audit_logs = [read_audit(spark, data_dir)]
    if raw.has(LEGACY_RUN_AUDIT):
        audit_logs.append(raw.read(LEGACY_RUN_AUDIT))
    return find_invalid_transitions(union_all(audit_logs))
