"""Derive metadata about page-fetching runs from the scheduler's run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import non_empty
from weirhouse.functions.times import to_utc_date
from weirhouse.model.datasets import DEFAULT_TENANT
from weirhouse.model.runs import COMPLETED
from weirhouse.operators.joins import join_dimension


def run_tenant() -> Column:
    """Return a run's tenant, falling back to the default tenant."""
    return F.coalesce(non_empty("org_id"), F.lit(DEFAULT_TENANT))


def completed_runs(runs: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``ended_at`` of completed runs."""
    return runs.filter(F.col("status") == COMPLETED).selectExpr(
        "run_id", "updated_at AS ended_at"
    )


def run_dates(
    fetches: DataFrame,
    keys: Sequence[str],
    runs: DataFrame | None,
    **aggregations: Column,
) -> DataFrame:
    """Compute ``run_date`` per ``keys``: the run's creation date, or else the first fetch date.

    The date never depends on the current time, so a restart on another day writes to the same
    partitions. ``aggregations`` are additional aggregates to compute over the fetches.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    start_times_df = fetches.groupBy(*keys).agg(
        F.min("fetched_at").alias("_started"), *agg_exprs
    )
    if runs is not None:
        joined_df = join_dimension(
            start_times_df, runs.select("run_id", "created_at"), ["run_id"]
        )
        start_times_df = joined_df.withColumn(
            "_started", F.coalesce("created_at", "_started")
        )
    return start_times_df.select(
        *keys, to_utc_date("_started").alias("run_date"), *aggregations
    )
