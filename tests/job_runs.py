"""Helpers for running a job on one of the three test datasets, identified by fixture name.

The edge-case dataset uses worst-case session settings: a time zone far from UTC, broadcast joins
disabled, and skew splitting for every key with more than a few rows. This exercises the query
plans used for large and skewed data.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.compare import get_query_plan
from weirhouse.jobs import JOBS
from weirhouse.operators.sizing import ROWS_PER_SLICE

_CHECK_WRITES = "spark.weirhouse.tests.checkWrites"

SETTINGS = {
    "sample_dir": {_CHECK_WRITES: "true"},
    "awkward_dir": {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SLICE: "3",
    },
    "empty_dir": {},
}

# Matches cross joins, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


def assert_scalable(rows: DataFrame) -> None:
    assert not re.search(UNSCALABLE_PLAN_PATTERN, get_query_plan(rows, "simple"))


def checked_writer(rows: DataFrame) -> DataFrameWriter:
    """Replace ``DataFrame.write`` so that the plans of intermediate writes are checked too."""
    if rows.sparkSession.conf.get(_CHECK_WRITES, None):
        assert_scalable(rows)
    return DataFrameWriter(rows)


def run_job(spark: SparkSession, name: str, data: str, data_dir: str) -> pa.Table:
    session = spark.newSession()
    for key, value in SETTINGS[data].items():
        session.conf.set(key, value)
    result = JOBS[name](session, data_dir)
    assert_scalable(result)
    return result.toArrow()
