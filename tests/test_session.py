"""Tests for the shared directory, materialized intermediate results and session configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from weirhouse.session import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_dir,
    apply_tuning_defaults,
)


def make_fake_cluster_session(conf):
    """Return a SparkSession stub with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_dir_must_be_configured_on_a_cluster():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_materialized_results_are_written_to_shared_dir_and_deleted_on_scope_exit(
    spark,
):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert file.is_relative_to(
        urlparse(shared_dir or spark.sparkContext.getCheckpointDir()).path
    )
    assert not file.exists()


def test_tuning_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "1234")
    assert (
        apply_tuning_defaults(session).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "1234"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_raises_only_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
