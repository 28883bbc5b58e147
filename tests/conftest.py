"""Shared fixtures: a single Spark session and the tests' input and output directories."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_logs
from tests.builders import SAMPLE_SIGNING_KEY, write_logs
from tests.job_runs import checked_writer, run_job
from weirhouse.operators.sizing import ROWS_PER_SLICE
from weirhouse.session import build_session
from weirhouse.settings import spark_conf_key
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.lake import Lake

JVM_OPTIONS = (
    # Tests have few hot code paths, so the optimizing JIT compiler is not worth its overhead.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a process for every file that it creates.
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)

# The sample data's signing key and the cutoff dates used by the reference SQL.
SAMPLE_ARGUMENTS = {
    "signing_secret": SAMPLE_SIGNING_KEY,
    "streams_began": "2026-02-01",
    "first_snapshot": "2026-02-09",
    **dict.fromkeys(["first_load_end", "mark", "purge_before"], "2026-03-01"),
    **dict.fromkeys(["stopped_at", "paused_at"], "2026-03-01"),
    "crashed_at": "2026-03-04",
    "now": "2026-03-15",
}

# For tests that make many small writes, where query planning dominates the run time.
SMALL_DATA_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.ui.explainMode": "simple",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        **{spark_conf_key(name): value for name, value in SAMPLE_ARGUMENTS.items()},
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def splitting(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session, configured to treat any key with more than a few rows as skewed."""
    with configured(spark, {ROWS_PER_SLICE: "5"}):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_logs(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(tmp_path_factory.mktemp("empty"))


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Run tests that use ``monkeypatch`` last, so their patches cannot affect background jobs."""
    items.sort(
        key=lambda item: ("monkeypatch" in item.fixturenames, _needs_job_result(item))
    )


def _needs_job_result(item: pytest.Function) -> bool:
    return item.originalname == "test_result"


@pytest.fixture(scope="session", autouse=True)
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Submit the jobs for the selected result tests and yield futures keyed by job and dataset.

    A job uses only one or two cores on data this small, so the jobs run concurrently in the
    background from session start. The other tests run in the meantime, ahead of the result tests.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if _needs_job_result(item)
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=3
    ) as pool:
        patch.setattr(type(spark.range(0)), "write", property(checked_writer))
        yield {
            (name, dataset): pool.submit(
                run_job, spark, name, dataset, request.getfixturevalue(dataset)
            )
            for name, dataset in ((case["name"], case["data"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def make_logs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., RawLogs]:
    """Return a factory that writes rows, by log name, to a new directory; other logs are empty."""
    return lambda **rows: RawLogs(
        spark, write_logs(tmp_path_factory.mktemp("logs"), **rows)
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Iterator[Lake]:
    with configured(spark, SMALL_DATA_CONF):
        yield Lake(spark, str(tmp_path / "lake"))
