"""Spark session setup, shared scratch storage and materialization of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weirhouse.storage.filesystem import FileSystem

T = TypeVar("T")

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Performance settings that never affect results.
TUNING_CONF = {
    # Split a skewed join even when the next operator could have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep all cores busy on small loads that touch many partition directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile larger methods, such as one that casts thirty fields.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the INT96 default, this type has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Launching a task per partition directory costs more than listing the directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

_NEW_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # With per-session class loaders, executors recompile generated code for every stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # A sync generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. Any other session gives the same results."""
    builder = SparkSession.builder.appName("weirhouse")
    if master:
        builder = builder.master(master)
    return apply_tuning_defaults(
        builder.config(map={**_NEW_SESSION_CONF, **(extra_conf or {})}).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_CONF`` settings that are not already set on the session."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/weirhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and return a scan of the result.

    This truncates the lineage and survives executor loss. Later steps read only the columns they
    need, and their joins are planned from the actual size instead of an estimate. The files are
    deleted when the enclosing :func:`scratch_scope` ends, or on application exit if there is none.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    fs, scope = FileSystem(spark, path), _SCOPE.get()
    if scope is None:
        fs.remove_on_exit(path)
    else:
        scope.callback(fs.remove, path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`, which must not be read again."""
    for df in dfs:
        path = _MATERIALIZED_PATHS.pop(df)
        FileSystem(df.sparkSession, path).remove(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams do not leak files."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block so that multiple writes can reuse it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
