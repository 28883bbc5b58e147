"""Batch and slice size settings. These affect performance only, never results."""

from pyspark.sql import SparkSession

ROWS_PER_SLICE = "spark.weirhouse.rowsPerSlice"
ROWS_PER_BATCH = "spark.weirhouse.rowsPerInstalment"
BYTES_PER_BATCH = "spark.weirhouse.bytesPerInstalment"

_DEFAULT_ROWS_PER_SLICE = 50_000
_DEFAULT_ROWS_PER_BATCH = 200_000_000
_DEFAULT_BYTES_PER_CORE = 512 * 1024**2
_SLICES_PER_PARTITION = 8
_SLICE_RANGE = (255, 16_383)


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows of one key per task, above which the key is split."""
    return int(spark.conf.get(ROWS_PER_SLICE, str(_DEFAULT_ROWS_PER_SLICE)))


def rows_per_batch(spark: SparkSession) -> int:
    """Return the target row count between checkpoints of a replay, backfill or drain."""
    return int(spark.conf.get(ROWS_PER_BATCH, str(_DEFAULT_ROWS_PER_BATCH)))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the target number of payload bytes between checkpoints of a sync or replay."""
    default = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BYTES_PER_BATCH, str(default)))


def max_slices(spark: SparkSession) -> int:
    """Return the maximum number of split points or hot keys that an operator tracks.

    This bounds the broadcast size. A few per shuffle partition are enough: an untracked key has
    fewer rows than an average partition and is processed without splitting.
    """
    lower_bound, upper_bound = _SLICE_RANGE
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(_SLICES_PER_PARTITION * num_partitions, lower_bound), upper_bound)
