"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import join_dimension
from weirhouse.session import materialize

# The number of deletion variants grows quadratically with text length, so switch to segment
# signatures once the segments reach this length.
_SEGMENT_LENGTH = 3


def find_similar_texts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return all ``left_text``/``right_text`` pairs per key within ``max_distance`` edits.

    Both inputs must have the key columns and ``text``, and are deduplicated first. Each text is
    then assigned signatures such that any two texts within the threshold share one. The
    Levenshtein ``distance`` is computed only for texts that share a signature.
    """
    left = left.select(*keys, "text").distinct()
    right = right.select(*keys, "text").distinct()
    length = F.length("text")
    max_short_len = _SEGMENT_LENGTH * (max_distance + 1) - 1
    long_left = left.filter(length > max_short_len - max_distance)
    left_segments = _segments(long_left, keys, max_distance, slack=max_distance)
    right_segments = _segments(
        right.filter(length > max_short_len), keys, max_distance, slack=0
    )
    hot_keys = _find_hot_segments(right_segments, keys)

    def build_signatures(short_df: DataFrame, segments: DataFrame) -> DataFrame:
        rare = join_dimension(segments, hot_keys, hot_keys.columns, "anti").select(
            *segments.columns
        )
        hot = join_dimension(segments, hot_keys, hot_keys.columns, "semi").select(
            *short_df.columns
        )
        return _deletion_signatures(
            short_df.union(hot.distinct()), keys, max_distance
        ).union(rare)

    probes = build_signatures(
        left.filter(length <= max_short_len + max_distance), left_segments
    )
    index = build_signatures(right.filter(length <= max_short_len), right_segments)
    # Force a sort-merge join: size estimates ignore signature fan-out and could pick a broadcast.
    index = index.withColumnRenamed("text", "right_text").hint("merge")
    # Identical texts match on every signature, so it pays to skip Levenshtein for them.
    distance = F.when(F.expr("left_text = right_text"), 0).otherwise(
        F.levenshtein("left_text", "right_text", max_distance)
    )
    return (
        probes.withColumnRenamed("text", "left_text")
        .join(index, ["signature", *keys])
        .select(*keys, "left_text", "right_text", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _find_hot_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find segments shared by so many texts that matching on deletion signatures is cheaper.

    This bounds the work per text by its length, regardless of how many texts share a long phrase.
    """
    segment_stats = segments.groupBy(*keys, "signature").agg(
        F.expr("count(*) > pow(max(length(text)), 2) / 4 AS crowded")
    )
    return materialize(segment_stats.filter("crowded").drop("crowded"))


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _deletion_signatures(
    texts: DataFrame, keys: Sequence[str], max_deletions: int
) -> DataFrame:
    """Generate a signature for each way of deleting up to ``max_deletions`` characters.

    Each signature covers nearly the whole text, so a common word such as 'Ltd' is not enough to
    produce a candidate pair. See Bocek, Hunt and Stiller (2007).
    """
    variants = texts.withColumns({"_rest": F.col("text"), "_at": F.lit(1)})
    for _ in range(max_deletions):
        # The position after the last character represents no deletion.
        variants = variants.select(
            *keys,
            "text",
            "_rest",
            _explode_range(F.col("_at"), F.length("_rest") + 1).alias("_at"),
        ).withColumn("_rest", F.overlay("_rest", F.lit(""), "_at", 1))
    return variants.select(*keys, "text", F.xxhash64("_rest").alias("signature"))


def _segments(
    texts: DataFrame, keys: Sequence[str], max_edits: int, slack: int
) -> DataFrame:
    """Generate signatures for ``max_edits + 1`` equal-length segments of each text.

    The edits leave at least one segment unchanged. The probe side enumerates every length within
    ``slack``, and the shifts that one edit in each of the other segments can cause
    (Li, Deng, Wang and Feng, 2011).
    """
    length = F.length("text")
    alignments = (
        texts.withColumn("_length", _explode_range(length - slack, length + slack))
        .withColumn("_segment", _explode_range(0, max_edits))
        .withColumn("_shift", _explode_range(-slack, slack))
        .filter("abs(_shift) <= _segment")
        .filter(f"abs(length(text) - _length - _shift) <= {max_edits} - _segment")
    )
    width = (F.col("_length") / (max_edits + 1)).cast("int")
    segment = F.substring(
        "text", F.col("_segment") * width + F.col("_shift") + 1, width
    )
    return alignments.select(
        *keys, "text", F.xxhash64("_length", "_segment", segment).alias("signature")
    )
