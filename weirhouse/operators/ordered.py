"""Skew-tolerant window functions for groups of any size.

A standard window sorts an entire group in one task, which fails when one tenant, channel or
service has a large share of the rows. This module detects such groups by sampling and
range-partitions them into slices. Each slice is windowed independently, and the state it needs
from the rest of its group (a row count, a maximum, an adjacent row) comes from one pre-aggregated
row per slice. Results are exact regardless of the slice boundaries. If no group is large, the
plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirhouse.functions.text import ColumnOrName
from weirhouse.operators.sizing import max_slices, rows_per_slice

_SLICE_COLUMN = "_slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be computed per slice."""

    local: Callable[[WindowSpec], Column]
    """Evaluate the function within a single slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice to a single value, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over from the summaries and a window over the group's slices."""
    merge: Callable[[Column, Column], Column]
    """Combine the local value with the carry-over value, which may be null."""


def _null_safe_add(local: Column, carried: Column) -> Column:
    return F.coalesce(local + carried, local, carried)


def _cumulative_measure(
    agg_fn: Callable[[ColumnOrName], Column],
    merge_fn: Callable[[Column, Column], Column],
    value: ColumnOrName,
    frame: tuple[int, int] = _RUNNING_FRAME,
) -> WindowMeasure:
    return WindowMeasure(
        local=lambda window: agg_fn(value).over(window.rowsBetween(*frame)),
        summary=lambda _: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=merge_fn,
    )


def _offset_measure(
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
    value: ColumnOrName,
) -> WindowMeasure:
    return WindowMeasure(
        local=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        merge=F.coalesce,
    )


def row_position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return _cumulative_measure(F.sum, _null_safe_add, F.lit(1))


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row."""
    return _cumulative_measure(F.sum, _null_safe_add, value)


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum up to and including the current row."""
    return _cumulative_measure(F.max, F.greatest, value)


def running_min(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the minimum up to and including the current row."""
    return _cumulative_measure(F.min, F.least, value)


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum over preceding rows, excluding the current row."""
    return _cumulative_measure(F.max, F.greatest, value, _PRECEDING_FRAME)


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's value, or null for a group's first row.

    ``value`` must never be null; wrap nullable values in a struct.
    """
    return _offset_measure(F.lag, F.max_by, value)


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the next row's value, or null for a group's last row.

    ``value`` must never be null; wrap nullable values in a struct.
    """
    return _offset_measure(F.lead, F.min_by, value)


def group_aggregate(
    agg_fn: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowMeasure:
    """Return a measure that applies ``F.sum``, ``F.min`` or ``F.max`` over the entire group."""
    return WindowMeasure(
        local=lambda window: agg_fn(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda local, carried: F.coalesce(carried, local),
    )


def group_size() -> WindowMeasure:
    return group_aggregate(F.sum, F.lit(1))


class OrderedGroups:
    """Groups by ``keys``, ascending by ``order_by``, with slice boundaries sampled from ``df``.

    ``order_by`` should be unique within a group, since tied rows share a slice. Finding the
    boundaries reads these columns of ``df`` once, and scanning sliced groups reads the input
    twice, so expensive inputs should be materialized first.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._sort_key = F.struct(*keys, *order_by)
        self._cuts = self._find_cuts(df)
        self._cut_count = len(self._cuts["cuts"][0])

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to the DataFrame that was sampled, or one derived from it."""
        if not self._cut_count:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: m.local(group_window) for name, m in measures.items()}
            )

        sliced_df = self._sliced(df)
        slice_window = Window.partitionBy(F.hash(_SLICE_COLUMN), _SLICE_COLUMN).orderBy(
            *self._order
        )
        # Safe to broadcast: each boundary adds at most two rows, and the boundary count is capped.
        carried_df = F.broadcast(self._carried(sliced_df, measures))
        return (
            sliced_df.withColumns(
                {name: m.local(slice_window) for name, m in measures.items()}
            )
            .join(carried_df, _SLICE_COLUMN, "left")
            .withColumns(
                {
                    n: m.merge(F.col(n), F.col("_carried")[n])
                    for n, m in measures.items()
                }
            )
            .drop(_SLICE_COLUMN, "_carried")
        )

    def _carried(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the carry-over values for each slice in groups with multiple slices."""
        summaries_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
            *(m.summary(self._sort_key).alias(name) for name, m in measures.items())
        )
        group_keys = [F.col(_SLICE_COLUMN)[key] for key in self._keys]
        window = Window.partitionBy(*group_keys).orderBy(
            F.col(_SLICE_COLUMN)["_number"]
        )
        carried_cols = [
            m.carry(F.col(name), window).alias(name) for name, m in measures.items()
        ]
        num_slices = F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME))
        return (
            summaries_df.select(
                _SLICE_COLUMN, *carried_cols, num_slices.alias("_slices")
            )
            .filter("_slices > 1")
            .select(_SLICE_COLUMN, F.struct(*measures).alias("_carried"))
        )

    def _find_cuts(self, df: DataFrame) -> pa.Table:
        """Sample slice boundaries for large groups, as one row with a sorted, bounded array."""
        spark = df.sparkSession
        sample_hash = F.xxhash64("cut")
        sample_df = (
            df.select(self._sort_key.alias("cut"))
            .filter(F.pmod(sample_hash, F.lit(rows_per_slice(spark))) == 0)
            .orderBy(sample_hash)
            .limit(max_slices(spark))
        )
        # A group sampled only once is assumed to fit within the target slice size.
        return (
            sample_df.groupBy(*(F.col("cut")[key] for key in self._keys))
            .agg(F.collect_list("cut").alias("cuts"))
            .filter("size(cuts) > 1")
            .selectExpr("sort_array(flatten(collect_list(cuts))) AS cuts")
            .toArrow()
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID: its group keys and the number of boundaries at or before it.

        The binary search is unrolled into one projection per step, which keeps it in generated
        code. The ID is a single struct, so groups with null keys still match when joined on it.
        """
        boundaries = df.sparkSession.createDataFrame(self._cuts).scalar()
        slice_index = F.col("_number")
        df = df.withColumn("_number", F.lit(0))
        for bit in reversed(range(self._cut_count.bit_length())):
            at_or_after = (
                F.get(boundaries, slice_index + (1 << bit) - 1) <= self._sort_key
            )
            df = df.withColumn(
                "_number", slice_index + F.when(at_or_after, 1 << bit).otherwise(0)
            )
        return df.withColumn(_SLICE_COLUMN, F.struct(*self._keys, "_number")).drop(
            "_number"
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``."""
    return OrderedGroups(df, keys, order_by).scan(df, **measures)


def collapse_episodes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` into their first row (gaps and islands).

    Adds ``episode`` (1-based within the group), ``episode_rows``, ``is_last`` and ``ended_at``
    (the ``time_col`` value at the start of the next episode, or null for the last one).
    """
    groups = OrderedGroups(df, keys, order_by)
    current_state = F.struct(*state_cols)
    scanned_df = groups.scan(
        df, _row=row_position(), _rows=group_size(), _before=lag_value(current_state)
    )
    starts_df = scanned_df.filter(~current_state.eqNullSafe(F.col("_before")))
    episodes_df = groups.scan(
        starts_df, episode=row_position(), _next=lead_value(F.struct("_row", time_col))
    )
    end_row = F.coalesce("_next._row", F.col("_rows") + 1)
    return episodes_df.select(
        *df.columns,
        "episode",
        (end_row - F.col("_row")).alias("episode_rows"),
        F.col("_next").isNull().alias("is_last"),
        F.col("_next")[time_col].alias("ended_at"),
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group.

    For even counts, the two middle values are averaged. This avoids Spark's built-in exact
    percentile, which holds all of a group's distinct values in one task's memory.
    """
    ranked_df = scan(
        df, keys, [value_col, row_id], _row=row_position(), _rows=group_size()
    )
    middle_df = ranked_df.filter("2 * _row - _rows BETWEEN 0 AND 2")
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))
