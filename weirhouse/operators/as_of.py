"""As-of joins: point-in-time lookups by key at each row's timestamp.

Rows and events are unioned into one timeline per key and scanned once, so the cost is that of a
sort even when a key is heavily skewed on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.ordered import WindowMeasure, running_max, running_min, scan
from weirhouse.operators.shape import union_all


def _scan_timeline(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    backwards: bool,
    **measures: WindowMeasure,
) -> DataFrame:
    """Compute the measures for each row over the combined timeline of rows and events.

    Events sort before rows with the same timestamp. ``backwards`` reverses the entire ordering.
    """
    direction = -1 if backwards else 1
    sort_time = F.unix_micros(time) * direction

    def with_sort_columns(side_df: DataFrame, side: int, *id_cols: str) -> DataFrame:
        columns = {
            "_at": sort_time,
            "_side": F.lit(side * direction),
            "_tie": F.xxhash64(*id_cols),
        }
        return side_df.withColumns(columns)

    timeline_df = union_all(
        [with_sort_columns(df, 1, row_id), with_sort_columns(events_df, 0, "_value")]
    )
    scanned_df = scan(timeline_df, keys, ["_at", "_side", "_tie"], **measures)
    return scanned_df.filter("_side != 0").select(*df.columns, *measures)


def with_max_as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` among the key's events at or before each row's ``time``.

    ``events_df`` must contain the keys, ``time`` and ``value_col``. To get the latest event, make
    ``value_col`` a struct whose leading fields define the event order.
    """
    values_df = events_df.select(*keys, time, F.col(value_col).alias("_value"))
    measure = {value_col: running_max("_value")}
    return _scan_timeline(df, values_df, keys, time, row_id, backwards=False, **measure)


def with_next_event_time(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``time`` of the key's first event strictly after each row."""
    event_times_df = events_df.select(*keys, time, F.col(time).alias("_value"))
    measure = {output_col: running_min("_value")}
    return _scan_timeline(
        df, event_times_df, keys, time, row_id, backwards=True, **measure
    )
