"""Tests for on-disk lake tables and landing areas."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from tests.builders import make_df
from tests.compare import get_query_plan, collect_sorted_rows
from tests.crashes import Crash
from weirhouse.model.datasets import LandingArea, Table, to_ddl
from weirhouse.session import run_concurrently
from weirhouse.storage import segments
from weirhouse.storage.lake import Lake

COLUMNS = {"tenant": "string", "id": "int", "version": "int"}
TABLE = Table(
    "things", COLUMNS, key=("id",), version=("version",), partition_by=("tenant",)
)
AREA = LandingArea("things", COLUMNS, ("tenant",))


def die(*_):
    raise Crash


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, to_ddl(COLUMNS), rows)


def test_unwritten_table_is_empty(lake):
    assert lake.latest(TABLE).dtypes == list(COLUMNS.items())
    assert lake.latest(TABLE).isEmpty() and not lake.exists()


def test_latest_returns_highest_version_across_partitions(lake, things):
    lake.append(TABLE, things(("007", 1, 2), ("007", 2, None)))
    lake.append(TABLE, things(("a/b=c", 1, 1), ("a/b=c", 2, 0)))
    assert collect_sorted_rows(lake.latest(TABLE)) == [("007", 1, 2), ("a/b=c", 2, 0)]


def test_concurrent_appends_all_commit(spark, lake, things):
    run_concurrently(
        spark, [partial(lake.append, TABLE, things(("a", n, 1))) for n in range(12)]
    )
    assert lake.latest(TABLE).count() == 12


def test_failed_append_commits_no_rows(lake, things, monkeypatch):
    lake.append(TABLE, things(("a", 1, 1)))
    monkeypatch.setattr(lake._files, "rename", die)
    with pytest.raises(Crash):
        lake.append(TABLE, things(("a", 2, 1)))
    assert collect_sorted_rows(lake.versions(TABLE), "id") == [(1,)]


def test_insert_new_skips_existing_keys_and_prunes_partitions(lake, things):
    lake.insert_new(TABLE, things(("a", 1, 1), (None, 2, 1), ("b", 3, 1)))
    incoming_df = things(("a", 1, 2), (None, 2, 2), ("a", 4, 2))
    lake.insert_new(TABLE, incoming_df)
    assert collect_sorted_rows(lake.versions(TABLE), "id", "version") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert collect_sorted_rows(lake.versions_near(TABLE, incoming_df), "id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert not any(
        "tenant=b" in file
        for file in lake.versions_near(TABLE, incoming_df).inputFiles()
    )
    assert "PartitionFilters" in get_query_plan(lake.versions_near(TABLE, incoming_df))


def test_tidy_merges_segments_without_data_loss_and_deletes_only_own_segments(
    lake, things, monkeypatch
):
    monkeypatch.setattr(segments, "MERGE_FOLDERS", 3)
    Lake(lake.spark, lake.root).append(TABLE, things(("a/b}", 0, 0)))
    (other_writer_segment,) = Path(lake.folder(TABLE)).iterdir()
    for version in range(1, 10):
        lake.append(TABLE, things(("a/b}", 0, version)))
        before_df = lake.versions(TABLE)
        lake.tidy()
        after_df = lake.versions_near(TABLE, before_df)
        assert after_df.count() == before_df.count() == version + 1
        assert len(after_df.inputFiles()) < 3

    monkeypatch.setattr(segments, "GRACE_SECONDS", 0)
    lake.append(TABLE, things())
    lake.tidy()
    assert (
        other_writer_segment.exists()
        and len(list(other_writer_segment.parent.iterdir())) <= 5
    )
    assert Lake(lake.spark, lake.root).versions(TABLE).count() == 10


def test_only_one_concurrent_segment_merge_takes_effect(lake, things, monkeypatch):
    monkeypatch.setattr(segments, "MERGE_FOLDERS", 2)
    other_lake = Lake(lake.spark, lake.root)
    original_write = lake._files.write
    for record_id, writer in enumerate([lake, other_lake]):
        writer.append(TABLE, things(("a", record_id, 1)))
    monkeypatch.setattr(
        lake._files, "write", lambda *args: (other_lake.tidy(), original_write(*args))
    )
    lake.tidy()
    assert collect_sorted_rows(lake.versions(TABLE), "id") == [(0,), (1,)]
    assert len(lake.versions(TABLE).inputFiles()) == 1


def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    lake, things, monkeypatch
):
    lake.append(TABLE, things(("a", 1, 1), ("b", 1, 2), ("a", 2, 1), ("a", 2, 1)))
    before_df = lake.versions(TABLE)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(lake._files, "touch", die)
        lake.compact(TABLE)
    assert lake.versions(TABLE).count() == 4

    lake.append(TABLE, things(("a", 3, 1)))
    for _ in range(2):
        lake.compact(TABLE)
        assert collect_sorted_rows(lake.versions(TABLE)) == [
            ("a", 2, 1),
            ("a", 3, 1),
            ("b", 1, 2),
        ]
    assert before_df.count() == 4


def test_compaction_aborts_on_concurrent_append(lake, things):
    class ConcurrentAppendLake(Lake):
        def versions(self, table):
            snapshot_df = super().versions(table)
            lake.append(table, things(("a", 2, 1)))
            return snapshot_df

    lake.append(TABLE, things(("a", 1, 1)))
    with pytest.raises(RuntimeError, match="during compaction"):
        ConcurrentAppendLake(lake.spark, lake.root).compact(TABLE)
    assert collect_sorted_rows(lake.latest(TABLE), "id") == [(1,), (2,)]


def test_batch_overwrites_only_its_own_landed_files(lake, things):
    lake.land(AREA, "one", things(("a", 1, 1), ("b", 2, 1)))
    lake.land(AREA, "two", things(("a", 3, 1), ("b", 4, 1)))
    lake.land(AREA, "one", things(("a", 5, 1)))
    lake.land_partitions(AREA, "two", things(("a", 6, 1)))
    assert collect_sorted_rows(lake.landed(AREA, "one"), "id") == [(5,)]
    assert collect_sorted_rows(lake.landed(AREA, "two"), "id") == [(4,), (6,)]
