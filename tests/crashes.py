"""Fault injection helpers that simulate cluster failures during lake writes."""

from __future__ import annotations

from collections.abc import Callable

from weirhouse.model.datasets import Table
from weirhouse.storage.lake import Lake


class Crash(Exception):
    pass


class WriteFailingLake(Lake):
    """A lake at the same root whose appends to the given table fail."""

    def __init__(self, lake: Lake, table: Table):
        super().__init__(lake.spark, lake.root)
        self._refused = table.name

    def append(self, table, df, **options):
        if table.name == self._refused:
            raise Crash(table.name)
        super().append(table, df, **options)


class SimulatedCrash(BaseException):
    """Simulated process termination, which bypasses a job's ``except Exception`` handlers."""


class CrashingLake(Lake):
    """A lake at the same root that crashes once before and once after writing to each target."""

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.root)
        self._died_at: set[tuple[str, str]] = set()

    def append(self, table, df, **options):
        self._die_once("before", table.name)
        super().append(table, df, **options)
        self._die_once("after", table.name)

    def land(self, area, batch, df):
        self._die_once("before", area.folder)
        super().land(area, batch, df)
        self._die_once("after", area.folder)

    def _die_once(self, *crash_point: str) -> None:
        if crash_point not in self._died_at:
            self._died_at.add(crash_point)
            raise SimulatedCrash(crash_point)


def run_with_restarts(lake: Lake, job: Callable[[Lake], object]) -> int:
    """Restart a job after each simulated crash until it completes; return the crash count."""
    crashing_lake, crash_count = CrashingLake(lake), 0
    while True:
        try:
            job(crashing_lake)
        except SimulatedCrash:
            crash_count += 1
        else:
            return crash_count
