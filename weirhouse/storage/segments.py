"""The segment directories that make up one generation of a table.

    write=w<id>/    one append
    write=m<n>/     the n-th merge of small segments, which are listed in its _replaces manifest

A segment is written to a hidden staging directory and then renamed, so the commit is atomic on any
file system with atomic renames. This also makes a merge safe with concurrent readers and writers:
the same rename publishes the merged segment and supersedes its inputs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrameWriter

from weirhouse.storage.filesystem import FileSystem

MERGE_FOLDERS = 8
"""Number of segments in one size class that triggers a merge."""
GRACE_SECONDS = 900
"""How long a replaced segment is retained for queries that have already listed it."""

_SIZE_CLASSES = (0, 8 << 20, 512 << 20)
_APPENDED, _MERGED = "write=w", "write=m"


class SegmentStore:
    def __init__(self, files: FileSystem, folder: str):
        self.folder = folder
        self._files = files
        self._size = cache(lambda name: files.size(f"{folder}/{name}"))
        self._own: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def live(self) -> list[str]:
        """Return the names of the committed segments that have not been replaced."""
        return self._listed()[0]

    def add(self, writer: DataFrameWriter) -> None:
        self._publish(writer, f"{_APPENDED}{uuid.uuid4().hex}")

    def merge_small(self, build_writer: Callable[[list[str]], DataFrameWriter]) -> None:
        """Run size-tiered compaction so that read cost does not grow with the age of a stream.

        Only replaced segments written by this instance are deleted; others are just no longer read.
        """
        live, replaced = self._listed()
        for min_size, max_size in pairwise(
            _SIZE_CLASSES if len(live) >= MERGE_FOLDERS else ()
        ):
            candidates = [
                name for name in live if min_size <= self._size(name) < max_size
            ]
            if len(candidates) >= MERGE_FOLDERS:
                merge_ids = [
                    int(n.removeprefix(_MERGED)) for n in live if n.startswith(_MERGED)
                ]
                # Only one of two concurrent merges can claim the next sequence number.
                name = f"{_MERGED}{max(merge_ids, default=0) + 1:09d}"
                self._publish(
                    build_writer(candidates), name, "\n".join([*candidates, *replaced])
                )
                break
        now = time.monotonic()
        for name in replaced & self._own:
            if now - self._replaced_at.setdefault(name, now) >= GRACE_SECONDS:
                self._files.remove(f"{self.folder}/{name}")
                self._own.remove(name)
                del self._replaced_at[name]

    def _listed(self) -> tuple[list[str], set[str]]:
        """Return the live and replaced segments. The latest manifest lists all replaced ones."""
        names = {
            name for name in self._files.names(self.folder) if name.startswith("write=")
        }
        latest_merge = max(
            (name for name in names if name.startswith(_MERGED)), default=None
        )
        replaced = (
            self._files.read(f"{self.folder}/{latest_merge}/_replaces").split()
            if latest_merge
            else ()
        )
        return sorted(names.difference(replaced)), names.intersection(replaced)

    def _publish(self, writer: DataFrameWriter, name: str, manifest: str = "") -> None:
        staging_name = f"_{uuid.uuid4().hex}"
        staging_path = f"{self.folder}/{staging_name}"
        target_path = f"{self.folder}/{name}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(staging_path)
        if manifest:
            self._files.write(f"{staging_path}/_replaces", manifest)
        self._files.rename(staging_path, target_path)
        # A merge that loses the race is moved inside the winner's directory, where it stays hidden.
        if manifest and self._files.exists(f"{target_path}/{staging_name}"):
            self._files.remove(f"{target_path}/{staging_name}")
        else:
            self._own.add(name)
