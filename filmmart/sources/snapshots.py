"""Atomically replace a set of tables on plain file storage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from filmmart.sources.folders import (
    list_child_names,
    create_marker,
    is_finished,
    mark_finished,
)

_SNAPSHOT_PATTERN = re.compile(r"snapshot-(\d+)")


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshot folders under ``root``. Readers use the latest committed snapshot.

    A failed write leaves an uncommitted folder that readers ignore, and each reader sees the
    snapshot it opened for as long as it runs. Snapshots are never overwritten or deleted.
    """

    spark: SparkSession
    root: str

    def current(self) -> str | None:
        """Return the latest committed snapshot folder, or None if nothing has been published."""
        folders = (self._folder(version) for version in reversed(self._numbers()))
        return next(
            (folder for folder in folders if is_finished(self.spark, folder)), None
        )

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new snapshot folder to write to, and commit it if the block succeeds."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        create_marker(self.spark, f"{folder}/_CLAIMED")
        yield folder
        mark_finished(self.spark, folder)

    def _numbers(self) -> list[int]:
        matches = map(
            _SNAPSHOT_PATTERN.fullmatch, list_child_names(self.spark, self.root)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _folder(self, version: int) -> str:
        return f"{self.root}/snapshot-{version:06d}"
