"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is written to ``batch=N`` and committed by marking that folder finished, so a batch
replayed after a restart is either completed or skipped. Regardless of table size, always read
through ``read()``, which reflects every committed batch.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmmart.session import cached
from filmmart.sources.folders import (
    list_child_names,
    is_finished,
    mark_finished,
    read_text,
    get_size_in_bytes,
    write_text,
)
from filmmart.sources.tables import from_records

# For each bucket, the (batch ID, size in bytes) of its folders, oldest first.
Manifest = list[list[tuple[int, int]]]
_MANIFEST_FILE = "_CONTENTS.json"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table with one folder per batch."""

    spark: SparkSession
    root: str
    schema: StructType

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_finished(self.spark, self._folder(batch_id))

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return 1 + next(self._finished(), -1)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, matching columns by name. Usable with ``foreachBatch``."""
        if self._is_due(batch_id):
            df.to(self.schema).write.mode("overwrite").parquet(self._folder(batch_id))
            mark_finished(self.spark, self._folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._open(map(self._folder, self._finished(before)))

    def _is_due(self, batch_id: int) -> bool:
        if self.has(batch_id):
            return False
        if batch_id < self.next_batch_id():
            raise ValueError(
                f"batch {batch_id} comes after a later batch of {self.root}"
            )
        return True

    def _finished(self, before: int | None = None) -> Iterator[int]:
        """Return the committed batch IDs, newest first."""
        names = list_child_names(self.spark, self.root)
        ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        candidate_ids = (
            n for n in sorted(ids, reverse=True) if before is None or n < before
        )
        return filter(self.has, candidate_ids)

    def _open(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := list(folders)):
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"


@dataclass(frozen=True)
class KeyedTable(AppendOnlyTable):
    """A merge-on-read table that applies ``combine`` across batches, for upserts and aggregates.

    ``combine`` must preserve the schema, process each non-null ``key`` independently and be
    associative, e.g. "latest row per key" or "sum per key". Keys are hashed into a fixed number of
    ``buckets``, which defaults to the shuffle partition count of the first batch's session.

    A batch writes only to the buckets that contain its keys, and compacts their existing folders
    only if they are no larger than the data written since. This keeps the folder count per bucket
    low, and a row is rewritten only when its folder can double in size. Each batch records the
    active folders in its ``_CONTENTS.json`` manifest; folders that appear in neither of the last
    two manifests can be expired.
    """

    key: str
    combine: Callable[[DataFrame], DataFrame]
    buckets: int | None = None

    def add(self, df: DataFrame, batch_id: int) -> None:
        if not self._is_due(batch_id):
            return
        manifest = self._contents() or self._no_contents(df)
        paths_to_compact = []
        changes_df = self.combine(df.to(self.schema))
        if not any(map(_count_folders_to_compact, manifest)):
            self._commit(changes_df, manifest, batch_id)
            return
        with cached(changes_df):
            for bucket in self._buckets_of(changes_df, manifest):
                for _ in range(_count_folders_to_compact(manifest[bucket])):
                    paths_to_compact.append(
                        self._part(manifest[bucket].pop()[0], bucket)
                    )
            self._commit(
                self.combine(changes_df.unionByName(self._open(paths_to_compact))),
                manifest,
                batch_id,
            )

    def replace(self, keys: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Commit a batch in which ``df`` replaces all rows :meth:`holding` returns for ``keys``."""
        if self._is_due(batch_id):
            manifest = self._contents()
            for bucket in self._buckets_of(keys, manifest):
                manifest[bucket] = []
            combined_df = self.combine(df.to(self.schema))
            self._commit(combined_df, manifest or self._no_contents(df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, combining only the keys updated since their bucket's oldest folder."""
        bucket_paths = self._parts(self._contents(before))
        base_df = self._open(paths[0] for paths in bucket_paths if paths)
        if not (delta_paths := [path for paths in bucket_paths for path in paths[1:]]):
            return base_df
        delta_df = self._open(delta_paths)
        changed_df, unchanged_df = (
            base_df.join(delta_df, self.key, how) for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(
            self.combine(changed_df.unionByName(delta_df))
        ).select(self.schema.names)

    def holding(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read all rows in the buckets that ``keys`` hash to, without applying ``combine``."""
        manifest = self._contents(before)
        paths = self._parts(manifest)
        return self._open(
            p for bucket in self._buckets_of(keys, manifest) for p in paths[bucket]
        )

    def _commit(self, df: DataFrame, manifest: Manifest, batch_id: int) -> None:
        folder = self._folder(batch_id)
        bucketed_df = df.withColumn("bucket", self._bucket(manifest))
        bucketed_df.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        for name in list_child_names(self.spark, folder):
            if name.startswith("bucket="):
                size = get_size_in_bytes(self.spark, f"{folder}/{name}")
                manifest[int(name.removeprefix("bucket="))].append((batch_id, size))
        write_text(self.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))
        mark_finished(self.spark, folder)

    def _contents(self, before: int | None = None) -> Manifest:
        if (latest_id := next(self._finished(before), None)) is None:
            return []
        return json.loads(
            read_text(self.spark, f"{self._folder(latest_id)}/{_MANIFEST_FILE}")
        )

    def _no_contents(self, df: DataFrame) -> Manifest:
        num_buckets = self.buckets or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return [[] for _ in range(num_buckets)]

    def _bucket(self, manifest: Manifest) -> Column:
        """Bucket keys like Spark's hash partitioning, so each post-shuffle task writes one bucket."""
        return F.pmod(F.hash(self.key), len(manifest))

    def _buckets_of(self, keys: DataFrame, manifest: Manifest) -> list[int]:
        if not any(manifest):
            return []
        return keys.agg(F.collect_set(self._bucket(manifest))).first()[0]

    def _parts(self, manifest: Manifest) -> list[list[str]]:
        return [
            [self._part(n, bucket) for n, _ in entries]
            for bucket, entries in enumerate(manifest)
        ]

    def _part(self, batch_id: int, bucket: int) -> str:
        return f"{self._folder(batch_id)}/bucket={bucket}"


def _count_folders_to_compact(entries: list[tuple[int, int]]) -> int:
    """Return how many of a bucket's newest folders to compact.

    Compaction extends back to the oldest folder that is no larger than all newer ones combined.
    """
    sizes = [size for _, size in reversed(entries)]
    newer_totals = accumulate(sizes, initial=0)
    return max(
        (
            n
            for n, (size, total) in enumerate(zip(sizes, newer_totals), 1)
            if size <= total
        ),
        default=0,
    )
