"""Parquet sinks that can be interrupted at any point without losing or duplicating rows.

Each batch attempt writes a new folder, then commits a versioned manifest listing the folders that
make up the table. Only the latest manifest defines the table, so readers never see a partial batch
or list obsolete folders. Nothing is overwritten, and a batch that Structured Streaming replays
after a restart supersedes its earlier attempt.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymap.session import create_small_dataframe
from tallymap.storage import exists, matching_paths, publish_text, read_text

_UNPARTITIONED = ""

# Maps each partition to the folders that contain its rows, oldest first.
Parts = dict[str, list[str]]


class _Manifest(NamedTuple):
    version: int
    batch_id: int
    parts: Parts
    version_before: int


@dataclass(frozen=True)
class BatchFolders(ABC):
    """A table of committed batches under ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str

    def next_batch_id(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if nothing has been committed."""
        return self._manifest().batch_id + 1

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a new batch, or a replay of the latest one."""
        latest = self._manifest()
        folder = f"batch-{batch_id:012d}-{uuid.uuid4().hex}"
        previous = latest if latest.batch_id < batch_id else self._manifest(batch_id)
        parts = self._store(self._in_order(rows), folder, previous.parts)
        manifest = _Manifest(latest.version + 1, batch_id, parts, previous.version)
        publish_text(
            self.spark, self._path_of(manifest.version), json.dumps(manifest._asdict())
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self._read(self._manifest(before).parts)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted batch folders for a retention job to delete between runs.

        The table state before the latest batch is retained because that batch may be replayed.
        """
        latest = self._manifest()
        snapshots = latest.parts, self._manifest(latest.batch_id).parts
        referenced = {
            folder
            for parts in snapshots
            for folders in parts.values()
            for folder in folders
        }
        batch_folders = matching_paths(self.spark, self.path, "batch-*")
        return [
            folder
            for folder in batch_folders
            if folder.rsplit("/", 1)[1] not in referenced
        ]

    @abstractmethod
    def _store(self, rows: DataFrame, folder: str, before: Parts) -> Parts:
        """Write the rows to a new folder and return the updated partition-to-folders mapping."""

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.select(StructType.fromDDL(self.schema).names)

    def _read(self, parts: Parts) -> DataFrame:
        return (
            self._scan(parts)
            if parts
            else create_small_dataframe(self.spark, [], self.schema)
        )

    def _scan(self, parts: Parts) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in parts[_UNPARTITIONED])
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self, before: int | None = None) -> _Manifest:
        """Load the latest manifest, found by binary search, or the last one before a batch ID."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._path_of(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        while version:
            manifest = _Manifest(
                **json.loads(read_text(self.spark, self._path_of(version)))
            )
            if before is None or manifest.batch_id < before:
                return manifest
            version = manifest.version_before
        return _Manifest(0, -1, {}, 0)

    def _path_of(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}.json"


class AppendOnlyTable(BatchFolders):
    """A table where each batch appends rows."""

    def _store(self, rows: DataFrame, folder: str, before: Parts) -> Parts:
        rows.write.parquet(f"{self.path}/{folder}")
        return {_UNPARTITIONED: [*before.get(_UNPARTITIONED, ()), folder]}


class SnapshotTable(BatchFolders):
    """A table that is fully replaced by each batch."""

    def _store(self, rows: DataFrame, folder: str, before: Parts) -> Parts:
        rows.write.parquet(f"{self.path}/{folder}")
        return {_UNPARTITIONED: [folder]}


@dataclass(frozen=True)
class PartitionedTable(BatchFolders):
    """A table with dynamic partition overwrite: a batch replaces only the partitions it contains.

    ``column`` must contain non-null dates or integers. Rows are shuffled to limit the number of
    files per partition. Disable ``rebalance`` if each task already holds few table partitions.
    """

    column: str
    rebalance: bool = field(default=True, kw_only=True)

    def partitions(self) -> DataFrame:
        """Return the ``column`` value of each non-empty partition, using only the manifest."""
        values = (
            [name.removeprefix(f"{self.column}=")] for name in self._manifest().parts
        )
        values_df = create_small_dataframe(self.spark, values, "name string").coalesce(
            1
        )
        data_type = StructType.fromDDL(self.schema)[self.column].dataType
        return values_df.select(values_df["name"].cast(data_type).alias(self.column))

    def read_partitions(
        self, values: Collection, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but pruned to the given partitions. No other files are listed."""
        parts = self._manifest(before).parts
        names = {f"{self.column}={value}" for value in values}
        return self._read(
            {name: folders for name, folders in parts.items() if name in names}
        )

    def _store(self, rows: DataFrame, folder: str, before: Parts) -> Parts:
        return before | {
            name: [folder] for name in self._write_partitions(rows, folder)
        }

    def _write_partitions(self, rows: DataFrame, folder: str) -> list[str]:
        path = f"{self.path}/{folder}"
        output_df = rows.hint("rebalance", self.column) if self.rebalance else rows
        output_df.write.partitionBy(self.column).parquet(path)
        partition_paths = matching_paths(self.spark, path, f"{self.column}=*")
        return [partition_path.rsplit("/", 1)[1] for partition_path in partition_paths]

    def _scan(self, parts: Parts) -> DataFrame:
        paths_by_folder: dict[str, list[str]] = {}
        for name, folders in parts.items():
            for path in (f"{self.path}/{folder}" for folder in folders):
                paths_by_folder.setdefault(path, []).append(f"{path}/{name}")
        scans = (
            self.spark.read.schema(self.schema)
            .option("basePath", path)
            .parquet(*partition_paths)
            for path, partition_paths in paths_by_folder.items()
        )
        return self._in_order(reduce(DataFrame.union, scans))


@dataclass(frozen=True)
class PartitionedAppendTable(PartitionedTable):
    """A partitioned table where each batch appends rows.

    A partition that spans more than ``max_folders`` folders is compacted into one.
    """

    max_folders: int = 8

    def _store(self, rows: DataFrame, folder: str, before: Parts) -> Parts:
        written_partitions = self._write_partitions(rows, folder)
        updated = {name: [*before.get(name, ()), folder] for name in written_partitions}
        if to_compact := {
            name: folders
            for name, folders in updated.items()
            if len(folders) > self.max_folders
        }:
            updated = super()._store(
                self._scan(to_compact), f"{folder}-compacted", updated
            )
        return before | updated
