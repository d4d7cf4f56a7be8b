"""Versioned Parquet tables under one location, with atomic multi-table commits.

A job never overwrites its input. It writes new directories and then publishes a numbered JSON manifest that
lists the directories of every table. Readers use the latest manifest, so they see all of a job's changes or none,
and an interrupted job can safely be rerun. Each location supports one writer at a time.

Small changes to a large table are written as a *patch*, which is merged on read until the table is compacted.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunetable.operators.joins import union_all
from tunetable.operators.ordering import first_per_group
from tunetable.session import configure
from tunetable.sources.files import HadoopFileSystem
from tunetable.sources.schemas import Table
from tunetable.sources.tables import Catalog, empty_table

# Maximum number of appended directories in a partition before `Store.compact` rewrites it.
MAX_FOLDERS = 32

# Patches are merged into the base table once they exceed both this size and this fraction of the table's size.
MAX_PATCH_BYTES = 8 * 2**20
MAX_PATCH_RATIO = 0.1

# The batch IDs applied to a table, per source, as sorted inclusive (start, end) ranges.
Progress = Mapping[str, Iterable[tuple[int, int]]]


def _partition_value(folder: str) -> str:
    """Return a directory's partition value, or an empty string for an unpartitioned table."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return "" if column == "load" else value


class Store:
    """The latest published snapshot of the tables at `location`. Changes stay local to this object until `publish`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = str(location).rstrip("/")
        self._files = HadoopFileSystem(spark, self.location)
        latest_version = self._newest_version()
        self._open(
            self._files.read(self._version_path(latest_version))
            if latest_version
            else "{}"
        )

    def _version_path(self, version: int) -> str:
        return f"{self.location}/_versions/{version:012d}.json"

    def _newest_version(self) -> int:
        """Return the latest version. Versions are consecutive from 1, so binary search avoids listing them all."""
        upper_bound = 1
        while self._files.exists(self._version_path(upper_bound)):
            upper_bound *= 2
        versions = range(1, upper_bound)
        return bisect_left(
            versions,
            True,
            upper_bound // 2,
            key=lambda n: not self._files.exists(self._version_path(n)),
        )

    def _open(self, manifest_json: str) -> None:
        self._version_file, manifest = manifest_json, json.loads(manifest_json)
        self.version: int = manifest.get("version", 0)
        self._progress: dict[str, dict[str, list | int]] = manifest.get("progress", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._adopted: dict[str, list[str]] = manifest.get("adopted", {})
        self._patches: dict[str, list[str]] = manifest.get("patches", {})

    @property
    def catalog(self) -> Catalog:
        """The catalog tables of this store."""
        return Catalog(self.read)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or adopted, even if it is empty."""
        return table.name in self._folders or table.name in self._adopted

    def progress(self, table: Table) -> dict[str, list[tuple[int, int]]]:
        """Return the applied batch ranges per source. A single ID `n` (legacy format) means batches 0 through `n`."""
        applied = self._progress.get(table.name, {})
        return {
            source: [(0, ranges)] if isinstance(ranges, int) else list(ranges)
            for source, ranges in applied.items()
        }

    def has_applied(self, table: Table, source: str, batch_id: int) -> bool:
        """Return whether this specific batch from `source` has been applied to the table."""
        return any(
            start <= batch_id <= end
            for start, end in self.progress(table).get(source, [])
        )

    def mark_applied(self, table: Table, source: str, batch_id: int) -> None:
        """Record a batch as applied. The record is published atomically with the table's changes."""
        self.add_progress(table, {source: [(batch_id, batch_id)]})

    def add_progress(self, table: Table, progress: Progress) -> None:
        """Record batch ranges as applied, merging overlapping and adjacent ranges."""
        applied = self.progress(table)
        for source, ranges in progress.items():
            merged: list[tuple[int, int]] = []
            for start, end in sorted(map(tuple, [*applied.get(source, []), *ranges])):
                if merged and start <= merged[-1][1] + 1:
                    merged[-1] = merged[-1][0], max(merged[-1][1], end)
                else:
                    merged.append((start, end))
            applied[source] = merged
        self._progress[table.name] = applied

    def partitions(self, table: Table) -> Counter[str]:
        """Return the number of directories in each partition of a table."""
        return Counter(map(_partition_value, self._folders.get(table.name, [])))

    def paths(self, table: Table) -> list[str]:
        """Return a table's data files or directories, excluding patches."""
        managed_paths = [
            f"{self.location}/{table.name}/{folder}"
            for folder in self._folders.get(table.name, [])
        ]
        return self._adopted.get(table.name, managed_paths)

    def patch_paths(self, table: Table) -> list[str]:
        """Return a table's patch directories, oldest first."""
        return [
            f"{self.location}/{table.name}/{folder}"
            for folder in self._patches.get(table.name, [])
        ]

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, or selected partitions, with patches applied. A table that was never written is empty."""
        paths, partition_filter = self.paths(table), F.lit(True)
        if partitions is not None and table.partition:
            partition_values = set(map(str, partitions))
            paths = [
                path for path in paths if _partition_value(path) in partition_values
            ]
            partition_filter = (
                F.col(table.partition).cast("string").isin(partition_values)
            )
        base_df = self._scan(table, paths)
        if not self.patch_paths(table):
            return base_df
        patches_df = self.read_patches(table)
        upserts_df = patches_df.filter(partition_filter & ~F.col("deleted")).drop(
            "deleted"
        )
        return upserts_df.unionByName(
            base_df.join(patches_df, list(table.key), "left_anti")
        )

    def read_patches(self, table: Table) -> DataFrame:
        """Return the latest patch row per key, in the schema `patch` accepts. Requires at least one patch."""
        reader = self.spark.read.schema(table.plus(deleted="boolean").ddl)
        patch_dfs = [reader.parquet(path) for path in reversed(self.patch_paths(table))]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        combined_df = union_all(
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(patch_dfs)
        )
        return first_per_group(combined_df, table.key, ["_age"]).drop("_age")

    def unused_folders(self) -> list[str]:
        """List directories from earlier versions or interrupted jobs that this version does not reference.

        They are not deleted because a reader of an earlier version or an active writer may still need them.
        """
        unused = []
        for name in self._folders | self._patches:
            folders = self._folders.get(name, []) + self._patches.get(name, [])
            referenced_loads = {folder.partition("/")[0] for folder in folders}
            for load in self._files.names(f"{self.location}/{name}/load=*"):
                if load not in referenced_loads:
                    unused.append(f"{name}/{load}")
                    continue
                partition_dirs = [
                    f"{load}/{part}"
                    for part in self._files.names(f"{self.location}/{name}/{load}/*=*")
                ]
                unused += [
                    f"{name}/{part}" for part in partition_dirs if part not in folders
                ]
        return [f"{self.location}/{folder}" for folder in unused]

    def adopt(self, table: Table, paths: Iterable[str]) -> None:
        """Register external Parquet files as an unpartitioned table. The files are not copied or modified."""
        self.clear(table)
        self._adopted[table.name] = list(paths)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        folders = self._write(table, df)
        self.clear(table)
        self._folders[table.name] = folders

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._folders[table.name] = []
        self._adopted.pop(table.name, None)
        self._patches.pop(table.name, None)

    def patch(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key, or delete them where the optional `deleted` column is true.

        Only the changed rows are written until the patches are large enough to merge into the base table.
        """
        df = df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))
        if not self.paths(table):
            self.replace(table, df.filter("NOT deleted"))
            return
        patch_table = dataclasses.replace(table.plus(deleted="boolean"), partition=None)
        observation = Observation()
        folders = self._write(
            patch_table, df.observe(observation, F.count("*").alias("rows"))
        )
        if not observation.get["rows"]:
            return
        self._patches[table.name] = self._patches.get(table.name, []) + folders
        patch_bytes = self._size(self.patch_paths(table))
        if (
            patch_bytes > MAX_PATCH_BYTES
            and patch_bytes > MAX_PATCH_RATIO * self._size(self.paths(table))
        ):
            self.replace(table, self.read(table))
        elif len(self._patches[table.name]) > MAX_FOLDERS:
            self._patches[table.name] = self._write(
                patch_table, self.read_patches(table)
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table without rewriting existing files."""
        self.replace_partitions(table, [], df)

    def replace_partitions(
        self, table: Table, partitions: Iterable[object], df: DataFrame
    ) -> None:
        """Drop the given partitions of a table and append `df`."""
        if table.name in self._adopted or table.name in self._patches:
            raise ValueError(
                f"{table.name} is adopted or patched, so it can only be patched or replaced as a whole"
            )
        dropped = set(map(str, partitions))
        retained = [
            folder
            for folder in self._folders.get(table.name, [])
            if _partition_value(folder) not in dropped
        ]
        self._folders[table.name] = retained + self._write(table, df)

    def compact(
        self, table: Table, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact partitions with more than `MAX_FOLDERS` directories, applying `merge_fn` if provided.

        The oldest directories are skipped while each is larger than all newer ones combined, so the cost scales
        with the appended data rather than the table size.
        """
        paths_to_compact = []
        for partition, folder_count in self.partitions(table).items():
            if folder_count > MAX_FOLDERS:
                paths = [
                    path
                    for path in self.paths(table)
                    if _partition_value(path) == partition
                ]
                sizes = [self._size([path]) for path in paths]
                while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
                    del sizes[0], paths[0]
                paths_to_compact += paths
        if paths_to_compact:
            df = self._scan(table, paths_to_compact)
            retained = [
                folder
                for folder, path in zip(self._folders[table.name], self.paths(table))
                if path not in paths_to_compact
            ]
            self._folders[table.name] = retained + self._write(
                table, df if merge_fn is None else merge_fn(df)
            )

    def publish(self) -> None:
        """Commit all changes as a new version, visible to readers that open the location afterwards."""
        manifest = {
            "version": self.version + 1,
            "progress": self._progress,
            "folders": self._folders,
            "adopted": self._adopted,
            "patches": self._patches,
        }
        self._files.create(self._version_path(self.version + 1), json.dumps(manifest))
        self._open(json.dumps(manifest))

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Publish when the context exits. On failure, roll back all unpublished changes so the caller can retry."""
        try:
            yield
            self.publish()
        finally:
            self._open(self._version_file)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table)
        options = (
            {"basePath": f"{self.location}/{table.name}"} if table.partition else {}
        )
        return (
            self.spark.read.schema(table.ddl)
            .options(**options)
            .parquet(*paths)
            .selectExpr(*table.columns)
        )

    def _size(self, paths: Iterable[str]) -> int:
        return sum(HadoopFileSystem(self.spark, path).size(path) for path in paths)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        df = df.select(*table.columns)
        folder = f"load=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.location}/{table.name}/{folder}"
        sort_cols = table.order or table.key
        if table.partition is None:
            (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.parquet(
                path, compression=table.compression
            )
            return [folder]
        # Rebalance so that small partitions are written as one file and large ones are split across tasks.
        rebalanced_df = df.hint("rebalance", table.partition).sortWithinPartitions(
            table.partition, *sort_cols
        )
        rebalanced_df.write.partitionBy(table.partition).parquet(
            path, compression=table.compression
        )
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{path}/{table.partition}=*")
        ]
