"""Atomic multi-table commits over plain Parquet folders.

Replication must update a replica, its dead letters and its progress atomically. Every write
therefore goes to a new folder, and a small manifest, written last, lists each table's folders.
Readers use the latest manifest, so an interrupted job leaves the previous state visible and
previously read DataFrames remain valid. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import itertools
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.types import BOOLEAN, STRING
from rowrelay.sources.files import Folder, estimate_size_bytes, count_input_files

DELETED = "_deleted"

# Progress key that records the version at which the store was last reset.
STARTED_AT = "started_at"

# ``Transaction.tidy`` compacts a table's most recent folders once it has more than this many.
MAX_FOLDERS = 16

# Below this size, there are too few Parquet pages for data skipping to help.
MIN_CLUSTERED_BYTES = 2 << 20

# Target output size per task when writing multiple copies, since each task sorts all its copies.
_COPY_BYTES_PER_TASK = 16 << 20
_MAX_COPY_TASKS = 4096

_COMMIT_COLUMN = "_commit"


class _ManifestEntry(TypedDict):
    """A table's manifest entry: base ``folders``, plus ``patches`` merged by key on read."""

    schema: dict[str, Any]
    partition_by: list[str]
    key: list[str]
    folders: list[str]
    patches: list[str]


class Snapshot:
    """A view of a store's tables and job ``progress`` as of one commit."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.version: int = manifest["version"]
        self.progress: dict[str, Any] = manifest["progress"]
        self._tables: dict[str, _ManifestEntry] = manifest["tables"]

    def has(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first, relative to the store root."""
        entry = self._tables.get(table)
        return entry["folders"] + entry["patches"] if entry else []

    def read(self, table: str, skip: Collection[str] = ()) -> DataFrame:
        """Read the table with all patches applied, excluding the base folders in ``skip``."""
        if table not in self._tables:
            raise LookupError(f"{self.root} has no committed table {table!r}")
        entry = self._tables[table]
        folders = [name for name in entry["folders"] if name not in skip]
        base_df = self._scan(entry, folders).drop(_COMMIT_COLUMN)
        if not entry["patches"]:
            return base_df
        upserts_df = (
            self._newest(entry, entry["patches"]).where(f"NOT {DELETED}").drop(DELETED)
        )
        if skip and not folders:
            return upserts_df
        patched_keys_df = self._scan(entry, entry["patches"]).select(*entry["key"])
        return upserts_df.unionByName(
            base_df.join(patched_keys_df, entry["key"], "left_anti")
        )

    def read_narrowed(
        self, table: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the table in a single scan, applying ``key_filter`` before merging patches."""
        if not self.has(table) or not self._tables[table]["patches"]:
            return key_filter(self.read(table))
        entry = self._tables[table]
        versions_df = key_filter(
            self._scan(entry, self.folders(table), with_deletions=True)
        )
        # Only patches have the DELETED column. All base rows tie as the oldest version of a key.
        patch_commit = expr(f"IF({DELETED} IS NULL, NULL, {_COMMIT_COLUMN})")
        rank = F.rank().over(
            Window.partitionBy(*entry["key"]).orderBy(patch_commit.desc())
        )
        latest_df = versions_df.withColumn("_age", rank).where(
            f"_age = 1 AND {DELETED} IS NOT TRUE"
        )
        return latest_df.drop("_age", _COMMIT_COLUMN, DELETED)

    def appended_since(self, table: str, version: int) -> DataFrame | None:
        """Return the rows added to an append-only table after ``version``, if any."""
        new_folders = [
            name
            for name in self.folders(table)
            if name >= _folder_prefix(table, version + 1)
        ]
        return (
            self._scan(self._tables[table], new_folders).drop(_COMMIT_COLUMN)
            if new_folders
            else None
        )

    def _newest(self, entry: _ManifestEntry, patches: Sequence[str]) -> DataFrame:
        """Return the latest row or tombstone for each key across the given patches."""
        df = self._scan(entry, patches, with_deletions=True)
        if len(patches) > 1:
            rank = row_number().over(
                Window.partitionBy(*entry["key"]).orderBy(desc(_COMMIT_COLUMN))
            )
            df = df.withColumn("_age", rank).where("_age = 1")
        return df.drop("_age", _COMMIT_COLUMN)

    def _scan(
        self,
        entry: _ManifestEntry,
        folders: Sequence[str],
        with_deletions: bool = False,
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add(_COMMIT_COLUMN, STRING)
        paths = [f"{self.root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(
            schema.add(DELETED, BOOLEAN) if with_deletions else schema
        )
        if paths:
            reader = reader.option("basePath", paths[0].rsplit("/", 1)[0])
        df = reader.parquet(*paths)
        # Partition values are non-null strings, but Spark reads an empty string back as null.
        for column in entry["partition_by"]:
            df = df.withColumn(column, expr(f"coalesce(`{column}`, '')"))
        return df


class Transaction(Snapshot):
    """A set of writes committed atomically. Different tables may be written concurrently.

    Each write runs eagerly and returns a DataFrame backed by the written files.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        super().__init__(spark, root, manifest)
        self.written_folders: list[str] = []
        self._write_numbers = itertools.count()

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        entry = _ManifestEntry(
            schema={}, partition_by=list(partition_by), key=[], folders=[], patches=[]
        )
        written_df = self._write(table, entry, rows)
        self._tables[table] = entry
        return written_df

    def replace_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite multiple tables in parallel."""
        writes = [
            partial(self.replace, name, df, partition_by) for name, df in tables.items()
        ]
        run_in_parallel(self.spark, writes)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows, creating the table if needed. New columns are null in existing rows."""
        if not self.has(table):
            return self.replace(table, rows, partition_by)
        entry = self._tables[table]
        if entry["patches"]:
            return self.upsert(table, rows, entry["key"]).drop(DELETED)
        return self._write(table, entry, rows)

    def take_back(self, table: str) -> None:
        """Roll back the table's last append without deleting its files."""
        self._tables[table]["folders"].pop()

    def append_unseen(self, table: str, rows: DataFrame, duplicate: str) -> None:
        """Append the same files to ``table`` and ``duplicate``. The keys must be new to both."""
        self._write(table, self._tables[table], rows)
        self._tables[duplicate]["folders"].append(self._tables[table]["folders"][-1])

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows by key, writing only these rows as a merge-on-read patch.

        Keys must be unique and non-null. A row whose optional ``DELETED`` column is true is a
        tombstone that deletes its key from the table.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        if not self.has(table):
            initial_df = rows.where(f"NOT {DELETED}").drop(DELETED)
            return self.replace(table, initial_df).withColumn(DELETED, lit(False))
        self._tables[table]["key"] = list(key)
        written_df = self._write(table, self._tables[table], rows)
        self.tidy(table)
        return written_df

    def delete(
        self, table: str, mark_deleted: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Delete the rows for which ``mark_deleted`` sets ``DELETED`` to true.

        The table must have no patches. Only partially deleted folders are rewritten.
        """
        entry = self._tables[table]
        if entry["patches"]:
            raise ValueError(f"delete from {table} by upsert, as it has patches")
        marked_df = mark_deleted(self._scan(entry, entry["folders"]))
        flags_df = marked_df.groupBy(_COMMIT_COLUMN).agg(
            bool_or(DELETED), bool_and(DELETED)
        )
        commit_flags = {
            commit: (any_deleted, all_deleted)
            for commit, any_deleted, all_deleted in flags_df.collect()
        }
        folder_flags = {
            name: commit_flags.get(name.rpartition("=")[2], ())
            for name in entry["folders"]
        }
        if folders_to_rewrite := [
            name for name, flags in folder_flags.items() if flags == (True, False)
        ]:
            retained_df = mark_deleted(self._scan(entry, folders_to_rewrite)).where(
                f"NOT {DELETED}"
            )
            self._write(
                table,
                entry,
                retained_df.select(*StructType.fromJson(entry["schema"]).names),
            )
        entry["folders"] = [
            name for name in entry["folders"] if not any(folder_flags.get(name, ()))
        ]

    def expire(self, table: str, version: int) -> DataFrame | None:
        """Remove and return an append-only table's rows up to ``version``, if over ``MAX_FOLDERS``."""
        folders = self.folders(table)
        cutoff_prefix = _folder_prefix(table, version + 1)
        expired_folders = [name for name in folders if name < cutoff_prefix]
        if len(folders) <= MAX_FOLDERS or not expired_folders:
            return None
        self._tables[table]["folders"] = folders[len(expired_folders) :]
        return self._scan(self._tables[table], expired_folders).drop(_COMMIT_COLUMN)

    def tidy(
        self,
        table: str,
        cluster_by: Sequence[str] = (),
        prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact the table's most recent folders once it has more than ``MAX_FOLDERS``.

        An older folder is included only if it is at most twice the size of all newer ones combined.
        This limits write amplification and avoids rewriting a large table for small changes.
        Tables with patches are clustered by their upsert key. Other tables have ``prune`` applied
        to the compacted rows, which are then clustered by ``cluster_by``.
        """
        folders = self.folders(table)
        if len(folders) <= MAX_FOLDERS:
            return
        sizes = list(map(Folder(self.spark, self.root).size_of, folders))
        num_to_compact = MAX_FOLDERS // 2 + 1
        while num_to_compact < len(folders) and sizes[-num_to_compact - 1] <= 2 * sum(
            sizes[-num_to_compact:]
        ):
            num_to_compact += 1
        entry = self._tables[table]
        recent_folders = folders[-num_to_compact:]
        if not entry["patches"]:
            compacted_df = prune(self._scan(entry, recent_folders).drop(_COMMIT_COLUMN))
            self._write(table, entry, cluster_by_key(compacted_df, cluster_by))
            del entry["folders"][-num_to_compact - 1 : -1]
        elif num_to_compact <= len(entry["patches"]):
            self._write(
                table,
                entry,
                cluster_by_key(self._newest(entry, recent_folders), entry["key"]),
            )
            del entry["patches"][-num_to_compact - 1 : -1]
        else:
            self.replace(
                table,
                cluster_by_key(self.read(table), entry["key"]),
                entry["partition_by"],
            )

    def duplicate(self, table: str, new_table: str) -> None:
        """Create a shallow clone of the table as ``new_table``, without copying any files."""
        self._tables[new_table] = copy.deepcopy(self._tables[table])

    def forget(self, table: str) -> None:
        """Drop the table from the manifest if it exists, without deleting its files."""
        self._tables.pop(table, None)

    def reset(self) -> None:
        """Clear all tables and progress, without deleting the files of earlier commits."""
        self._tables.clear()
        self.progress.clear()
        self.progress[STARTED_AT] = self.version

    def manifest(self) -> dict[str, Any]:
        return {
            "version": self.version,
            "progress": self.progress,
            "tables": self._tables,
        }

    def _write(self, table: str, entry: _ManifestEntry, rows: DataFrame) -> DataFrame:
        """Write a new folder and add it to the entry, as a patch if ``rows`` has ``DELETED``."""
        write_number = next(self._write_numbers)
        is_patch = DELETED in rows.columns
        folder = f"{_folder_prefix(table, self.version)}-{write_number:04d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*entry["partition_by"]).parquet(f"{self.root}/{folder}")
        entry["patches" if is_patch else "folders"].append(folder)
        self.written_folders.append(folder)
        entry["schema"] = StructType(
            [c for c in rows.schema if c.name != DELETED]
        ).jsonValue()
        return self._scan(entry, [folder], with_deletions=is_patch).drop(_COMMIT_COLUMN)


class Store:
    """A set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._manifest: dict[str, Any] = {"version": 0, "progress": {}, "tables": {}}
        self._own_folders: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._newest_manifest())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def save(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in its own transaction and return the rows read back from storage."""
        with self.transaction() as transaction:
            return transaction.replace(table, rows, partition_by)

    def unused_folders(self, table: str) -> list[str]:
        """List the table's folders that the latest commit does not reference.

        These are left behind by rewrites and crashes. They are safe to delete once no job is
        writing, or reading an older commit.
        """
        referenced_folders = self._used_folders()
        all_folders = (
            f"{table}/{name}"
            for name in self._folder.names(f"{table}/{_COMMIT_COLUMN}=*")
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def free_own_folders(self) -> None:
        """Delete unreferenced folders written by this instance, invalidating older snapshots.

        Folders written by other runs are never deleted, only listed by ``unused_folders``.
        """
        for folder in self._own_folders - self._used_folders():
            self._folder.remove(folder)
            self._own_folders.remove(folder)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        manifest = self._newest_manifest()
        manifest["version"] += 1
        transaction = Transaction(self.spark, self.root, manifest)
        yield transaction
        manifest_json = json.dumps(transaction.manifest())
        self._folder.publish_text(_manifest_name(transaction.version), manifest_json)
        self._manifest = json.loads(manifest_json)
        self._own_folders.update(transaction.written_folders)

    def _used_folders(self) -> set[str]:
        entries = self._newest_manifest()["tables"].values()
        return {
            folder
            for entry in entries
            for folder in entry["folders"] + entry["patches"]
        }

    def _newest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids listing."""
        version, step = self._manifest["version"], 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._manifest["version"]:
            self._manifest = json.loads(self._folder.read_text(_manifest_name(version)))
        return copy.deepcopy(self._manifest)


def cluster_by_key(rows: DataFrame, key: Sequence[str], copies: int = 1) -> DataFrame:
    """Range-partition and sort by key so that lookups benefit from Parquet data skipping.

    File-backed rows that will be written in multiple ``copies`` get proportionally narrower ranges.
    """
    if (
        not key
        or (size_bytes := estimate_size_bytes(rows) * copies) < MIN_CLUSTERED_BYTES
    ):
        return rows
    if copies == 1 or not count_input_files(rows):
        return rows.repartitionByRange(*key).sortWithinPartitions(*key)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(parallelism, size_bytes // MIN_CLUSTERED_BYTES),
        size_bytes // _COPY_BYTES_PER_TASK,
    )
    return rows.repartitionByRange(
        min(num_tasks, _MAX_COPY_TASKS), *key
    ).sortWithinPartitions(*key)


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _folder_prefix(table: str, version: int) -> str:
    """Return a folder prefix that sorts in commit order and is read as a partition column."""
    return f"{table}/{_COMMIT_COLUMN}=v{version:010d}"
