"""A versioned store with atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, so the store is copy-on-write::

    ROOT/data/<pending>/<name>/  data from one write attempt
    ROOT/commits/00000003.json   manifest of the folders that make up version 3

Readers use the latest commit, so they never see a partial write. A keyed table is partitioned
into key ranges of bounded size, and a write replaces only the affected ranges. A log is the union
of all appended batches, and can be read starting from a given run or record.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from itertools import dropwhile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from callboard.filesystem import FileSystem
from callboard.operators.merge import upsert
from callboard.operators.skew import count_rows_from_metadata
from callboard.sinks.ranges import RANGE, KeyRanges
from callboard.workspace import checkpoint, save

logger = logging.getLogger(__name__)

# Target bytes per range; a range is split at twice this. Updating one key rewrites about this much.
RANGE_BYTES_SETTING = "spark.callboard.rangeBytes"
DEFAULT_RANGE_BYTES = 32 << 20

# Target rows per range; a range is also split at twice this. A single task sorts each range, and
# a narrow row takes dozens of times more space during the sort than on disk.
RANGE_ROWS_SETTING = "spark.callboard.rangeRows"
DEFAULT_RANGE_ROWS = 1_000_000

# Estimated size of a row that has not been written yet.
_NEW_ROW_BYTES = 32


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; the batch must be retried on top of that version."""


@dataclass(frozen=True)
class KeyedTable:
    """A table in which a write replaces all existing rows with the same key."""

    schema: str
    key: Sequence[str]


class VersionedStore:
    """Keyed ``tables`` and append-only ``logs``, defined by their schemas, under one root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, KeyedTable],
        logs: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables
        self.logs = logs or {}
        self.fs = FileSystem(spark, root)
        # Data folders and commit files created through this instance.
        self.own_paths: set[str] = set()

    def latest(self) -> Version:
        """Return the latest committed version, or the empty version 0 if there are no commits."""
        return self.version(self.latest_number())

    def latest_number(self) -> int:
        commits = [
            name
            for name in self.fs.entries(f"{self.root}/commits")
            if name[0].isdigit()
        ]
        return max((int(name.partition(".")[0]) for name in commits), default=0)

    def existing(self) -> Version:
        """Return the latest version. Raise if the store is empty, which suggests a wrong path."""
        latest = self.latest()
        if latest.number == 0:
            raise FileNotFoundError(f"no version was ever committed under {self.root}")
        return latest

    def version(self, number: int) -> Version:
        """Load a version by number. Older versions stay readable until they expire."""
        if number and not self.fs.exists(self.commit_path(number)):
            raise FileNotFoundError(
                f"version {number} of {self.root} has expired or never existed"
            )
        manifest = (
            json.loads(self.fs.read_text(self.commit_path(number))) if number else {}
        )
        tables = {
            name: KeyRanges(**ranges)
            for name, ranges in manifest.pop("tables", {}).items()
        }
        return Version(self, number, tables, **manifest)

    def start_from(self, **paths: str) -> None:
        """Register existing Parquet tables as the first version if the store has no commits."""
        latest = self.latest()
        if latest.number == 0:
            pending = latest.draft()
            for name, path in paths.items():
                pending.adopt(name, path)
            pending.commit()

    def unused_paths(self, retained: Iterable[Version]) -> list[str]:
        """List commit and data paths that no ``retained`` version references. Nothing is deleted.

        Abandoned writes are included, except those that could still become the next version.
        """
        retained = {version.number: version.folders() for version in retained}
        referenced = set().union(*retained.values())
        ancestors = {
            folder.rsplit("/", levels)[0] for folder in referenced for levels in (1, 2)
        }

        def find_unused(folder: str) -> list[str]:
            if folder not in ancestors:
                return [] if folder in referenced else [self.locate(folder)]
            names = (
                name
                for name in self.fs.entries(self.locate(folder))
                if name[0] not in "._"
            )
            return [path for name in names for path in find_unused(f"{folder}/{name}")]

        def list_candidates(folder: str) -> dict[str, int]:
            names = (
                name
                for name in self.fs.entries(f"{self.root}/{folder}")
                if name[0].isdigit()
            )
            return {
                name: int(name[:8]) for name in names if int(name[:8]) <= max(retained)
            }

        commits = [
            self.commit_path(n)
            for n in list_candidates("commits").values()
            if n not in retained
        ]
        data = [
            path
            for name in list_candidates("data")
            for path in find_unused(f"data/{name}")
        ]
        return sorted(commits + data)

    def discard_own(self, paths: Iterable[str]) -> list[str]:
        """Delete the ``paths`` that this instance created, and return the rest.

        Commits are deleted before data, so an interruption leaves no commit with missing data.
        """
        owned_prefixes = tuple(f"{path}/" for path in self.own_paths)
        skipped_paths = []
        for path in sorted(paths):
            if f"{path}/".startswith(owned_prefixes):
                self.fs.delete(path)
                self.own_paths.discard(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def read(self, schema: str, folders: Iterable[str | None]) -> DataFrame:
        paths = (self.locate(folder) for folder in folders if folder)
        return self.spark.read.schema(schema).parquet(*paths)

    def size(self, folder: str | None) -> int:
        path = folder and self.locate(folder)
        return FileSystem(self.spark, path).size(path) if path else 0

    def row_count(self, schema: str, folder: str | None) -> int:
        """Count a folder's rows from metadata, falling back to a scan if it has too many files."""
        df = self.read(schema, [folder])
        metadata_count = count_rows_from_metadata(df)
        return df.count() if metadata_count is None else metadata_count

    def commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:08d}.json"

    def locate(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders are root-relative so the store can be moved."""
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of a store. ``notes`` holds the writer progress committed with it."""

    store: VersionedStore
    number: int
    tables: dict[str, KeyRanges] = field(default_factory=dict)
    logs: dict[str, list[dict[str, Any]]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``lookup_keys``."""
        table = self.store.tables[name]
        if lookup_keys is None:
            return self.store.read(table.schema, self.ranges(name).folders)
        keys = lookup_keys.select(*table.key).distinct()
        return self.rows_around(name, lookup_keys).join(
            keys, list(table.key), "left_semi"
        )

    def rows_around(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Read all rows of the key ranges that cover ``lookup_keys``."""
        table = self.store.tables[name]
        ranges = self.ranges(name)
        range_ids = (
            ranges.row_counts(lookup_keys, table.key[0]) if ranges.bounds else [0]
        )
        return self.store.read(
            table.schema, (ranges.folders[range_id] for range_id in range_ids)
        )

    def ranges(self, name: str) -> KeyRanges:
        return self.tables.get(name, KeyRanges())

    def rows_not_shared(self, name: str, other: Version) -> DataFrame:
        """Read this version's rows from the key ranges rewritten between it and ``other``."""
        changed_folders = set(self.ranges(name).folders) - set(
            other.ranges(name).folders
        )
        return self.store.read(self.store.tables[name].schema, changed_folders)

    def log(self, name: str, since: int | None = None) -> DataFrame:
        """Read a log, optionally starting at the first batch with ``up_to >= since``."""
        return self.store.read(self.store.logs[name], self.log_folders(name, since))

    def log_folders(self, name: str, since: int | None = None) -> list[str]:
        batches = self.logs.get(name, [])
        if since is not None:
            batches = dropwhile(lambda batch: batch["up_to"] < since, batches)
        return [batch["folder"] for batch in batches]

    def folders(self) -> set[str]:
        """Return all table and log folders that this version references."""
        ranges = {
            folder
            for table in self.tables.values()
            for folder in table.folders
            if folder
        }
        return ranges.union(*map(self.log_folders, self.logs))

    def draft(self) -> PendingVersion:
        """Start a pending version on top of this one."""
        return PendingVersion(self)


class PendingVersion:
    """An uncommitted version, invisible to readers until :meth:`commit`.

    Each table and log is written at most once, and different ones may be written concurrently.
    """

    def __init__(self, parent: Version) -> None:
        self.parent, self._store = parent, parent.store
        self.number = parent.number + 1
        self._name = f"{self.number:08d}-{uuid4().hex[:12]}"
        self._tables = dict(parent.tables)
        self._logs = dict(parent.logs)
        self.notes = deepcopy(parent.notes)
        self._store.own_paths.add(self._store.locate(f"data/{self._name}"))

    def adopt(self, name: str, path: str) -> None:
        """Register an existing Parquet table in place. It must never be modified afterwards."""
        self._tables[name] = KeyRanges(
            [], [FileSystem(self._store.spark, path).qualify(path)]
        )

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame over the written data.

        Like a table registered in place, it is a single range until the first upsert splits it.
        """
        self._tables[name] = KeyRanges([], [self._folder(name)])
        return save(df, self._store.locate(self._folder(name)))

    def upsert(self, name: str, updates: DataFrame) -> None:
        """Merge ``updates`` into affected ranges with :func:`callboard.operators.merge.upsert`."""
        store = self._store
        table = self._store.tables[name]
        old_ranges = self.parent.ranges(name)
        range_key = table.key[0]
        folder = self._folder(name)
        updates = checkpoint(updates)
        update_counts = old_ranges.row_counts(updates, range_key)
        if not update_counts:
            return
        old_folders = {i: old_ranges.folders[i] for i in update_counts}
        stored_df = store.read(table.schema, old_folders.values())
        old_counts = {
            i: store.row_count(table.schema, old_folders[i]) for i in update_counts
        }
        is_large = sum(old_counts.values()) > self._range_rows()
        merged_df = upsert(stored_df, updates, table.key, large=is_large)
        split_counts = {
            i: self._pieces(old_folders[i], old_counts[i], n)
            for i, n in update_counts.items()
        }
        total_counts = {i: old_counts[i] + n for i, n in update_counts.items()}
        new_ranges = old_ranges.split(merged_df, range_key, split_counts, total_counts)

        new_ranges.one_task_each(merged_df, range_key).write.parquet(
            store.locate(folder), None, RANGE
        )
        folders = list(new_ranges.folders)
        written_entries = store.fs.entries(store.locate(folder))
        for entry in (entry for entry in written_entries if entry.startswith(RANGE)):
            folders[int(entry.partition("=")[2])] = f"{folder}/{entry}"
        self._tables[name] = replace(new_ranges, folders=folders)

    def append(self, name: str, df: DataFrame, up_to: int | None = None) -> DataFrame:
        """Append ``df`` to a log and return a DataFrame over only the appended data.

        To support incremental reads, pass the batch's highest run or record id as ``up_to``.
        """
        batch = {"folder": self._folder(name), "up_to": up_to}
        self._logs[name] = [*self._logs.get(name, []), batch]
        return save(df, self._store.locate(self._folder(name)))

    def commit(self) -> Version:
        """Atomically commit all pending writes."""
        store, number = self._store, self.number
        tables = {name: asdict(ranges) for name, ranges in self._tables.items()}
        manifest = {"tables": tables, "logs": self._logs, "notes": self.notes}
        conflict = ConcurrentCommitError(
            f"another writer made version {number} of {store.root}"
        )
        # Expiring a version frees its number, so a missing commit file doesn't rule out a conflict.
        if store.latest_number() >= number:
            raise conflict
        try:
            store.fs.create_whole(
                store.commit_path(number), json.dumps(manifest, sort_keys=True)
            )
        except FileExistsError as error:
            raise conflict from error
        store.own_paths.add(store.commit_path(number))
        logger.info("Committed version %d of %s", number, store.root)
        return Version(store, number, self._tables, self._logs, self.notes)

    def _pieces(self, folder: str | None, stored_count: int, new_count: int) -> int:
        """Estimate how many full ranges ``folder`` and its new rows fill, by bytes or row count."""
        conf = self._store.spark.conf
        range_bytes = int(conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))
        estimated_bytes = self._store.size(folder) + new_count * _NEW_ROW_BYTES
        return max(
            estimated_bytes // range_bytes,
            (stored_count + new_count) // self._range_rows(),
        )

    def _range_rows(self) -> int:
        return int(
            self._store.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS))
        )

    def _folder(self, name: str) -> str:
        return f"data/{self._name}/{name}"
