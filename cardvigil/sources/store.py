"""A job's target folder: Parquet tables with atomic multi-table commits.

Spark commits each sink independently, but an alert and the state that produced it must stay consistent.
A job therefore writes all of its tables to a staging folder and then renames that folder::

    <target>/commit-0000000007/<table>/part-*.parquet
    <target>/commit-0000000007/<partitioned table>/part=<value>/part-*.parquet
    <target>/commit-0000000007/_manifest.json

The manifest records which commits make up each table. A table can be partitioned, for example by day,
so that each partition is read and rewritten independently. Like Spark's own streaming checkpoints,
this requires a file system with atomic renames, and one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from cardvigil.functions.columns import prepend_key_hash
from cardvigil.primitives.execution import run_concurrently, submit
from cardvigil.sources.folders import Location, read_parquet, write_parquet

# An upsert writes only the changed rows. After this many upserts, a partition is fully rewritten.
UPSERTS_BETWEEN_REWRITES = 16

# Replaced data is retained for this many commits so that in-flight queries can finish reading it.
COMMITS_KEPT_FOR_READERS = 32

_MANIFEST = "_manifest.json"
_STAGING = "_staging"
_VERSION = "_version"
_NEWEST = "_newest"
_DELETED = "_deleted"
_PART, _UNDIVIDED = "part", ""

# Data folders committed by this process. Only these are eligible for deletion.
_owned_folders: set[str] = set()


@dataclass(frozen=True)
class _TableEntry:
    """A table's entry in the manifest.

    Attributes:
        spans: For each partition, the contiguous ranges of commits that contain its files.
        last_version, last_parts: The commit version and partitions of the most recently added rows.
    """

    schema: str
    keys: list[str]
    spans: dict[str, list[list[int]]]
    last_version: int
    last_parts: list[str]

    def versions(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[int]]:
        return {
            partition: [
                version for first, last in spans for version in range(first, last + 1)
            ]
            for partition, spans in self.spans.items()
            if partitions is None or partition in partitions
        }

    def read(
        self,
        spark: SparkSession,
        folders: Collection[Sequence[Location]],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows in `folders`, which lists each partition's folders from oldest to newest."""

        def scan(folder_slice: slice) -> DataFrame:
            schema = StructType.fromJson(json.loads(self.schema))
            df = read_parquet(
                spark,
                schema,
                *(folder for dirs in folders for folder in dirs[folder_slice]),
            )
            return (
                df
                if matching is None
                else df.join(matching.distinct(), matching.columns, "semi")
            )

        if self.keys and any(len(dirs) > 1 for dirs in folders):
            # Sort only the deltas. The much larger base write just needs an anti join to drop the changed keys.
            delta_df = scan(slice(1, None))
            df = _newest(delta_df, self.keys).unionByName(
                scan(slice(1)).join(delta_df, self.keys, "anti")
            )
        else:
            df = scan(slice(None))
        return df.filter(~col(_DELETED)).drop(_VERSION, _DELETED) if self.keys else df


class Store:
    """A snapshot of the tables in one folder, as of the latest commit when it was opened or refreshed.

    Attributes:
        version: Version of that commit, or 0 if there is none.
        notes: Small JSON metadata values committed with the tables, such as read offsets.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark.sparkContext, root)
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableEntry] = {}
        self._own_replaced: deque[tuple[int, Location]] = deque()
        self.refresh()

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def refresh(self) -> Store:
        """Advance to the latest commit without listing the whole folder."""
        latest, stride = self.version, 1
        while stride:
            if self._commit(latest + stride).exists():
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        if latest != self.version:
            manifest = json.loads((self._commit(latest) / _MANIFEST).read_text())
            self._tables = {
                name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
            }
            self.version, self.notes = latest, manifest["notes"]
        return self

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally limited to the given partitions."""
        return self._entry(table).read(
            self.spark, self.folders_by_part(table, partitions).values()
        )

    def folders_by_part(
        self, table: str, partitions: Collection[str] | None = None
    ) -> dict[str, list[Location]]:
        """Return a table's data folders, grouped by partition."""
        return {
            partition: [
                _data_folder(self._commit(version), table, partition)
                for version in versions
            ]
            for partition, versions in self._entry(table).versions(partitions).items()
        }

    def folders(self, table: str) -> list[Location]:
        """Return a table's data folders. Unless the table is upserted, they can be read as plain Parquet."""
        return [
            folder for dirs in self.folders_by_part(table).values() for folder in dirs
        ]

    def last_written(self, table: str) -> DataFrame:
        """Return the rows most recently added to a table."""
        entry = self._entry(table)
        commit = self._commit(entry.last_version)
        return entry.read(
            self.spark,
            [
                [_data_folder(commit, table, partition)]
                for partition in entry.last_parts
            ],
        )

    def superseded(self) -> list[str]:
        """List folders the latest commit does not need: replaced data and staging folders from killed runs.

        A running job cleans up its own writes. Folders left by earlier runs are listed here
        so that the deployment's retention policy can handle them.
        """
        live_paths = {
            folder.path for table in self._tables for folder in self.folders(table)
        }
        table_dirs = (
            self._commit(version) / table
            for table in self._tables
            for version in range(1, self.version)
        )
        replaced_dirs = (
            folder
            for table_dir in table_dirs
            if table_dir.exists()
            for folder in [
                table_dir / f"{_PART}={value}" for value in _list_partitions(table_dir)
            ]
            or [table_dir]
            if folder.path not in live_paths
        )
        staged = (
            (entry for entry in self.root.children() if entry.name.startswith(_STAGING))
            if self.version
            else ()
        )
        orphaned_dirs = (
            folder
            for folder in staged
            if int(folder.name.split("-")[1]) <= self.version
        )
        return [folder.path for folder in (*replaced_dirs, *orphaned_dirs)]

    def remove_replaced(self, older_than_commits: int = 0) -> None:
        """Delete data that was written by this process and replaced by commits made through this instance."""
        while (
            self._own_replaced
            and self._own_replaced[0][0] + older_than_commits <= self.version
        ):
            _, folder = self._own_replaced.popleft()
            _owned_folders.discard(folder.path)
            folder.remove()

    @contextmanager
    def transaction(self, spark: SparkSession | None = None) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll back if the block or any write fails.

        `spark` is the session to use and defaults to the store's session.
        """
        version = self.version + 1
        staging = self.root.unique_child(f"{_STAGING}-{version}")
        try:
            with ThreadPoolExecutor() as pool:
                txn = Transaction(self, spark or self.spark, staging, pool)
                yield txn
            (staging / _MANIFEST).write_text(txn._manifest())
            staging.rename_to(self._commit(version))
        except BaseException:
            staging.remove()
            raise
        self.refresh()
        for write in txn._writes.values():
            _owned_folders.update(folder.path for folder in write.result().added)
            self._own_replaced.extend(
                (version, old)
                for old in write.result().replaced
                if old.path in _owned_folders
            )
        self.remove_replaced(COMMITS_KEPT_FOR_READERS)

    def _commit(self, version: int) -> Location:
        return self.root / f"commit-{version:010d}"

    def _entry(self, table: str) -> _TableEntry:
        if table not in self:
            raise LookupError(
                f"no table '{table}' has been committed in {self.root.path}"
            )
        return self._tables[table]


@dataclass(frozen=True)
class _PendingWrite:
    """A table's manifest entry after a write, and the folders that are added and replaced on commit."""

    entry: _TableEntry
    added: list[Location]
    replaced: list[Location]


class Transaction:
    """A set of uncommitted writes. They run concurrently, and each table can be written only once.

    A table is partitioned by the column `by`, which must be a date or an integer
    and have the same meaning in every write to that table.

    Attributes:
        notes: The metadata to commit, initialized with a copy of the store's notes.
    """

    def __init__(
        self,
        store: Store,
        spark: SparkSession,
        staging: Location,
        pool: ThreadPoolExecutor,
    ):
        self.store = store
        self.notes = copy.deepcopy(store.notes)
        self._spark = spark
        self._staging = staging
        self._pool = pool
        self._version = store.version + 1
        self._writes: dict[str, Future[_PendingWrite]] = {}

    def replace(self, table: str, rows: DataFrame, by: Column | None = None) -> None:
        """Overwrite the whole table with `rows`."""
        self._write(table, rows, by, self.parts(table))

    def regroup(self, table: str, file_counts: Mapping[str, int]) -> None:
        """Rewrite each committed partition in `file_counts` into that many evenly sized files.

        Upserted tables are not supported. Each partition is written directly to its own folder, because a
        partitioned write would first sort all rows of a file, using many times its on-disk size in memory.
        """
        entry = self.store._entry(table)
        if entry.keys:
            raise ValueError(f"table '{table}' is upserted and cannot be regrouped")

        def rewrite_partition(name: str) -> None:
            df = entry.read(
                self._spark, self.store.folders_by_part(table, [name]).values()
            )
            file_id = pmod(F.hash(*df.columns), lit(file_counts[name]))
            write_parquet(
                df.repartitionById(file_counts[name], file_id),
                self._folder(table, name, self._version),
            )

        def write() -> _PendingWrite:
            run_concurrently(
                self._spark,
                (partial(rewrite_partition, partition) for partition in file_counts),
            )
            return self._outcome(table, entry, sorted(file_counts), file_counts)

        self._start(table, write)

    def append(self, table: str, rows: DataFrame, by: Column | None = None) -> None:
        """Append `rows` to the table."""
        self._write(table, rows, by)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: Column | None = None,
        by: Column | None = None,
    ) -> None:
        """Insert or update rows by their unique, non-null `keys`, and delete those where `deleted` is true.

        The keys must determine the partition.
        """
        meta_cols = {_VERSION: lit(self._version).cast("bigint"), _DELETED: lit(False)}
        upsert_df = rows.withColumns(
            meta_cols if deleted is None else {**meta_cols, _DELETED: deleted}
        )
        versions = self._entry(table).versions() if table in self.store else {}
        to_compact = [
            partition
            for partition, commits in versions.items()
            if len(commits) > UPSERTS_BETWEEN_REWRITES
        ]
        if to_compact:
            all_df = (
                self.read(table, to_compact)
                .withColumns({**meta_cols, _VERSION: lit(0)})
                .unionByName(upsert_df)
            )
            is_compacted = (
                lit(True) if by is None else by.cast("string").isin(to_compact)
            )
            upsert_df = _newest(all_df, keys).filter(~(col(_DELETED) & is_compacted))
        self._write(table, upsert_df, by, to_compact, keys)

    def parts(self, table: str) -> list[str]:
        """Return the names of the partitions that contain files."""
        return list(entry.spans) if (entry := self._entry(table)) else []

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame | None:
        """Read a table, or some of its partitions, with this transaction's writes applied.

        If `matching` is given, rows are filtered by a semi join with it. Returns None if the table was never written.
        """
        if not (entry := self._entry(table)):
            return None
        folders = [
            [self._folder(table, partition, version) for version in versions]
            for partition, versions in entry.versions(partitions).items()
        ]
        return entry.read(self._spark, folders, matching)

    def written(self, table: str) -> DataFrame:
        """Return the rows this transaction added to a table. The result is only readable until the commit."""
        entry = self._writes[table].result().entry
        return entry.read(
            self._spark,
            [[self._folder(table, name, self._version)] for name in entry.last_parts],
        )

    def _entry(self, table: str) -> _TableEntry | None:
        return (
            self._writes[table].result().entry
            if table in self._writes
            else self.store._tables.get(table)
        )

    def _folder(self, table: str, part: str, version: int) -> Location:
        return _data_folder(
            self._staging if version == self._version else self.store._commit(version),
            table,
            part,
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        by: Column | None,
        replaced: Collection[str] = (),
        keys: Sequence[str] = (),
    ) -> None:
        folder = self._staging / table

        def write() -> _PendingWrite:
            if by is None:
                write_parquet(rows, folder)
            else:
                write_parquet(rows.withColumn(_PART, by), folder, _PART)
            partitions = [_UNDIVIDED] if by is None else _list_partitions(folder)
            entry = _TableEntry(
                rows.schema.json(), list(keys), {}, self._version, partitions
            )
            return self._outcome(table, entry, partitions, replaced)

        self._start(table, write)

    def _start(self, table: str, write: Callable[[], _PendingWrite]) -> None:
        if table in self._writes:
            raise ValueError(
                f"table '{table}' has already been written in this transaction"
            )
        self._writes[table] = submit(self._pool, self._spark, write)

    def _outcome(
        self,
        table: str,
        entry: _TableEntry,
        written: Sequence[str],
        replaced: Collection[str],
    ) -> _PendingWrite:
        """Build a pending write that adds a folder to each `written` partition and drops `replaced` partition data."""
        previous = self.store._tables.get(table)
        version = self._version
        spans = (
            {
                name: ranges
                for name, ranges in previous.spans.items()
                if name not in replaced
            }
            if previous
            else {}
        )
        spans |= {name: _extend_spans(spans.get(name, []), version) for name in written}
        replaced_dirs = (
            self.store.folders_by_part(table, replaced).values() if previous else ()
        )
        return _PendingWrite(
            replace(entry, spans=spans),
            [
                _data_folder(self.store._commit(version), table, name)
                for name in written
            ],
            [folder for dirs in replaced_dirs for folder in dirs],
        )

    def _manifest(self) -> str:
        tables = {
            name: asdict(self._entry(name))
            for name in (*self.store._tables, *self._writes)
        }
        return json.dumps({"tables": tables, "notes": self.notes})


def publish(target: str, tables: dict[str, DataFrame], **notes: Any) -> Store:
    """Overwrite the given tables and notes of the store at `target` in a single commit."""
    store = Store(next(iter(tables.values())).sparkSession, target)
    with store.transaction() as txn:
        for name, df in tables.items():
            txn.replace(name, df)
        txn.notes.update(notes)
    return store


def _data_folder(commit: Location, table: str, partition: str) -> Location:
    return (
        commit / table
        if partition == _UNDIVIDED
        else commit / table / f"{_PART}={partition}"
    )


def _list_partitions(folder: Location) -> list[str]:
    return [
        entry.name.partition("=")[2]
        for entry in folder.children()
        if entry.name.startswith(f"{_PART}=")
    ]


def _extend_spans(spans: list[list[int]], version: int) -> list[list[int]]:
    if spans and spans[-1][1] == version - 1:
        return [*spans[:-1], [spans[-1][0], version]]
    return [*spans, [version, version]]


def _newest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    windowed_df = df.withColumn(
        _NEWEST, F.max(_VERSION).over(Window.partitionBy(prepend_key_hash(keys)))
    )
    return windowed_df.filter(col(_VERSION) == col(_NEWEST)).drop(_NEWEST)
