"""Transactional storage for job output: partitioned Parquet tables, published atomically by a small commit file.

A job that bills an order must insert the invoice, flag the order and update the balance atomically. Each write
therefore goes to a new folder containing either the appended rows or a rewritten copy of the changed partitions,
and all of a job's folders become visible together when its commit file lists them. Files are never overwritten or
deleted, and the initial snapshot is read-only. Concurrency is optimistic: of two concurrent writers, the second
to commit fails.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from haulbook.functions.columns import is_true
from haulbook.limits import IDS_PER_PARTITION
from haulbook.operators.joins import in_key_range
from haulbook.operators.scratch import materialize, new_scratch_path
from haulbook.operators.threads import MAX_THREADS, submit_with_context
from haulbook.session import apply_tuning, release_finished_plans
from haulbook.sources import schemas
from haulbook.sources.files import SharedPath
from haulbook.sources.snapshot import Snapshot, Tables
from haulbook.sources.stored import (
    MissingTable,
    StoredTable,
    conform_to_schema,
    read_folders,
)

# A partition with this many folders is compacted on the next append.
MAX_PARTITION_FOLDERS = 8

# Mileage counters only increase, so they are stored with a wider type than in the snapshot.
_WIDENED_COLUMN_TYPES = {
    "drivers": {"total_miles_driven": "bigint"},
    "vehicles": {"current_mileage": "bigint"},
}

log = logging.getLogger(__name__)


class WriteConflict(FileExistsError):
    """Another process committed first. None of this transaction's writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class PendingWrite:
    """A handle to an asynchronous write of one folder."""

    spark: SparkSession
    columns: schemas.Columns
    folders: Future[dict[str, str]]

    def rows(self) -> DataFrame:
        """Wait for the write and read its rows back to avoid recomputing them."""
        return read_folders(
            self.spark, self.columns, list(self.folders.result().values())
        )


class Transaction:
    """The writes of one job. Writes run concurrently; reading a table blocks until its pending writes finish.

    Multiple threads may share a transaction as long as they use disjoint sets of tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, StoredTable],
        pool: Executor,
    ):
        self.spark = spark
        self.started_at = datetime.now(UTC)
        self._tables = tables
        self._running: dict[str, list[PendingWrite]] = {}
        self._root = root
        self._pool = pool

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.settled(name).read(self.spark)

    @property
    def written_tables(self) -> list[str]:
        return sorted(self._running)

    def settled(self, name: str) -> StoredTable:
        """Wait for the table's pending writes and return the updated table."""
        while self._running.get(name):
            self._tables[name] = self._tables[name].adding(
                self._running[name][0].folders.result()
            )
            self._running[name].pop(0)
        return _get_table(self._tables, name, self._root)

    def finish(self) -> dict[str, StoredTable]:
        """Wait for all pending writes and return all tables."""
        return {name: self.settled(name) for name in self._tables}

    def end_stage(self) -> None:
        """Wait for all writes and release their query plans, so a long job retains only one stage's plans.

        No other thread may use the transaction during this call.
        """
        self.finish()
        release_finished_plans(self.spark)

    def near(self, df: DataFrame, join_key: str) -> Tables:
        """Return the tables pruned for a join with `df`, to avoid shuffling a large table for a small batch.

        Large tables that contain `join_key` are filtered to the matching rows. This re-evaluates `df`, so it
        should be cheap to compute.
        """
        return _KeyRangeView(self, df, join_key)

    def unseen(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table yet, or all rows if the table does not exist."""
        if name not in self:
            return df
        key = list(self._tables[name].key)
        df = self._ready_for(name, df)
        return df.join(
            self.near(df, key[0])[name].select(*key), key, "left_anti"
        ).select(*df.columns)

    def highest_id(self, name: str) -> int:
        """Return the table's id high-water mark, including deleted rows. The result is at least 0."""
        if name not in self:
            return 0
        table = self.settled(name)
        folders = table.folders([max(table.partitions, key=int, default="")])
        if table.origin and table.used_ids is None:
            folders.append(table.origin)
        max_id = (
            folders
            and read_folders(self.spark, table.columns, folders)
            .agg(F.max(table.key[0]))
            .first()[0]
        )
        self.reserve_ids(name, max_id or 0)
        return self._tables[name].used_ids

    def reserve_ids(self, name: str, max_id: int) -> None:
        """Prevent ids up to and including `max_id` from being issued. It must be at least the table's highest id."""
        table = self.settled(name)
        self._tables[name] = replace(table, used_ids=max(table.used_ids or 0, max_id))

    def replace(
        self, name: str, df: DataFrame, key: Sequence[str] | None = None
    ) -> PendingWrite:
        """Overwrite the table with `df`. The key defaults to the first column."""
        used_ids = self.settled(name).used_ids if name in self else None
        ids_per_partition = IDS_PER_PARTITION.value(self.spark)
        self._tables[name] = StoredTable(
            dict(df.dtypes), key or df.columns[:1], ids_per_partition, used_ids=used_ids
        )
        return self._add(name, df)

    def replace_where(
        self,
        name: str,
        condition: Column,
        df: DataFrame,
        key: Sequence[str] | None = None,
    ) -> PendingWrite:
        """Replace the stored rows that match `condition`, such as one month of data, with `df`."""
        if name in self and (
            affected_partitions := self.settled(name).partitions_of(
                self[name].where(condition)
            )
        ):
            self._add(
                name,
                self._take_out(name, affected_partitions).where(~is_true(condition)),
            )
        return self.append(name, df, key)

    def append(
        self, name: str, df: DataFrame, key: Sequence[str] | None = None
    ) -> PendingWrite:
        """Append rows with new keys, creating the table if needed. Missing columns are filled with nulls."""
        if name not in self:
            return self.replace(name, df, key)
        partitions = self._tables[name].partitions
        if fragmented := {
            part
            for part, folders in partitions.items()
            if len(folders) >= MAX_PARTITION_FOLDERS
        }:
            self._add(name, self._take_out(name, fragmented))
        return self._add(name, df)

    def append_unseen(
        self, name: str, df: DataFrame, key: Sequence[str] | None = None
    ) -> PendingWrite:
        """Append the rows whose key is not in the table yet. `df` must have unique keys."""
        return self.append(name, self.unseen(name, df), key)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str] | None = None
    ) -> None:
        """Insert new rows and fully replace existing rows with the same key. `df` must have unique keys."""
        if name in self:
            table = self.settled(name)
            df = self._ready_for(name, df)
            unchanged = self._take_out_for(name, df).join(
                df, list(table.key), "left_anti"
            )
            self._add(name, unchanged.unionByName(conform_to_schema(df, table.columns)))
        else:
            self.replace(name, df, key)

    def update(
        self,
        name: str,
        changes: DataFrame,
        only_if: Column | None = None,
        **assignments: Column,
    ) -> None:
        """Update the stored rows that match a row in `changes`, which must have unique keys.

        Each column of `changes` overwrites the stored column of the same name, unless `assignments`
        defines that column. In `assignments` and `only_if`, reference stored values by column name and
        incoming values as `new.<name>`.
        """
        table, changes = self.settled(name), self._ready_for(name, changes)
        update_columns = (
            column
            for column in changes.columns
            if column in table.columns and column not in table.key
        )
        values = {
            column: col(f"new.{column}") for column in update_columns
        } | assignments
        should_update = (
            isnotnull("new") if only_if is None else isnotnull("new") & only_if
        )
        merged = {
            column: when(should_update, value).otherwise(col(column))
            for column, value in values.items()
        }
        source = changes.select(*table.key, struct("*").alias("new"))
        self._add(
            name,
            self._take_out_for(name, changes)
            .join(source, list(table.key), "left")
            .withColumns(merged),
        )

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows with the given keys. Their ids are never reused."""
        if name in schemas.TABLES:
            self.highest_id(name)
        keys = self._ready_for(name, keys.select(*self.settled(name).key))
        self._add(
            name, self._take_out_for(name, keys).join(keys, keys.columns, "left_anti")
        )

    def _ready_for(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` if the target table is large, since partition pruning causes it to be read twice."""
        return materialize(df) if self.settled(name).is_large(self.spark) else df

    def _take_out_for(self, name: str, df: DataFrame) -> DataFrame:
        """Detach and read the partitions affected by `df`. For a small table, a full rewrite is cheaper than pruning."""
        table = self.settled(name)
        return self._take_out(
            name, table.partitions_of(df) if table.is_large(self.spark) else None
        )

    def _take_out(self, name: str, partitions: Collection[str] | None) -> DataFrame:
        """Detach the given partitions (all if None) from the table and return their rows."""
        table = self.settled(name)
        self._tables[name] = table.without(partitions)
        return table.read(self.spark, partitions)

    def _add(self, name: str, df: DataFrame) -> PendingWrite:
        table = self._tables[name]

        def write() -> dict[str, str]:
            self.spark.sparkContext.setJobDescription(f"write {name}")
            return table.write(
                conform_to_schema(df, table.columns),
                f"{self._root}/{name}/{uuid.uuid4().hex}",
            )

        pending_write = PendingWrite(
            self.spark,
            table.columns,
            submit_with_context(self.spark, self._pool, write),
        )
        self._running.setdefault(name, []).append(pending_write)
        return pending_write


@dataclass(frozen=True)
class _KeyRangeView:
    tx: Transaction
    rows: DataFrame
    key: str

    def __contains__(self, name: str) -> bool:
        return name in self.tx

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tx.settled(name)
        spark = self.tx.spark
        if self.key not in table.columns or not table.is_large(spark):
            return table.read(spark)
        partitions = (
            table.partitions_of(self._values) if self.key == table.id_column else None
        )
        return (
            table.read(spark, partitions)
            .where(self._in_range)
            .join(self._values, self.key, "left_semi")
        )

    @cached_property
    def _values(self) -> DataFrame:
        """The distinct join keys, materialized so Spark knows their size and can broadcast a small set."""
        return materialize(self.rows.select(self.key).distinct())

    @cached_property
    def _in_range(self) -> Column:
        return in_key_range(self._values, self.key)


class Warehouse:
    """The tables stored under `root`. Before the first commit, it exposes the tables of `snapshot`, if given."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        apply_tuning(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._absolute_root = SharedPath(spark, self.root).absolute()
        self._tables = _load_snapshot_tables(spark, str(snapshot)) if snapshot else {}
        self._commits = 0
        self._writing = threading.Lock()
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession, snapshot: str | None = None) -> "Warehouse":
        """Create a warehouse in the shared checkpoint folder, for runs that must not modify their input."""
        return cls(spark, new_scratch_path(spark, "warehouse"), snapshot)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        return _get_table(self._tables, name, self.root).read(self.spark)

    def refresh(self) -> None:
        """Load the latest commit from other processes, using binary search to avoid listing all commit files."""
        offset = 1
        while self._commit_file(self._commits + offset).exists():
            offset *= 2
        versions = range(self._commits + 1, self._commits + offset)
        new_commit_count = bisect_left(
            versions, True, key=lambda version: not self._commit_file(version).exists()
        )
        if new_commit_count:
            self._commits += new_commit_count
            manifest = json.loads(self._commit_file(self._commits).read_text())
            self._tables = {
                name: StoredTable(**table) for name, table in manifest.items()
            }

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if the block or any write fails."""
        with self._writing, ThreadPoolExecutor(MAX_THREADS) as pool:
            self.refresh()
            transaction = Transaction(
                self.spark, self._absolute_root, dict(self._tables), pool
            )
            yield transaction
            if transaction.written_tables:
                self._commit(transaction)

    def _commit(self, transaction: Transaction) -> None:
        tables = transaction.finish()
        manifest = {name: asdict(table) for name, table in tables.items()}
        try:
            self._commit_file(self._commits + 1).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise WriteConflict(
                f"another writer has changed {self.root} meanwhile"
            ) from error
        self._commits += 1
        self._tables = tables
        log.info(
            "commit %d changed %s", self._commits, ", ".join(transaction.written_tables)
        )

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:012d}.json")


def _load_snapshot_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    snapshot = Snapshot(spark, SharedPath(spark, folder).absolute())
    ids_per_partition = IDS_PER_PARTITION.value(spark)
    tables = {
        name: StoredTable(
            {**columns, **_WIDENED_COLUMN_TYPES.get(name, {})},
            list(columns)[:1],
            ids_per_partition,
            origin=snapshot.path(name),
        )
        for name, columns in schemas.DECLARED.items()
        if name in snapshot
    }
    if not tables:
        raise MissingTable(
            f"the snapshot folder {snapshot.folder} holds none of the operational tables"
        )
    return tables


def _get_table(tables: Mapping[str, StoredTable], name: str, root: str) -> StoredTable:
    if name not in tables:
        raise MissingTable(
            f"the warehouse {root} has no table {name}; it has: {', '.join(sorted(tables)) or 'none'}"
        )
    return tables[name]
