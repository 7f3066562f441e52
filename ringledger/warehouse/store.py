"""Atomic updates of plain Parquet tables using the write-audit-publish pattern.

Overwriting Parquet in place can lose a partition or expose a partial one if a job fails. Instead,
each change is written to a new folder and its keys are validated there. A small JSON manifest
then maps each date partition of each table to its folder::

    <root>/raw_cdrs/<write id>/day=2024-03-26/part-*.parquet
    <root>/_manifests/00000007.json

Readers use the latest manifest, so a load's changes become visible atomically across all tables.
Published files are never modified or deleted.
"""

from __future__ import annotations

import copy
import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ringledger.files import Folder
from ringledger.functions.times import date_of
from ringledger.operators.days import Days, collect_distinct_dates, is_on_dates
from ringledger.operators.merge import (
    conform_to_schema,
    find_key_violations,
    create_empty_df,
)
from ringledger.runtime import materialize, create_scratch_folder, get_session_time
from ringledger.schemas import DerivedTable, Table
from ringledger.warehouse import catalog
from ringledger.warehouse.manifest import (
    PARTITION_COLUMN,
    WHOLE,
    History,
    Manifest,
    part_day,
    part_name,
)

MAX_FOLDERS_PER_DAY = 64


class ConstraintViolation(ValueError):
    """Raised when a write contains a null or duplicate key, or a null in a required column."""


class Snapshot:
    """A view of all warehouse tables at a single version."""

    def __init__(self, root: Folder, manifest: Manifest):
        self.spark = root.spark
        self.root = root
        self.manifest = manifest

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, pruning partitions to ``days`` if given.

        A table with a primary key must be set up first. Other tables are empty until written.
        """
        if table.key and not self.holds(table):
            raise LookupError(
                f"{self.root.path} has no table {table.name}; set it up first"
            )
        partitions = self.manifest.parts.get(table.name, {})
        selected_partitions = (
            partitions if days is None else {part_name(day) for day in days}
        )
        paths = [
            path
            for name in sorted(selected_partitions)
            for path in partitions.get(name, ())
        ]
        if not self._inherits(table):
            return self._scan(table, paths)
        if not partitions:
            return self._inherited(table, days)
        overwritten_days = {part_day(name) for name in partitions}
        if days is None:
            inherited_df = self._inherited(table, None).filter(
                ~is_on_dates(table.dated_by, overwritten_days)
            )
        else:
            inherited_df = self._inherited(table, set(days) - overwritten_days)
        return inherited_df.unionByName(self._scan(table, paths))

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot, either written or inherited."""
        return table.name in self.manifest.parts or self._inherits(table)

    def owns(self, table: Table) -> bool:
        """Return whether the table was fully written here, independent of any base or export."""
        return WHOLE in self.manifest.parts.get(table.name, {})

    def mark(self, name: str, default=None):
        """Return a marker that a job committed with its data to track its progress."""
        return self.manifest.marks.get(name, default)

    def written_days(self, table: Table) -> set[date | None]:
        """Return the dates of the table's non-empty partitions written by this warehouse."""
        partitions = self.manifest.parts.get(table.name, {})
        return {part_day(name) for name, paths in partitions.items() if paths}

    def fingerprint(self, table: Table) -> str:
        """Return a hash that changes whenever the table is written."""
        partitions = sorted(self.manifest.parts.get(table.name, {}).items())
        return hashlib.sha256(repr(partitions).encode()).hexdigest()

    def changed_days(self, table: Table, since: Snapshot) -> set[date | None] | None:
        """Return the dates written since an earlier snapshot, or ``None`` for a full overwrite."""
        old, new = (
            snapshot.manifest.parts.get(table.name, {}) for snapshot in (since, self)
        )
        changed = {
            name for name in old.keys() | new.keys() if old.get(name) != new.get(name)
        }
        return None if WHOLE in changed else {part_day(name) for name in changed}

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table)
        df = self.spark.read.schema(table.ddl).parquet(
            *[f"{self.root.path}/{p}" for p in paths]
        )
        return table.combine(df).select(*table.columns) if table.combine else df

    @cached_property
    def _base(self) -> Snapshot | None:
        if not self.manifest.base:
            return None
        root, version = self.manifest.base
        return Warehouse(self.spark, root).snapshot(version)

    def _inherits(self, table: Table) -> bool:
        """Return whether dates not written here fall back to a base snapshot or an export."""
        if self.owns(table) or isinstance(table, DerivedTable):
            return False
        return (
            self._base.holds(table)
            if self._base
            else self.root.has(f"{table.name}.parquet")
        )

    def _inherited(self, table: Table, days: Days | None) -> DataFrame:
        if self._base:
            return self._base.read(table, days)
        df = self._scan(table, [f"{table.name}.parquet"])
        return df if days is None else df.filter(is_on_dates(table.dated_by, days))


class Transaction(Snapshot):
    """A set of changes that stay isolated until committed atomically.

    A transaction reads its own writes. Threads may share one if they write to different tables.
    """

    def __init__(self, start: Snapshot, now: datetime, scratch: Folder):
        super().__init__(start.root, copy.deepcopy(start.manifest))
        self.now = now
        self._scratch = scratch

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse. The result is valid until the transaction ends."""
        return materialize(rows, self._scratch)

    def set_mark(self, name: str, value) -> None:
        self.manifest.marks[name] = value

    def replace(self, table: Table, rows: DataFrame, days: Days | None = None) -> None:
        """Overwrite the given date partitions, or the whole table, with ``rows``."""
        if days is None:
            self.manifest.parts[table.name] = {WHOLE: [], **self._write(table, rows)}
        elif days:
            cleared_partitions = {part_name(day): [] for day in days}
            written_partitions = self._write(table, rows)
            if (
                unexpected_partitions := written_partitions.keys()
                - cleared_partitions.keys()
            ):
                raise ValueError(
                    f"{table.name}: rows outside the dates to replace: {unexpected_partitions}"
                )
            self.manifest.parts.setdefault(table.name, {}).update(
                cleared_partitions | written_partitions
            )

    def merge(
        self,
        table: Table,
        incoming: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Days | None:
        """Write ``combine(existing, incoming)`` for the dates in ``incoming`` and return the dates.

        ``incoming`` is evaluated more than once, so stage it first if it is expensive to compute.
        """
        incoming = conform_to_schema(incoming, table, self.now)
        days = (
            collect_distinct_dates(incoming, table.dated_by) if table.dated_by else None
        )
        self.replace(table, combine(self.read(table, days), incoming), days)
        return days

    def insert(self, table: Table, rows: DataFrame) -> None:
        """Insert rows, enforcing key uniqueness across all partitions."""
        self.merge(table, rows, DataFrame.unionByName)
        _validate_keys(table, self.read(table))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a partitioned table that has no key, without rewriting existing files.

        A partition that accumulates too many small folders is compacted into one.
        """
        if table.key or self._inherits(table):
            self.insert(table, rows)
            return
        days_to_compact = set()
        for name, new_paths in self._write(table, rows).items():
            paths = self.manifest.parts.setdefault(table.name, {}).setdefault(name, [])
            paths += new_paths
            if len(paths) > MAX_FOLDERS_PER_DAY:
                days_to_compact.add(part_day(name))
        self.replace(table, self.read(table, days_to_compact), days_to_compact)

    def _write(self, table: Table, rows: DataFrame) -> dict[str, list[str]]:
        """Write rows to a new folder, validate them and return their manifest entries."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        target = Folder(self.spark, f"{self.root.path}/{folder}")
        rows = conform_to_schema(rows, table, self.now)
        if table.dated_by:
            # Rebalancing splits large date partitions across tasks and coalesces small ones.
            dated_df = rows.withColumn(PARTITION_COLUMN, date_of(table.dated_by))
            dated_df.hint("rebalance", PARTITION_COLUMN).write.parquet(
                target.path, partitionBy=PARTITION_COLUMN
            )
            written_partitions = {
                name.partition("=")[2]: [f"{folder}/{name}"]
                for name in target.names()
                if name.startswith(f"{PARTITION_COLUMN}=")
            }
        else:
            rows.write.parquet(target.path)
            written_partitions = {WHOLE: [folder]}
        if table.key and written_partitions:
            _validate_keys(table, self._scan(table, [folder]))
        return written_partitions


def _validate_keys(table: Table, rows: DataFrame) -> None:
    if table.key and (violations := find_key_violations(rows, table).take(3)):
        details = "; ".join(f"{row.violation} ({row.key})" for row in violations)
        raise ConstraintViolation(f"{table.name}: {details}")


class Warehouse:
    """A set of versioned tables under one root folder.

    A folder of ``<table>.parquet`` exports is treated as a warehouse at version 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: Callable[[], datetime] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.clock = clock or (lambda: get_session_time(spark))
        self.history = History(self.root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        return Snapshot(self.root, self.history.load(version))

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        return self.snapshot().read(table, days)

    def branch(self, root: str | None = None) -> Warehouse:
        """Create a zero-copy branch from the current version, leaving this warehouse unchanged.

        Without ``root``, the branch is created in scratch space, which is useful for dry runs.
        """
        branch = Warehouse(
            self.spark, root or create_scratch_folder(self.spark).path, self.clock
        )
        base = (self.root.path, self.history.newest_version())
        branch.history.save(Manifest(version=1, job="branch", base=base))
        return branch

    @contextmanager
    def transaction(self, job: str) -> Iterator[Transaction]:
        """Commit all writes in the block on exit, or none of them if it raises."""
        start = self.snapshot()
        scratch = create_scratch_folder(self.spark)
        try:
            txn = Transaction(start, self.clock(), scratch)
            yield txn
        finally:
            scratch.discard()
        if txn.manifest != start.manifest:
            self.history.publish(start.manifest, txn.manifest, job, txn.now)
        catalog.sync(self.spark, self.history)
