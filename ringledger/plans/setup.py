"""Initialize a warehouse."""

from __future__ import annotations

from functools import partial

from ringledger.operators.merge import create_empty_df
from ringledger.plans.trust import ensure_trust_row
from ringledger.runtime import run_together
from ringledger.schemas import SETTINGS_TABLES, STORED_TABLES, Table
from ringledger.warehouse import Snapshot, Transaction, Warehouse
from ringledger.warehouse.catalog import DATABASE_MARKER


def set_up(
    warehouse: Warehouse, source: Snapshot | None = None, database: str | None = None
) -> None:
    """Create any missing tables and the trust row. This operation is idempotent.

    Args:
        source: A snapshot used to seed the new tables, such as an export from another system.
        database: A catalog database in which to register the tables and the four KPI views. It
            is kept in sync from then on.
    """
    with warehouse.transaction("setup") as txn:
        missing_tables = [
            table for table in (*STORED_TABLES, *SETTINGS_TABLES) if not txn.owns(table)
        ]
        run_together(
            txn.spark,
            *[partial(_create, txn, table, source) for table in missing_tables],
        )
        ensure_trust_row(txn)
        if database:
            txn.set_mark(DATABASE_MARKER, database)


def update_settings(warehouse: Warehouse, source: Snapshot) -> None:
    """Overwrite the tracked numbers and queues with those from ``source``."""
    with warehouse.transaction("settings") as txn:
        for table in SETTINGS_TABLES:
            txn.replace(table, source.read(table))


def _create(changes: Transaction, table: Table, source: Snapshot | None) -> None:
    seed_snapshot = next(
        (
            snapshot
            for snapshot in (changes, source)
            if snapshot and snapshot.holds(table)
        ),
        None,
    )
    changes.replace(
        table,
        (
            seed_snapshot.read(table)
            if seed_snapshot
            else create_empty_df(changes.spark, table)
        ),
    )
