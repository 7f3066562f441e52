"""Table storage: date-partitioned Parquet with atomic commits."""

from ringledger.warehouse.store import (
    ConstraintViolation,
    Snapshot,
    Transaction,
    Warehouse,
)

__all__ = ["ConstraintViolation", "Snapshot", "Transaction", "Warehouse"]
