"""Validate stored days and record the verdicts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from ringledger.functions.times import time_literal
from ringledger.kpis.verdicts import compute_verdicts, merge_verdicts
from ringledger.operators.merge import upsert
from ringledger.plans.trust import block_on_failure
from ringledger.runtime import run_together
from ringledger.schemas import VALIDATION_DAYS, VERDICT_TIMES
from ringledger.sources.facts import Facts
from ringledger.warehouse import Transaction


def validate(txn: Transaction, days: Collection[date] | None = None) -> int:
    """Write verdicts to the ledger and block trust if any verdict requires it.

    A failed verdict is recorded, not raised. Returns the number of days that block trust.
    """
    verdicts = txn.stage(compute_verdicts(Facts(txn, days)))
    n_blocking, _ = run_together(
        txn.spark,
        lambda: block_on_failure(txn, verdicts),
        lambda: record_verdicts(txn, verdicts),
    )
    return n_blocking


def record_verdicts(txn: Transaction, verdicts: DataFrame) -> None:
    """Merge verdicts into the ledger and record a timestamp for each day whose verdict changed.

    The timestamp is always later than the day's existing sign-offs, even with approver clock skew.
    """
    existing = txn.read(VALIDATION_DAYS)
    verdict_times = txn.read(VERDICT_TIMES)
    ledger = merge_verdicts(existing, verdicts)
    after_signoff = greatest("tech_signoff_at", "ops_signoff_at") + expr(
        "INTERVAL 1 MICROSECOND"
    )
    verdict_at = greatest(time_literal(txn.now), after_signoff).alias("verdict_at")
    changed_days = ledger.subtract(existing).select("call_date", verdict_at)
    run_together(
        txn.spark,
        lambda: txn.replace(VALIDATION_DAYS, ledger),
        lambda: txn.replace(
            VERDICT_TIMES, upsert(verdict_times, changed_days, ["call_date"])
        ),
    )
