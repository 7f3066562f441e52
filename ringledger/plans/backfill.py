"""Daily job and backfill: load three feeds for one or more dates, then validate those dates.

A run commits three times: the dates it plans to load, then their calls and queue reports,
then their verdicts and the trust flag. Each commit checkpoints the remaining work, so ``resume``
can finish a run interrupted at any point, and a verdict is never committed before its data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from ringledger.kpis.daily import compute_overall_kpis
from ringledger.operators.days import create_dates_df, date_range, is_on_dates
from ringledger.plans import queue_load
from ringledger.plans.call_load import load_calls, load_records
from ringledger.plans.validation import validate
from ringledger.runtime import run_together
from ringledger.schemas import VALIDATION_DAYS
from ringledger.sources import cdr_pages, landed
from ringledger.sources.facts import Facts
from ringledger.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

PLANNED = "planned"
LOADED = "loaded"
VALIDATED = "validated"

# Checkpoint markers that list the pending dates for each step.
_TO_LOAD = "days to load"
_TO_VALIDATE = "days to validate"

_VERDICT_COLUMNS = (
    "invariant_pass",
    "drift_pct",
    "drift_status",
    "evidence",
    "final_decision",
)

StepListener = Callable[[str], None]


def _log_step(step: str) -> None:
    log.info("dates %s", step)


def run_daily(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Load and validate one date, defaulting to yesterday in the session time zone."""
    day = day or warehouse.clock().date() - timedelta(days=1)
    return backfill(warehouse, day, day)


def backfill(
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
    on_step: StepListener = _log_step,
) -> DataFrame:
    """Load and validate an inclusive date range, or every date with landed pages.

    A date with an incomplete call fetch is skipped in all feeds and doesn't block other dates.
    Returns each date's ``outcome``, KPIs and verdict. Calls ``on_step`` after each committed step.
    """
    if (start_date is None) != (end_date is None):
        raise ValueError("give both ends of the range, or neither")
    days = date_range(start_date, end_date) if start_date else None
    loaded_days, skipped_days = _load(warehouse, days, on_step)
    _validate(warehouse, on_step)
    return _summarize_outcomes(
        warehouse.snapshot(), days or loaded_days | skipped_days, loaded_days
    )


def resume(warehouse: Warehouse, on_step: StepListener = _log_step) -> None:
    """Resume an interrupted run using only the state stored in the warehouse."""
    if days := _get_pending_dates(warehouse.snapshot(), _TO_LOAD):
        _load(warehouse, days, on_step)
    _validate(warehouse, on_step)


def load_feeds(txn: Transaction) -> None:
    """Load all landed calls, statistics and volumes, treating each feed independently."""
    loaders = (load_calls, queue_load.STATS.run, queue_load.SPLITS.run)
    run_together(txn.spark, *[partial(loader, txn) for loader in loaders])


def _load(
    warehouse: Warehouse, days: Collection[date] | None, on_step: StepListener
) -> tuple[set[date], set[date]]:
    """Load the dates that are ready, and return the loaded and skipped dates."""
    pages = landed.responses(warehouse.snapshot(), "cdrs", days)
    page_states = cdr_pages.stage_page_states(pages)
    ready_days, skipped_days = cdr_pages.split_dates_by_readiness(page_states)
    with warehouse.transaction("plan load") as txn:
        _set_pending_dates(
            txn,
            _TO_LOAD,
            (_get_pending_dates(txn, _TO_LOAD) - skipped_days) | ready_days,
        )
    if ready_days:
        on_step(PLANNED)
        with warehouse.transaction("load") as txn:
            run_together(
                txn.spark,
                lambda: load_records(
                    txn, cdr_pages.parse_call_records(pages, page_states, ready_days)
                ),
                lambda: queue_load.STATS.run(txn, ready_days),
                lambda: queue_load.SPLITS.run(txn, ready_days),
            )
            _set_pending_dates(
                txn, _TO_LOAD, _get_pending_dates(txn, _TO_LOAD) - ready_days
            )
            _set_pending_dates(
                txn, _TO_VALIDATE, _get_pending_dates(txn, _TO_VALIDATE) | ready_days
            )
        on_step(LOADED)
    return ready_days, skipped_days


def _validate(warehouse: Warehouse, on_step: StepListener) -> None:
    if _get_pending_dates(warehouse.snapshot(), _TO_VALIDATE):
        with warehouse.transaction("validate") as txn:
            validate(txn, _get_pending_dates(txn, _TO_VALIDATE))
            _set_pending_dates(txn, _TO_VALIDATE, set())
        on_step(VALIDATED)


def _get_pending_dates(snapshot: Snapshot, marker: str) -> set[date]:
    return set(map(date.fromisoformat, snapshot.mark(marker, [])))


def _set_pending_dates(txn: Transaction, marker: str, days: set[date]) -> None:
    if days != _get_pending_dates(txn, marker):
        txn.set_mark(marker, sorted(day.isoformat() for day in days))


def _summarize_outcomes(
    snapshot: Snapshot, days: Collection[date], loaded_days: set[date]
) -> DataFrame:
    was_loaded = is_on_dates("call_date", loaded_days)
    ledger = (
        snapshot.read(VALIDATION_DAYS)
        .filter(was_loaded)
        .select("call_date", *_VERDICT_COLUMNS)
    )
    return (
        create_dates_df(snapshot.spark, days, "call_date")
        .withColumn("outcome", when(was_loaded, "loaded").otherwise("fetch_failed"))
        .join(compute_overall_kpis(Facts(snapshot, loaded_days)), "call_date", "left")
        .join(ledger, "call_date", "left")
        .orderBy("call_date")
    )
