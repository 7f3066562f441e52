"""Manage the trust flag, which is blocked by validation and released only by manual sign-off."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    extract,
    format_string,
    greatest,
    least,
    lit,
    struct,
    weekofyear,
    when,
)

from ringledger.functions.times import time_literal, week_start
from ringledger.kpis.verdicts import is_signed_off
from ringledger.operators.days import collect_distinct_dates, is_on_dates
from ringledger.operators.merge import (
    conform_to_schema,
    get_latest_per_key,
    update_where,
    upsert,
)
from ringledger.schemas import TRUST_STATE, VALIDATION_DAYS, VERDICT_TIMES
from ringledger.settings import TRUST_ROW_ID
from ringledger.warehouse import Snapshot, Transaction

BLOCKED, APPROVED = "blocked", "approved"
SIGNED_OFF = "signed_off"

# The two approver roles that must sign off each day.
ROLES = ("tech", "ops")


def is_trust_row() -> Column:
    return col("id") == TRUST_ROW_ID


def lacks_trust_row(trust_state: DataFrame) -> bool:
    return trust_state.filter(is_trust_row()).isEmpty()


def with_initial_trust_row(trust_state: DataFrame, now: datetime) -> DataFrame:
    """Return the table with a new trust row in the default blocked state."""
    seed_row = trust_state.sparkSession.range(1, numPartitions=1).select()
    return trust_state.unionByName(conform_to_schema(seed_row, TRUST_STATE, now))


def _update_trust_row(
    trust_state: DataFrame, updates: dict[str, Column], now: datetime
) -> DataFrame:
    return update_where(
        trust_state, is_trust_row(), {**updates, "updated_at": time_literal(now)}
    )


def with_trust_blocked(trust_state: DataFrame, now: datetime) -> DataFrame:
    """Return the table with its trust row set to blocked as of ``now``."""
    return _update_trust_row(trust_state, {"state": lit(BLOCKED)}, now)


def ensure_trust_row(txn: Transaction) -> None:
    """Insert the trust row if it is missing; otherwise write nothing."""
    trust_state = txn.read(TRUST_STATE)
    if lacks_trust_row(trust_state):
        txn.replace(TRUST_STATE, with_initial_trust_row(trust_state, txn.now))


def block_on_failure(txn: Transaction, verdicts: DataFrame) -> int:
    """Block trust if any verdict has ``blocks_trust`` set, and return the number that do."""
    n_blocking = verdicts.filter("blocks_trust").count()
    ensure_trust_row(txn)
    if n_blocking:
        txn.replace(TRUST_STATE, with_trust_blocked(txn.read(TRUST_STATE), txn.now))
    return n_blocking


def sign_off(
    txn: Transaction,
    days: Collection[date],
    role: str,
    approver: str,
    decision: str | None = None,
    explanation: str | None = None,
) -> None:
    """Record an approver's sign-off, with optional decision and explanation, on validated days."""
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    ledger = txn.read(VALIDATION_DAYS)
    if missing_days := set(days) - collect_distinct_dates(ledger, "call_date"):
        raise LookupError(
            f"no verdict to sign for {', '.join(map(str, sorted(missing_days)))}"
        )
    fields = {
        f"{role}_approver": approver,
        "final_decision": decision,
        "explanation": explanation,
    }
    updates = {name: lit(value) for name, value in fields.items() if value is not None}
    updates[f"{role}_signoff_at"] = time_literal(txn.now)
    txn.replace(
        VALIDATION_DAYS, update_where(ledger, is_on_dates("call_date", days), updates)
    )


def apply_revisions(txn: Transaction, revisions: DataFrame) -> None:
    """Upsert each date's latest revision into the ledger, unless the stored verdict is newer."""
    verdict_times = txn.read(VERDICT_TIMES).withColumnRenamed("verdict_at", "judged_at")
    latest = get_latest_per_key(revisions, ["call_date"], ["revision_id"])
    latest = latest.join(verdict_times, "call_date", "left")
    updates = txn.stage(latest.filter("judged_at IS NULL OR verdict_at >= judged_at"))
    for table in (VALIDATION_DAYS, VERDICT_TIMES):
        txn.merge(
            table, updates, lambda target, source: upsert(target, source, ["call_date"])
        )


def _is_accepted() -> Column:
    """Return whether both approvers signed off the day's current verdict; never null.

    If the verdict timestamp is unknown, a failed invariant also requires an explicit ``pass``.
    """
    is_current = least("tech_signoff_at", "ops_signoff_at") >= col("verdict_at")
    has_no_failure = ~col("invariant_pass").eqNullSafe(False)
    has_pass_decision = col("final_decision").eqNullSafe("pass")
    return is_signed_off() & coalesce(is_current, has_no_failure | has_pass_decision)


def week_decisions(snapshot: Snapshot) -> DataFrame:
    """Return the approval status of each ISO week in the ledger.

    ``decision`` is the first that applies: ``rejected`` if a day's final decision is ``fail``,
    ``incomplete`` if a day was never validated, ``awaiting_signoff`` if a day's current verdict is
    not signed off, otherwise ``signed_off``. ``n_open_failures`` counts invariant failures that
    have no current sign-off.
    """
    monday = col("week_start")
    ledger = snapshot.read(VALIDATION_DAYS).join(
        snapshot.read(VERDICT_TIMES), "call_date", "left"
    )
    failed = ~col("invariant_pass")
    signed_at = greatest("tech_signoff_at", "ops_signoff_at")
    weeks = ledger.groupBy(week_start("call_date").alias("week_start")).agg(
        count("*").alias("n_days"),
        count_if(_is_accepted()).alias("n_signed"),
        count_if(col("final_decision") == "fail").alias("n_rejected"),
        count_if(failed & ~_is_accepted()).alias("n_open_failures"),
        F.max(signed_at).alias("last_signed_at"),
        F.max(when(failed & ~_is_accepted(), col("verdict_at"))).alias(
            "open_failure_at"
        ),
        F.max(when(failed & _is_accepted(), signed_at)).alias("failure_signed_at"),
    )
    iso_year = extract(lit("YEAROFWEEK"), monday)
    decision = (
        when(col("n_rejected") > 0, "rejected")
        .when(col("n_days") < 7, "incomplete")
        .when(col("n_signed") < 7, "awaiting_signoff")
        .otherwise(SIGNED_OFF)
    )
    return weeks.select(
        format_string("%04d-W%02d", iso_year, weekofyear(monday)).alias("week"),
        "*",
        decision.alias("decision"),
    )


def release_after_signoff(txn: Transaction) -> None:
    """Record the latest signed-off week and unblock trust.

    This is skipped if an open failure belongs to a later week or occurred after the week was
    signed off. If the week is already recorded, a newer block is released only once a failure has
    been signed off after that block.
    """
    ensure_trust_row(txn)
    is_week_signed_off = col("decision") == SIGNED_OFF
    latest_signoff, failed_week, failed_at, resolved_at = (
        week_decisions(txn)
        .agg(
            F.max(when(is_week_signed_off, struct("week", "last_signed_at"))),
            F.max(when(col("n_open_failures") > 0, col("week"))),
            F.max("open_failure_at"),
            F.max("failure_signed_at"),
        )
        .first()
    )
    if latest_signoff is None or latest_signoff.week <= (failed_week or ""):
        return
    if failed_at and failed_at > latest_signoff.last_signed_at:
        return
    trust_state = txn.read(TRUST_STATE)
    row = trust_state.filter(is_trust_row()).first()
    is_resolved = resolved_at and row.updated_at and resolved_at > row.updated_at
    if latest_signoff.week > (row.approved_week or "") or (
        is_resolved and row.state == BLOCKED
    ):
        updates = {
            "state": lit(APPROVED),
            "approved_week": lit(latest_signoff.week),
            "last_signoff": time_literal(latest_signoff.last_signed_at),
        }
        txn.replace(TRUST_STATE, _update_trust_row(trust_state, updates, txn.now))
