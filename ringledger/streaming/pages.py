"""Streaming ingestion of call pages: track pagination and load dates as they become complete.

Pages may be out of order, duplicated or superseded by a retry. A retry can invalidate a page
sequence that looked complete, in which case its date must be rolled back. The call table is
therefore always derived from its baseline at stream start and the currently complete dates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringledger.operators.days import Days, collect_distinct_dates, is_on_dates
from ringledger.operators.joins import bloom_semi_join, union_by_name
from ringledger.operators.merge import get_latest_per_key
from ringledger.plans.call_load import (
    RECORD_ORDER,
    replace_call_days,
    find_resent_calls,
)
from ringledger.plans.quarantine import (
    get_accepted_rows,
    quarantine_rejected_rows,
    with_rejected_payload,
)
from ringledger.runtime import run_together
from ringledger.schemas import CDR_PAGES, RAW_CDRS, DerivedTable, Table
from ringledger.sources import cdr_pages
from ringledger.streaming.batches import Inbox
from ringledger.warehouse import Snapshot, Transaction, WriteConflict

TRACKED_PAGES = DerivedTable(
    "tracked_pages",
    "account_id bigint, target_date date, page_no int, response_id bigint, more boolean, "
    "n_records bigint",
    dated_by="target_date",
)
FETCH_STATUS = DerivedTable(
    "fetch_status",
    "account_id bigint, target_date date, status string, stop_page int, n_records bigint",
    dated_by="target_date",
)

# State tables for the call load: page bodies, page summaries and the records of complete dates.
HELD_BODIES = replace(CDR_PAGES, name="held_bodies")
HELD_PAGES = replace(TRACKED_PAGES, name="held_pages")
HELD_RECORDS = DerivedTable(
    "held_records",
    "target_date date, account_id bigint, page_no int, pos int, cdr_id string, to_id string, "
    "start_time timestamp_ntz, answer_time timestamp_ntz, end_time timestamp_ntz, duration int, "
    "caller_name string, user_extension string, ingested_at timestamp_ntz",
    dated_by="target_date",
    audit_time="ingested_at",
)

# Metadata keys: the version at stream start, and the call table's fingerprint after the last batch.
_BASELINE = "call stream baseline"
_LEFT_AS = "call stream fingerprint"


def start_fetch_progress(inbox: Inbox) -> StreamingQuery:
    """Start the stream that updates ``fetch_status``. It stores page summaries, not bodies."""

    def process_batch(txn: Transaction, pages: DataFrame) -> None:
        dates, states = _record_page_summaries(txn, TRACKED_PAGES, pages)
        txn.replace(FETCH_STATUS, cdr_pages.fetch_status(states), dates)

    return inbox.start("fetch_progress", inbox.arrivals(CDR_PAGES), process_batch)


def start_call_load(inbox: Inbox) -> StreamingQuery:
    """Stream pages into ``raw_cdrs``, matching a batch load. Must be the table's only writer."""

    def process_batch(txn: Transaction, pages: DataFrame) -> None:
        if txn.mark(_LEFT_AS) not in (None, txn.fingerprint(RAW_CDRS)):
            raise WriteConflict(
                "another job has written raw_cdrs since this stream began"
            )
        txn.set_mark(_BASELINE, txn.mark(_BASELINE, txn.manifest.version))
        _load_pages(txn, inbox.warehouse.snapshot(txn.mark(_BASELINE)), pages)
        txn.set_mark(_LEFT_AS, txn.fingerprint(RAW_CDRS))

    return inbox.start("call_load", inbox.arrivals(CDR_PAGES), process_batch)


def _record_page_summaries(
    txn: Transaction, table: Table, pages: DataFrame
) -> tuple[Days, DataFrame]:
    """Upsert page summaries into ``table``; return the affected dates and their page states."""
    dates = txn.merge(
        table,
        txn.stage(cdr_pages.summarize_pages(pages)),
        lambda existing, updates: get_latest_per_key(
            existing.unionByName(updates),
            [*cdr_pages.FETCH_KEY, "page_no"],
            ["response_id"],
        ),
    )
    return dates, cdr_pages.get_page_states(txn.read(table, dates))


def _load_pages(txn: Transaction, baseline: Snapshot, pages: DataFrame) -> None:
    existing_pages = txn.read(HELD_PAGES, collect_distinct_dates(pages, "target_date"))
    (dates, states), _ = run_together(
        txn.spark,
        lambda: _record_page_summaries(txn, HELD_PAGES, pages),
        lambda: txn.append(HELD_BODIES, pages),
    )
    # Duplicate or superseded pages don't trigger a reload of their date.
    new_pages = txn.read(HELD_PAGES, dates).join(
        existing_pages, "response_id", "left_anti"
    )
    states = states.join(new_pages.select("target_date"), "target_date", "left_semi")
    ready_dates, incomplete_dates = cdr_pages.split_dates_by_readiness(states)
    dates = ready_dates | (incomplete_dates & txn.written_days(HELD_RECORDS))
    if not dates:
        return
    parsed = cdr_pages.parse_call_records(txn.read(HELD_BODIES, ready_dates), states)
    records = txn.stage(with_rejected_payload(parsed))

    def write_records() -> None:
        previous_records = txn.read(HELD_RECORDS, dates)
        txn.replace(HELD_RECORDS, get_accepted_rows(records), dates)
        _recompute_calls(
            txn, baseline, previous_records.unionByName(txn.read(HELD_RECORDS, dates))
        )

    run_together(
        txn.spark, write_records, lambda: quarantine_rejected_rows(txn, "cdrs", records)
    )


def _recompute_calls(txn: Transaction, baseline: Snapshot, changed: DataFrame) -> None:
    """Overwrite the call table dates affected by the old and new records in ``changed``."""
    streamed = txn.read(HELD_RECORDS)
    loaded_dates = txn.written_days(HELD_RECORDS)
    all_versions = union_by_name(baseline.read(RAW_CDRS), streamed)
    affected_dates = set().union(
        *run_together(
            txn.spark,
            lambda: collect_distinct_dates(changed, "target_date"),
            lambda: collect_distinct_dates(changed, "start_time"),
            lambda: collect_distinct_dates(
                find_resent_calls(all_versions, changed), "start_time"
            ),
        )
    )
    is_affected = is_on_dates("start_time", affected_dates)
    # Records on other dates are only needed to deduplicate by ID, so prune their other columns.
    unaffected = streamed.filter(~is_affected).select(
        "cdr_id", "start_time", *RECORD_ORDER
    )
    existing = baseline.read(RAW_CDRS, affected_dates - loaded_dates)
    affected = streamed.filter(is_affected)
    records = union_by_name(
        affected,
        bloom_semi_join(unaffected, union_by_name(affected, existing), "cdr_id"),
    )
    calls = replace_call_days(existing, records, loaded_dates, txn.now)
    txn.replace(RAW_CDRS, calls.filter(is_affected), affected_dates)
