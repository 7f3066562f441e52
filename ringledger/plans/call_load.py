"""Load call records, overwriting the partition of each fetched date.

Multiple dates load in a single pass, with the same result as loading them in date order:
delete the calls that start on the date, then upsert that date's records by id, regardless of
their start time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ringledger.functions.rules import batch_name
from ringledger.functions.times import date_of
from ringledger.operators.days import Days, collect_distinct_dates, is_on_dates
from ringledger.operators.joins import bloom_semi_join
from ringledger.operators.merge import conform_to_schema, get_latest_per_key
from ringledger.plans.quarantine import (
    get_accepted_rows,
    quarantine_rejected_rows,
    with_rejected_payload,
)
from ringledger.runtime import materialize, run_together
from ringledger.schemas import RAW_CDRS
from ringledger.sources import cdr_pages, landed
from ringledger.warehouse import Transaction

# Sort order for deduplication: the last record for each id is kept.
RECORD_ORDER = ("target_date", "account_id", "page_no", "pos")


def get_loadable_records(
    pages: DataFrame, stage: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return the parsed records for dates whose fetches are all complete."""
    page_states = cdr_pages.stage_page_states(pages, stage)
    ready_days, _ = cdr_pages.split_dates_by_readiness(page_states)
    return cdr_pages.parse_call_records(pages, page_states, ready_days)


def get_pending_records(pages: DataFrame) -> tuple[DataFrame, Days]:
    """Return the accepted records that are ready to load, and their target dates."""
    records = materialize(get_accepted_rows(get_loadable_records(pages)))
    return records, collect_distinct_dates(records, "target_date")


def build_call_rows(records: DataFrame, loaded_days: Days, now: datetime) -> DataFrame:
    """Build deduplicated call table rows from the accepted ``records`` for ``loaded_days``."""
    latest = get_latest_per_key(records, ["cdr_id"], RECORD_ORDER)
    is_overwritten = is_on_dates("start_time", loaded_days) & (
        date_of("start_time") > col("target_date")
    )
    retained_calls = latest.filter(~is_overwritten).withColumn(
        "ingestion_batch", batch_name("target_date")
    )
    return conform_to_schema(retained_calls, RAW_CDRS, now)


def with_replaced_flag(
    existing: DataFrame, resent_calls: DataFrame, loaded_days: Days
) -> DataFrame:
    """Add a ``replaced`` flag for existing calls that start on a loaded date or were resent."""
    resent_ids = (
        resent_calls.select("cdr_id").distinct().withColumn("resent", lit(True))
    )
    is_replaced = is_on_dates("start_time", loaded_days) | col("resent").isNotNull()
    return existing.join(resent_ids, "cdr_id", "left").select(
        *existing.columns, is_replaced.alias("replaced")
    )


def get_unchanged_calls(
    existing: DataFrame, resent_calls: DataFrame, loaded_days: Days
) -> DataFrame:
    """Return the existing calls that the load does not replace."""
    return (
        with_replaced_flag(existing, resent_calls, loaded_days)
        .filter(~col("replaced"))
        .drop("replaced")
    )


def replace_call_days(
    existing: DataFrame, records: DataFrame, loaded_days: Days, now: datetime
) -> DataFrame:
    """Return the call table after loading accepted ``records`` for target dates ``loaded_days``."""
    return get_unchanged_calls(existing, records, loaded_days).unionByName(
        build_call_rows(records, loaded_days, now)
    )


def find_resent_calls(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Return the id and start time of the ``calls`` whose id appears in ``records``."""
    return bloom_semi_join(calls.select("cdr_id", "start_time"), records, "cdr_id")


def store_calls(changes: Transaction, records: DataFrame) -> None:
    """Write accepted records, rewriting only the affected date partitions.

    A resent id may exist in any partition, so the id and start time of all other dates are
    scanned. Only the few matching ids, not all incoming ones, are then joined to the full rows.
    """
    date_pairs = (
        records.select("target_date", date_of("start_time")).distinct().collect()
    )
    if not date_pairs:
        return
    loaded_days, start_days = map(set, zip(*date_pairs))
    other_day_calls = changes.read(RAW_CDRS).filter(
        ~is_on_dates("start_time", loaded_days)
    )
    resent_calls = changes.stage(find_resent_calls(other_day_calls, records))
    affected_days = (
        loaded_days | start_days | collect_distinct_dates(resent_calls, "start_time")
    )
    unchanged_calls = get_unchanged_calls(
        changes.read(RAW_CDRS, affected_days - loaded_days), resent_calls, loaded_days
    )
    new_calls = build_call_rows(records, loaded_days, changes.now)
    changes.replace(RAW_CDRS, unchanged_calls.unionByName(new_calls), affected_days)


def load_calls(changes: Transaction, days: Days | None = None) -> None:
    """Load the landed call pages for ``days``, or for all dates.

    Dates with incomplete pagination or no valid records leave the call table unchanged.
    """
    pages = landed.responses(changes, "cdrs", days)
    load_records(changes, get_loadable_records(pages, changes.stage))


def load_records(changes: Transaction, parsed: DataFrame) -> None:
    """Write the valid records of fully fetched dates and quarantine the rejected ones."""
    records = changes.stage(with_rejected_payload(parsed))
    run_together(
        changes.spark,
        lambda: store_calls(changes, get_accepted_rows(records)),
        lambda: quarantine_rejected_rows(changes, "cdrs", records),
    )
