"""Schemas, keys and defaults for the stored tables, settings tables and landed feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: Table name in the warehouse and the catalog.
        ddl: Column definitions, as comma-separated ``name type`` pairs.
        key: Primary key columns to enforce on every write, if any.
        dated_by: Column whose date is the partition key, if the table is partitioned.
        required: Non-key columns that must not be null.
        defaults: Default values for columns that a writer omits.
        audit_time: Audit column that defaults to the run timestamp when a writer omits it.
        combine: For a table stored as appended changes, the function that merges them into rows.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    audit_time: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


class DerivedTable(Table):
    """A table maintained by one incremental job. A new branch resets both the table and the job."""


QUEUE_CONFIG = Table(
    "queue_config",
    "queue_id string, queue_label string, description string, discovered_at timestamp_ntz",
    key=("queue_id",),
    audit_time="discovered_at",
)
RAW_CDRS = Table(
    "raw_cdrs",
    "cdr_id string, to_id string, start_time timestamp_ntz, answer_time timestamp_ntz, "
    "end_time timestamp_ntz, duration int, caller_name string, user_extension string, "
    "ingested_at timestamp_ntz, ingestion_batch string",
    key=("cdr_id",),
    dated_by="start_time",
    audit_time="ingested_at",
)
RAW_QUEUE_STATS = Table(
    "raw_queue_stats",
    "queue_id string, queue_label string, date_start date, date_end date, calls_offered int, "
    "calls_handled int, abandoned_calls int, abandoned_rate double, average_talk_time int, "
    "average_handle_time int, ingested_at timestamp_ntz",
    key=("queue_id", "date_start", "date_end"),
    dated_by="date_start",
    audit_time="ingested_at",
)
RAW_QUEUE_SPLITS = Table(
    "raw_queue_splits",
    "queue_id string, queue_label string, interval_ts timestamp_ntz, volume int, "
    "period_type string, ingested_at timestamp_ntz",
    key=("queue_id", "interval_ts", "period_type"),
    dated_by="interval_ts",
    audit_time="ingested_at",
)
TRUST_STATE = Table(
    "trust_state",
    "id bigint, state string, counting_model string, approved_week string, "
    "last_signoff timestamp_ntz, updated_at timestamp_ntz",
    key=("id",),
    required=("state",),
    defaults={"id": 1, "state": "blocked"},
    audit_time="updated_at",
)
VALIDATION_DAYS = Table(
    "validation_days",
    "call_date date, invariant_pass boolean, drift_pct double, drift_status string, "
    "explanation string, evidence string, tech_approver string, ops_approver string, "
    "tech_signoff_at timestamp_ntz, ops_signoff_at timestamp_ntz, final_decision string",
    key=("call_date",),
)

# When each day's verdict last changed. Sign-offs made before this timestamp are stale.
VERDICT_TIMES = Table("verdict_times", "call_date date, verdict_at timestamp_ntz")

# Change log for the ledger. Each revision holds the full row after a change.
LEDGER_REVISIONS = Table(
    "ledger_revisions",
    f"revision_id bigint, {VALIDATION_DAYS.ddl}, verdict_at timestamp_ntz",
)
FACT_TABLES = (RAW_CDRS, RAW_QUEUE_STATS, RAW_QUEUE_SPLITS)
STORED_TABLES = (QUEUE_CONFIG, *FACT_TABLES, TRUST_STATE, VALIDATION_DAYS)

TRACKED_NUMBERS = Table(
    "tracked_numbers",
    "to_id string, centre_id bigint",
    key=("to_id",),
    required=("centre_id",),
)
TRACKED_QUEUES = Table(
    "tracked_queues",
    "queue_id string, queue_label string, centre_id bigint",
    key=("queue_id",),
    required=("queue_label", "centre_id"),
)
SETTINGS_TABLES = (TRACKED_NUMBERS, TRACKED_QUEUES)

# Landing tables hold one row per delivery, so redelivered responses appear as duplicates.
CDR_PAGES = Table(
    "cdr_pages",
    "response_id bigint, account_id bigint, target_date date, page_no int, "
    "fetched_at timestamp_ntz, body string",
    dated_by="target_date",
)
_QUEUE_RESPONSE_DDL = "response_id bigint, queue_id string, target_date date, fetched_at timestamp_ntz, body string"
STATS_RESPONSES = Table("stats_responses", _QUEUE_RESPONSE_DDL, dated_by="target_date")
SPLIT_RESPONSES = Table("split_responses", _QUEUE_RESPONSE_DDL, dated_by="target_date")
QUEUE_LISTS = Table(
    "queue_lists",
    "response_id bigint, account_id bigint, fetched_at timestamp_ntz, body string",
    dated_by="fetched_at",
)
FEEDS = {
    "cdrs": CDR_PAGES,
    "stats": STATS_RESPONSES,
    "splits": SPLIT_RESPONSES,
    "queues": QUEUE_LISTS,
}

# Rows rejected by each feed's load. ``pos`` is null when a whole response failed.
QUARANTINE_TABLES = {
    feed: Table(
        f"rejected_{feed}",
        "load_date date, response_id bigint, pos int, reason string, payload string, "
        "rejected_at timestamp_ntz",
        dated_by="load_date",
        audit_time="rejected_at",
    )
    for feed in FEEDS
}
