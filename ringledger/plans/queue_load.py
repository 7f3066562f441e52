"""Load queue statistics, queue volumes and the queue directory.

Failed reports are quarantined and skipped, leaving their existing rows unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ringledger import schemas
from ringledger.functions.rules import label_from_description
from ringledger.operators.days import Days
from ringledger.operators.joins import join_dimension
from ringledger.operators.merge import conform_to_schema, get_latest_per_key, upsert
from ringledger.plans.quarantine import (
    get_accepted_rows,
    quarantine_rejected_rows,
    with_rejected_payload,
)
from ringledger.runtime import run_together
from ringledger.sources import landed, queue_feeds
from ringledger.sources.fields import deduplicate_responses
from ringledger.warehouse import Snapshot, Transaction


def _get_tracked_responses(tables: Snapshot, responses: DataFrame) -> DataFrame:
    labels = tables.read(schemas.TRACKED_QUEUES).select("queue_id", "queue_label")
    return deduplicate_responses(join_dimension(responses, labels, "queue_id"))


def _parse_stats_rows(tables: Snapshot, responses: DataFrame) -> DataFrame:
    reports = with_rejected_payload(
        queue_feeds.parse_stats_reports(_get_tracked_responses(tables, responses))
    )
    target_date = col("target_date")
    return reports.withColumns({"date_start": target_date, "date_end": target_date})


def _parse_split_rows(tables: Snapshot, responses: DataFrame) -> DataFrame:
    records = with_rejected_payload(
        queue_feeds.parse_split_records(_get_tracked_responses(tables, responses))
    )
    return records.withColumn("period_type", lit("day"))


def _parse_directory_rows(tables: Snapshot, responses: DataFrame) -> DataFrame:
    records = with_rejected_payload(
        queue_feeds.parse_directory_records(deduplicate_responses(responses))
    )
    return records.withColumn("queue_label", label_from_description("description"))


@dataclass(frozen=True)
class QueueLoad:
    """Defines how a queue feed is parsed and upserted into its table.

    Attributes:
        parse: Parses responses into rows with the table's columns, or with a ``problem``.
        replaces: The upsert key. An incoming row replaces all existing rows with the same key.
        order: Sort order for deduplication. The last incoming row for each key is kept.
    """

    feed: str
    table: schemas.Table
    parse: Callable[[Snapshot, DataFrame], DataFrame]
    replaces: tuple[str, ...]
    order: tuple[str, ...]

    def landed_rows(self, tables: Snapshot, days: Days | None = None) -> DataFrame:
        """Parse the landed responses into rows, including rejected and superseded ones."""
        return self.parse(tables, landed.responses(tables, self.feed, days))

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest row for each upsert key."""
        return get_latest_per_key(rows, self.replaces, self.order)

    def merged(self, tables: Snapshot, now: datetime) -> DataFrame:
        """Return the table with all landed responses merged in, without writing it."""
        incoming = conform_to_schema(
            self.winners(get_accepted_rows(self.landed_rows(tables))), self.table, now
        )
        return self.upsert(tables.read(self.table), incoming)

    def upsert(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return upsert(existing, incoming, self.replaces).select(*self.table.columns)

    def run(self, txn: Transaction, days: Days | None = None) -> None:
        """Load the landed responses for ``days``, or for all dates."""
        rows = txn.stage(self.landed_rows(txn, days))
        run_together(
            txn.spark,
            lambda: txn.merge(
                self.table, self.winners(get_accepted_rows(rows)), self.upsert
            ),
            lambda: quarantine_rejected_rows(txn, self.feed, rows),
        )


# A daily report also replaces existing multi-day reports that start on the same day.
STATS = QueueLoad(
    "stats",
    schemas.RAW_QUEUE_STATS,
    _parse_stats_rows,
    replaces=("queue_id", "date_start"),
    order=("response_id",),
)
SPLITS = QueueLoad(
    "splits",
    schemas.RAW_QUEUE_SPLITS,
    _parse_split_rows,
    replaces=schemas.RAW_QUEUE_SPLITS.key,
    order=("target_date", "response_id", "pos"),
)
DIRECTORY = QueueLoad(
    "queues",
    schemas.QUEUE_CONFIG,
    _parse_directory_rows,
    replaces=schemas.QUEUE_CONFIG.key,
    order=("response_id", "pos"),
)
