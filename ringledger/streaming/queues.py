"""Streaming ingestion of queue statistics and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringledger.plans.quarantine import get_accepted_rows, quarantine_rejected_rows
from ringledger.plans.queue_load import QueueLoad
from ringledger.runtime import run_together
from ringledger.schemas import FEEDS, DerivedTable, Table
from ringledger.streaming.batches import Inbox
from ringledger.warehouse import Transaction


def provenance_table(load: QueueLoad) -> Table:
    """Define the table that tracks the source response of each stored row of a streamed feed."""
    types = {**load.table.types, **FEEDS[load.feed].types, "pos": "int"}
    ddl = ", ".join(f"{name} {types[name]}" for name in (*load.replaces, *load.order))
    return DerivedTable(f"{load.feed}_provenance", ddl, dated_by=load.table.dated_by)


def start_queue_load(inbox: Inbox, load: QueueLoad) -> StreamingQuery:
    """Stream responses into a queue table, matching a batch load of all responses so far.

    A row is upserted only if it ranks first against the existing row's provenance, so a late or
    duplicate response never overwrites newer data.
    """
    provenance = provenance_table(load)

    def upsert_latest(txn: Transaction, candidates: DataFrame) -> None:
        dates = txn.merge(
            provenance,
            candidates,
            lambda existing, updates: load.winners(existing.unionByName(updates)),
        )
        # Use a sort-merge join: provenance is small on disk but too large to broadcast per batch.
        provenance_df = txn.read(provenance, dates).hint("merge")
        latest = txn.stage(
            candidates.join(provenance_df, provenance.columns, "left_semi")
        )
        txn.merge(load.table, latest, load.upsert)

    def process_batch(txn: Transaction, responses: DataFrame) -> None:
        parsed = txn.stage(load.parse(txn, responses))
        run_together(
            txn.spark,
            lambda: upsert_latest(txn, load.winners(get_accepted_rows(parsed))),
            lambda: quarantine_rejected_rows(txn, load.feed, parsed),
        )

    return inbox.start(
        f"{load.feed}_load", inbox.arrivals(FEEDS[load.feed]), process_batch
    )
