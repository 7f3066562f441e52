"""Ingest a fetcher's landed JSON files into the response table that the loads read.

Files may be at any depth under ``<folder>/feed=<name>/``, usually partitioned by fetch date. Each
line is one response: a JSON object with the columns of the feed's table and the body as a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.rules import any_of
from ringledger.functions.times import date_of
from ringledger.operators.joins import union_by_name
from ringledger.schemas import FEEDS, Table
from ringledger.sources.landed import store_responses
from ringledger.streaming.batches import Inbox
from ringledger.warehouse import Transaction

# Dead-letter table for lines that don't match their feed's schema.
REJECTED_LINES = Table(
    "rejected_lines",
    "feed string, file string, line string, rejected_at timestamp_ntz",
    dated_by="rejected_at",
    audit_time="rejected_at",
)


def write_deliveries(responses: DataFrame, folder: str) -> None:
    """Simulate a fetcher by writing rows with a ``feed`` column to a landing folder as JSON."""
    responses.withColumn("fetched_on", date_of("fetched_at")).write.partitionBy(
        "feed", "fetched_on"
    ).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        folder, mode="append"
    )


def start_collector(inbox: Inbox) -> StreamingQuery:
    """Start the stream that ingests new files into ``responses``, skipping stored responses."""
    feed_streams = [
        _read_feed_stream(inbox, feed, table) for feed, table in FEEDS.items()
    ]
    return inbox.start("collector", union_by_name(*feed_streams), _write_batch)


def _read_feed_stream(inbox: Inbox, feed: str, table: Table) -> DataFrame:
    """Stream a feed's records, setting ``line`` only if corrupt or missing a required field."""
    lines = inbox.reader(f"{table.ddl}, line string").json(
        inbox.subfolder(f"feed={feed}"), columnNameOfCorruptRecord="line"
    )
    has_missing_field = any_of(isnull(name) for name in table.columns if name != "body")
    return lines.withColumns(
        {
            "feed": lit(feed),
            "file": col("_metadata.file_path"),
            "line": coalesce(
                "line", when(has_missing_field, to_json(struct(*table.columns)))
            ),
        }
    )


def _write_batch(changes: Transaction, batch: DataFrame) -> None:
    lines = changes.stage(batch)
    store_responses(changes, lines.filter(col("line").isNull()))
    rejected = lines.filter(col("line").isNotNull())
    if not rejected.isEmpty():
        changes.append(REJECTED_LINES, rejected)
