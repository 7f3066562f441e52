"""Read and store the raw responses that a fetcher has landed for the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ringledger.operators.days import Days, collect_distinct_dates
from ringledger.operators.joins import union_by_name
from ringledger.schemas import FEEDS, Table
from ringledger.warehouse import Snapshot, Transaction

# Deduplicated responses for all feeds, ingested from landed files.
RESPONSES = Table(
    "responses",
    "feed string, response_id bigint, account_id bigint, queue_id string, target_date date, "
    "page_no int, fetched_at timestamp_ntz, body string",
    dated_by="target_date",
)


def responses(snapshot: Snapshot, feed: str, days: Days | None = None) -> DataFrame:
    """Return a feed's responses, optionally filtered to the target dates in ``days``.

    A fetcher may write directly to the feed's landing table, or land files for the collector.
    """
    table = FEEDS[feed]
    direct_responses = snapshot.read(table, days)
    if not snapshot.holds(RESPONSES):
        return direct_responses
    file_responses = snapshot.read(RESPONSES, days).filter(col("feed") == feed)
    return direct_responses.unionByName(file_responses.select(*table.columns))


def union_feed_responses(snapshot: Snapshot) -> DataFrame:
    """Union the responses of all four feeds, adding the feed name as ``feed``."""
    return union_by_name(
        *[responses(snapshot, feed).withColumn("feed", lit(feed)) for feed in FEEDS]
    )


def store_responses(txn: Transaction, deliveries: DataFrame) -> None:
    """Deduplicate deliveries from any feed and append those not already in ``responses``."""
    key = ["feed", "response_id"]
    # Duplicates of a response share a target date, so only those partitions need to be checked.
    existing = txn.read(
        RESPONSES, collect_distinct_dates(deliveries, RESPONSES.dated_by)
    )
    txn.append(
        RESPONSES, deliveries.dropDuplicates(key).join(existing, key, "left_anti")
    )
