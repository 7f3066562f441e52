"""Quarantine rejected rows with a reason, instead of failing the load or dropping them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, to_json, when

from ringledger.functions.times import date_of
from ringledger.operators.joins import union_by_name
from ringledger.operators.merge import get_latest_per_key
from ringledger.schemas import FEEDS, QUARANTINE_TABLES
from ringledger.warehouse import Transaction


def with_rejected_payload(parsed: DataFrame) -> DataFrame:
    """Replace ``record`` and ``body`` with a raw text ``payload``, set only for rejected rows."""
    raw_cols = [to_json("record")] if "record" in parsed.columns else []
    raw_cols += [col("body")] if "body" in parsed.columns else []
    payload = when(col("problem").isNotNull(), coalesce(*raw_cols))
    return parsed.withColumn("payload", payload).drop("record", "body")


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows with no ``problem``, dropping the raw payload columns."""
    return parsed.filter(isnull("problem")).drop("problem", "payload", "record", "body")


def get_rejected_rows(feed: str, parsed: DataFrame) -> DataFrame:
    """Return the rejected rows from ``with_rejected_payload`` in the quarantine table format."""
    return parsed.filter(col("problem").isNotNull()).select(
        date_of(FEEDS[feed].dated_by).alias("load_date"),
        "response_id",
        col("pos") if "pos" in parsed.columns else lit(None).cast("int").alias("pos"),
        col("problem").alias("reason"),
        "payload",
    )


def quarantine_rejected_rows(txn: Transaction, feed: str, parsed: DataFrame) -> None:
    """Upsert rejected rows into the feed's quarantine table, so reloads add no duplicates."""
    txn.merge(
        QUARANTINE_TABLES[feed],
        get_rejected_rows(feed, parsed),
        lambda existing, incoming: get_latest_per_key(
            existing.unionByName(incoming), ["response_id", "pos"], ["rejected_at"]
        ),
    )


def rejection_counts(parsed_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows by feed, date and reason, with the first response id for debugging."""
    rejected_dfs = [
        get_rejected_rows(feed, rows).withColumn("feed", lit(feed))
        for feed, rows in parsed_by_feed.items()
    ]
    return (
        union_by_name(*rejected_dfs)
        .groupBy("feed", "load_date", "reason")
        .agg(
            count("*").alias("n_rejected"),
            F.min("response_id").alias("first_response_id"),
        )
    )
