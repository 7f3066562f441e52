"""Daily load report: records received, rejected and kept per source."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from ringledger.functions.numbers import total
from ringledger.functions.times import date_literal
from ringledger.operators.joins import union_by_name
from ringledger.operators.merge import get_latest_per_key
from ringledger.plans.call_load import RECORD_ORDER
from ringledger.plans.quarantine import get_accepted_rows
from ringledger.plans.queue_load import SPLITS, STATS, QueueLoad
from ringledger.runtime import materialize
from ringledger.sources import cdr_pages, landed
from ringledger.sources.facts import Facts
from ringledger.warehouse import Warehouse


def build_load_report(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return one row per request expected for ``day`` (default: yesterday). Modifies no tables."""
    day = day or warehouse.clock().date() - timedelta(days=1)
    facts = Facts(warehouse.snapshot(), [day])
    events_by_feed = {
        load.feed: _build_queue_events(facts, load) for load in (STATS, SPLITS)
    }
    events_by_feed["cdrs"] = _build_call_events(facts)
    events = union_by_name(
        *[df.withColumn("feed", lit(feed)) for feed, df in events_by_feed.items()]
    )
    source_id = coalesce(col("account_id").cast("string"), "queue_id").alias(
        "source_id"
    )
    n_successful = F.sum("n_good")
    status = (
        when(n_successful.isNull(), "missing")
        .when(n_successful > 0, "ok")
        .otherwise("failed")
    )
    return events.groupBy(
        date_literal(day).alias("target_date"), "feed", source_id
    ).agg(
        status.alias("status"),
        total("received").alias("n_received"),
        count("problem").alias("n_rejected"),
        total("kept").alias("n_kept"),
    )


def _build_call_events(facts: Facts) -> DataFrame:
    """Build event rows for known accounts, fetches, received records and kept records."""
    pages = facts.landed("cdrs")
    page_states = cdr_pages.stage_page_states(pages)
    ready_dates, _ = cdr_pages.split_dates_by_readiness(page_states)
    parsed = cdr_pages.parse_call_records(pages, page_states).select(
        *RECORD_ORDER, "cdr_id", "problem"
    )
    records = materialize(parsed)
    latest_records = get_latest_per_key(
        get_accepted_rows(records).filter(lit(bool(ready_dates))),
        ["cdr_id"],
        RECORD_ORDER,
    )
    is_complete = (col("outcome") == cdr_pages.COMPLETE).cast("int")
    return union_by_name(
        *[
            landed.responses(facts.tables, feed).select("account_id")
            for feed in ("cdrs", "queues")
        ],
        cdr_pages.find_pagination_stops(page_states).select(
            "account_id", is_complete.alias("n_good")
        ),
        records.select("account_id", "problem", lit(1).alias("received")),
        latest_records.select("account_id", lit(1).alias("kept")),
    )


def _build_queue_events(facts: Facts, load: QueueLoad) -> DataFrame:
    """Build event rows for tracked queues, responses, received records and kept records.

    Each response adds 1 to ``n_good`` and each failure subtracts 1, so the sum counts successes.
    """
    rows = materialize(load.landed_rows(facts.tables, facts.days).drop("payload"))
    has_failed = isnull("pos") if "pos" in rows.columns else col("problem").isNotNull()
    queues = facts.tracked_queues.select("queue_id")
    responses = facts.landed(load.feed).select("queue_id", "response_id").distinct()
    return union_by_name(
        queues,
        responses.join(queues, "queue_id").select("queue_id", lit(1).alias("n_good")),
        rows.filter(has_failed).select("queue_id", lit(-1).alias("n_good")),
        rows.filter(~has_failed).select(
            "queue_id", "problem", lit(1).alias("received")
        ),
        load.winners(get_accepted_rows(rows)).select("queue_id", lit(1).alias("kept")),
    )
