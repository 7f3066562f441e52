"""Pre-load audits of landed responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    posexplode_outer,
    struct,
    when,
)

from ringledger.functions import payload
from ringledger.functions.numbers import or_zero, percent, total
from ringledger.functions.rules import (
    batch_name,
    label_from_description,
    matching_condition_names,
)
from ringledger.functions.times import at_hour, date_of, explode_date_range
from ringledger.operators.joins import join_group_summary, union_by_name
from ringledger.operators.merge import get_latest_per_key
from ringledger.runtime import materialize
from ringledger.schemas import FEEDS
from ringledger.settings import CLOSING_HOUR, OPENING_HOUR
from ringledger.sources import cdr_pages, queue_feeds
from ringledger.sources.fields import deduplicate_responses


def find_primary_key_violations(records: DataFrame, raw_cdrs: DataFrame) -> DataFrame:
    """Find ids that would violate the primary key under a plain delete-and-insert of each date."""
    id_counts = (
        records.filter(isnull("problem") | (col("problem") == "no_id"))
        .groupBy("cdr_id", "target_date")
        .agg(count("*").alias("n_records"))
        .withColumn(
            "first_sent", F.min("target_date").over(Window.partitionBy("cdr_id"))
        )
    )
    stored_ids = raw_cdrs.select(
        "cdr_id", date_of("start_time").alias("stored_on"), lit(True).alias("is_stored")
    )
    has_id = col("cdr_id").isNotNull()
    target_date = col("target_date")
    violations = {
        "null_key": ~has_id,
        "repeated": has_id & (col("n_records") > 1),
        "earlier_batch": has_id & (col("first_sent") < target_date),
        "stored_elsewhere": col("is_stored")
        & ~col("stored_on").eqNullSafe(target_date),
    }
    return id_counts.join(stored_ids, "cdr_id", "left").select(
        target_date,
        "cdr_id",
        explode(matching_condition_names(violations)).alias("violation"),
        "n_records",
    )


def build_report_requests(
    tracked_queues: DataFrame, date_range: tuple[Column, Column]
) -> DataFrame:
    """Build one report request per tracked queue and date, covering business hours."""
    window_end = at_hour("target_date", CLOSING_HOUR) - expr("INTERVAL 1 SECOND")
    return tracked_queues.select(
        "queue_id", explode_date_range(*date_range).alias("target_date"), "queue_label"
    ).withColumns(
        {
            "window_start": at_hour("target_date", OPENING_HOUR),
            "window_end": window_end,
            "batch_id": batch_name("target_date"),
        }
    )


def check_request_coverage(
    requests: DataFrame, stats: DataFrame, splits: DataFrame
) -> DataFrame:
    """Return the ``status`` of each request per feed: ``ok``, ``failed`` or ``missing``."""
    request_key = ["queue_id", "target_date", "feed"]
    parsed_stats = queue_feeds.parse_stats_reports(deduplicate_responses(stats))
    parsed_splits = queue_feeds.with_records(deduplicate_responses(splits))
    outcomes = {
        "stats": parsed_stats.withColumn("ok", col("problem").isNull()),
        "splits": parsed_splits.withColumn("ok", col("records").isNotNull()),
    }
    response_summary = (
        union_by_name(
            *[df.withColumn("feed", lit(feed)) for feed, df in outcomes.items()]
        )
        .groupBy(*request_key)
        .agg(count("*").alias("n_responses"), bool_or("ok").alias("ok"))
    )
    status = when(isnull("ok"), "missing").when(col("ok"), "ok").otherwise("failed")
    return (
        requests.withColumn("feed", explode(lit(list(outcomes))))
        .join(response_summary, request_key, "left")
        .withColumns({"n_responses": or_zero("n_responses"), "status": status})
        .drop("ok")
    )


def _with_record_count(feed: str, responses: DataFrame) -> DataFrame:
    """Add ``n_records``, the record count before validation, or null if the response failed."""
    if feed == "stats":
        report_count = when(payload.is_object(col("report")), 1)
        return queue_feeds.with_report(responses).withColumn("n_records", report_count)
    reader = cdr_pages if feed == "cdrs" else queue_feeds
    return reader.with_records(responses).withColumn("n_records", array_size("records"))


def count_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count deliveries, distinct responses, failures and records per feed and date.

    Records are counted map-side to avoid shuffling response bodies.
    """
    deliveries = [
        _with_record_count(feed, responses).select(
            lit(feed).alias("feed"),
            date_of(FEEDS[feed].dated_by).alias("load_date"),
            "response_id",
            "n_records",
        )
        for feed, responses in feeds.items()
    ]
    return (
        union_by_name(*deliveries)
        .groupBy("feed", "load_date", "response_id", "n_records")
        .count()
        .groupBy("feed", "load_date")
        .agg(
            F.sum("count").alias("n_deliveries"),
            count("*").alias("n_responses"),
            count_if(isnull("n_records")).alias("n_failed"),
            total("n_records").alias("n_records"),
        )
    )


def profile_payload_fields(pages: DataFrame) -> DataFrame:
    """Count call records by date, payload field and JSON type."""
    field_type_key = ["member", "json_type"]
    fields = (
        cdr_pages.with_records(deduplicate_responses(pages))
        .select("target_date", explode("records").alias("record"))
        .filter(payload.is_object(col("record")))
        .select(
            "target_date",
            posexplode_outer(col("record").cast("map<string, variant>")).alias(
                "pos", "member", "value"
            ),
        )
    )
    # Each record, even one with no fields, yields exactly one row where pos is 0 or null.
    counts = materialize(
        fields.withColumn("json_type", payload.json_type(col("value")))
        .groupBy("target_date", *field_type_key)
        .agg(
            count("*").alias("n_records"),
            count_if(or_zero("pos") == 0).alias("n_first"),
        )
    )
    daily_totals = counts.groupBy("target_date").agg(F.sum("n_first").alias("on_date"))
    return join_group_summary(
        counts.filter(col("member").isNotNull()), daily_totals, ["target_date"]
    ).select(
        "target_date",
        *field_type_key,
        "n_records",
        percent("n_records", "on_date").alias("pct_records"),
        F.min("target_date")
        .over(Window.partitionBy(*field_type_key))
        .alias("first_seen"),
    )


def build_description_history(queue_lists: DataFrame) -> DataFrame:
    """Build each queue's description history, with first-seen, last-seen and replacement dates.

    Only the latest listing per queue and date is used.
    """
    records = queue_feeds.parse_directory_records(queue_lists).filter(isnull("problem"))
    listings = get_latest_per_key(
        records.select(
            "queue_id",
            date_of("fetched_at").alias("seen"),
            "description",
            "response_id",
            "pos",
        ),
        ["queue_id", "seen"],
        ["response_id", "pos"],
    )
    queue_window = Window.partitionBy("queue_id")
    description = struct("description")
    return (
        listings.withColumn(
            "is_new",
            ~description.eqNullSafe(
                lag(description).over(queue_window.orderBy("seen"))
            ),
        )
        .withColumn("version", count_if("is_new").over(queue_window.orderBy("seen")))
        .groupBy("queue_id", "version", "description")
        .agg(
            label_from_description("description").alias("queue_label"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .withColumn(
            "replaced_on", lead("first_seen").over(queue_window.orderBy("version"))
        )
    )
