"""Read-only queries that expose each load step, for previewing what a job would do.

Table previews omit the audit timestamp, which only a real run can set.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from ringledger import schemas
from ringledger.functions import payload
from ringledger.functions.rules import batch_name, label_from_description
from ringledger.kpis.verdicts import compute_verdicts, merge_verdicts
from ringledger.operators.joins import union_by_name
from ringledger.operators.merge import conform_to_schema, find_key_violations
from ringledger.plans import trust
from ringledger.plans.call_load import get_pending_records, replace_call_days
from ringledger.plans.quarantine import get_accepted_rows
from ringledger.plans.queue_load import DIRECTORY, SPLITS, STATS, QueueLoad
from ringledger.runtime import materialize, run_together, get_session_time
from ringledger.sources import cdr_pages, queue_feeds
from ringledger.sources.facts import Facts
from ringledger.sources.fields import deduplicate_responses


def scan_cdr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records of every complete fetch as JSON, with their source metadata."""
    pages = Facts.at(spark, folder).landed("cdrs")
    records = cdr_pages.extract_page_records(pages, cdr_pages.stage_page_states(pages))
    return records.withColumn("record", to_json("record"))


def scan_queue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report from each statistics response that contains one, as JSON."""
    reports = queue_feeds.with_report(
        deduplicate_responses(Facts.at(spark, folder).landed("stats"))
    )
    return reports.filter(payload.is_object(col("report"))).select(
        "response_id", "queue_id", "target_date", to_json("report").alias("report")
    )


def _get_raw_records(
    spark: SparkSession, folder: str, feed: str, *origin: str
) -> DataFrame:
    records = queue_feeds.listed_records(
        deduplicate_responses(Facts.at(spark, folder).landed(feed))
    )
    return records.filter(col("pos").isNotNull()).select(
        "response_id", *origin, "pos", to_json("record").alias("record")
    )


def scan_queue_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw interval records of each volume response as JSON."""
    return _get_raw_records(spark, folder, "splits", "queue_id", "target_date")


def scan_queue_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records of each queue directory response as JSON."""
    return _get_raw_records(spark, folder, "queues", "account_id")


def normalize_cdrs(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid records from complete fetches to call table rows, keeping duplicates."""
    records = get_accepted_rows(
        cdr_pages.get_complete_fetch_records(Facts.at(spark, folder).landed("cdrs"))
    )
    return records.select(
        *cdr_pages.CALL_COLUMNS, batch_name("target_date").alias("ingestion_batch")
    )


def _normalize_feed(spark: SparkSession, folder: str, load: QueueLoad) -> DataFrame:
    columns = [name for name in load.table.columns if name != load.table.audit_time]
    accepted_rows = get_accepted_rows(load.landed_rows(Facts.at(spark, folder).tables))
    return accepted_rows.select(*columns, *load.order)


def normalize_queue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid reports for tracked queues to statistics rows, keeping superseded versions."""
    return _normalize_feed(spark, folder, STATS)


def normalize_queue_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid intervals for tracked queues to volume rows, keeping superseded versions."""
    return _normalize_feed(spark, folder, SPLITS)


def normalize_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each listed queue that has an ID to a directory row, keeping duplicates."""
    return _normalize_feed(spark, folder, DIRECTORY)


def infer_queue_label(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a label from the description of each queue in the stored directory."""
    directory = Facts.at(spark, folder).tables.read(schemas.QUEUE_CONFIG)
    inferred_label = label_from_description("description").alias("inferred_label")
    return directory.select("queue_id", "description", inferred_label)


def apply_column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Apply write defaults to normalized calls, setting the audit timestamp to the current time."""
    return conform_to_schema(
        normalize_cdrs(spark, folder), schemas.RAW_CDRS, get_session_time(spark)
    )


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key violations that would occur if normalized rows were inserted, not merged."""
    snapshot = Facts.at(spark, folder).tables
    incoming = {schemas.RAW_CDRS: normalize_cdrs(spark, folder)}
    incoming |= {
        job.table: _normalize_feed(spark, folder, job)
        for job in (STATS, SPLITS, DIRECTORY)
    }

    def find_table_violations(table: schemas.Table) -> DataFrame:
        keys = materialize(incoming[table].select(*table.key, *table.required))
        violations = find_key_violations(
            union_by_name(snapshot.read(table), keys), table
        )
        return violations.select(lit(table.name).alias("table_name"), "*")

    return union_by_name(
        *run_together(
            spark, *[partial(find_table_violations, table) for table in incoming]
        )
    )


def replace_cdr_day(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the call table after overwriting every date that is ready to load."""
    facts = Facts.at(spark, folder)
    records, load_dates = get_pending_records(facts.landed("cdrs"))
    return replace_call_days(
        facts.raw_cdrs, records, load_dates, get_session_time(spark)
    ).drop("ingested_at")


def _preview_merge(spark: SparkSession, folder: str, load: QueueLoad) -> DataFrame:
    merged = load.merged(Facts.at(spark, folder).tables, get_session_time(spark))
    return merged.drop(load.table.audit_time)


def replace_queue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the statistics table after landed reports overwrite those stored for their dates."""
    return _preview_merge(spark, folder, STATS)


def upsert_queue_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the volume table after upserting the landed intervals."""
    return _preview_merge(spark, folder, SPLITS)


def upsert_queue_config(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the queue directory after upserting the listed queues."""
    return _preview_merge(spark, folder, DIRECTORY)


def upsert_validation_days(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the ledger after revalidating every stored day."""
    facts = Facts.at(spark, folder)
    return merge_verdicts(
        facts.tables.read(schemas.VALIDATION_DAYS), compute_verdicts(facts)
    )


def block_trust_state(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the trust table, seeded if necessary, after revalidating every stored day."""
    facts = Facts.at(spark, folder)
    now = get_session_time(spark)
    trust_state = facts.tables.read(schemas.TRUST_STATE)
    if trust.lacks_trust_row(trust_state):
        trust_state = trust.with_initial_trust_row(trust_state, now)
    if not compute_verdicts(facts).filter("blocks_trust").isEmpty():
        trust_state = trust.with_trust_blocked(trust_state, now)
    return trust_state.drop("updated_at")
