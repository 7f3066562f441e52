"""Audit queries that read from a warehouse or a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.audits import (
    causes,
    counting,
    feeds,
    queues,
    reconciliation,
    records,
    reloads,
)
from ringledger.audits.load_report import build_load_report
from ringledger.operators.days import (
    Days,
    create_dates_df,
    get_date_bounds,
    is_on_dates,
)
from ringledger.schemas import FEEDS, QUEUE_CONFIG
from ringledger.sources import cdr_pages
from ringledger.sources.facts import Facts
from ringledger.warehouse import Warehouse


def cdr_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether pagination completed for each account and date, and where it stopped."""
    return cdr_pages.fetch_status(
        cdr_pages.stage_page_states(Facts.at(spark, folder).landed("cdrs"))
    )


def parse_cdr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse complete fetches into typed call records with lineage and any validation error."""
    parsed = cdr_pages.get_complete_fetch_records(
        Facts.at(spark, folder).landed("cdrs")
    )
    return parsed.select(
        *cdr_pages.FETCH_KEY, "page_no", "pos", *cdr_pages.CALL_COLUMNS, "problem"
    )


def check_cdr_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed call ids that are null, duplicated, previously sent or stored on another date."""
    facts = Facts.at(spark, folder)
    return feeds.find_primary_key_violations(
        cdr_pages.get_complete_fetch_records(facts.landed("cdrs")), facts.raw_cdrs
    )


def queue_day_grid(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """List the report requests expected for ``days``, each with its time window and batch id.

    Defaults to the date range of the landed call pages.
    """
    facts = Facts.at(spark, folder)
    dates = (
        facts.landed("cdrs")
        if days is None
        else create_dates_df(spark, days, "target_date")
    )
    requests = feeds.build_report_requests(
        facts.tracked_queues, get_date_bounds(dates, "target_date")
    )
    return (
        requests if days is None else requests.filter(is_on_dates("target_date", days))
    )


def report_coverage(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Check whether each expected queue report arrived, failed or is missing."""
    facts = Facts.at(spark, folder, days)
    requests = queue_day_grid(spark, folder, days)
    return feeds.check_request_coverage(
        requests, facts.landed("stats"), facts.landed("splits")
    )


def skip_failed_reports(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """List the requests to retry for failed or missing queue reports, which a load skips."""
    return report_coverage(spark, folder, days).filter("status <> 'ok'")


def load_counts(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Count deliveries, responses, failures and records received per feed and date."""
    facts = Facts.at(spark, folder, days)
    return feeds.count_deliveries({feed: facts.landed(feed) for feed in FEEDS})


def daily_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the load report per account and queue for the latest date with landed pages."""
    latest_date = (
        Facts.at(spark, folder).landed("cdrs").agg({"target_date": "max"}).first()[0]
    )
    return build_load_report(Warehouse(spark, folder), latest_date)


def compare_counting_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each call counting model with the queue reports, per centre and overall."""
    return counting.compare_models(Facts.at(spark, folder))


def payload_shape_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types of each day's call records to detect schema drift."""
    return feeds.profile_payload_fields(Facts.at(spark, folder).landed("cdrs"))


def cdr_reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find the calls that loading the landed pages would insert, delete or update."""
    facts = Facts.at(spark, folder)
    return reloads.find_changed_calls(facts.raw_cdrs, facts.landed("cdrs"))


def kpi_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Find the reported daily counts that loading the landed pages would restate."""
    facts = Facts.at(spark, folder)
    return reloads.find_restated_counts(
        facts.raw_cdrs, facts.landed("cdrs"), facts.tracked_numbers
    )


def missed_number_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find format variants of tracked phone numbers whose calls are missing from the KPIs."""
    facts = Facts.at(spark, folder)
    return records.find_number_format_variants(facts.raw_cdrs, facts.tracked_numbers)


def duplicate_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that duplicate a call under a different id, inflating KPI 1."""
    return records.find_duplicate_records(Facts.at(spark, folder).raw_cdrs)


def cdr_quality_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, invalid and inconsistent values in each load batch of calls."""
    return records.count_batch_defects(Facts.at(spark, folder).raw_cdrs)


def late_cdr_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each date's record arrival lag in days, to size the lookback window for reruns."""
    return records.compute_arrival_lags(Facts.at(spark, folder).raw_cdrs)


def queue_stats_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find internally inconsistent stored queue statistics and the rules they violate."""
    return queues.find_rule_violations(Facts.at(spark, folder).raw_queue_stats)


def queue_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile statistics, daily volumes and hourly volumes per queue and day."""
    facts = Facts.at(spark, folder)
    return queues.reconcile_offered_calls(facts.raw_queue_stats, facts.raw_queue_splits)


def multi_day_stats_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each multi-day queue report against the sum of the daily reports in its range."""
    return queues.check_multi_day_reports(Facts.at(spark, folder).raw_queue_stats)


def report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges for which a tracked queue's reports need a backfill."""
    facts = Facts.at(spark, folder)
    return queues.find_missing_reports(
        facts.one_day_stats, facts.day_splits, facts.tracked_queues
    )


def queue_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag queues whose description implies a different label, and show untracked queue traffic."""
    facts = Facts.at(spark, folder)
    queue_config = facts.tables.read(QUEUE_CONFIG)
    return queues.audit_queue_labels(
        queue_config, facts.tracked_queues, facts.raw_queue_splits
    )


def drift_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each centre's daily drift due to after-hours calls or missing reports."""
    facts = Facts.at(spark, folder)
    return reconciliation.explain_daily_gaps(
        facts.centre_calls, facts.day_splits, facts.tracked_queues
    )


def abandon_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile abandoned calls between call records and queue statistics, per centre and day."""
    facts = Facts.at(spark, folder)
    return reconciliation.reconcile_abandoned_calls(
        facts.centre_calls, facts.centre_stats
    )


def drift_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top three root causes for each non-clean day, and where each is concentrated."""
    return causes.find_root_causes(Facts.at(spark, folder).tables)


def short_hangup_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate which minimum abandoned-call duration aligns call records with queue statistics."""
    facts = Facts.at(spark, folder)
    return reconciliation.evaluate_hangup_cutoffs(
        facts.centre_calls, facts.centre_stats
    )


def untracked_number_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Find phone numbers that a centre's agents answer but no KPI includes."""
    facts = Facts.at(spark, folder)
    return records.find_untracked_numbers(facts.raw_cdrs, facts.tracked_numbers)


def call_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find call feed gaps of an hour or more in business hours (outages or truncated loads)."""
    return records.find_feed_gaps(Facts.at(spark, folder).raw_cdrs)


def queue_directory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each queue's rename history and inferred labels from the landed responses.

    The stored directory overwrites earlier descriptions.
    """
    return feeds.build_description_history(Facts.at(spark, folder).landed("queues"))
