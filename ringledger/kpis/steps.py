"""Intermediate steps of the daily report and its validation, exposed as queries for debugging."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringledger.functions.rules import is_abandoned, is_answered
from ringledger.kpis import daily, verdicts
from ringledger.kpis.daily import DRIFT, DROPPED, INCOMING, VOLUMES
from ringledger.operators.days import build_date_spine, collect_distinct_dates
from ringledger.schemas import VALIDATION_DAYS
from ringledger.settings import LABELS
from ringledger.sources.facts import Facts, filter_tracked_records


def _select_report_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Select columns from the validated daily report. Spark prunes unused feeds from the plan."""
    report = verdicts.validate_kpis(daily.compute_overall_kpis(Facts.at(spark, folder)))
    return report.select("call_date", *columns)


def filter_tracked_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored records of calls dialled to a tracked number."""
    facts = Facts.at(spark, folder)
    return filter_tracked_records(facts.raw_cdrs, facts.tracked_numbers)


def flag_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored call record's abandonment flag and its two source columns."""
    records = Facts.at(spark, folder).raw_cdrs
    return records.select(
        "cdr_id", "answer_time", "duration", is_abandoned().alias("is_abandoned")
    )


def filter_answered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answered, tracked calls used by KPI 10, regardless of duration."""
    return Facts.at(spark, folder).logical_calls.filter(is_answered())


def filter_day_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily-grain volume rows used by KPIs 3 to 5, 7 and 9."""
    return Facts.at(spark, folder).day_splits


def filter_single_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single-day queue statistics used by KPIs 2 and 8."""
    return Facts.at(spark, folder).one_day_stats


def daily_call_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily incoming and abandoned calls from the call records (KPIs 1 and 2)."""
    return daily.aggregate_call_totals(Facts.at(spark, folder).logical_calls)


def daily_label_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum offered calls per day and stored label, including non-KPI labels."""
    splits = Facts.at(spark, folder).day_splits
    return splits.groupBy("call_date", "queue_label").agg(
        F.sum("volume").alias("calls_offered")
    )


def pivot_label_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs 3 to 5 for every day with a volume row, including days with no calls."""
    return daily.aggregate_label_volumes(Facts.at(spark, folder).day_splits)


def daily_total_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum daily offered calls across all labels (the input to KPI 9)."""
    return daily.aggregate_total_volumes(Facts.at(spark, folder).day_splits)


def daily_queue_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Sum daily abandoned calls across all labels from the queue statistics (KPI 2)."""
    totals = daily.aggregate_queue_totals(Facts.at(spark, folder).one_day_stats)
    return totals.select("call_date", "kpi2_dropped_queue")


def pivot_talk_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label's maximum average talk time per day in seconds, or null if missing."""
    return daily.aggregate_queue_totals(Facts.at(spark, folder).one_day_stats).drop(
        "kpi2_dropped_queue"
    )


def join_queue_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily incoming calls with each label's volume. Missing volumes default to 0."""
    return _select_report_columns(spark, folder, INCOMING, *VOLUMES.values())


def join_queue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily abandoned call counts from both feeds. Missing queue counts default to 0."""
    return _select_report_columns(
        spark, folder, INCOMING, DROPPED, "kpi2_dropped_queue"
    )


def kpi6_pct_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of each day's incoming calls that were abandoned (KPI 6)."""
    return _select_report_columns(spark, folder, "kpi6_pct_dropped")


def kpi7_label_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label's offered calls as a percentage of daily incoming calls (KPI 7)."""
    return _select_report_columns(
        spark, folder, *[f"kpi7_pct_{label}" for label in LABELS]
    )


def kpi8_talk_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label's maximum average talk time in minutes, or 0 if missing (KPI 8)."""
    return _select_report_columns(
        spark, folder, *[f"kpi8_avg_min_{label}" for label in LABELS]
    )


def queue_offered_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue total used for reconciliation: the sum of KPIs 3 to 5."""
    return _select_report_columns(spark, folder, "queue_offered_total")


def reconciliation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily call counts from both feeds and their percentage difference."""
    return _select_report_columns(spark, folder, INCOMING, "queue_offered_total", DRIFT)


def kpi_for_date(
    spark: SparkSession, folder: str, days: Collection[date] | None = None
) -> DataFrame:
    """Return the daily report for ``days`` (default: the ledger's), using partition pruning."""
    tables = Facts.at(spark, folder).tables
    days = (
        collect_distinct_dates(tables.read(VALIDATION_DAYS), "call_date")
        if days is None
        else days
    )
    return daily.compute_overall_kpis(Facts(tables, days))


def days_without_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates with no tracked calls between the first and last stored call."""
    facts = Facts.at(spark, folder)
    date_spine = build_date_spine(facts.raw_cdrs, "start_time", "call_date")
    return date_spine.join(
        daily.aggregate_call_totals(facts.logical_calls), "call_date", "left_anti"
    )


def check_queue_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days where total queue volume exceeds incoming calls (first invariant)."""
    return _select_report_columns(spark, folder, "queue_sum_exceeds")


def check_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days where abandoned calls exceed incoming calls (second invariant)."""
    return _select_report_columns(spark, folder, "dropped_exceeds")


def classify_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each day with calls using the invariants and the drift threshold."""
    return _select_report_columns(
        spark, folder, "invariant_pass", "drift_pct", "drift_status"
    )


def failure_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's failure message for each day with calls; null if both invariants hold."""
    return _select_report_columns(spark, folder, "evidence")


def no_data_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict for each date with no tracked calls."""
    no_data_days = verdicts.compute_verdicts(Facts.at(spark, folder)).filter(
        ~col("has_data")
    )
    return no_data_days.select(
        "call_date", "invariant_pass", "drift_status", "final_decision"
    )
