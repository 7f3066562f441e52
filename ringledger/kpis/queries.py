"""KPI report queries over a warehouse or a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from ringledger.kpis import daily, periods, verdicts
from ringledger.schemas import VALIDATION_DAYS
from ringledger.sources.facts import Facts


def _sort_report(report: DataFrame, *key: str) -> DataFrame:
    return report.orderBy(*map(asc_nulls_last, key))


def logical_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return calls to tracked numbers, with an abandonment flag and calendar columns."""
    return Facts.at(spark, folder).logical_calls


def kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs 1 to 8 and the drift between call records and queue reports."""
    return _sort_report(
        daily.compute_overall_kpis(Facts.at(spark, folder)), "call_date"
    )


def kpi9_dow_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Return average offered calls by month and weekday (KPI 9)."""
    averages = daily.compute_weekday_averages(Facts.at(spark, folder).day_splits)
    return _sort_report(averages, "month", "weekday_num")


def kpi10_hourly_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return answered call count and mean duration by date and hour (KPI 10)."""
    durations = daily.compute_hourly_durations(Facts.at(spark, folder).logical_calls)
    return _sort_report(durations, "call_date", "call_hour")


def centre_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs 1 to 8 and reconciliation drift per centre and day."""
    return daily.centre_kpis(Facts.at(spark, folder))


def centre_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile calls with queue volumes per centre and day, including days with no calls."""
    facts = Facts.at(spark, folder)
    return verdicts.compute_centre_verdicts(
        facts.centre_calls, facts.centre_splits, facts.tracked_numbers
    )


def untrusted_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of consecutive days on which a centre's verdict isn't clean."""
    return verdicts.find_untrusted_streaks(centre_verdicts(spark, folder))


def weekly_signoff_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly sign-off status using recomputed verdicts, without writing to the ledger."""
    facts = Facts.at(spark, folder)
    current_verdicts = verdicts.compute_verdicts(facts)
    return verdicts.summarise_weekly_signoffs(
        facts.tables.read(VALIDATION_DAYS), current_verdicts
    )


def kpi_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly and monthly volumes, drop rate and drift, per centre and overall."""
    facts = Facts.at(spark, folder)
    return periods.roll_up_by_period(facts.centre_calls, facts.centre_splits)


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centre's rolling seven-day volume and drop rate, and week-over-week change."""
    return periods.compute_weekly_trend(Facts.at(spark, folder).centre_calls)


def weighted_talk_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly talk time per centre and label, weighted by handled calls, alongside KPI 8."""
    return periods.compute_monthly_talk_time(Facts.at(spark, folder).centre_stats)
