"""Traffic reports computed from a warehouse or a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.facts import Facts
from ringledger.traffic import agents, callers, patterns, service, teams


def merge_call_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per logical call, merging a caller's transfer legs and duplicates."""
    return callers.merge_legs(Facts.at(spark, folder).centre_calls)


def abandoned_call_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return abandoned calls with the delay to the caller's next answered call, if within a day."""
    return callers.find_recoveries(Facts.at(spark, folder).centre_calls)


def repeat_contact_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centre's weekly share of answered calls with a repeat contact within a week."""
    return callers.repeat_contacts(Facts.at(spark, folder).centre_calls)


def service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centre's daily wait times and share of calls answered within 20 seconds."""
    return service.speed_of_answer(Facts.at(spark, folder).centre_calls)


def caller_patience(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centre's survival curve of wait time before abandonment."""
    return service.wait_survival_curves(Facts.at(spark, folder).centre_calls)


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return peak concurrent calls per centre and day, which determines the lines required."""
    return service.peak_concurrent_calls(Facts.at(spark, folder).centre_calls)


def staffing_requirement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the agents required per centre and hour to answer 80% of calls within 20 seconds."""
    return service.hourly_staffing(Facts.at(spark, folder).centre_calls)


def extension_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each extension's daily call count, talk time and busy time."""
    return agents.daily_workload(Facts.at(spark, folder).raw_cdrs)


def transfer_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Infer agent teams as the connected components of extensions linked by transfers."""
    return teams.transfer_teams(Facts.at(spark, folder).raw_cdrs)


def hour_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centre's average call count and drop rate by weekday and hour."""
    return patterns.weekly_heat_map(Facts.at(spark, folder).centre_calls)


def worst_drop_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five hours with the most abandoned calls per centre and month."""
    return patterns.worst_hours(Facts.at(spark, folder).centre_calls)


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days when a centre's call volume was unusually high or low for the weekday."""
    return patterns.find_outlier_days(Facts.at(spark, folder).centre_calls)
