"""Query entry points for the estimates. Each reads a warehouse or a folder of exported tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringledger.estimates import (
    abandonment,
    clusters,
    forecast,
    imputation,
    labels,
    sampling,
    sketches,
)
from ringledger.schemas import QUEUE_CONFIG
from ringledger.sources.facts import Facts
from ringledger.warehouse import Warehouse

# The default first date of the holdout period in backtests.
DEFAULT_CUT_OFF = date(2024, 3, 18)


def approx_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct callers per centre and month, with totals over both dimensions."""
    return sketches.estimate_monthly_callers(Facts.at(spark, folder).centre_calls)


def approx_rolling_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each centre's rolling 28-day distinct callers from stored daily sketches."""
    warehouse = Warehouse(spark, folder).branch()
    sketches.DAILY_CALLERS.refresh(warehouse)
    return sketches.estimate_rolling_callers(
        warehouse.read(sketches.DAILY_CALLERS.table)
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of talk time per centre and hour of day."""
    return sketches.estimate_duration_quantiles(Facts.at(spark, folder).centre_calls)


def approx_frequent_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Find callers, such as auto-diallers, that each account for at least 0.1% of all calls."""
    return sketches.find_frequent_callers(Facts.at(spark, folder).centre_calls)


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample ten calls per centre and week for approvers. Deterministic for a given seed."""
    return sampling.sample_weekly_calls(Facts.at(spark, folder).centre_calls, seed=seed)


def impute_missing_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Impute volumes for the days on which a tracked queue's report is missing."""
    return imputation.estimate_missing_volumes(Facts.at(spark, folder).centre_splits)


def forecast_daily_volume(
    spark: SparkSession, folder: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return each centre's forecast and actual daily calls for the two weeks from ``cut_off``."""
    return forecast.backtest(Facts.at(spark, folder).centre_calls, cut_off)


def predict_abandonment(
    spark: SparkSession, folder: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return the abandonment probability and actual outcome of each call from ``cut_off`` on."""
    return abandonment.backtest(Facts.at(spark, folder).centre_calls, cut_off)


def cluster_centre_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster centres by hourly call profile into four groups that could share shift plans."""
    return clusters.cluster_profiles(
        clusters.build_hourly_profiles(Facts.at(spark, folder).centre_calls)
    )


def learn_queue_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tracked queue's true label and the label predicted from its description."""
    facts = Facts.at(spark, folder)
    return labels.cross_validate(facts.tables.read(QUEUE_CONFIG), facts.tracked_queues)
