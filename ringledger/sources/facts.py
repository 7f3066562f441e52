"""Read the stored tables and filter them to the rows used in reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringledger import schemas
from ringledger.functions.rules import is_abandoned
from ringledger.functions.times import date_of, hour_of, weekday_name, weekday_number
from ringledger.operators.days import Days
from ringledger.operators.joins import join_dimension
from ringledger.sources.cdr_pages import CALL_COLUMNS
from ringledger.sources.landed import responses
from ringledger.warehouse import Snapshot, Warehouse

BY_DAY = ("call_date",)
BY_CENTRE_DAY = ("centre_id", "call_date")


def filter_tracked_records(
    raw_cdrs: DataFrame, tracked_numbers: DataFrame
) -> DataFrame:
    """Return the records whose dialled number exactly matches a tracked number."""
    return join_dimension(raw_cdrs, tracked_numbers, "to_id", "left_semi").select(
        *raw_cdrs.columns
    )


def logical_calls(raw_cdrs: DataFrame, tracked_numbers: DataFrame) -> DataFrame:
    """Return one call per tracked record, with the abandonment flag and calendar columns."""
    return filter_tracked_records(raw_cdrs, tracked_numbers).select(
        *CALL_COLUMNS,
        is_abandoned().alias("is_abandoned"),
        hour_of("start_time").alias("call_hour"),
        date_of("start_time").alias("call_date"),
        weekday_number("start_time").alias("day_of_week"),
        weekday_name("start_time").alias("day_name"),
    )


def centre_calls(raw_cdrs: DataFrame, tracked_numbers: DataFrame) -> DataFrame:
    """Return tracked records with a start time, adding centre, call date and abandonment flag."""
    dated_cdrs = raw_cdrs.filter(col("start_time").isNotNull())
    return join_dimension(dated_cdrs, tracked_numbers, "to_id").withColumns(
        {"call_date": date_of("start_time"), "is_abandoned": is_abandoned()}
    )


def day_splits(raw_queue_splits: DataFrame) -> DataFrame:
    """Return day-grain volumes with ``call_date``. Multiple rows for one day are additive."""
    daily_splits = raw_queue_splits.filter(col("period_type") == "day")
    return daily_splits.withColumn("call_date", date_of("interval_ts"))


def one_day_stats(raw_queue_stats: DataFrame) -> DataFrame:
    """Return the reports that cover a single date, adding that date as ``call_date``."""
    daily_stats = raw_queue_stats.filter(col("date_start") == col("date_end"))
    return daily_stats.withColumn("call_date", col("date_start"))


def with_centre(queue_rows: DataFrame, tracked_queues: DataFrame) -> DataFrame:
    """Filter to tracked queues and add ``centre_id``, preserving each row's stored label."""
    return join_dimension(
        queue_rows, tracked_queues.select("queue_id", "centre_id"), "queue_id"
    )


class Facts:
    """Report inputs read from one consistent snapshot, optionally filtered to ``days``."""

    def __init__(self, tables: Snapshot, days: Days | None = None):
        self.tables = tables
        self.days = days

    @classmethod
    def at(cls, spark: SparkSession, folder: str, days: Days | None = None) -> Facts:
        """Load facts from a warehouse or a folder of ``<table>.parquet`` exports."""
        return cls(Warehouse(spark, folder).snapshot(), days)

    def landed(self, feed: str) -> DataFrame:
        return responses(self.tables, feed, self.days)

    @cached_property
    def raw_cdrs(self) -> DataFrame:
        return self.tables.read(schemas.RAW_CDRS, self.days)

    @cached_property
    def raw_queue_stats(self) -> DataFrame:
        return self.tables.read(schemas.RAW_QUEUE_STATS, self.days)

    @cached_property
    def raw_queue_splits(self) -> DataFrame:
        return self.tables.read(schemas.RAW_QUEUE_SPLITS, self.days)

    @cached_property
    def tracked_numbers(self) -> DataFrame:
        return self.tables.read(schemas.TRACKED_NUMBERS)

    @cached_property
    def tracked_queues(self) -> DataFrame:
        return self.tables.read(schemas.TRACKED_QUEUES)

    @cached_property
    def logical_calls(self) -> DataFrame:
        return logical_calls(self.raw_cdrs, self.tracked_numbers)

    @cached_property
    def centre_calls(self) -> DataFrame:
        return centre_calls(self.raw_cdrs, self.tracked_numbers)

    @cached_property
    def day_splits(self) -> DataFrame:
        return day_splits(self.raw_queue_splits)

    @cached_property
    def one_day_stats(self) -> DataFrame:
        return one_day_stats(self.raw_queue_stats)

    @cached_property
    def centre_splits(self) -> DataFrame:
        return with_centre(self.day_splits, self.tracked_queues)

    @cached_property
    def centre_stats(self) -> DataFrame:
        return with_centre(self.one_day_stats, self.tracked_queues)
