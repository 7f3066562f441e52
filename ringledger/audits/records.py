"""Data quality audits of the stored call records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    hour,
    isnull,
    lag,
    lit,
    make_dt_interval,
    min_by,
    regexp_replace,
    struct,
    xxhash64,
)

from ringledger.functions.numbers import percent
from ringledger.functions.rules import (
    batch_name,
    in_business_hours,
    is_abandoned,
    is_answered,
)
from ringledger.functions.times import SECOND, date_of, micros_between, start_of_day
from ringledger.operators.days import build_date_spine
from ringledger.operators.joins import join_group_summary, join_dimension, union_by_name
from ringledger.runtime import materialize
from ringledger.settings import CLOSING_HOUR, OPENING_HOUR

# Records that match on these columns are duplicates of the same call.
CALL_DEDUP_KEY = ("to_id", "start_time", "caller_name")


def find_number_format_variants(
    raw_cdrs: DataFrame, tracked_numbers: DataFrame
) -> DataFrame:
    """Find untracked format variants of tracked numbers and count the calls that KPIs miss."""
    non_digit_pattern = "[^0-9]"
    variants = (
        raw_cdrs.filter(col("to_id").rlike(non_digit_pattern))
        .groupBy("to_id")
        .agg(
            count("*").alias("n_calls"),
            count_if(is_abandoned()).alias("n_abandoned"),
            date_of(F.min("start_time")).alias("first_date"),
            date_of(F.max("start_time")).alias("last_date"),
        )
    )
    return (
        variants.join(tracked_numbers, "to_id", "left_anti")
        .withColumn("tracked_as", regexp_replace("to_id", non_digit_pattern, ""))
        .join(tracked_numbers.withColumnRenamed("to_id", "tracked_as"), "tracked_as")
        .select("to_id", "tracked_as", "centre_id", *variants.columns[1:])
    )


def find_duplicate_records(raw_cdrs: DataFrame) -> DataFrame:
    """Return the duplicate records of each call, excluding the one with the lowest id.

    Counting key hashes first filters out most records while shuffling only eight bytes each. The
    remaining candidates are then compared on the full key.
    """
    records = raw_cdrs.dropna(subset=["to_id", "start_time"]).select(
        "cdr_id",
        xxhash64(*CALL_DEDUP_KEY).alias("hash"),
        struct(*CALL_DEDUP_KEY).alias("call"),
        struct("answer_time", "end_time", "duration", "user_extension").alias(
            "outcome"
        ),
    )
    duplicate_hashes = materialize(
        records.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(
        join_dimension(records, duplicate_hashes, "hash", "left_semi")
    )
    calls = candidates.groupBy("call").agg(
        count("*").alias("n_copies"), F.min(struct("cdr_id", "outcome")).alias("kept")
    )
    return (
        join_group_summary(candidates, calls, ["call"])
        .filter(col("cdr_id") != col("kept.cdr_id"))
        .select(
            "cdr_id",
            col("kept.cdr_id").alias("kept_cdr_id"),
            "call.to_id",
            "call.start_time",
            "n_copies",
            col("outcome").eqNullSafe(col("kept.outcome")).alias("identical"),
        )
    )


def count_batch_defects(raw_cdrs: DataFrame) -> DataFrame:
    """Count the records with each kind of missing or invalid value, per ingestion batch."""
    start = col("start_time")
    answer = col("answer_time")
    end = col("end_time")
    duration = col("duration").cast("bigint")
    defects = {
        "no_number": isnull("to_id") | (col("to_id") == ""),
        "no_start": start.isNull(),
        "no_end": end.isNull(),
        "no_duration": duration.isNull(),
        "negative_duration": duration < 0,
        "out_of_order": (answer < start) | (end < greatest(start, answer)),
        "duration_mismatch": F.abs(micros_between(answer, end) - duration * SECOND)
        > SECOND,
        "answered_no_agent": is_answered() & isnull("user_extension"),
    }
    return raw_cdrs.groupBy("ingestion_batch").agg(
        count("*").alias("n_rows"),
        *[count_if(condition).alias(name) for name, condition in defects.items()],
    )


def compute_arrival_lags(raw_cdrs: DataFrame) -> DataFrame:
    """Count each call date's records by ingestion lag in days."""
    date_window = Window.partitionBy("call_date")
    cumulative_rows = F.sum("n_rows").over(date_window.orderBy("lag_days"))
    is_batch_mismatch = ~col("ingestion_batch").eqNullSafe(batch_name("call_date"))
    return (
        raw_cdrs.dropna(subset=["start_time", "ingested_at"])
        .withColumn("call_date", date_of("start_time"))
        .groupBy(
            "call_date", datediff(date_of("ingested_at"), "call_date").alias("lag_days")
        )
        .agg(count("*").alias("n_rows"), count_if(is_batch_mismatch).alias("n_stray"))
        .withColumn(
            "pct_arrived", percent(cumulative_rows, F.sum("n_rows").over(date_window))
        )
    )


def find_untracked_numbers(
    raw_cdrs: DataFrame, tracked_numbers: DataFrame
) -> DataFrame:
    """Find untracked numbers that centres' agents answer, and the centre that answers each most.

    An agent is assigned to the centre for which they answer the most tracked calls.
    """
    answered_legs = raw_cdrs.filter(
        is_answered() & ~isnull("user_extension") & (col("to_id") != "")
    )
    counts = answered_legs.groupBy("to_id", "user_extension").count()
    counts_with_centre = materialize(
        join_dimension(counts, tracked_numbers, "to_id", "left")
    )
    top_centre = min_by("centre_id", struct(-col("n"), "centre_id")).alias("centre_id")
    agent_centres = (
        counts_with_centre.filter(col("centre_id").isNotNull())
        .groupBy("user_extension", "centre_id")
        .agg(F.sum("count").alias("n"))
        .groupBy("user_extension")
        .agg(top_centre)
    )
    untracked_counts = counts_with_centre.filter(isnull("centre_id")).drop("centre_id")
    return (
        join_group_summary(untracked_counts, agent_centres, ["user_extension"])
        .groupBy("to_id", "centre_id")
        .agg(F.sum("count").alias("n"), count("*").alias("n_agents"))
        .groupBy("to_id")
        .agg(
            top_centre,
            F.sum("n").alias("n_answered"),
            F.sum("n_agents").alias("n_agents"),
            percent(F.max("n"), F.sum("n")).alias("pct_by_centre"),
        )
    )


def find_feed_gaps(raw_cdrs: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Find intervals within business hours in which no call starts, at minute granularity.

    With many centres, such a gap indicates an outage or a partial load rather than low traffic.
    """
    opening_minute = OPENING_HOUR * 60
    closing_minute = CLOSING_HOUR * 60
    minute = hour("start_time") * 60 + F.minute("start_time")
    active_minutes = raw_cdrs.filter(in_business_hours()).select(
        date_of("start_time").alias("call_date"), minute.alias("minute")
    )
    closing_sentinels = build_date_spine(
        raw_cdrs, "start_time", "call_date"
    ).withColumn("minute", lit(closing_minute))
    previous_minute = lag("minute", 1, opening_minute - 1).over(
        Window.partitionBy("call_date").orderBy("minute")
    )

    def minute_to_timestamp(minute_col: str) -> Column:
        return start_of_day("call_date") + make_dt_interval(mins=col(minute_col))

    return (
        union_by_name(active_minutes, closing_sentinels)
        .distinct()
        .withColumn("since", previous_minute + 1)
        .select(
            "call_date",
            minute_to_timestamp("since").alias("silent_from"),
            minute_to_timestamp("minute").alias("silent_until"),
            (col("minute") - col("since")).alias("n_minutes"),
        )
        .filter(col("n_minutes") >= min_minutes)
    )
