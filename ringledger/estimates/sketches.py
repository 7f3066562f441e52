"""Approximate distinct counts, quantiles and heavy hitters using bounded, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from ringledger.functions.rules import is_answered, is_known_caller
from ringledger.functions.times import hour_of, month_start
from ringledger.plans.refresh import DailySummary
from ringledger.schemas import RAW_CDRS, TRACKED_NUMBERS, DerivedTable
from ringledger.sources.facts import BY_CENTRE_DAY

# HyperLogLog with 2**13 registers: at most about 8 kB per sketch, for a standard error near 1%.
HLL_LOG_REGISTERS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Partial sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 128


def build_caller_sketches(calls: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count calls from known callers and build an HLL ``sketch`` of their names per group."""
    return (
        calls.filter(is_known_caller())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_calls"),
            hll_sketch_agg("caller_name", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


DAILY_CALLERS = DailySummary(
    DerivedTable(
        "daily_callers",
        "centre_id bigint, call_date date, n_calls bigint, sketch binary",
        dated_by="call_date",
    ),
    lambda facts: build_caller_sketches(facts.centre_calls, *BY_CENTRE_DAY),
    inputs=(RAW_CDRS, TRACKED_NUMBERS),
)


def estimate_monthly_callers(calls: DataFrame) -> DataFrame:
    """Estimate distinct callers per centre and month. A null key means all centres or months."""
    return (
        build_caller_sketches(
            calls, "centre_id", month_start("call_date").alias("month")
        )
        .cube("centre_id", "month")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("callers"),
        )
    )


def estimate_rolling_callers(daily_callers: DataFrame, n_days: int = 28) -> DataFrame:
    """Merge daily sketches into trailing ``n_days`` call and distinct caller counts per centre."""
    date_window = Window.partitionBy("centre_id").orderBy(unix_date("call_date"))
    rolling_window = date_window.rangeBetween(1 - n_days, 0)
    distinct_callers = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return daily_callers.select(
        *BY_CENTRE_DAY,
        F.sum("n_calls").over(rolling_window).alias(f"calls_{n_days}d"),
        distinct_callers.alias(f"callers_{n_days}d"),
    )


def estimate_duration_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate talk time quantiles by hour of day, per centre and overall (null ``centre_id``)."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "duration", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        calls.filter(is_answered() & col("duration").isNotNull())
        .withColumn("call_hour", hour_of("start_time"))
        .groupingSets(
            [["centre_id", "call_hour"], ["call_hour"]], "centre_id", "call_hour"
        )
        .agg(
            count("*").alias("n_calls"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def find_frequent_callers(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all known callers with at least ``min_share`` of calls, and none below half of that.

    Frequent-item sketches are built in one pass, avoiding a shuffle on caller name. At this sketch
    size, counts are never underestimated and the error is under ``min_share / 6`` of all calls.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    merged_sketch_df = (
        calls.filter(is_known_caller())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("n_calls"),
            expr(f"approx_top_k_accumulate(caller_name, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Grouping by a constant returns no rows on empty input, where a global merge would fail.
        .groupBy(lit(True))
        .agg(
            F.sum("n_calls").alias("total_calls"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    top_callers = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch_df.select(
        top_callers.alias("caller_name", "est_calls"), "total_calls"
    ).filter(col("est_calls") / col("total_calls") >= min_share)
