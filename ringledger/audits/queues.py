"""Audits of the stored queue reports and the queue directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from ringledger.functions.numbers import or_zero, total
from ringledger.functions.rules import (
    any_of,
    label_from_description,
    matching_condition_names,
)
from ringledger.functions.times import date_of
from ringledger.operators.days import find_date_gaps, get_date_bounds
from ringledger.sources.facts import one_day_stats
from ringledger.sources.queue_feeds import MEASURES

REPORT_KEY = ("queue_id", "date_start", "date_end")
QUEUE_DAY_KEY = ("queue_id", "call_date")

# Maximum allowed difference between a report's abandonment rate and the rate its counts imply.
RATE_TOLERANCE = 0.001


def find_rule_violations(raw_queue_stats: DataFrame) -> DataFrame:
    """Return one row per stored report and validation rule that it violates."""
    offered = col("calls_offered")
    abandoned = col("abandoned_calls").cast("bigint")
    rate_error = F.abs(col("abandoned_rate") - try_divide(abandoned, offered))
    rules = {
        "null_measure": any_of(isnull(name) for name in MEASURES),
        "negative_measure": any_of(col(name) < 0 for name in MEASURES),
        "reversed_range": col("date_end") < col("date_start"),
        "outcomes_exceed_offered": col("calls_handled") + abandoned > offered,
        "talk_exceeds_handle": col("average_talk_time") > col("average_handle_time"),
        "rate_mismatch": (offered > 0) & (rate_error > RATE_TOLERANCE),
    }
    return raw_queue_stats.filter(any_of(rules.values())).select(
        *REPORT_KEY, explode(matching_condition_names(rules)).alias("rule")
    )


def reconcile_offered_calls(
    raw_queue_stats: DataFrame, raw_queue_splits: DataFrame
) -> DataFrame:
    """Reconcile offered calls per queue and day across statistics, daily and hourly volumes."""
    period = col("period_type")
    volumes = raw_queue_splits.filter(period.isin("day", "hour")).select(
        "queue_id",
        date_of("interval_ts").alias("call_date"),
        when(period == "day", col("volume")).alias("day_volume"),
        when(period == "hour", col("volume")).alias("hour_volume"),
    )
    count_cols = ["stats_offered", "day_volume", "hour_volume"]
    n_non_null = sum(col(name).isNotNull().cast("int") for name in count_cols)
    spread = col("spread")
    return (
        one_day_stats(raw_queue_stats)
        .select(*QUEUE_DAY_KEY, col("calls_offered").alias("stats_offered"))
        .unionByName(volumes, allowMissingColumns=True)
        .groupBy(*QUEUE_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn(
            "spread", when(n_non_null >= 2, greatest(*count_cols) - least(*count_cols))
        )
        .withColumn(
            "status",
            when(spread.isNull(), "unchecked")
            .when(spread == 0, "agree")
            .otherwise("differ"),
        )
    )


def check_multi_day_reports(raw_queue_stats: DataFrame) -> DataFrame:
    """Compare each multi-day report with the sum of the daily reports in its range.

    A range sum is the difference of two running totals, so each report needs only two lookups
    regardless of its length or how many ranges overlap.
    """
    offered = col("calls_offered")
    abandoned = col("abandoned_calls")
    has_null_measure = offered.isNull() | abandoned.isNull()
    daily_metrics = {
        "n_days": lit(1),
        "n_lacking": has_null_measure.cast("int"),
        "daily_offered": offered,
        "daily_abandoned": abandoned,
    }

    def build_bound(day: Column, sign: int) -> Column:
        return struct(day.alias("call_date"), lit(sign).alias("sign"))

    report_cols = [*REPORT_KEY, "calls_offered", "abandoned_calls"]
    bounds = raw_queue_stats.filter(col("date_start") < col("date_end")).select(
        *report_cols,
        inline(
            array(
                build_bound(col("date_end"), 1),
                build_bound(date_sub("date_start", 1), -1),
            )
        ),
    )
    cumulative_window = Window.partitionBy("queue_id").orderBy("call_date")
    running_totals = (
        one_day_stats(raw_queue_stats)
        .select(
            *QUEUE_DAY_KEY,
            *[value.alias(name) for name, value in daily_metrics.items()],
        )
        .unionByName(bounds.select(*QUEUE_DAY_KEY), allowMissingColumns=True)
        .groupBy(*QUEUE_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in daily_metrics])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in daily_metrics}
        )
    )
    days_missing = datediff("date_end", "date_start") + 1 - col("n_days")
    totals_match = (col("daily_offered") == offered) & (
        col("daily_abandoned") == abandoned
    )
    status = (
        when(
            (days_missing > 0) | (col("n_lacking") > 0) | has_null_measure, "incomplete"
        )
        .when(totals_match, "agree")
        .otherwise("differ")
    )
    return (
        bounds.join(running_totals, list(QUEUE_DAY_KEY))
        .groupBy(*report_cols)
        .agg(*[total(col(name) * col("sign")).alias(name) for name in daily_metrics])
        .withColumns({"days_missing": days_missing, "status": status})
        .select(
            *report_cols, "days_missing", "daily_offered", "daily_abandoned", "status"
        )
    )


def find_missing_reports(
    stats: DataFrame, splits: DataFrame, tracked_queues: DataFrame
) -> DataFrame:
    """Find the date ranges in which a tracked queue is missing daily statistics or volumes."""
    covered = stats.select(*QUEUE_DAY_KEY, lit("stats").alias("feed")).unionByName(
        splits.select(*QUEUE_DAY_KEY, lit("splits").alias("feed"))
    )
    feeds = explode(lit(["stats", "splits"])).alias("feed")
    expected = tracked_queues.select("queue_id", feeds)
    gaps = find_date_gaps(
        covered, expected, "call_date", get_date_bounds(covered, "call_date")
    )
    return gaps.join(tracked_queues.select("queue_id", "centre_id"), "queue_id")


def audit_queue_labels(
    queue_config: DataFrame, tracked_queues: DataFrame, raw_queue_splits: DataFrame
) -> DataFrame:
    """Compare each known queue's configured label with the one inferred from its description."""
    configured = tracked_queues.select(
        "queue_id", col("queue_label").alias("configured_label")
    )
    inferred = queue_config.select(
        "queue_id", label_from_description("description").alias("inferred_label")
    )
    day_volume = when(col("period_type") == "day", col("volume"))
    traffic = raw_queue_splits.groupBy("queue_id").agg(
        F.sum(day_volume).alias("total_volume")
    )
    finding = (
        when(isnull("inferred_label"), "not_in_directory")
        .when(isnull("configured_label"), "untracked")
        .when(col("configured_label") != col("inferred_label"), "label_differs")
        .otherwise("agrees")
    )
    return (
        configured.join(inferred, "queue_id", "full")
        .join(traffic, "queue_id", "full")
        .withColumns({"total_volume": or_zero("total_volume"), "finding": finding})
    )
