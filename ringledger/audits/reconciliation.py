"""Reconcile each centre's call records with its queue reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_first,
    isnull,
    when,
)

from ringledger.functions.numbers import floor_div, or_zero, percent, total
from ringledger.functions.rules import has_kpi_label, in_business_hours, is_answered
from ringledger.functions.times import SECOND, micros_between
from ringledger.operators.joins import union_by_name
from ringledger.runtime import materialize
from ringledger.sources.facts import BY_CENTRE_DAY


def explain_daily_gaps(
    calls: DataFrame, splits: DataFrame, tracked_queues: DataFrame
) -> DataFrame:
    """Break down each centre's daily gap between incoming and offered calls.

    Queue reports don't cover after-hours calls, so only the rest of the gap is ``unexplained``.
    """
    call_counts = calls.groupBy(*BY_CENTRE_DAY).agg(
        count("*").alias("incoming"),
        count_if(~in_business_hours()).alias("after_hours"),
    )
    queue_days = splits.groupBy("queue_id", "call_date").agg(
        F.sum(when(has_kpi_label(), col("volume"))).alias("offered"),
        bool_or(col("volume").isNotNull()).alias("has_reported"),
    )
    report_totals = (
        queue_days.join(tracked_queues, "queue_id")
        .groupBy(*BY_CENTRE_DAY)
        .agg(
            F.sum("offered").alias("offered"),
            count_if("has_reported").alias("n_reports"),
        )
    )
    queue_counts = tracked_queues.groupBy("centre_id").agg(count("*").alias("n_queues"))
    incoming = col("incoming")
    after_hours = col("after_hours")
    gap = incoming - or_zero("offered")
    return (
        call_counts.join(report_totals, list(BY_CENTRE_DAY), "left")
        .join(queue_counts, "centre_id", "left")
        .select(
            *BY_CENTRE_DAY,
            incoming,
            or_zero("offered").alias("offered"),
            gap.alias("gap"),
            after_hours,
            (gap - after_hours).alias("unexplained"),
            percent(F.abs(gap - after_hours), incoming - after_hours).alias(
                "business_drift_pct"
            ),
            (or_zero("n_queues") - or_zero("n_reports")).alias("missing_reports"),
        )
    )


def reconcile_abandoned_calls(calls: DataFrame, stats: DataFrame) -> DataFrame:
    """Compare abandoned calls (KPI 2) between call records and queue reports.

    The gap is limited to business hours, which is all that queue reports cover.
    """
    abandoned = col("is_abandoned")
    cdr_totals = calls.groupBy(*BY_CENTRE_DAY).agg(
        count_if(abandoned).alias("cdr_abandoned"),
        count_if(abandoned & in_business_hours()).alias("cdr_abandoned_in_hours"),
        count_if(~abandoned & ~is_answered()).alias("other_unanswered"),
    )
    report_totals = stats.groupBy(*BY_CENTRE_DAY).agg(
        F.sum("abandoned_calls").alias("queue_abandoned")
    )
    return (
        cdr_totals.join(report_totals, list(BY_CENTRE_DAY), "full")
        .fillna(0, ["cdr_abandoned", "cdr_abandoned_in_hours", "other_unanswered"])
        .withColumn("gap", col("cdr_abandoned_in_hours") - col("queue_abandoned"))
    )


def evaluate_hangup_cutoffs(calls: DataFrame, stats: DataFrame) -> DataFrame:
    """Measure how well the two KPI 2 sources agree when hang-ups below each cut-off are excluded.

    Phone systems don't count a very short hang-up as abandoned, and the threshold is undocumented.
    Every observed hang-up duration, in whole seconds, is a candidate, and ``is_best`` marks the
    smallest ``total_error`` over all reported days. A hang-up of unknown duration always counts.

    Lowering the cut-off changes a day's error only at durations observed on that day, so the totals
    are cumulative sums of those deltas, and the final window holds one row per distinct second.
    """
    longest_first = desc_nulls_first("cutoff_seconds")
    day_window = Window.partitionBy(*BY_CENTRE_DAY)
    is_baseline = isnull("cutoff_seconds")
    excess = F.sum("n").over(day_window.orderBy(longest_first)) - F.sum(
        "reported"
    ).over(day_window)
    excess_by_cutoff = (
        _count_hangups_by_duration(calls, stats)
        .withColumn("excess", excess)
        .dropna(subset="excess")
    )
    current_error = F.abs("excess")
    previous_error = when(~is_baseline, F.abs(col("excess") - col("n")))

    def count_matches(error: Column) -> Column:
        return count_if(error == 0)

    deltas = excess_by_cutoff.groupBy("cutoff_seconds").agg(
        count_if(is_baseline).alias("n_centre_days"),
        (count_matches(current_error) - count_matches(previous_error)).alias(
            "n_agreeing"
        ),
        (total(current_error) - total(previous_error)).alias("total_error"),
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy(longest_first))
        for name in deltas.columns[1:]
    }
    cutoffs = materialize(deltas.withColumns(running_totals).filter(~is_baseline))
    min_error = cutoffs.select(F.min("total_error")).scalar()
    return cutoffs.withColumn("is_best", col("total_error") == min_error)


def _count_hangups_by_duration(calls: DataFrame, stats: DataFrame) -> DataFrame:
    """Count hang-ups as ``n`` per centre, day and duration in seconds.

    The row with a null duration carries the queue reports' total in ``reported``.
    """
    duration_seconds = floor_div(micros_between("start_time", "end_time"), SECOND)
    hangups = calls.filter(
        col("is_abandoned") & in_business_hours() & (or_zero(duration_seconds) >= 0)
    )
    return (
        union_by_name(hangups.withColumn("cutoff_seconds", duration_seconds), stats)
        .groupBy(*BY_CENTRE_DAY, "cutoff_seconds")
        .agg(count("start_time").alias("n"), F.sum("abandoned_calls").alias("reported"))
    )
