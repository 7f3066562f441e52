"""Compute the ten KPIs.

Each feed is aggregated to one row per grouping key before joining. This prevents join fan-out
and limits a skewed date or centre to one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from ringledger.functions.numbers import as_column, or_zero, percent, rounded, total
from ringledger.functions.rules import has_kpi_label, is_abandoned, is_answered
from ringledger.functions.times import (
    date_of,
    month_start,
    weekday_name,
    weekday_number,
)
from ringledger.settings import LABELS
from ringledger.sources.facts import BY_CENTRE_DAY, BY_DAY, Facts

INCOMING = "kpi1_total_incoming"
DROPPED = "kpi2_dropped_cdr"
DRIFT = "reconciliation_drift_pct"

# Maps each queue label to the report column for its offered calls.
VOLUMES = {"english": "kpi3_english", "french": "kpi4_french", "ai": "kpi5_ai"}


def measure_for_label(label: str, measure: str) -> Column:
    """Return the measure for rows with the given queue label, and null otherwise."""
    return when(col("queue_label") == label, col(measure))


def drift_pct(incoming: Column | str, offered: Column | str) -> Column:
    """Return the absolute difference between the two counts as a percentage of ``incoming``."""
    return percent(F.abs(as_column(incoming) - as_column(offered)), incoming)


def aggregate_call_totals(
    calls: DataFrame, group_cols: Sequence[str] = BY_DAY
) -> DataFrame:
    """Count incoming calls (KPI 1) and abandoned calls (KPI 2) from the call records."""
    return calls.groupBy(*group_cols).agg(
        count("*").alias(INCOMING), count_if("is_abandoned").alias(DROPPED)
    )


def aggregate_label_volumes(
    splits: DataFrame, group_cols: Sequence[str] = BY_DAY
) -> DataFrame:
    """Sum offered calls for each queue label (KPIs 3 to 5)."""
    return splits.groupBy(*group_cols).agg(
        *[
            total(measure_for_label(label, "volume")).alias(name)
            for label, name in VOLUMES.items()
        ]
    )


def aggregate_queue_totals(
    stats: DataFrame, group_cols: Sequence[str] = BY_DAY
) -> DataFrame:
    """Aggregate queue abandoned calls (KPI 2) and maximum average talk time per label (KPI 8)."""
    talk_times = [
        F.max(measure_for_label(label, "average_talk_time")).alias(
            f"kpi8_talk_{label}_sec"
        )
        for label in LABELS
    ]
    return stats.groupBy(*group_cols).agg(
        F.sum("abandoned_calls").alias("kpi2_dropped_queue"), *talk_times
    )


def compute_daily_kpis(
    totals: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    group_cols: Sequence[str] = BY_DAY,
) -> DataFrame:
    """Compute KPIs 1 to 8 and reconciliation drift for each row of ``aggregate_call_totals``.

    Percentages use incoming calls as the denominator, not the queue total, so they may not sum
    to 100. Missing queue metrics default to 0.
    """
    volumes = {label: or_zero(name) for label, name in VOLUMES.items()}
    offered = sum(volumes.values())
    return (
        totals.join(
            aggregate_label_volumes(splits, group_cols), list(group_cols), "left"
        )
        .join(aggregate_queue_totals(stats, group_cols), list(group_cols), "left")
        .select(
            *group_cols,
            INCOMING,
            DROPPED,
            or_zero("kpi2_dropped_queue").alias("kpi2_dropped_queue"),
            *[volumes[label].alias(VOLUMES[label]) for label in LABELS],
            rounded(percent(DROPPED, INCOMING)).alias("kpi6_pct_dropped"),
            *[
                rounded(percent(volumes[label], INCOMING)).alias(f"kpi7_pct_{label}")
                for label in LABELS
            ],
            *[
                rounded(or_zero(f"kpi8_talk_{label}_sec") / 60.0).alias(
                    f"kpi8_avg_min_{label}"
                )
                for label in LABELS
            ],
            offered.alias("queue_offered_total"),
            rounded(drift_pct(INCOMING, offered)).alias(DRIFT),
        )
    )


def _aggregate_tracked_totals(facts: Facts, group_cols: Sequence[str]) -> DataFrame:
    """Compute call totals for tracked numbers, pre-aggregating before the lookup join."""
    records = facts.raw_cdrs.withColumns(
        {"call_date": date_of("start_time"), "is_abandoned": is_abandoned()}
    )
    number_totals = aggregate_call_totals(records, ["to_id", "call_date"]).join(
        facts.tracked_numbers, "to_id"
    )
    return number_totals.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in (INCOMING, DROPPED)]
    )


def compute_overall_kpis(facts: Facts) -> DataFrame:
    """Compute daily KPIs across all centres, including every stored queue."""
    return compute_daily_kpis(
        _aggregate_tracked_totals(facts, BY_DAY), facts.day_splits, facts.one_day_stats
    )


def centre_kpis(facts: Facts) -> DataFrame:
    """Compute daily KPIs for each centre from its own tracked numbers and queues."""
    totals = _aggregate_tracked_totals(facts, BY_CENTRE_DAY).dropna(subset="call_date")
    return compute_daily_kpis(
        totals, facts.centre_splits, facts.centre_stats, BY_CENTRE_DAY
    )


def count_incoming_calls(calls: DataFrame) -> DataFrame:
    """Count ``incoming`` call records per centre and day for reconciliation."""
    return calls.groupBy(*BY_CENTRE_DAY).agg(count("*").alias("incoming"))


def sum_offered_calls(splits: DataFrame) -> DataFrame:
    """Sum calls ``offered`` to KPI-labelled queues per centre and day for reconciliation."""
    kpi_splits = splits.filter(has_kpi_label())
    return kpi_splits.groupBy(*BY_CENTRE_DAY).agg(total("volume").alias("offered"))


def aggregate_total_volumes(splits: DataFrame) -> DataFrame:
    """Sum daily offered calls across all labels. The sum is null if every volume is null."""
    return splits.groupBy("call_date").agg(F.sum("volume").alias("volume"))


def compute_weekday_averages(splits: DataFrame) -> DataFrame:
    """Average offered calls by month and weekday, over dates with volume rows (KPI 9)."""
    return (
        aggregate_total_volumes(splits)
        .groupBy(
            month_start("call_date").alias("month"),
            weekday_name("call_date").alias("weekday_name"),
            weekday_number("call_date").alias("weekday_num"),
        )
        .agg(rounded(F.sum("volume") / count("*"), 1).alias("avg_calls"))
    )


def compute_hourly_durations(calls: DataFrame) -> DataFrame:
    """Compute answered call count and mean duration in minutes by date and start hour (KPI 10)."""
    return (
        calls.filter(is_answered())
        .groupBy("call_date", "call_hour")
        .agg(
            count("*").alias("call_count"),
            rounded(avg("duration") / 60.0).alias("avg_duration_min"),
        )
    )
