"""KPIs over weeks, months and rolling windows.

Calls are pre-aggregated, so windows and roll-ups process one row per centre and date,
regardless of call volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_sub,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from ringledger.functions.numbers import percent, total
from ringledger.functions.rules import has_kpi_label
from ringledger.functions.times import explode_date_range, month_start, week_start
from ringledger.kpis.daily import (
    DROPPED,
    INCOMING,
    VOLUMES,
    aggregate_call_totals,
    drift_pct,
    aggregate_label_volumes,
)
from ringledger.sources.facts import BY_CENTRE_DAY

GRAINS = {"week": week_start, "month": month_start}


def roll_up_by_period(calls: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute weekly and monthly totals per centre and overall (null ``centre_id``).

    Ratios are computed from period totals to avoid overweighting low-volume days.
    """
    daily_totals = aggregate_call_totals(calls, BY_CENTRE_DAY).unionByName(
        aggregate_label_volumes(splits.filter(has_kpi_label()), BY_CENTRE_DAY),
        allowMissingColumns=True,
    )
    period_structs = [
        struct(lit(grain).alias("grain"), truncate("call_date").alias("period_start"))
        for grain, truncate in GRAINS.items()
    ]
    period_cols = ["grain", "period_start"]
    period_totals = (
        daily_totals.select("*", inline(array(*period_structs)))
        .groupingSets(
            [[*period_cols, "centre_id"], period_cols], *period_cols, "centre_id"
        )
        .agg(
            total(INCOMING).alias("incoming"),
            total(DROPPED).alias("abandoned"),
            *[total(name).alias(label) for label, name in VOLUMES.items()],
        )
    )
    return period_totals.withColumns(
        {
            "pct_dropped": percent("abandoned", "incoming"),
            "drift_pct": drift_pct("incoming", sum(map(col, VOLUMES))),
        }
    )


def compute_weekly_trend(calls: DataFrame) -> DataFrame:
    """Compute rolling seven-day metrics and week-over-week change in daily calls per centre."""
    centre_window = Window.partitionBy("centre_id")
    next_call_date = lead("call_date").over(centre_window.orderBy("call_date"))

    def zero_fill_gaps(measure: str) -> Column:
        return when(col("day") == col("call_date"), col(measure)).otherwise(0)

    daily_totals = (
        aggregate_call_totals(calls, BY_CENTRE_DAY)
        .withColumn("quiet_until", coalesce(date_sub(next_call_date, 1), "call_date"))
        .withColumn("day", explode_date_range("call_date", "quiet_until"))
        .select(
            "centre_id",
            col("day").alias("call_date"),
            zero_fill_gaps(INCOMING).alias("incoming"),
            zero_fill_gaps(DROPPED).alias("abandoned"),
        )
    )
    date_window = centre_window.orderBy("call_date")
    rolling_window = date_window.rowsBetween(-6, 0)
    incoming_7d = F.sum("incoming").over(rolling_window)
    incoming_lag_7d = lag("incoming", 7).over(date_window)
    return daily_totals.select(
        *BY_CENTRE_DAY,
        "incoming",
        incoming_7d.alias("incoming_7d"),
        percent(F.sum("abandoned").over(rolling_window), incoming_7d).alias(
            "pct_dropped_7d"
        ),
        percent(col("incoming") - incoming_lag_7d, incoming_lag_7d).alias(
            "week_change_pct"
        ),
    )


def compute_monthly_talk_time(stats: DataFrame) -> DataFrame:
    """Compute talk time weighted by handled calls, and mean KPI 8, per centre, month and label.

    KPI 8 takes the maximum average among a label's queues, so one low-volume queue can skew it.
    """
    talk_time = col("average_talk_time")
    weight = when(
        (col("calls_handled") > 0) & talk_time.isNotNull(), col("calls_handled")
    )
    daily_totals = (
        stats.filter(has_kpi_label())
        .groupBy(*BY_CENTRE_DAY, "queue_label")
        .agg(
            F.sum(weight).alias("handled"),
            F.sum(weight.cast("double") * talk_time).alias("seconds"),
            F.max(talk_time).alias("longest"),
        )
    )
    return daily_totals.groupBy(
        "centre_id", month_start("call_date").alias("month"), "queue_label"
    ).agg(
        total("handled").alias("handled"),
        (F.sum("seconds") / F.sum("handled") / 60).alias("weighted_min"),
        (avg("longest") / 60).alias("kpi8_mean_min"),
    )
