"""Forecast each centre's daily call volume.

Most centres have too few calls for a model of their own, so the forecast pools all of them::

    forecast = typical total of all centres on that weekday
             x the centre's recent share of that total
             x the centre's seasonality factor for that weekday

All earlier dates contribute, with exponentially decaying weights. The typical total is a median,
and a share is unchanged when all centres spike or lose records together, so the forecast is robust
to both spikes and partially loaded days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, datediff, lit

from ringledger.functions.numbers import or_zero
from ringledger.functions.times import explode_date_range, weekday_number
from ringledger.kpis.daily import count_incoming_calls
from ringledger.runtime import materialize
from ringledger.sources.facts import BY_CENTRE_DAY

# Half-life of a date's weight in a centre's recent share.
HALF_LIFE_DAYS = 14

# A weekday's median uses only a seventh of the dates, so their weights decay more slowly.
WEEKDAY_HALF_LIFE_DAYS = 28

# Smoothing pseudo-count: a centre's own weekday pattern gets half the weight at this many calls.
WEEKDAY_PRIOR_CALLS = 50


def _decay_weight(cut_off: date, half_life: int) -> Column:
    """Return a date's decay weight as an integer, so sums are exact regardless of row order."""
    return ceil(F.pow(0.5, datediff(lit(cut_off), "call_date") / half_life) * 4096)


def _compute_weekday_medians(network_totals: DataFrame, cut_off: date) -> DataFrame:
    """Compute the weighted median of the daily totals for each weekday."""
    weight = _decay_weight(cut_off, WEEKDAY_HALF_LIFE_DAYS)
    weekday_window = Window.partitionBy("weekday")
    is_upper_half = 2 * F.sum(weight).over(weekday_window.orderBy("network")) >= F.sum(
        weight
    ).over(weekday_window)
    upper_half = network_totals.withColumn("is_upper", is_upper_half).filter("is_upper")
    return upper_half.groupBy("weekday").agg(F.min("network").alias("usual"))


def forecast_daily_calls(history: DataFrame, cut_off: date, horizon: int) -> DataFrame:
    """Forecast each centre's calls for ``horizon`` days from ``cut_off``, using earlier counts."""
    network_totals = history.groupBy("call_date").agg(
        F.sum("incoming").alias("network")
    )
    network_totals = network_totals.withColumn("weekday", weekday_number("call_date"))
    weekday_medians = _compute_weekday_medians(network_totals, cut_off)
    last_date = cut_off + timedelta(days=horizon - 1)
    timeline = (
        history.groupBy("centre_id")
        .agg(F.min("call_date").alias("opened"))
        .select(
            "centre_id", explode_date_range("opened", lit(last_date)).alias("call_date")
        )
        .join(network_totals.drop("weekday"), "call_date", "left")
        .withColumn("weekday", weekday_number("call_date"))
        .join(history, list(BY_CENTRE_DAY), "left")
    )
    weight = _decay_weight(cut_off, HALF_LIFE_DAYS)
    centre_window = Window.partitionBy("centre_id")
    centre_weekday_window = Window.partitionBy("centre_id", "weekday")
    incoming = col("incoming")
    network_calls = col("network")
    recent_share = F.sum(incoming * weight).over(centre_window) / F.sum(
        network_calls * weight
    ).over(centre_window)
    overall_share = F.sum(incoming).over(centre_window) / F.sum(network_calls).over(
        centre_window
    )
    observed = or_zero(F.sum(incoming).over(centre_weekday_window))
    expected = or_zero(F.sum(network_calls).over(centre_weekday_window)) * overall_share
    weekday_factor = (observed + WEEKDAY_PRIOR_CALLS) / (expected + WEEKDAY_PRIOR_CALLS)
    return (
        timeline.withColumn("share", recent_share * weekday_factor)
        .filter(col("call_date") >= cut_off)
        .join(broadcast(weekday_medians), "weekday", "left")  # Seven rows at most.
        .select(*BY_CENTRE_DAY, (col("share") * or_zero("usual")).alias("forecast"))
    )


def backtest(calls: DataFrame, cut_off: date, horizon: int = 14) -> DataFrame:
    """Compare a forecast fitted before ``cut_off`` with actuals and a seasonal naive baseline.

    The baseline is the count for the same weekday in the last week before ``cut_off``.
    """
    counts = materialize(count_incoming_calls(calls))
    history = counts.filter(col("call_date") < cut_off)
    weekday = weekday_number("call_date").alias("weekday")
    last_week = history.filter(col("call_date") >= cut_off - timedelta(days=7)).select(
        "centre_id", weekday, col("incoming").alias("naive")
    )
    return (
        forecast_daily_calls(history, cut_off, horizon)
        .select("*", weekday)
        .join(counts.filter(col("call_date") >= cut_off), list(BY_CENTRE_DAY), "left")
        .join(last_week, ["centre_id", "weekday"], "left")
        .select(
            *BY_CENTRE_DAY,
            or_zero("incoming").alias("actual"),
            or_zero("naive").alias("naive"),
            "forecast",
        )
    )
