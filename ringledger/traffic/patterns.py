"""Call volume and abandonment patterns over time.

Calls are pre-aggregated per centre and hour or day, so window functions run over time buckets
rather than individual calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    median,
    row_number,
)

from ringledger.functions.numbers import percent
from ringledger.functions.times import hour_of, hour_start, month_start, weekday_number
from ringledger.kpis.daily import count_incoming_calls
from ringledger.sources.facts import BY_CENTRE_DAY


def weekly_heat_map(calls: DataFrame) -> DataFrame:
    """Compute average calls per active date and drop rate by centre, weekday and hour."""
    centre_window = Window.partitionBy("centre_id")
    first_hour = F.min("call_hour").over(Window.partitionBy(*BY_CENTRE_DAY))
    n_active_dates = F.sum("dates_opened").over(
        Window.partitionBy("centre_id", "weekday_num")
    )
    return (
        calls.groupBy(*BY_CENTRE_DAY, hour_of("start_time").alias("call_hour"))
        .agg(count("*").alias("n_calls"), count_if("is_abandoned").alias("abandoned"))
        # Repartition by centre so the aggregations and windows below share a single shuffle.
        .repartition("centre_id")
        .withColumn("opens_date", col("call_hour") == first_hour)
        .groupBy(
            "centre_id", weekday_number("call_date").alias("weekday_num"), "call_hour"
        )
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("abandoned").alias("abandoned"),
            count_if("opens_date").alias("dates_opened"),
        )
        .withColumns(
            {
                "avg_calls": col("n_calls") / n_active_dates,
                "pct_dropped": percent("abandoned", "n_calls"),
                "pct_of_centre": percent(
                    "n_calls", F.sum("n_calls").over(centre_window)
                ),
            }
        )
        .drop("abandoned", "dates_opened")
    )


def worst_hours(calls: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hours by abandoned calls per centre and month, earliest first if tied."""
    rank_window = Window.partitionBy("centre_id", "month").orderBy(
        desc("abandoned"), "hour_start"
    )
    return (
        calls.groupBy("centre_id", hour_start("start_time").alias("hour_start"))
        .agg(count("*").alias("incoming"), count_if("is_abandoned").alias("abandoned"))
        .filter(col("abandoned") > 0)
        .withColumn("month", month_start("hour_start"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("centre_id", "month", "place", "hour_start", "incoming", "abandoned")
        .withColumn("pct_dropped", percent("abandoned", "incoming"))
    )


def find_outlier_days(
    calls: DataFrame, min_dates: int = 4, min_score: float = 5.0
) -> DataFrame:
    """Find daily volume outliers per centre and weekday using the median absolute deviation.

    Medians are used because the spikes and partially loaded days being detected would skew a mean.
    """
    weekday_window = Window.partitionBy("centre_id", "weekday")
    residual = col("incoming") - col("usual")
    return (
        count_incoming_calls(calls)
        .withColumn("weekday", weekday_number("call_date"))
        .withColumn("n_dates", count("*").over(weekday_window))
        .withColumn("usual", median("incoming").over(weekday_window))
        .withColumn("deviation", median(F.abs(residual)).over(weekday_window))
        .withColumn("score", residual / greatest("deviation", lit(1.0)))
        .filter((col("n_dates") >= min_dates) & (F.abs("score") > min_score))
        .drop("weekday", "n_dates")
    )
