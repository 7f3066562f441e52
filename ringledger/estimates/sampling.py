"""Stratified sampling of calls for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from ringledger.functions.times import week_start

STRATUM_KEY = ["centre_id", "week_start"]


def sample_weekly_calls(
    calls: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` calls per centre and week, with inverse-probability weights.

    Calls are ranked by a seeded hash of their id, so the sample is unaffected by row order or task
    retries. Spark applies the limit in each task before the shuffle, so a large stratum shuffles
    only ``sample_size`` rows per task.
    """
    calls_with_week = calls.withColumn("week_start", week_start("call_date"))
    sampling_window = Window.partitionBy(*STRATUM_KEY).orderBy("ticket", "cdr_id")
    stratum_sizes = calls_with_week.groupBy(*STRATUM_KEY).agg(
        count("*").alias("stratum_calls")
    )
    return (
        calls_with_week.withColumn("ticket", xxhash64(lit(seed), "cdr_id"))
        .withColumn("draw", row_number().over(sampling_window))
        .filter(col("draw") <= sample_size)
        .join(stratum_sizes, STRATUM_KEY)
        .select("cdr_id", *STRATUM_KEY, "start_time", "stratum_calls")
        .withColumn(
            "weight", col("stratum_calls") / least("stratum_calls", lit(sample_size))
        )
    )
