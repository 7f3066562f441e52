"""Agent workload metrics per extension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from ringledger.functions.numbers import total
from ringledger.functions.rules import is_answered
from ringledger.functions.times import SECOND, date_of, micros_between
from ringledger.operators.intervals import merge_intervals
from ringledger.operators.joins import union_by_name


def agent_legs(raw_cdrs: DataFrame) -> DataFrame:
    """Return the call legs answered by an extension, including those to untracked numbers."""
    return raw_cdrs.filter(is_answered() & col("user_extension").isNotNull())


def daily_workload(raw_cdrs: DataFrame) -> DataFrame:
    """Compute calls, talk time and busy time (overlaps counted once) per extension and day."""
    keys = ["user_extension", "work_date"]
    legs = agent_legs(raw_cdrs).select(
        "user_extension",
        date_of("answer_time").alias("work_date"),
        "answer_time",
        greatest("answer_time", "end_time").alias("end_time"),
        lit(1).alias("n_calls"),
        greatest("duration", lit(0)).alias("talk_seconds"),
        col("answer_time").alias("last_answer"),
    )
    aggregations = {"n_calls": F.sum, "talk_seconds": F.sum, "last_answer": F.max}
    # Zero-length legs bypass the merge: they add no busy time and would only bloat the window.
    has_duration = col("end_time") > col("answer_time")
    busy_intervals = merge_intervals(
        legs.filter(has_duration),
        keys,
        "answer_time",
        "end_time",
        measures=aggregations,
    )
    return (
        union_by_name(busy_intervals, legs.filter(~has_duration))
        .groupBy(*keys)
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("talk_seconds").alias("talk_seconds"),
            F.min("answer_time").alias("first_answer"),
            F.max("last_answer").alias("last_answer"),
            (total(micros_between("answer_time", "end_time")) / SECOND).alias(
                "busy_seconds"
            ),
        )
    )
