"""Caller-level analysis within a centre: transfers, abandoned call recovery and repeat contacts.

The caller name is the only identifier, so anonymous callers can't be tracked. The key can be
heavily skewed: one name, such as an auto-dialler's, may account for a large share of all calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, greatest, lit, struct, when

from ringledger.functions.numbers import or_zero, percent, total
from ringledger.functions.rules import is_answered, is_known_caller
from ringledger.functions.times import DAY, HOUR, SECOND, micros_between, week_start
from ringledger.operators.asof import count_followed, with_next_event
from ringledger.operators.intervals import merge_intervals
from ringledger.runtime import materialize

CALLER = ("centre_id", "caller_name")

# Maximum gap between the end of one leg and the start of the next to count as a transfer.
TRANSFER_GAP = 5 * SECOND


def merge_legs(calls: DataFrame, max_gap: int = TRANSFER_GAP) -> DataFrame:
    """Merge legs at most ``max_gap`` apart into logical calls, per known caller and centre."""
    aggregations = {
        "first_leg": F.min,
        "n_legs": F.sum,
        "answered": bool_or,
        "talk_seconds": F.sum,
        "is_abandoned": bool_and,
    }
    legs = calls.select(
        *CALLER,
        "start_time",
        greatest("start_time", "end_time").alias("end_time"),
        struct("start_time", "cdr_id").alias("first_leg"),
        lit(1).cast("bigint").alias("n_legs"),
        is_answered().alias("answered"),
        or_zero(when(is_answered(), col("duration")))
        .cast("bigint")
        .alias("talk_seconds"),
        "is_abandoned",
    )
    merged = merge_intervals(
        legs.filter(is_known_caller()),
        CALLER,
        "start_time",
        "end_time",
        max_gap,
        aggregations,
    )
    return merged.unionByName(legs.filter(~is_known_caller())).select(
        col("first_leg.cdr_id").alias("first_cdr_id"),
        "centre_id",
        "start_time",
        "end_time",
        "n_legs",
        "answered",
        "talk_seconds",
        "is_abandoned",
    )


def find_recoveries(calls: DataFrame, max_delay: int = DAY) -> DataFrame:
    """Match known callers' abandoned calls to their next answered call, if within ``max_delay``."""
    candidates = calls.filter(is_known_caller() & (col("is_abandoned") | is_answered()))
    abandoned = with_next_event(
        materialize(
            candidates.select(
                *CALLER, "cdr_id", "start_time", "answer_time", "is_abandoned"
            )
        ),
        CALLER,
        time="start_time",
        tie_break="cdr_id",
        is_probe=col("is_abandoned"),
        is_event=is_answered(),
    )
    delay = micros_between("start_time", "next_event.start_time")
    return abandoned.select(
        "cdr_id",
        "centre_id",
        "start_time",
        when(delay <= max_delay, col("next_event.cdr_id")).alias("recovered_cdr_id"),
        when(delay <= max_delay, delay / SECOND).alias("delay_seconds"),
    )


def repeat_contacts(
    calls: DataFrame, min_delay: int = HOUR, max_delay: int = 7 * DAY
) -> DataFrame:
    """Compute the repeat contact rate of answered calls per centre and week.

    Follow-ups within ``min_delay`` are ignored, as most are transfers or redials for one issue.
    """
    identified_calls = calls.filter(is_known_caller())
    counts = count_followed(
        identified_calls,
        CALLER,
        "start_time",
        is_answered(),
        between=(min_delay, max_delay),
        by=["centre_id"],
    )
    n_contacts = col("n_probes")
    return (
        counts.groupBy("centre_id", week_start("day").alias("week_start"))
        .agg(
            F.sum(n_contacts).alias("n_contacts"),
            total(when(col("followed"), n_contacts)).alias("n_repeated"),
        )
        .withColumn("repeat_pct", percent("n_repeated", "n_contacts"))
    )
