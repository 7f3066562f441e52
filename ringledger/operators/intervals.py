"""Merge time intervals and compute their peak concurrency."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_if,
    date_add,
    expr,
    floor,
    inline,
    lead,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from ringledger.functions.numbers import floor_div
from ringledger.functions.times import MINUTE, date_of, epoch_micros, start_of_day


def merge_intervals(
    df: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int = 0,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` microseconds apart.

    Returns the key, the merged ``start_col`` and ``end_col``, and each column in ``measures``
    reduced by its aggregate function, which must be associative, like sum, min or max. No interval
    may end before it starts.

    Intervals that contain the same instant always merge, so each is anchored to the coarsest tick
    it covers on a power-of-two time grid, and those sharing an anchor are pre-aggregated before
    the shuffle. The window then sees one row per key and tick. That count is bounded by the time
    range even for a heavily skewed key: for calls that last minutes, it is about one row per
    minute.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[agg_fn(name).alias(name) for name, agg_fn in (measures or {}).items()],
    ]
    start_micros = epoch_micros(start_col)
    padded_end_micros = epoch_micros(end_col) + max_gap
    window = Window.partitionBy(*key).orderBy(start_col, "anchor")
    previous_max_end = F.max(padded_end_micros).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.groupBy(
            *key, _coarsest_tick(start_micros, padded_end_micros).alias("anchor")
        )
        .agg(*agg_exprs)
        .withColumn("after_gap", start_micros > previous_max_end)
        .withColumn("n_gaps", count_if("after_gap").over(running_window))
        .groupBy(*key, "n_gaps")
        .agg(*agg_exprs)
        .drop("n_gaps")
    )


def _coarsest_tick(start: Column, end: Column) -> Column:
    """Return the number in ``[start, end]`` divisible by the highest power of two, up to 2**40."""
    # That power is the highest bit that changes within the range; all bits change across zero.
    changed_bits = (start - 1).bitwiseXOR(end)
    exponent = when(
        changed_bits.between(1, 2**40), floor(log2(changed_bits))
    ).otherwise(40)
    return end - pmod(end, F.pow(2.0, exponent).cast("bigint"))


def daily_peak_concurrency(
    df: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the maximum concurrency (``peak``) and its time (``peak_at``) per key and ``day``.

    Intervals are half-open, ``[start, end)``, and empty ones are ignored. A running sum within
    each minute finds its maximum increase, and a second one across minutes adds the concurrency
    at the start of each. No task sorts more than one minute of a key's timestamps, and each
    interval produces two rows regardless of how many dates it spans.
    """
    across_minutes = Window.partitionBy(*key).orderBy("minute")
    per_minute = _minute_summaries(df, key, start_col, end_col).withColumns(
        {
            "closing": F.sum("net").over(across_minutes),
            "next_at": lead("first_at").over(across_minutes),
        }
    )
    closing_level = col("closing")
    next_day = date_add(date_of("first_at"), 1)
    last_unchanged_day = date_of(col("next_at") - expr("INTERVAL 1 MICROSECOND"))
    forward_fill_days = when(
        (closing_level > 0) & (next_day <= last_unchanged_day),
        sequence(next_day, last_unchanged_day),
    ).otherwise(array())

    def make_sample(timestamp: Column, level: Column) -> Column:
        return struct(timestamp.alias("at"), level.alias("level"))

    samples = array_append(
        transform(
            forward_fill_days, lambda day: make_sample(start_of_day(day), closing_level)
        ),
        make_sample(col("peak_at"), closing_level - col("net") + col("peak")),
    )
    return (
        per_minute.select(*key, inline(samples))
        .filter(col("level") > 0)
        .groupBy(*key, date_of("at").alias("day"))
        .agg(*_earliest_peak())
    )


def _minute_summaries(
    df: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the ``net`` and peak concurrency change for each minute with an interval endpoint."""
    endpoints = array(
        struct(col(start_col).alias("at"), lit(1).alias("step")),
        struct(col(end_col).alias("at"), lit(-1).alias("step")),
    )
    within_minute = Window.partitionBy(*key, "minute").orderBy("at")
    return (
        df.filter(col(end_col) > col(start_col))
        .select(*key, inline(endpoints))
        .groupBy(*key, "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", floor_div(epoch_micros("at"), MINUTE))
        .withColumn("level", F.sum("step").over(within_minute))
        .groupBy(*key, "minute")
        .agg(
            F.min("at").alias("first_at"), F.sum("step").alias("net"), *_earliest_peak()
        )
    )


def _earliest_peak() -> list[Column]:
    return [
        F.max("level").alias("peak"),
        min_by("at", struct(-col("level"), "at")).alias("peak_at"),
    ]
