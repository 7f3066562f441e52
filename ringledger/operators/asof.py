"""Forward as-of lookups within a key that avoid a quadratic self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ringledger.functions.numbers import floor_div
from ringledger.functions.times import DAY, MINUTE, date_of, epoch_micros
from ringledger.operators.joins import join_group_summary, join_dimension
from ringledger.runtime import materialize


def with_next_event(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie_break: str,
    is_probe: Column,
    is_event: Column,
) -> DataFrame:
    """Return the probe rows with ``next_event``, the earliest strictly later event for their key.

    ``next_event`` is a struct of that event's ``time`` and ``tie_break``, or null. Rows are
    aggregated per timestamp and searched within their minute. If the minute has no later event,
    the lookup falls back to per-minute aggregates, so no window partition holds all of a key's rows.
    """
    minute = floor_div(epoch_micros(time), MINUTE)
    agg_exprs = [F.min("event").alias("event"), bool_or("probed").alias("probed")]
    per_timestamp = (
        df.filter(is_probe | is_event)
        .withColumns(
            {"event": when(is_event, struct(time, tie_break)), "probed": is_probe}
        )
        .groupBy(*key, time)
        .agg(*agg_exprs)
        .withColumn("minute", minute)
        .repartition(*key, "minute")
    )

    def find_next_event(
        buckets: DataFrame, partition_cols: list[str], order_col: str, output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        next_event = F.min("event").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        matched = buckets.withColumn(output_col, next_event).filter(
            col("probed") & col(output_col).isNotNull()
        )
        return matched.select(*key, order_col, output_col)

    same_minute = find_next_event(per_timestamp, [*key, "minute"], time, "near")
    later_minute = find_next_event(
        per_timestamp.groupBy(*key, "minute").agg(*agg_exprs),
        list(key),
        "minute",
        "far",
    )
    probes = df.filter(is_probe).withColumn("minute", minute)
    probes = join_group_summary(probes, same_minute, [*key, time], "left")
    probes = join_group_summary(probes, later_minute, [*key, "minute"], "left")
    return probes.select(*df.columns, coalesce("near", "far").alias("next_event"))


def count_followed(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    is_probe: Column,
    between: tuple[int, int],
    by: Sequence[str],
) -> DataFrame:
    """Count probes by whether another row with the same key ``followed`` within a delay range.

    ``between`` is in microseconds, with an exclusive lower bound. Returns ``by`` (a subset of the
    key), ``day``, ``followed`` and the partial counts ``n_probes``, which the caller must sum.

    Rows are bucketed into time cells as wide as the minimum delay. Nearly every cell is classified
    as a whole from its neighbours; only probes in the few unresolved cells are checked row by row.
    """
    min_delay, max_delay = between
    if DAY % min_delay or max_delay < 2 * min_delay:
        raise ValueError(
            "the shortest delay must divide a day and be at most half the longest"
        )
    bucketed = df.withColumns({"day": date_of(time), "at": epoch_micros(time)})
    bucketed = bucketed.withColumn("cell", floor_div(col("at"), min_delay))
    cell_key = struct(*key, "cell").alias("place")
    unresolved_range = when(
        isnull("followed"), struct(cell_key, "alone_from", "alone_to")
    )
    counts = materialize(
        _classify_cells(bucketed, key, is_probe, between)
        .groupBy(*by, "day", "followed", unresolved_range.alias("unsettled"))
        .agg(F.sum("n_probes").alias("n_probes"))
    )
    unresolved_cells = materialize(
        counts.filter(isnull("followed")).select("unsettled.*")
    )
    is_unmatched = col("at").between(col("alone_from"), col("alone_to"))
    per_probe = join_dimension(
        bucketed.filter(is_probe).select("*", cell_key), unresolved_cells, "place"
    ).select(*by, "day", (~is_unmatched).alias("followed"), lit(1).alias("n_probes"))
    return (
        counts.filter(col("followed").isNotNull())
        .drop("unsettled")
        .unionByName(per_probe)
    )


def _classify_cells(
    bucketed: DataFrame, key: Sequence[str], is_probe: Column, between: tuple[int, int]
) -> DataFrame:
    """Return the cells with probes and whether those are ``followed``; null if only some may be.

    A probe is unmatched if it is too late for the adjacent cell's last row and too early for the
    first row after that cell. Those two rows define each cell's ``alone_from`` and ``alone_to``.
    """
    min_delay, max_delay = between
    probe_time = when(is_probe, col("at"))
    earliest = col("earliest")
    latest = col("latest")

    def lead(column: str, offset: int = 1) -> Column:
        return F.lead(column, offset).over(Window.partitionBy(*key).orderBy("cell"))

    is_adjacent = lead("cell") == col("cell") + 1
    first_after_adjacent = when(is_adjacent, lead("first", 2)).otherwise(lead("first"))
    unmatched_from = col("alone_from")
    unmatched_to = col("alone_to")
    all_unmatched = (unmatched_from == earliest) & (unmatched_to == latest)
    return (
        bucketed.groupBy(*key, "day", "cell")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.min(probe_time).alias("earliest"),
            F.max(probe_time).alias("latest"),
            count(probe_time).alias("n_probes"),
        )
        .withColumns(
            {
                "alone_from": greatest(
                    earliest, when(is_adjacent, lead("last") - min_delay)
                ),
                "alone_to": least(latest, first_after_adjacent - max_delay - 1),
            }
        )
        .filter(col("n_probes") > 0)
        .withColumn(
            "followed",
            when(unmatched_from > unmatched_to, True).when(all_unmatched, False),
        )
    )
