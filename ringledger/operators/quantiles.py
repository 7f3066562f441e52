"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ringledger.functions.numbers import floor_div
from ringledger.functions.rules import any_of
from ringledger.operators.joins import join_group_summary


def exact_quantiles(
    histogram: DataFrame,
    key: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Return, per key, the smallest value whose cumulative share reaches each named percentile.

    ``histogram`` has one row per key and integer ``value_col``, with its ``count``; null values
    are skipped. Spark's exact percentiles hold a group's distinct values in one task's memory.
    This function instead locates each rank in a coarse bin and searches only those bins, each
    of which has at most ``bin_width`` values.
    """

    def reaches_percentile(cumulative_count: Column, percentile: int) -> Column:
        return cumulative_count * 100 >= col("in_group") * percentile

    binned = histogram.filter(col(value_col).isNotNull())
    binned = binned.withColumn("bin", floor_div(col(value_col), bin_width))
    group_window = Window.partitionBy(*key)
    n_below = col("below")
    n_in_bin = col("in_bin")
    target_bins = (
        binned.groupBy(*key, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumn(
            "below", F.sum(n_in_bin).over(group_window.orderBy("bin")) - n_in_bin
        )
        .withColumn("in_group", F.sum(n_in_bin).over(group_window))
        .filter(
            any_of(
                reaches_percentile(n_below + n_in_bin, p)
                & ~reaches_percentile(n_below, p)
                for p in percentiles.values()
            )
        )
    )
    bin_window = Window.partitionBy(*key, "bin").orderBy(value_col)
    quantiles = [
        F.min(when(reaches_percentile(col("rank"), percentile), col(value_col))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
    return (
        join_group_summary(binned, target_bins, [*key, "bin"])
        .withColumn("rank", n_below + F.sum("count").over(bin_window))
        .groupBy(*key)
        .agg(*quantiles)
    )
