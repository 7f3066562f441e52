"""Impute the volume of missing queue reports as a queue level multiplied by a date factor."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_sort,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    from_json,
    get,
    lit,
    try_divide,
    unix_date,
)

from ringledger.functions.numbers import or_zero
from ringledger.runtime import materialize


def estimate_missing_volumes(splits: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Impute missing (queue, date) volumes, for queues and dates with at least one report.

    Uses iterative proportional fitting: levels and factors are updated alternately to match their
    observed totals. A queue needs only its total and its reported dates, so each iteration scans
    one row per queue. Only one number per date is collected to the driver.
    """
    observed = splits.filter(col("volume") >= 0).withColumn(
        "day", unix_date("call_date")
    )
    queue_totals = materialize(
        observed.groupBy("queue_id").agg(
            F.sum("volume").alias("volume"),
            array_sort(collect_set("day")).alias("days"),
        )
    )
    daily_totals = dict(observed.groupBy("day").agg(F.sum("volume")).collect())
    factors = dict.fromkeys(daily_totals, 1.0)
    for _ in range(n_iterations):
        levels = queue_totals.withColumn("queue_level", _estimate_level(factors))
        exposure = levels.select("queue_level", explode("days").alias("day"))
        factors = {
            day: daily_totals[day] / level_sum if level_sum else 0.0
            for day, level_sum in exposure.groupBy("day").sum("queue_level").collect()
        }
    missing_days = array_except(_array_literal(sorted(daily_totals), "int"), "days")
    factor = _lookup_day_factor(factors, col("day"))
    return levels.withColumn("day", explode(missing_days)).select(
        "queue_id",
        date_from_unix_date("day").alias("call_date"),
        "queue_level",
        factor.alias("date_factor"),
        (col("queue_level") * factor).alias("est_volume"),
    )


def _estimate_level(factors: dict[int, float]) -> Column:
    factor_sum = aggregate(
        "days", lit(0.0), lambda acc, day: acc + _lookup_day_factor(factors, day)
    )
    return or_zero(try_divide("volume", factor_sum))


def _lookup_day_factor(factors: dict[int, float], day: Column) -> Column:
    first_day = min(factors, default=0)
    last_day = max(factors, default=0)
    factors_by_offset = [factors.get(n) for n in range(first_day, last_day + 1)]
    return get(_array_literal(factors_by_offset, "double"), day - first_day)


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
