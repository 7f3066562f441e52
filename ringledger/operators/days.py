"""Helpers for sets, ranges and consecutive runs of calendar dates.

The number of distinct dates is bounded regardless of row count, so they are safe to collect
to the driver and use for partition pruning.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lit,
    unix_date,
)

from ringledger.functions.times import date_literal, date_of, explode_date_range

# ``None`` represents rows with a null date.
Days = Collection[date | None]


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the range from {start} to {end} is reversed")
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def collect_distinct_dates(df: DataFrame, time_col: Column | str) -> set[date | None]:
    """Collect a column's distinct dates to the driver."""
    return {day for (day,) in df.select(date_of(time_col)).distinct().collect()}


def _to_sql_date_list(days: Collection[date]) -> str:
    """Format dates as SQL literals, so any number of them can be sent to Spark in one call."""
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))


def is_on_dates(time_col: str, days: Days) -> Column:
    """Return whether ``time_col`` falls on one of ``days``; never null.

    The range check is logically redundant, but can be evaluated against Parquet min/max statistics.
    """
    day, dates = date_of(time_col), set(days) - {None}
    matches_null = day.isNull() if None in days else lit(False)
    if not dates:
        return matches_null
    in_bounds = day.between(date_literal(min(dates)), date_literal(max(dates)))
    in_list = expr(f"CAST(`{time_col}` AS DATE) IN ({_to_sql_date_list(dates)})")
    return matches_null | (day.isNotNull() & in_bounds & in_list)


def get_date_bounds(df: DataFrame, time_col: Column | str) -> tuple[Column, Column]:
    """Return a column's min and max dates as literals, which are null if it has no values."""
    min_date, max_date = df.agg(
        date_of(F.min(time_col)), date_of(F.max(time_col))
    ).first()
    return date_literal(min_date), date_literal(max_date)


def build_date_spine(
    df: DataFrame, time_col: Column | str, output_col: str
) -> DataFrame:
    """Return one row per date from the min to the max of ``time_col``, in ``output_col``."""
    bounds = df.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    return bounds.select(explode_date_range("first", "last").alias(output_col))


def day_array(days: Collection[date]) -> Column:
    return expr(f"array({_to_sql_date_list(days)})").cast("array<date>")


def create_dates_df(
    spark: SparkSession, days: Collection[date], output_col: str
) -> DataFrame:
    """Create a DataFrame with the given dates in ``output_col``."""
    return spark.range(1, numPartitions=1).select(
        explode(day_array(days)).alias(output_col)
    )


def find_date_runs(
    df: DataFrame, key: Sequence[str], date_col: str, *measures: Column
) -> DataFrame:
    """Group dates into maximal consecutive runs per key. Expects one row per key and date.

    Returns the key, ``first_date``, ``last_date``, ``n_days`` and the aggregates in ``measures``.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(date_col))
    return (
        df.withColumn("run", unix_date(date_col) - row_number)
        .groupBy(*key, "run")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            count("*").alias("n_days"),
            *measures,
        )
        .drop("run")
    )


def find_date_gaps(
    observed: DataFrame,
    expected_keys: DataFrame,
    date_col: str,
    bounds: tuple[Column, Column],
) -> DataFrame:
    """Find each key's maximal runs of dates within ``bounds`` that are missing from ``observed``.

    The columns of ``expected_keys`` form the key. Gaps are derived from successive observed dates,
    so missing dates are never enumerated. Returns the key, ``first_date``, ``last_date``, ``n_days``.
    """
    key = expected_keys.columns
    start, end = bounds
    with_sentinels = observed.select(*key, date_col).unionByName(
        expected_keys.withColumn(date_col, date_add(end, 1))
    )
    previous_date = lag(date_col).over(Window.partitionBy(*key).orderBy(date_col))
    return (
        with_sentinels.distinct()
        .select(
            *key,
            coalesce(date_add(previous_date, 1), start).alias("first_date"),
            date_sub(date_col, 1).alias("last_date"),
        )
        .withColumn("n_days", (datediff("last_date", "first_date") + 1).cast("bigint"))
        .filter(col("n_days") > 0)
        .join(expected_keys, key, "left_semi")
    )
