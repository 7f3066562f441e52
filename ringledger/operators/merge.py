"""Keyed merges, implemented as pure functions of existing and incoming rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from ringledger.functions.rules import any_of, matching_condition_names
from ringledger.functions.times import time_literal
from ringledger.operators.joins import HOT_KEY_SAMPLE
from ringledger.schemas import Table

# Target number of rows per task when grouping by high-cardinality keys.
ROWS_PER_TASK = 500_000

# Minimum sample count for a key to be hot, and the cap on hot keys aggregated separately.
HOT_KEY_MIN_HITS = 20
MAX_HOT_KEYS = 1000


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer knows is empty."""
    null_cols = [
        lit(None).cast(dtype).alias(name) for name, dtype in table.types.items()
    ]
    return spark.range(1).select(*null_cols).limit(0)


def conform_to_schema(rows: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Cast ``rows`` to the table's schema, filling missing columns with their default or null."""
    input_cols = set(rows.columns)

    def resolve_column(name: str) -> Column:
        if name in input_cols:
            return col(name)
        return (
            time_literal(now)
            if name == table.audit_time
            else lit(table.defaults.get(name))
        )

    return rows.select(
        *[
            resolve_column(name).cast(dtype).alias(name)
            for name, dtype in table.types.items()
        ]
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by ``order``.

    Uses an aggregation so that each task reduces a hot key to a single row before the
    shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order))
    return rows.groupBy(*key).agg(latest.alias("winner")).select(*key, "winner.*")


def upsert(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add incoming rows, replacing all existing rows that have the same key.

    The key set grows with the load, but compresses so well that Spark would underestimate its
    size and broadcast it through the driver. The merge hint keeps it on the executors.
    """
    incoming_keys = incoming.select(*key).hint("merge")
    return existing.join(incoming_keys, list(key), "left_anti").unionByName(incoming)


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update the given columns in rows that match ``condition``."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def aggregate_per_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` on high-cardinality keys with bounded partition sizes.

    Spark sizes partitions by compressed bytes, and keys compress so well that one partition
    would hold millions, so the partition count is derived from the row count instead. Hot keys
    skip the repartition and are partially aggregated before their shuffle. The sample used to
    detect them affects only where a key is aggregated, not the result.
    """
    n_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    if n_partitions <= 1:
        return rows.groupBy(*key).agg(*aggregates)
    key_hash = xxhash64(*key)
    sample_counts = (
        rows.select(*key).sample(HOT_KEY_SAMPLE, seed=0).groupBy(key_hash).count()
    )
    hot_counts = sample_counts.filter(col("count") >= HOT_KEY_MIN_HITS).orderBy(
        desc("count")
    )
    hot_hashes = [value for value, _ in hot_counts.take(MAX_HOT_KEYS)]
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    non_hot_agg = (
        rows.filter(~is_hot)
        .repartition(n_partitions, *key)
        .groupBy(*key)
        .agg(*aggregates)
    )
    return non_hot_agg.unionByName(rows.filter(is_hot).groupBy(*key).agg(*aggregates))


def find_key_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``key`` (as a string), ``violation`` and ``n_rows`` per key and violated constraint.

    ``rows`` is scanned more than once, so stage it first if it is expensive to compute.
    """
    is_missing_required = any_of([lit(False), *map(isnull, table.required)])
    key_stats = aggregate_per_key(
        rows,
        table.key,
        count("*").alias("n_rows"),
        bool_or(is_missing_required).alias("lacks_value"),
    )
    violations = {
        "null_key": any_of(map(isnull, table.key)),
        "repeated_key": col("n_rows") > 1,
        "null_value": col("lacks_value"),
    }
    key_parts = array(*[col(name).cast("string") for name in table.key])
    return key_stats.filter(any_of(violations.values())).select(
        array_join(key_parts, ", ", "null").alias("key"),
        explode(matching_condition_names(violations)).alias("violation"),
        "n_rows",
    )
