"""DataFrame unions and joins that handle key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ringledger.files import input_files_fit_within
from ringledger.functions.rules import all_of

# Maximum total size of a table's compressed files for it to be broadcast in full.
BROADCAST_BYTES = 8 * 2**20

# Fraction of rows sampled to detect hot keys, and the maximum number of hot keys to broadcast.
HOT_KEY_SAMPLE = 0.001
MAX_HOT_KEYS = 100_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**22


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary using null-safe key equality.

    This replaces a window over the group, which would sort a skewed group in one task. A plain
    join wouldn't help: it reuses the summary's partitioning, so adaptive query execution can't
    split the skewed partition. Null-safe keys hash differently, which gives the summary its own
    exchange. Spark can then measure its size and broadcast it if it is small, or else split the
    skewed partition across many tasks.
    """
    key_aliases = {name: f"summary_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a stored dimension table with one row per ``key``, using an inner or any left join.

    Even the settings table grows with the number of centres, so a dimension is broadcast only if
    its files are small. Otherwise, hot keys are detected by sampling. Their few dimension rows are
    broadcast, and only rows with other keys are shuffled. Sampling affects the join strategy,
    never the result.
    """
    if input_files_fit_within(dimension, BROADCAST_BYTES):
        return rows.join(broadcast(dimension), key, how)
    key_counts = rows.select(key).sample(HOT_KEY_SAMPLE, seed=0).groupBy(key).count()
    top_keys = key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(key)
    # Embed the keys in the plan so both branches see the same set and no scratch files are left.
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    )
    hot_dimension = broadcast(dimension.join(hot_keys, key, "left_semi"))
    return union_by_name(
        rows.join(hot_keys, key, "left_semi").join(hot_dimension, key, how),
        rows.join(hot_keys, key, "left_anti").join(dimension, key, how),
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi join ``rows`` to a much smaller set of ``keys``, prefiltering to reduce the shuffle.

    Each key sets three bits in a bounded-size Bloom filter, which is broadcast and has no false
    negatives. An exact join then removes false positives. With tens of millions of keys the filter
    saturates and passes more rows, which is slower but doesn't change the result.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 18), SIEVE_WORDS)
    bit_a, bit_b, bit_c = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), shifted_hash.bitwiseAND(63).cast("int")
        )
        for shifted_hash in (
            key_hash,
            shiftright(key_hash, 6),
            shiftright(key_hash, 12),
        )
    )
    mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    candidates = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    return candidates.join(keys.select(key).distinct(), key, "left_semi")
