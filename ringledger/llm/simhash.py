"""SimHash fingerprints and near-duplicate search by Hamming distance. Runs no Python on executors.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ringledger.llm.columns import eval_once, find_matches
from ringledger.llm.frames import hash_bucket, stage, with_connected_component
from ringledger.operators.joins import join_group_summary, union_by_name

BITS = 64

# Kana and Han are written without spaces, so each of their characters is a term.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_TERM_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
_MAX_TERM_LENGTH = 12

# Each 64-bit sum packs two 32-bit counters, for fingerprint bits ``bit`` and ``bit + 32``.
_HALF_BITS = BITS // 2
_LANE_LOW_BITS_MASK = 1 << _HALF_BITS | 1


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit SimHash ``fingerprint`` of its ``text``.

    Each distinct lower-case term is hashed, and a fingerprint bit is set if the terms whose hash
    has that bit set carry more than half the total weight. A term's weight is its capped length
    times ``1 + log(count)``. Length is a proxy for rarity, which stops common words from dominating
    without making the fingerprint depend on the rest of the corpus.

    Null text, or text without letters or digits, has fingerprint 0; tied bits are 0. Rows with
    equal keys, including null keys, are treated as one document. Other columns are ignored.
    """
    terms = sort_array(find_matches(lower(coalesce("text", lit(""))), _TERM_PATTERN))
    runs = docs.select(
        struct(*keys).alias("key"), inline(array(eval_once(terms, _with_run_ends)))
    )
    runs = runs.select("*", posexplode_outer("ends").alias("run", "end"))
    term = get("terms", col("end") - 1)
    count = col("end") - coalesce(get("ends", col("run") - 1), lit(0))
    weight = floor(least(length(term), lit(_MAX_TERM_LENGTH)) * (1 + log(count)))
    weighted_hashes = runs.select(
        "key", xxhash64(term).alias("hash"), weight.alias("weight")
    )

    packed_sums = [
        F.sum(shiftright("hash", bit).bitwiseAND(_LANE_LOW_BITS_MASK) * col("weight"))
        for bit in range(_HALF_BITS)
    ]
    bit_weights = weighted_hashes.groupBy("key").agg(
        array(*packed_sums).alias("in_favour"), F.sum("weight").alias("total")
    )
    fingerprint = _majority_bits(col("in_favour"), col("total"))
    return bit_weights.select("key.*", fingerprint.alias("fingerprint"))


def _with_run_ends(terms: Column) -> Column:
    """Return a struct of the sorted terms and the exclusive end index of each run of equal terms."""
    ends = transform(terms, lambda x, i: when(~x.eqNullSafe(get(terms, i + 1)), i + 1))
    return struct(terms.alias("terms"), array_compact(ends).alias("ends"))


def _majority_bits(packed_sums: Column, total_weight: Column) -> Column:
    def compute_bit(bit: int) -> Column:
        weight = shiftright(
            packed_sums[bit % _HALF_BITS], bit - bit % _HALF_BITS
        ).bitwiseAND(2**_HALF_BITS - 1)
        return when(
            2 * weight > total_weight, _signed_long_literal(1 << bit)
        ).otherwise(0)

    return reduce(lambda acc, x: acc.bitwiseOR(x), map(compute_bit, range(BITS)))


def _signed_long_literal(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> BITS - 1 << BITS)).cast("long")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1.0 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def group_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, **search_options
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``fingerprint`` that are within Hamming distance ``radius``.

    Returns both columns, plus ``n_near`` (the number of other rows within the radius) and
    ``component_id`` (the smallest id in the connected component). Identical fingerprints are
    counted and deduplicated before the search. Rows with a null id or fingerprint are dropped.
    ``search_options`` are forwarded to ``find_near_duplicate_pairs``.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint").dropna()
    summary = struct(F.min("doc_id").alias("first"), F.count("*").alias("size"))
    exact_groups = stage(fingerprints.groupBy("fingerprint").agg(summary.alias("item")))
    pairs = stage(find_near_duplicate_pairs(exact_groups, radius, **search_options))
    neighbours = union_by_name(
        exact_groups.select(
            "fingerprint", "item.first", (col("item.size") - 1).alias("size")
        ),
        pairs.select("fingerprint", "other_item.size"),
        pairs.select(col("other").alias("fingerprint"), "item.size"),
    )
    neighbour_counts = neighbours.groupBy("fingerprint").agg(
        F.min("first").alias("first"), F.sum("size").alias("n_near")
    )
    edges = pairs.select("item.first", col("other_item.first").alias("other"))
    clustered = fingerprints.join(
        with_connected_component(neighbour_counts, "first", edges), "fingerprint"
    )
    return clustered.select("doc_id", "fingerprint", "n_near", "component_id")


def find_near_duplicate_pairs(
    items: DataFrame,
    radius: int = 3,
    n_blocks: int | None = None,
    slice_size: int = 256,
) -> DataFrame:
    """Return each pair of distinct fingerprints within Hamming distance ``radius`` exactly once.

    ``items`` has one row per ``fingerprint``, with an arbitrary ``item`` payload. Each pair has
    those two columns for its lower fingerprint, and ``other`` and ``other_item`` for the higher.

    The bits are split into ``n_blocks`` blocks (default ``radius + 3``). Near-duplicates differ in
    at most ``radius`` blocks, so they share a join key in at least one of the tables, each keyed on
    a different combination of blocks. More blocks give more tables with longer keys, which suits a
    larger corpus. Hot keys are salted into slices of about ``slice_size`` rows.
    """
    masks = array(
        *map(_signed_long_literal, _leading_block_masks(radius, n_blocks or radius + 3))
    )
    keys = transform(masks, lambda mask: mask.bitwiseAND(col("fingerprint")))
    entries = items.select(
        "fingerprint", "item", posexplode(keys).alias("table", "key")
    )
    shared_keys = entries.groupBy("table", "key").count().filter(col("count") > 1)
    entries = stage(join_group_summary(entries, shared_keys, ["table", "key"]))

    n_slices = ceil(col("count") / slice_size).cast("int")
    replicated = entries.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    salted = entries.withColumn("slice", hash_bucket("fingerprint", n_slices))
    salted = salted.withColumnsRenamed({"fingerprint": "other", "item": "other_item"})
    left, right = col("fingerprint"), col("other")
    differences = transform(masks, lambda mask: mask.bitwiseAND(left.bitwiseXOR(right)))
    return (
        replicated.join(salted, ["table", "key", "slice"])
        .filter((left < right) & (hamming_distance(left, right) <= radius))
        .filter(array_position(differences, 0) == col("table") + 1)
        .select("fingerprint", "item", "other", "other_item")
    )


def _leading_block_masks(radius: int, n_blocks: int) -> list[int]:
    """Return one bit mask per table, selecting the leading blocks of that table's permutation."""
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"Need 0 <= radius < n_blocks <= {BITS}, got {radius} and {n_blocks}."
        )
    boundaries = [1 << BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return [sum(leading) for leading in combinations(block_masks, n_blocks - radius)]
