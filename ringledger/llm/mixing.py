"""Mix sources to target weights using balanced sampling.

Independent Bernoulli sampling misses a source's target depending on which of its longest documents
are selected. The cube method (Deville and Tillé, "Efficient balanced sampling", 2004) gives each
document the same inclusion probability, but updates the probabilities jointly so that the word and
document totals are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ringledger.llm.columns import word_count
from ringledger.llm.frames import hash_bucket, apply_per_group, stage
from ringledger.operators.joins import join_group_summary, union_by_name

# The flight phase stops at this many undecided units, few enough to enumerate all outcomes.
LANDING_SIZE = 10
_ROUNDING_TOLERANCE = 1e-9


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name. The key ``None`` matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(x)) for name, x in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return lit([float(weight) for weight in weights])[(rank - 1) % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    cell_size: int = 1000,
) -> DataFrame:
    """Compute how many copies of each (``doc_id``, ``source``, ``text``) row the mix includes.

    The word budget is ``total_share`` times the corpus word count. It is split across sources by
    ``weight``, an expression evaluated on one row per ``source``. Each source is capped at
    ``max_repeats`` times its own word count, and any shortfall is redistributed to the others.
    A source's sampled word count differs from its target by less than its longest document, and
    usually by far less.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and
    ``unit``, a hash of the row. The sample depends on the rows and the seed, not on partitioning.
    Null sources and null ids are treated as ordinary values, and null text counts as zero words.
    Rows equal in all three columns are sampled as a single unit. Other columns are ignored.
    """
    if cell_size < 4 * LANDING_SIZE:
        raise ValueError(f"cell_size must be at least {4 * LANDING_SIZE}.")
    doc_sizes = docs.select(
        _sampling_unit_id(), "doc_id", "source", word_count(col("text")).alias("size")
    )
    units = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
    units = stage(units.withColumn("words", col("size") * col("n_rows")))
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        ceil(count("*") / cell_size).alias("n_cells"),
    )
    sources = stage(
        _with_targets(sources.withColumn("weight", weight), total_share, max_repeats)
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = join_group_summary(units, sources, ["source"]).withColumn(
        "copies", expected_copies
    )
    plan = _draw_balanced_sample(units, seed, cell_size)
    plan = plan.withColumn("row", explode(sequence(lit(1), "n_rows")))
    copies = col("copies").cast("int")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", copies, "unit"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, as planned by ``plan_mix``, interleaving sources."""
    selected = (
        plan.filter(col("copies") > 0).select("unit", "doc_id", "copies").distinct()
    )
    keyed_docs = docs.select(_sampling_unit_id(), "doc_id", struct("*").alias("row"))
    # Sort-merge join: the plan grows with the corpus, and sorting by row hash interleaves sources.
    joined = join_group_summary(keyed_docs, selected.hint("merge"), ["unit", "doc_id"])
    return joined.select(inline(array_repeat("row", "copies")))


def _sampling_unit_id() -> Column:
    null_flags = (isnull(name) for name in ("doc_id", "source"))
    return xxhash64("doc_id", "source", "text", *null_flags).alias("unit")


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` word counts by water-filling: equal words per unit weight, up to each cap.

    Sources saturate in order of cap / weight. Each row computes the level assuming that exactly
    the preceding sources are capped, and the true level is the maximum of these.
    """
    cap = col("source_size") * max_repeats
    weight = col("weight")
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(amount: Column) -> Column:
        preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_window), lit(0))

    remaining_words = F.sum("source_size").over(full_window) * float(
        total_share
    ) - sum_preceding(cap)
    level = try_divide(
        remaining_words, F.sum(weight).over(full_window) - sum_preceding(weight)
    )
    uncapped_target = coalesce(F.max("level").over(full_window) * weight, lit(0.0))
    source_levels = sources.withColumn("level", when(weight > 0, level))
    return source_levels.withColumn("target", least(cap, uncapped_target)).drop(
        "level", "weight"
    )


def _draw_balanced_sample(units: DataFrame, seed: int, cell_size: int) -> DataFrame:
    """Round fractional ``copies`` to integers in per-source cells of about ``cell_size`` units.

    Each cell leaves at most ``LANDING_SIZE`` units undecided. These are regrouped into fewer cells
    for the next round until a source has only one cell, which then runs the landing phase.
    """
    results: list[DataFrame] = []
    is_decided = col("copies") == floor("copies")
    while not results or not units.isEmpty():
        cells = units.withColumn("cell", hash_bucket("unit", "n_cells"))
        groups = cells.groupBy("source", "cell")
        sampled = stage(
            apply_per_group(groups, cells.schema, _sample_cell, (seed, len(results)))
        )
        results.append(sampled.filter(is_decided))
        next_n_cells = ceil(col("n_cells") * LANDING_SIZE / cell_size)
        units = sampled.filter(~is_decided).withColumn("n_cells", next_n_cells)
    return union_by_name(*results)


def _sample_cell(seeds: tuple[int, int], cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([("words", "descending"), ("unit", "ascending")])
    rng = np.random.default_rng([x % 2**64 for x in (*seeds, cell["unit"][0].as_py())])
    word_counts = cell["words"].to_numpy().astype(float)
    probs, base_copies = np.modf(cell["copies"].to_numpy())
    probs = run_flight_phase(probs, word_counts, rng)
    if cell["n_cells"][0].as_py() == 1:
        probs = run_landing_phase(probs, word_counts, rng)
    return cell.drop_columns("copies").append_column(
        "copies", pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: np.ndarray, word_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but a few probabilities to 0 or 1, preserving their plain and word-weighted sums.

    For three units, moving along the cross product of their word counts and (1, 1, 1) preserves
    both sums. Each triple steps forward or backward until one probability reaches 0 or 1, with
    odds that preserve every probability's expected value. Earlier units are decided first.
    """
    probs = _snap_probabilities(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > LANDING_SIZE:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_SIZE)
        triples = undecided[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(word_counts[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        max_forward, max_backward = (
            _max_step_size(probs[triples], d) for d in (direction, -direction)
        )
        is_forward = rng.random(n_triples) * (max_forward + max_backward) < max_backward
        step = np.where(is_forward, max_forward, -max_backward)
        probs[triples] = _snap_probabilities(probs[triples] + step[:, None] * direction)
    return probs


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps its probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    rounded = np.rint(probs)
    return np.where(np.abs(probs - rounded) < _ROUNDING_TOLERANCE, rounded, probs)


def run_landing_phase(
    probs: np.ndarray, word_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the remaining undecided units by enumerating all outcomes.

    Among outcomes that differ from the expected document count by less than one, pick the closest
    to the expected word count, breaking ties randomly. For these few units, balance takes
    precedence over the inclusion probabilities.
    """
    undecided = np.flatnonzero(probs % 1)
    outcomes = (
        rng.permutation(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    deviations = outcomes - probs[undecided]
    word_errors = np.where(
        np.abs(deviations.sum(axis=1)) < 1 - _ROUNDING_TOLERANCE,
        abs(deviations @ word_counts[undecided]),
        np.inf,
    )
    rounded = probs.copy()
    rounded[undecided] = outcomes[np.argmin(word_errors.round(6))]
    return rounded
