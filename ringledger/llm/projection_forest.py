"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each node splits its vectors by a random hyperplane, and those close to the plane go to both
children (Liu et al., "An investigation of practical approximate nearest neighbor algorithms",
2004). Hyperplanes are derived from node ids, so no tree is stored and any task can route any vector.

A vector belongs to many leaves but has a match in few. It is therefore first shuffled as a
quantised *code* of one byte per component, and the full vector is sent only to leaves where the
codes can't rule out a match.

Within those leaves, vectors are compared in tiles of bounded size. A pair is counted only in its
first shared leaf, so tiles emit just a count and one edge per vector instead of every pair.
Vectors close enough to the centre of an oversized leaf are guaranteed to match each other; they
form a *clique* and skip pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ringledger.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lengths_to_offsets,
    run_bounds,
    splitmix64,
)
from ringledger.llm.columns import eval_once
from ringledger.llm.frames import (
    hash_bucket,
    apply_per_group,
    stage,
    with_connected_component,
)
from ringledger.operators.joins import union_by_name

# Oversized leaves are split by _EXTRA_LEVELS more levels, at most _EXTRA_GROWTHS times.
_EXTRA_LEVELS = 4
_EXTRA_GROWTHS = 2
_EXTRA_GROWTH_ROUNDS = 4096
_ROUTING_BATCH_SIZE = 2**16

# Approximate number of codes shuffled per vector in each pass, which bounds disk usage.
_CODES_PER_PASS = 6


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill tree forest.

    ``recall`` is the minimum probability of finding a pair exactly at the ``threshold``; more
    similar pairs have higher recall. ``spill`` is the half-width of the overlap, in standard
    deviations of a unit vector's projection. Leaves average at most ``leaf_size`` vectors.
    """

    threshold: float = 0.95
    recall: float = 0.999
    spill: float = 0.1
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 <= self.spill <= 1
        ):
            raise ValueError(
                "threshold and recall must lie in (0, 1), and spill in [0, 1]."
            )

    @property
    def crowd(self) -> int:
        """The vector count above which a leaf is considered oversized."""
        return 3 * self.leaf_size

    def depth(self, n_vectors: int) -> int:
        """Return the tree depth needed to reach ``leaf_size``, accounting for spilled vectors."""
        child_fraction = NormalDist().cdf(self.spill)
        return max(
            1, math.ceil(math.log(self.leaf_size / max(n_vectors, 1), child_fraction))
        )

    def n_trees(self, depth: int) -> int:
        """Return the number of trees needed to meet ``recall``, even with all extra levels added."""
        distance = math.sqrt(2 - 2 * self.threshold)
        normal = NormalDist()
        overlap = 2 * self.spill / distance
        expected_excess = normal.pdf(overlap) - overlap * normal.cdf(-overlap)
        split_prob = (
            math.acos(self.threshold) / math.pi * expected_excess / normal.pdf(0)
        )
        miss_prob = 1 - (1 - split_prob) ** (depth + _EXTRA_LEVELS * _EXTRA_GROWTHS)
        return math.ceil(math.log(1 - self.recall, max(miss_prob, 1e-9)))


def find_near_duplicate_vectors(
    vectors: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster rows by ``embedding``, linking only pairs that meet the cosine similarity threshold.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, and neither are vectors of different dimensions. A duplicate row counts as another copy
    of its vector. Rows with a null id are dropped, and other columns are ignored.
    """
    rows = vectors.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    by_embedding = rows.filter(_is_finite_nonzero(col("embedding"))).groupBy(
        "embedding"
    )
    distinct = stage(
        by_embedding.agg(F.min("vec_id").alias("point"), count("*").alias("copies"))
    )
    points, layouts = _build_forest(distinct, forest)
    tiles = _assign_tiles(_prune_leaves(points, layouts, forest), layouts).groupBy(
        "leaf", "low", "high"
    )
    edges = apply_per_group(
        tiles, "point long, n_links long, root long", _compare_tile, forest.threshold
    )
    edges = stage(union_by_name(edges, _derive_implied_edges(points)))
    degrees = edges.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    degrees = with_connected_component(degrees, "point", edges.select("point", "root"))
    result = rows.join(distinct.join(degrees, "point"), "embedding", "left")
    component = coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _build_forest(
    points: DataFrame, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the points with ``leaves``, ``code`` and ``clique``, and the oversized leaf layouts."""
    depth = forest.depth(points.count())
    roots = [xxhash64(size("embedding"), lit(x)) for x in range(forest.n_trees(depth))]
    initial_cols = {"leaves": array(*roots), "clique": lit(None).cast("long")}
    points = _grow_trees(
        points.withColumns(initial_cols).withColumn("growing", col("leaves")),
        forest,
        depth,
    )
    layouts = _plan_leaf_blocks(points, forest)
    if layouts.isEmpty():
        return points, layouts
    points = stage(
        points.drop("clique").join(
            _assign_cliques(points, layouts, forest), "point", "left"
        )
    )
    layouts = _plan_leaf_blocks(points, forest)
    for _ in range(_EXTRA_GROWTHS):
        leaves_to_split = layouts.filter(col("n_loose_blocks") > 1).select("leaf")
        if leaves_to_split.isEmpty():
            break
        growing = _explode_leaves(points).join(leaves_to_split, "leaf").groupBy("point")
        growing = growing.agg(collect_list("leaf").alias("growing"))
        points = _grow_trees(
            points.join(growing, "point", "left"), forest, _EXTRA_LEVELS
        )
        layouts = _plan_leaf_blocks(points, forest)
    return points, layouts


def _explode_leaves(points: DataFrame) -> DataFrame:
    return points.withColumn("leaf", explode("leaves"))


def _grow_trees(points: DataFrame, forest: ForestConfig, n_levels: int) -> DataFrame:
    """Replace each point's ``growing`` leaves with those it is routed to ``n_levels`` deeper."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths()
            for dim in dims.unique().to_pylist():
                rng = np.random.default_rng([forest.seed, dim])
                directions = rng.standard_normal(
                    (_EXTRA_GROWTH_ROUNDS, dim), np.float32
                )
                dim_batch, chunk_size = (
                    batch.filter(pc.equal(dims, dim)),
                    _ROUTING_BATCH_SIZE // dim + 1,
                )
                for chunk in (
                    dim_batch.slice(start, chunk_size)
                    for start in range(0, len(dim_batch), chunk_size)
                ):
                    new_leaves = _route_to_leaves(
                        chunk, directions, forest.spill, n_levels
                    )
                    with_codes = chunk.append_column(
                        "code", _quantise_embeddings(chunk["embedding"])
                    )
                    yield with_codes.append_column("reached", new_leaves)

    points = points.drop("code")
    new_cols = {
        "code": lit(None).cast("binary"),
        "reached": lit(None).cast("array<long>"),
    }
    schema = points.withColumns(new_cols).schema
    unchanged_leaves = array_except("leaves", coalesce("growing", array()))
    routed = points.mapInArrow(route_batches, schema).withColumn(
        "leaves", concat(unchanged_leaves, "reached")
    )
    return stage(routed.drop("growing", "reached"))


def _route_to_leaves(
    points: pa.RecordBatch, directions: np.ndarray, spill: float, n_levels: int
):
    unit_vectors = _normalise_embeddings(points["embedding"]).astype(np.float32)
    rows, nodes = _flatten_with_indices(points["growing"])
    nodes = nodes.view(np.uint64)
    for _ in range(n_levels):
        projections = np.einsum(
            "ij,ij->i", unit_vectors[rows], directions[nodes % _EXTRA_GROWTH_ROUNDS]
        )
        parents, child = np.nonzero(
            np.column_stack([projections < spill, projections >= -spill])
        )
        rows = rows[parents]
        nodes = splitmix64(nodes[parents] + child.astype(np.uint64) + 1)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(points))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, nodes.view(np.int64))


def _flatten_with_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into ``(parent row indices, values)``."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def _normalise_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    values = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _quantise_embeddings(embeddings: pa.ListArray) -> pa.Array:
    """Quantise each vector to int8, scaling by its maximum absolute value."""
    unit_vectors = _normalise_embeddings(embeddings)
    quantised = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return buffers_to_strings(
        quantised.ravel(), np.arange(len(unit_vectors) + 1) * unit_vectors.shape[1]
    )


def _plan_leaf_blocks(points: DataFrame, forest: ForestConfig) -> DataFrame:
    """Compute the block layout of each oversized leaf.

    The leaf's largest clique is its *core*. Blocks of the remaining (*loose*) points come first.
    """
    clique_counts = _explode_leaves(points).groupBy("leaf", "clique").count()
    core_size = when(col("clique").isNotNull(), col("count")).otherwise(0)
    core = F.max(struct(core_size.alias("size"), "clique")).alias("core")
    leaves = clique_counts.groupBy("leaf").agg(F.sum("count").alias("size"), core)
    n_loose_blocks = ceil((col("size") - col("core.size")) / forest.crowd).cast("int")
    n_core_blocks = ceil(col("core.size") / forest.crowd).cast("int")
    oversized = leaves.filter(col("size") > forest.crowd).withColumns(
        {"n_loose_blocks": n_loose_blocks, "n_core_blocks": n_core_blocks}
    )
    return stage(oversized.withColumn("core", col("core.clique")))


def _assign_cliques(
    points: DataFrame, layouts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Assign points within half the threshold angle of an oversized leaf's centroid to its clique.

    A point that qualifies for several leaves is assigned to the largest.
    """
    members = points.select(
        "point", _l2_normalise(col("embedding")).alias("unit"), "leaves"
    )
    members = (
        _explode_leaves(members)
        .drop("leaves")
        .join(layouts.select("leaf", "size"), "leaf")
    )
    coordinates = members.select("leaf", posexplode("unit").alias("axis", "x"))
    sums = coordinates.groupBy("leaf", "axis").agg(F.sum("x").alias("x"))
    centroid = _l2_normalise(sort_array(collect_list(struct("axis", "x")))["x"])
    centroids = stage(sums.groupBy("leaf").agg(centroid.alias("centre")))
    min_cosine = math.cos(math.acos(forest.threshold) / 2) + 1e-9
    clique_members = members.join(centroids, "leaf").filter(
        _dot(col("unit"), col("centre")) > min_cosine
    )
    return clique_members.groupBy("point").agg(
        max_by("leaf", struct("size", "leaf")).alias("clique")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return eval_once(
        norm, lambda divisor: transform(vector, lambda x: try_divide(x, divisor))
    )


def _derive_implied_edges(points: DataFrame) -> DataFrame:
    """Return the edges that need no comparison: exact duplicates and members of the same clique."""
    cliques = points.dropna(subset="clique").groupBy("clique")
    cliques = cliques.agg(F.sum("copies").alias("size"), F.min("point").alias("root"))
    n_links = (coalesce("size", "copies") - 1).alias("n_links")
    joined = points.select("point", "copies", "clique").join(
        stage(cliques), "clique", "left"
    )
    edges = joined.select("point", n_links, coalesce("root", "point").alias("root"))
    return edges.filter(col("n_links") > 0)


def _prune_leaves(
    points: DataFrame, layouts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Restrict each point's ``leaves`` to those that are oversized or may contain a match.

    Two matching points keep all their shared leaves, so they still agree on which is first.
    """
    members = _explode_leaves(points).select("point", "leaf", "code")
    oversized = layouts.select("leaf")
    mean_leaves = points.select(avg(size("leaves"))).first()[0] or 0
    n_passes = math.ceil(mean_leaves / _CODES_PER_PASS)
    candidate_dfs = [members.drop("code").join(oversized, "leaf", "left_semi")]
    for bucket in range(n_passes):
        bucket_members = members.filter(hash_bucket("leaf", n_passes) == bucket).join(
            oversized, "leaf", "left_anti"
        )
        candidates = apply_per_group(
            bucket_members.groupBy("leaf"),
            "point long, leaf long",
            _filter_leaf_candidates,
            forest,
        )
        candidate_dfs.append(stage(candidates))
    leaves = (
        union_by_name(*candidate_dfs)
        .groupBy("point")
        .agg(collect_list("leaf").alias("leaves"))
    )
    return points.drop("leaves", "code").join(leaves, "point")


def _filter_leaf_candidates(forest: ForestConfig, leaf: pa.Table) -> pa.Table:
    """Keep members whose code is similar to another's, allowing for worst-case quantisation error.

    Rounding changes each component by at most 0.5, bounding the angle between code and vector.
    """
    data, _ = strings_to_buffers(leaf["code"].combine_chunks())
    codes = data.view(np.int8).reshape(len(leaf), -1).astype(float)
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    max_angle_error = math.asin(min(1.0, math.sqrt(codes.shape[1]) / 2 / norms.min()))
    min_cosine = (
        math.cos(min(math.pi, math.acos(forest.threshold) + 2 * max_angle_error)) - 1e-9
    )
    unit_vectors = codes / norms
    n_matches = np.count_nonzero(unit_vectors @ unit_vectors.T >= min_cosine, axis=1)
    return leaf.select(["point", "leaf"]).filter(n_matches > 1)


def _assign_tiles(points: DataFrame, layouts: DataFrame) -> DataFrame:
    """Replicate each point to the tiles it is compared in.

    A tile is a pair of blocks (``low``, ``high``) from one leaf. Core-core pairs are skipped.
    """
    members = _explode_leaves(points).join(layouts, "leaf", "left")
    members = members.fillna({"n_loose_blocks": 1, "n_core_blocks": 0})
    n_loose = col("n_loose_blocks")
    n_core = col("n_core_blocks")
    is_core = col("clique") == col("core")
    core_block = n_loose + hash_bucket("point", n_core)
    block = when(is_core, core_block).otherwise(hash_bucket("point", n_loose))
    n_paired_blocks = when(is_core, n_loose).otherwise(n_loose + n_core)
    paired_block = explode(
        when(n_paired_blocks > 0, sequence(lit(0), n_paired_blocks - 1))
    )
    paired = members.select(
        *points.columns, "leaf", block.alias("block"), paired_block.alias("partner")
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return paired.withColumns(tile_keys).drop("partner")


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the link count and smallest connected point id for each point linked in this tile."""
    leaf, low, high = (tile[name][0].as_py() for name in ("leaf", "low", "high"))
    tile = tile.sort_by("point")
    unit_vectors = _normalise_embeddings(tile["embedding"].combine_chunks())
    blocks = tile["block"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if low != high:
        adjacency &= blocks[:, None] != blocks
    adjacency |= adjacency.T
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    tile, adjacency = (
        tile.take(matched_rows),
        adjacency[np.ix_(matched_rows, matched_rows)],
    )

    rows, leaves = _flatten_with_indices(tile["leaves"].combine_chunks())
    _clear_intra_group_edges(adjacency, rows[leaves < leaf], leaves[leaves < leaf])
    clique_rows = np.flatnonzero(tile["clique"].is_valid().to_numpy())
    _clear_intra_group_edges(
        adjacency, clique_rows, tile["clique"].drop_null().to_numpy()
    )

    points = tile["point"].to_numpy()
    n_links = adjacency @ tile["copies"].to_numpy()
    edges = pa.table(
        {
            "point": points,
            "n_links": n_links,
            "root": points[_find_component_roots(adjacency)],
        }
    )
    return edges.filter(n_links > 0)


def _clear_intra_group_edges(
    adjacency: np.ndarray, rows: np.ndarray, groups: np.ndarray
) -> None:
    """Clear edges between rows of the same group in place, since they are counted elsewhere."""
    order = np.argsort(groups)
    for members in np.split(rows[order], run_bounds(groups[order])[1:-1]):
        if len(members) > 1:
            adjacency[members[:, None], members] = False


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component; ``adjacency`` is symmetric."""
    roots = np.arange(len(adjacency))
    rows, neighbours = np.nonzero(adjacency)
    while (roots[rows] != roots[neighbours]).any():
        np.minimum.at(roots, roots[rows], roots[neighbours])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
