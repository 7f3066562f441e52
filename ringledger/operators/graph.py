"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from ringledger.files import Folder
from ringledger.operators.joins import join_group_summary
from ringledger.runtime import materialize, create_scratch_folder

# The initial passes order nodes by id, which collapses any star graph immediately.
_ORDERED_PASSES = 3


def to_symmetric_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Convert pairs to distinct ``(node, neighbour)`` edges in both directions, without self-loops."""

    def make_edge(node: str, neighbour: str) -> Column:
        return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))

    non_loops = pairs.filter(col(src_col) != col(dst_col))
    return non_loops.select(
        inline(array(make_edge(src_col, dst_col), make_edge(dst_col, src_col)))
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Expects edges from ``to_symmetric_edges``. Each pass assigns every node to the minimum of itself
    and its neighbours, then rebuilds the edges between the resulting components. Later passes rank
    nodes by a fresh hash, which eliminates a constant fraction of them in expectation, so even a
    long chain takes a logarithmic number of passes.
    See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    return _contract(edges, 0, create_scratch_folder(edges.sparkSession))


def _contract(edges: DataFrame, pass_index: int, scratch: Folder) -> DataFrame:
    components = materialize(_assign_min_neighbour(edges, pass_index), scratch)
    remaining_edges = materialize(_inter_component_edges(edges, components), scratch)
    if not remaining_edges.isEmpty():
        merged = _contract(remaining_edges, pass_index + 1, scratch).toDF(
            "component", "merged"
        )
        components = components.join(merged, "component", "left")
        components = components.select(
            "node", coalesce("merged", "component").alias("component")
        )
    if pass_index == _ORDERED_PASSES:
        return _relabel_by_min_node(materialize(components, scratch))
    return components


def _assign_min_neighbour(edges: DataFrame, pass_index: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return struct(
            xxhash64(node, lit(pass_index)).alias("hash"), col(node).alias("id")
        )

    if pass_index < _ORDERED_PASSES:
        min_node = least("node", F.min("neighbour"))
    else:
        min_node = least(hash_node("node"), F.min(hash_node("neighbour")))["id"]
    return edges.groupBy("node").agg(min_node.alias("component"))


def _inter_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    return (
        edges.join(components, "node")
        .join(components.toDF("neighbour", "other"), "neighbour")
        .filter(col("component") != col("other"))
        .select(col("component").alias("node"), col("other").alias("neighbour"))
        .distinct()
    )


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    labels = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = join_group_summary(components, labels, ["component"])
    return labelled.select("node", col("smallest").alias("component"))
