"""Agent teams: connected components of the graph of transfers between extensions.

Two extensions share an edge if a call leg of one starts within a few seconds of the end of a leg
of the other, for the same known caller and number. Legs are bucketed into time cells twice that
long and joined only within a cell. Almost all cells are small, so their edges are enumerated.

A skewed cell, such as one call logged for thousands of extensions, has too many edges to
enumerate. Extensions with equivalent intervals in all skewed cells have the same neighbours there,
so those neighbours are counted once, for a representative (``stand_in``). Computing the connected
components needs only a few edges per leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ringledger.functions.numbers import floor_div
from ringledger.functions.rules import is_known_caller
from ringledger.functions.times import epoch_micros
from ringledger.operators.graph import to_symmetric_edges, connected_components
from ringledger.operators.joins import join_group_summary, join_dimension, union_by_name
from ringledger.runtime import materialize
from ringledger.traffic.agents import agent_legs
from ringledger.traffic.callers import TRANSFER_GAP

CELL_KEY = ["caller_name", "to_id", "cell"]

# A cell with more end intervals than this is skewed. Affects only the strategy, not the result.
SKEW_THRESHOLD = 128

# The join for a skewed cell uses one salt bucket per this many end intervals, up to a maximum.
ENDS_PER_SALT_BUCKET = 256
MAX_SALT_BUCKETS = 256


def transfer_teams(
    raw_cdrs: DataFrame, gap: int = TRANSFER_GAP, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return each extension's ``team``, team size and number of directly connected extensions."""
    legs = agent_legs(raw_cdrs).withColumnRenamed("user_extension", "node")
    starts, ends = _build_intervals(legs, gap)
    skewed_cells = _find_skewed_cells(ends, crowd)
    unskewed_edges = _join_overlapping(
        _merge_node_intervals(starts),
        join_dimension(ends, skewed_cells, "hash", "left_anti"),
        CELL_KEY,
    )
    edges = materialize(to_symmetric_edges(unskewed_edges, "node", "neighbour"))
    # Add self-loops so that isolated extensions also get a row.
    neighbours = union_by_name(
        edges, legs.select("node").distinct().withColumn("neighbour", col("node"))
    )
    if skewed_cells.isEmpty():
        neighbour_counts = neighbours.groupBy("node").count()
    else:
        skewed_sides = [
            join_dimension(side, skewed_cells, "hash") for side in (starts, ends)
        ]
        intervals = _build_skewed_intervals(*skewed_sides)
        neighbour_counts = _count_neighbours_with_skew(
            neighbours, *_build_skewed_edges(intervals)
        )
        edges = union_by_name(
            edges,
            materialize(
                to_symmetric_edges(
                    _build_spanning_edges(intervals), "node", "neighbour"
                )
            ),
        )
    members = materialize(
        neighbour_counts.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    team_summary = members.groupBy("component").agg(
        F.min("node").alias("team"), count("*").alias("team_size")
    )
    return join_group_summary(members, team_summary, ["component"]).select(
        col("node").alias("user_extension"),
        "team",
        "team_size",
        (col("count") - 1).alias("n_partners"),
    )


def _build_intervals(legs: DataFrame, gap: int) -> tuple[DataFrame, DataFrame]:
    """Build ``[low, high]`` intervals: a point for each leg start and a range around each end.

    An end interval is as long as a cell, so it is emitted for two cells, once per ``half``.
    """
    traceable_legs = legs.filter(is_known_caller() & col("to_id").isNotNull())

    def build_intervals_around(
        time_col: str, radius: int, cell_offsets: list[int]
    ) -> DataFrame:
        time_micros = epoch_micros(time_col)
        return (
            traceable_legs.filter(col(time_col).isNotNull())
            .withColumns({"low": time_micros - radius, "high": time_micros + radius})
            .withColumn("half", explode(lit(cell_offsets)))
            .withColumn("cell", floor_div(col("low"), 2 * gap) + col("half"))
            .select(
                *CELL_KEY,
                xxhash64(*CELL_KEY).alias("hash"),
                "node",
                "half",
                "low",
                "high",
            )
        )

    return build_intervals_around("start_time", 0, [0]), build_intervals_around(
        "end_time", gap, [0, 1]
    )


def _find_skewed_cells(ends: DataFrame, crowd: int) -> DataFrame:
    n_ends = col("count")
    n_salt_buckets = least(
        ceil(n_ends / ENDS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)
    ).alias("n_parts")
    return materialize(
        ends.groupBy("hash")
        .count()
        .filter(n_ends > crowd)
        .select("hash", n_salt_buckets)
    )


def _merge_node_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each node's intervals per cell and half, preserving exactly the same overlaps."""
    group_cols = [
        name for name in intervals.columns if name not in ("hash", "low", "high")
    ]
    return intervals.groupBy(*group_cols).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def _join_overlapping(
    left: DataFrame, right: DataFrame, join_key: list[str]
) -> DataFrame:
    """Return ``node`` and ``neighbour`` pairs for overlapping intervals with the same join key."""
    right = right.withColumnsRenamed(
        {"node": "neighbour", "low": "from", "high": "until"}
    )
    overlaps = (col("low") <= col("until")) & (col("from") <= col("high"))
    return left.join(right, join_key).filter(overlaps).select("node", "neighbour")


def _build_skewed_intervals(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the start and end intervals that can overlap the opposite side.

    Intervals with the same clamped bounds (``standing``) have the same overlaps.
    """
    intervals = materialize(
        union_by_name(
            _merge_node_intervals(starts).withColumn("is_end", lit(False)),
            _merge_node_intervals(ends).withColumn("is_end", lit(True)),
        )
    )
    opposite_bounds = intervals.groupBy(
        *CELL_KEY, (~col("is_end")).alias("is_end")
    ).agg(
        F.min("low").alias("min_low"),
        F.max("low").alias("max_low"),
        F.min("high").alias("min_high"),
        F.max("high").alias("max_high"),
    )
    clamped_bounds = array(greatest("low", "min_high"), least("high", "max_low"))
    return materialize(
        join_group_summary(intervals, opposite_bounds, [*CELL_KEY, "is_end"])
        .filter("low <= max_high AND high >= min_low")
        .select(*intervals.columns, clamped_bounds.alias("standing"))
    )


def _build_spanning_edges(intervals: DataFrame) -> DataFrame:
    """Build at most four edges per interval while preserving each cell's connectivity.

    Each half of an end interval touches a cell boundary. So a start that overlaps any such half
    overlaps the longest one, a half that overlaps any start overlaps the outermost one, and
    those two overlap each other.
    """
    interval = struct("node", "low", "high")
    outermost = array(min_by(interval, "low"), max_by(interval, "high")).alias(
        "outermost"
    )
    opposite_extremes = intervals.groupBy(
        *CELL_KEY, (~col("is_end")).alias("is_end"), "half"
    ).agg(outermost)
    return _join_overlapping(
        intervals,
        opposite_extremes.select(*CELL_KEY, "is_end", inline("outermost")),
        [*CELL_KEY, "is_end"],
    )


def _build_skewed_edges(intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's representative (``stand_in``) and the latter's edges in skewed cells."""
    # Identify nodes with equivalent interval sets by a 128-bit digest of the set.
    digest_cols = [*CELL_KEY, "is_end", "half", "standing"]
    digest = [bit_xor(xxhash64(lit(seed), *digest_cols)) for seed in (0, 1)]
    digests = intervals.groupBy("node").agg(array(*digest).alias("digest"))
    min_node_by_digest = digests.groupBy("digest").agg(F.min("node").alias("stand_in"))
    representatives = materialize(
        join_group_summary(digests, min_node_by_digest, ["digest"]).drop("digest")
    )
    join_key = [*CELL_KEY, "is_end", "salt"]
    replicated_intervals = (
        intervals.join(representatives.filter("node = stand_in"), "node", "left_semi")
        .withColumn("is_end", ~col("is_end"))
        .withColumn("salt", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    # This join has a high fan-out, so AQE must not coalesce partitions based on their input size.
    n_partitions = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_intervals = intervals.withColumn(
        "salt", pmod(F.hash("node"), "n_parts")
    ).repartition(n_partitions, *join_key)
    skewed_edges = _join_overlapping(
        replicated_intervals, salted_intervals.hint("merge"), join_key
    ).distinct()
    return representatives, skewed_edges.withColumnRenamed("node", "stand_in")


def _count_neighbours_with_skew(
    neighbours: DataFrame, representatives: DataFrame, skewed_edges: DataFrame
) -> DataFrame:
    """Count each node's neighbours: those of its representative plus any others of its own."""
    extra_neighbours = (
        neighbours.join(representatives, "node", "left")
        .join(skewed_edges, ["stand_in", "neighbour"], "left_anti")
        .withColumn("count", lit(1))
    )
    skewed_counts = join_group_summary(
        representatives, skewed_edges.groupBy("stand_in").count(), ["stand_in"]
    )
    return (
        union_by_name(extra_neighbours, skewed_counts)
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )
