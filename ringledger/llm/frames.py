"""DataFrame helpers shared by the corpus operators for reading, staging and sampling."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ringledger.files import Folder
from ringledger.operators.graph import to_symmetric_edges, connected_components
from ringledger.runtime import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with ``""``."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def stage(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` and delete its upstream shuffle files from the executors.

    Spark would otherwise keep those files until the next garbage collection, so disk usage would
    grow with every step of a job that shuffles the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, independent of partitioning.

    A pre-filter keeps about twice that many rows, so the final top-k stays small regardless of
    the number of input partitions.
    """
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )


def hash_bucket(key: Column | str, n_buckets: Column | str | int) -> Column:
    """Hash ``key`` into one of ``n_buckets`` roughly equal-sized buckets."""
    return pmod(xxhash64(key), n_buckets).cast("int")


def apply_per_group(
    groups: GroupedData, schema: StructType | str, func: Callable[..., pa.Table], *args
) -> DataFrame:
    """Apply ``func(*args, table)`` to each group. The caller must bound the group size."""
    return groups.applyInArrow(lambda table: func(*args, table), schema)


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``: the smallest id reachable from ``node_col`` via two-column ``edges``."""
    components = connected_components(to_symmetric_edges(edges, *edges.columns))
    joined = df.join(components.toDF(node_col, "component_id"), node_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col))
