"""Helpers for Spark sessions, session time, scratch storage and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ringledger.files import Folder, TemporaryFolder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole response.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    app_name: str = "ringledger", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone."""
    return spark.sql("VALUES (localtimestamp())").first()[0]


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(spark, checkpoint_dir)


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to shared scratch storage and reading them back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    planner accurate size statistics for deciding whether to broadcast the result.
    """
    folder = folder or create_scratch_folder(rows.sparkSession)
    path = f"{folder.path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
