"""Cleanup helpers that limit the growth of landing folders and checkpoints.

A job lists its whole folder on every trigger and logs each processed file in its checkpoint.
Archiving the files from ``list_consumed_files`` shortens the listing, and ``reset_checkpoint`` then
starts an empty log. Landed files are owned by their producer and are never moved or deleted here.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from ringledger.files import Folder
from ringledger.operators.joins import union_by_name
from ringledger.streaming.batches import Inbox, Progress

_LOG_ENTRY_SCHEMA = "path string, batchId bigint"


def list_consumed_files(inbox: Inbox, job: str, *other_jobs: str) -> DataFrame:
    """Return the ``uri`` of each landed file that all the given jobs have fully processed."""
    snapshot = inbox.warehouse.snapshot()

    def filter_consumed(files: DataFrame, job_name: str) -> DataFrame:
        checkpoint = Progress.of(snapshot, job_name).checkpoint(snapshot.root)
        # Spark rereads a batch's files unless the batch is in its commit log.
        commits = Folder(snapshot.spark, f"{checkpoint.path}/commits").names()
        last_batch_id = max(map(int, filter(str.isdigit, commits)), default=-1)
        return files.join(
            _list_checkpointed_files(checkpoint, last_batch_id), "uri", "left_semi"
        )

    return reduce(filter_consumed, (job, *other_jobs), _list_landed_files(inbox))


def reset_checkpoint(inbox: Inbox, job: str) -> None:
    """Switch a stopped job to a new checkpoint. Its consumed files must be archived first.

    Its tables are unchanged. On restart it processes every file in the landing folder.
    """
    with inbox.warehouse.transaction(f"{job} forget") as txn:
        progress = Progress.of(txn, job)
        consumed = _list_checkpointed_files(
            progress.checkpoint(txn.root), progress.batch
        )
        if (
            unarchived := _list_landed_files(inbox)
            .join(consumed, "uri", "left_semi")
            .first()
        ):
            raise FileExistsError(
                f"{job} would take {unarchived.uri} again; archive it first"
            )
        Progress(job, progress.generation + 1).save(txn)


def _list_landed_files(inbox: Inbox) -> DataFrame:
    """List the non-empty files in the landing folder without reading their contents."""
    reader = inbox.warehouse.spark.read.format("binaryFile")
    return reader.load(inbox.folder, recursiveFileLookup=True).select(
        _normalize_uri("_metadata.file_path")
    )


def _list_checkpointed_files(checkpoint: Folder, last_batch_id: int) -> DataFrame:
    """List the files in Spark's file source logs, up to and including ``last_batch_id``."""
    spark = checkpoint.spark
    file_dfs = [spark.sql("SELECT '' AS uri LIMIT 0")]
    # An offset file has two header lines, then one line per source ("-" before its first file).
    lines = (
        checkpoint.read_text(f"offsets/{last_batch_id}").splitlines()
        if last_batch_id >= 0
        else []
    )
    for source_id, offset in enumerate(lines[2:]):
        if offset != "-":
            log = spark.read.json(
                f"{checkpoint.path}/sources/{source_id}", _LOG_ENTRY_SCHEMA
            )
            processed = log.filter(col("batchId") <= json.loads(offset)["logOffset"])
            file_dfs.append(processed.select(_normalize_uri("path")))
    return union_by_name(*file_dfs)


def _normalize_uri(path_col: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark writes hostless URIs both ways."""
    return regexp_replace(path_col, r"^([^:/]+):///", "$1:/").alias("uri")
