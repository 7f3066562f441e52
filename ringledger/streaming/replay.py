"""Replay historical data through a streaming job to backfill its tables or test it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.times import time_literal
from ringledger.runtime import run_together, create_scratch_folder
from ringledger.schemas import Table
from ringledger.streaming.batches import Inbox
from ringledger.warehouse import Warehouse

N_WAVES = 3

Job = Callable[[Inbox], StreamingQuery]


def split_into_waves(
    df: DataFrame, arrival_col: str, n_chunks: int = N_WAVES
) -> list[DataFrame]:
    """Split all rows, unchanged, into similarly sized chunks by arrival time, earliest first."""
    fractions = [i / n_chunks for i in range(1, n_chunks + 1)]
    quantiles = df.select(percentile_approx(arrival_col, fractions, 100)).first()[0]
    arrival_time = col(arrival_col)
    bounds = [
        time_literal(bound) for bound in (quantiles or [datetime.max] * n_chunks)[:-1]
    ]
    is_after = [
        lit(True),
        *[arrival_time.isNotNull() & (arrival_time > bound) for bound in bounds],
        lit(False),
    ]
    return [df.filter(is_after[i] & ~is_after[i + 1]) for i in range(n_chunks)]


def run_to_completion(inbox: Inbox, *jobs: Job) -> None:
    """Start jobs from their checkpoints and wait until they have processed every landed file."""
    run_together(
        inbox.warehouse.spark,
        *[lambda job=job: job(inbox).awaitTermination() for job in jobs],
    )


def replay(
    warehouse: Warehouse,
    inputs: dict[Table, DataFrame],
    jobs: Sequence[Job],
    n_chunks: int = N_WAVES,
) -> None:
    """Write ``inputs`` to a landing folder in chunks, running the jobs to completion after each."""
    inbox = Inbox(create_scratch_folder(warehouse.spark).path, warehouse)
    chunks_by_folder = {
        inbox.subfolder(table.name): split_into_waves(
            df, table.audit_time or "fetched_at", n_chunks
        )
        for table, df in inputs.items()
    }
    for i in range(n_chunks):
        writes = [
            partial(chunks[i].write.parquet, folder, "append")
            for folder, chunks in chunks_by_folder.items()
        ]
        run_together(warehouse.spark, *writes)
        run_to_completion(inbox, *jobs)
