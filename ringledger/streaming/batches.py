"""Exactly-once processing of micro-batches into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ringledger.files import Folder
from ringledger.functions.numbers import total
from ringledger.schemas import Table
from ringledger.warehouse import Snapshot, Transaction, Warehouse


@dataclass(frozen=True)
class Progress:
    """A job's checkpoint generation and the last batch ID it committed to the warehouse."""

    job: str
    generation: int = 0
    batch: int = -1

    @classmethod
    def of(cls, snapshot: Snapshot, job: str) -> Progress:
        return cls(
            job,
            snapshot.mark(f"{job} generation", 0),
            snapshot.mark(f"{job} batch", -1),
        )

    def save(self, txn: Transaction) -> None:
        txn.set_mark(f"{self.job} generation", self.generation)
        txn.set_mark(f"{self.job} batch", self.batch)

    def checkpoint(self, root: Folder) -> Folder:
        suffix = f"-{self.generation}" if self.generation else ""
        return Folder(root.spark, f"{root.path}/_streams/{self.job}{suffix}")


@dataclass(frozen=True)
class Inbox:
    """A landing folder with one subfolder per source, and its target warehouse.

    Attributes:
        every: Trigger interval, such as "1 minute". By default a job processes the available
            files and stops, which suits scheduled runs.
        max_files: Maximum files per micro-batch and source; the rest go into later batches.
    """

    folder: str
    warehouse: Warehouse
    every: str | None = None
    max_files: int | None = None

    def subfolder(self, name: str) -> str:
        """Return a source's folder path, creating it since a stream can't start without it."""
        return Folder(self.warehouse.spark, f"{self.folder}/{name}").create().path

    def reader(self, ddl: str) -> DataStreamReader:
        """Return a stream reader with an explicit schema and recursive file lookup."""
        # By default Spark skips files that are more than a week older than the newest file.
        reader = self.warehouse.spark.readStream.schema(ddl).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def arrivals(self, table: Table) -> DataFrame:
        """Stream the Parquet files that land in the subfolder named after ``table``."""
        return self.reader(table.ddl).parquet(self.subfolder(table.name))

    def start(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[Transaction, DataFrame], object],
    ) -> StreamingQuery:
        """Run ``handler`` on each micro-batch of ``stream``, with one transaction per batch.

        The batch ID is committed atomically with the batch's writes. When Spark replays a batch
        after a restart, the ID shows whether it has already been applied.
        """
        initial = Progress.of(self.warehouse.snapshot(), name)

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            with self.warehouse.transaction(name) as txn:
                committed = Progress.of(txn, name)
                if (initial.generation, batch_id) < (
                    committed.generation,
                    committed.batch,
                ):
                    raise RuntimeError(
                        f"the checkpoint of {name} is older than its tables"
                    )
                if batch_id > committed.batch:
                    handler(txn, batch)
                    replace(committed, batch=batch_id).save(txn)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch_once)
            .option("checkpointLocation", initial.checkpoint(self.warehouse.root).path)
            .trigger(**trigger)
            .start()
        )


def running_totals(
    keys: Sequence[str],
    sum_cols: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that sums the partial aggregates appended by each batch.

    ``derive`` adds derived columns, such as ratios, to the totals.
    """
    return lambda df: derive(
        df.groupBy(*keys).agg(*[total(c).alias(c) for c in sum_cols])
    )
