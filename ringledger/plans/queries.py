"""Dry runs of the batch jobs.

Each function runs its job against a scratch branch of the given warehouse or export, then reads
back and returns the output. The source tables are never modified.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ringledger import schemas
from ringledger.functions.numbers import total
from ringledger.functions.times import date_of
from ringledger.kpis.verdicts import compute_verdicts
from ringledger.operators.joins import union_by_name
from ringledger.plans import backfill, queue_load, trust
from ringledger.plans.call_load import load_calls, get_loadable_records
from ringledger.plans.quarantine import rejection_counts, with_rejected_payload
from ringledger.plans.refresh import CENTRE_KPIS
from ringledger.plans.repair import repair_history
from ringledger.plans.setup import set_up
from ringledger.plans.validation import record_verdicts
from ringledger.runtime import create_scratch_folder
from ringledger.sources import landed
from ringledger.sources.facts import Facts
from ringledger.warehouse import Snapshot, Warehouse, catalog


class SimulatedInterruption(Exception):
    """Raised to deliberately interrupt a backfill and test its recovery."""


def setup_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run setup twice on a new warehouse and database, and count rows in each table and view."""
    source = Warehouse(spark, folder).snapshot()
    warehouse = Warehouse(spark, create_scratch_folder(spark).path)
    database = f"ringledger_{uuid.uuid4().hex}"
    set_up(warehouse, source, database)
    set_up(warehouse, source, database)
    object_types = {table.name: "table" for table in schemas.STORED_TABLES}
    object_types |= dict.fromkeys(catalog.VIEWS, "view")
    row_counts = [
        spark.table(f"{database}.{name}").select(
            lit(name).alias("object_name"),
            lit(object_type).alias("kind"),
            count("*").alias("n_rows"),
        )
        for name, object_type in object_types.items()
    ]
    return union_by_name(*row_counts)


def ingest_cdrs(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite every fully fetched date and return the call table."""
    warehouse = Warehouse(spark, folder).branch()
    with warehouse.transaction("load calls") as txn:
        load_calls(txn)
    return warehouse.read(schemas.RAW_CDRS)


def _load_and_read_table(
    spark: SparkSession, folder: str, load: queue_load.QueueLoad
) -> DataFrame:
    warehouse = Warehouse(spark, folder).branch()
    with warehouse.transaction(f"load {load.feed}") as txn:
        load.run(txn)
    return warehouse.read(load.table)


def ingest_queue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid report per queue and day, and return the statistics table."""
    return _load_and_read_table(spark, folder, queue_load.STATS)


def ingest_queue_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed intervals and return the volume table."""
    return _load_and_read_table(spark, folder, queue_load.SPLITS)


def bootstrap_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Label and upsert the listed queues, and return the queue directory."""
    return _load_and_read_table(spark, folder, queue_load.DIRECTORY)


def validate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every date from the first stored call to the last, and return the ledger."""
    warehouse = Warehouse(spark, folder).branch()
    with warehouse.transaction("validate") as txn:
        record_verdicts(txn, txn.stage(compute_verdicts(Facts(txn))))
    return warehouse.read(schemas.VALIDATION_DAYS)


def update_trust_state(spark: SparkSession, folder: str) -> DataFrame:
    """Block trust if any day violates an invariant. Returns the state and blocking day count."""
    warehouse = Warehouse(spark, folder).branch()
    with warehouse.transaction("update trust") as txn:
        n_blocking = trust.block_on_failure(txn, compute_verdicts(Facts(txn)))
    state = warehouse.read(schemas.TRUST_STATE)
    return state.withColumn("n_blocking_days", lit(n_blocking).cast("bigint"))


def release_trust_after_signoff(spark: SparkSession, folder: str) -> DataFrame:
    """Release trust if a week is signed off. Returns each week's decision and the outcome."""
    return _get_release_outcome(Warehouse(spark, folder).branch())


def apply_ledger_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the approvers' revisions to the ledger, then release trust if they allow it."""
    warehouse = Warehouse(spark, folder).branch()
    with warehouse.transaction("revise ledger") as txn:
        trust.apply_revisions(txn, txn.read(schemas.LEDGER_REVISIONS))
    return _get_release_outcome(warehouse)


def _get_release_outcome(warehouse: Warehouse) -> DataFrame:
    with warehouse.transaction("release trust") as txn:
        trust.release_after_signoff(txn)
    state = warehouse.read(schemas.TRUST_STATE).filter(trust.is_trust_row())
    return trust.week_decisions(warehouse.snapshot()).withColumns(
        {
            "trust": state.select("state").scalar(),
            "approved_week": state.select("approved_week").scalar(),
        }
    )


def daily_run(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Run the daily job for ``day`` or the latest landed date; return outcome and trust state."""
    warehouse = Warehouse(spark, folder).branch()
    pages = landed.responses(warehouse.snapshot(), "cdrs")
    outcome = backfill.run_daily(
        warehouse, day or pages.agg(F.max("target_date")).first()[0]
    )
    state = (
        warehouse.read(schemas.TRUST_STATE).filter(trust.is_trust_row()).select("state")
    )
    return outcome.withColumn("trust", when(col("outcome") == "loaded", state.scalar()))


def backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all landed dates and return each date's outcome, KPIs and verdict."""
    return backfill.backfill(Warehouse(spark, folder).branch())


def resume_backfill(
    spark: SparkSession, folder: str, stop_after: str = backfill.LOADED
) -> DataFrame:
    """Test recovery: interrupt a backfill, resume it in a new run and return control totals."""

    def interrupt_after_step(step: str) -> None:
        if step == stop_after:
            raise SimulatedInterruption(step)

    interrupted = Warehouse(spark, folder).branch()
    with suppress(SimulatedInterruption):
        backfill.backfill(interrupted, on_step=interrupt_after_step)
    restarted = Warehouse(spark, interrupted.root.path)
    backfill.resume(restarted)
    return _compute_control_totals(restarted.snapshot())


def _compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Compute the row count and control total per date for the tables a backfill writes."""
    control_cols = {
        schemas.RAW_CDRS: ("start_time", col("duration")),
        schemas.RAW_QUEUE_STATS: ("date_start", col("calls_offered")),
        schemas.RAW_QUEUE_SPLITS: ("interval_ts", col("volume")),
        schemas.VALIDATION_DAYS: ("call_date", col("invariant_pass").cast("int")),
    }
    measure_dfs = [
        snapshot.read(table).select(
            lit(table.name).alias("table_name"),
            date_of(time_col).alias("data_date"),
            measure.alias("measure"),
        )
        for table, (time_col, measure) in control_cols.items()
    ]
    return (
        union_by_name(*measure_dfs)
        .groupBy("table_name", "data_date")
        .agg(count("*").alias("n_rows"), total("measure").alias("total"))
    )


def refresh_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feeds, then incrementally refresh and return the per-centre KPI table."""
    warehouse = Warehouse(spark, folder).branch()
    CENTRE_KPIS.refresh(warehouse)
    with warehouse.transaction("load") as txn:
        backfill.load_feeds(txn)
    CENTRE_KPIS.refresh(warehouse)
    return warehouse.read(CENTRE_KPIS.table)


def repair_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair historical data and return each date's repair counts and before/after metrics."""
    return repair_history(Warehouse(spark, folder).branch())


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows in all four feeds by feed, date and reason, without loading them."""
    snapshot = Warehouse(spark, folder).snapshot()
    loads = (queue_load.STATS, queue_load.SPLITS, queue_load.DIRECTORY)
    calls = with_rejected_payload(
        get_loadable_records(landed.responses(snapshot, "cdrs"))
    )
    return rejection_counts(
        {"cdrs": calls} | {load.feed: load.landed_rows(snapshot) for load in loads}
    )
