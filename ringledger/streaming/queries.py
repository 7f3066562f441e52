"""Replay the streaming jobs over historical data in a warehouse or a folder of exported tables.

Each job runs on a temporary branch, processes its input in several chunks with a restart between
them, and returns its output table. The source tables are never modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from ringledger import schemas
from ringledger.operators.joins import union_by_name
from ringledger.plans import queue_load
from ringledger.runtime import create_scratch_folder
from ringledger.sources import cdr_pages, landed
from ringledger.sources.facts import day_splits
from ringledger.streaming import boards, collector, pages, queues, sessions
from ringledger.streaming.batches import Inbox
from ringledger.streaming.replay import Job, split_into_waves, replay, run_to_completion
from ringledger.warehouse import Snapshot, Warehouse


def _replay_to_snapshot(
    spark: SparkSession, folder: str, inputs: list[schemas.Table], *jobs: Job
) -> Snapshot:
    warehouse = Warehouse(spark, folder).branch()
    snapshot = warehouse.snapshot()
    feeds = {table: feed for feed, table in schemas.FEEDS.items()}
    input_dfs = {
        table: (
            landed.responses(snapshot, feeds[table])
            if table in feeds
            else snapshot.read(table)
        )
        for table in inputs
    }
    replay(warehouse, input_dfs, jobs)
    return warehouse.snapshot()


def collect_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land all four feeds as JSON files, ingest them and return the response table."""
    responses = landed.union_feed_responses(Warehouse(spark, folder).snapshot())
    scratch_dir = create_scratch_folder(spark).path
    inbox = Inbox(
        f"{scratch_dir}/landing", Warehouse(spark, f"{scratch_dir}/warehouse")
    )
    for chunk in split_into_waves(responses, "fetched_at"):
        collector.write_deliveries(chunk, inbox.folder)
        run_to_completion(inbox, collector.start_collector)
    return inbox.warehouse.read(landed.RESPONSES)


def stream_ingest_cdrs(spark: SparkSession, folder: str) -> DataFrame:
    """Load call pages incrementally and return the call table."""
    snapshot = _replay_to_snapshot(
        spark, folder, [schemas.CDR_PAGES], pages.start_call_load
    )
    return snapshot.read(schemas.RAW_CDRS)


def stream_fetch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stream call pages and return each date's fetch counts by status and load readiness."""
    snapshot = _replay_to_snapshot(
        spark, folder, [schemas.CDR_PAGES], pages.start_fetch_progress
    )
    return cdr_pages.date_progress(snapshot.read(pages.FETCH_STATUS))


def stream_queue_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert both queue feeds incrementally and summarize the reports per queue and date."""
    loads = (queue_load.STATS, queue_load.SPLITS)
    jobs = [partial(queues.start_queue_load, load=load) for load in loads]
    snapshot = _replay_to_snapshot(
        spark, folder, [schemas.FEEDS[load.feed] for load in loads], *jobs
    )
    return _reports_per_queue_day(
        snapshot.read(schemas.RAW_QUEUE_STATS), snapshot.read(schemas.RAW_QUEUE_SPLITS)
    )


def _reports_per_queue_day(
    raw_queue_stats: DataFrame, raw_queue_splits: DataFrame
) -> DataFrame:
    is_single_day = col("date_start") == col("date_end")
    measures = ("calls_offered", "abandoned_calls", "average_talk_time")
    return (
        union_by_name(raw_queue_stats, day_splits(raw_queue_splits))
        .groupBy("queue_id", coalesce("date_start", "call_date").alias("report_date"))
        .agg(
            count("date_start").alias("n_stats_rows"),
            count("interval_ts").alias("n_day_splits"),
            *[F.max(when(is_single_day, col(name))).alias(name) for name in measures],
            F.sum("volume").alias("day_volume"),
        )
    )


def stream_hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Stream calls and return call counts, drop rate and mean duration per centre and hour."""
    snapshot = _replay_to_snapshot(
        spark, folder, [schemas.RAW_CDRS], boards.start_hourly_kpis
    )
    return snapshot.read(boards.HOURLY_KPIS).drop("talk_seconds", "n_timed")


def stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream calls and queue volumes and return each centre's daily reconciliation status."""
    inputs = [schemas.RAW_CDRS, schemas.RAW_QUEUE_SPLITS]
    return _replay_to_snapshot(spark, folder, inputs, boards.start_reconciliation).read(
        boards.CENTRE_LEDGER
    )


def stream_abandon_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centre's one-hour sliding windows with at least 3 and 30% of calls abandoned."""
    snapshot = _replay_to_snapshot(
        spark, folder, [schemas.RAW_CDRS], boards.start_abandon_alerts
    )
    return snapshot.read(boards.ABANDON_ALERTS)


def stream_redial_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return redial sessions per caller and centre, with calls less than 30 minutes apart."""
    snapshot = _replay_to_snapshot(
        spark, folder, [schemas.RAW_CDRS], sessions.start_redial_sessions
    )
    return sessions.get_redial_sessions(snapshot)
