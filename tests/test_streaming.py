"""Tests for streaming jobs with late, duplicate and out-of-order input, and across restarts.

All calls and responses, including malformed ones, are synthetic.
"""

import json
import os
import random
import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ringledger import schemas
from ringledger.plans import backfill, queue_load
from ringledger.plans.call_load import load_calls
from ringledger.schemas import CDR_PAGES, RAW_CDRS, RAW_QUEUE_SPLITS
from ringledger.sources.cdr_pages import date_progress
from ringledger.sources.landed import RESPONSES
from ringledger.streaming import boards, collector, pages, queues, sessions
from ringledger.streaming.batches import Inbox
from ringledger.streaming.queries import stream_hourly_kpis
from ringledger.streaming.replay import run_to_completion
from ringledger.warehouse import Transaction
from tests.builders import (
    NOW,
    at,
    make_call,
    day,
    write_landing_file,
    make_cdr_page,
    make_api_record,
    make_queue_response,
    split,
    make_warehouse,
)
from tests.compare import assert_results_equal, rows, run_plain_sql
from tests.messy import MessyDataGenerator
from tests.plans import get_plan
from tests.week import WEEK_TABLES


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(
        str(tmp_path / "landing"), make_warehouse(spark, tmp_path, **WEEK_TABLES)
    )


def feed(inbox: Inbox, job, table: schemas.Table, *records: dict) -> None:
    write_landing_file(inbox.folder, table, list(records))
    run_to_completion(inbox, job)


def read_call_ids(inbox: Inbox) -> str:
    return " ".join(
        cdr_id for (cdr_id,) in rows(inbox.warehouse.read(RAW_CDRS), "cdr_id")
    )


def test_replay_ignores_state_from_previous_stream_run(spark, inbox, tmp_path):
    feed(inbox, boards.start_hourly_kpis, RAW_CDRS, *WEEK_TABLES["raw_cdrs"])
    replayed_df = stream_hourly_kpis(spark, inbox.warehouse.root.path)
    assert_results_equal(
        replayed_df, run_plain_sql(tmp_path / "export", "stream_hourly_kpis")
    )


def test_file_with_old_modification_time_is_processed(inbox):
    feed(inbox, boards.start_hourly_kpis, RAW_CDRS, make_call("a", "01-01 09:00"))
    processed_files = set(Path(inbox.folder).rglob("*.parquet"))
    write_landing_file(inbox.folder, RAW_CDRS, [make_call("b", "01-01 09:00")])
    (backdated_file,) = set(Path(inbox.folder).rglob("*.parquet")) - processed_files
    os.utime(backdated_file, (NOW.timestamp(), NOW.timestamp()))
    run_to_completion(inbox, boards.start_hourly_kpis)
    assert rows(inbox.warehouse.read(boards.HOURLY_KPIS), "incoming") == [(2,)]


def test_running_query_processes_new_files(inbox):
    query = boards.start_hourly_kpis(replace(inbox, every="100 milliseconds"))
    try:
        for n in (1, 2):
            write_landing_file(
                inbox.folder, RAW_CDRS, [make_call(str(n), "01-01 09:00")]
            )
            query.processAllAvailable()
            assert rows(inbox.warehouse.read(boards.HOURLY_KPIS), "incoming") == [(n,)]
    finally:
        query.stop()


def test_late_call_writes_only_affected_hour(spark, inbox):
    feed(inbox, boards.start_hourly_kpis, RAW_CDRS, *WEEK_TABLES["raw_cdrs"])
    files_before = set(inbox.warehouse.read(boards.HOURLY_KPIS).inputFiles())
    feed(inbox, boards.start_hourly_kpis, RAW_CDRS, make_call("late", "01-01 09:10"))
    files_after = set(inbox.warehouse.read(boards.HOURLY_KPIS).inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )


def test_late_calls_retract_abandon_alert(inbox):
    abandoned_calls = [make_call(f"lost{n}", "01-02 00:05") for n in range(3)]
    feed(inbox, boards.start_abandon_alerts, RAW_CDRS, *abandoned_calls)
    assert inbox.warehouse.read(boards.ABANDON_ALERTS).count() == 4
    answered_calls = [
        make_call(f"ok{n}", "01-01 23:50", "01-01 23:51") for n in range(7)
    ]
    feed(
        inbox,
        boards.start_abandon_alerts,
        RAW_CDRS,
        *answered_calls,
        make_call("x", "01-01 23:40", None, 9),
    )
    assert rows(
        inbox.warehouse.read(boards.ABANDON_ALERTS), "window_start", "pct_dropped"
    ) == [
        (at("01-01 23:45"), 30.0),
        (at("01-02 00:00"), 100.0),
    ]


def test_reconciliation_upserts_results_as_either_stream_arrives(inbox):
    steps = [
        (
            RAW_QUEUE_SPLITS,
            split("en", "english", "01-01", 2),
            (0, 2, None, "failed", False),
        ),
        (RAW_CDRS, make_call("a", "01-01 09:00"), (1, 2, 100.0, "failed", True)),
        (RAW_CDRS, make_call("b", "01-01 09:00"), (2, 2, 0.0, "clean", False)),
    ]
    for table, row, expected in steps:
        feed(inbox, boards.start_reconciliation, table, row)
        assert rows(inbox.warehouse.read(boards.CENTRE_LEDGER)) == [
            (1, day("01-01"), *expected)
        ]


def test_late_call_merges_sessions_across_date_partitions(inbox):
    times_of_day = [
        f"{hour:02}:{minute:02}" for hour in range(24) for minute in (10, 25, 40, 55)
    ]
    start_times = [
        "01-01 23:40",
        *[f"01-0{n} {time}" for n in (2, 3, 4) for time in times_of_day],
    ]
    calls = [make_call(start, start, caller_name="Dialler") for start in start_times]
    feed(inbox, sessions.start_redial_sessions, RAW_CDRS, *calls)
    assert rows(
        sessions.get_redial_sessions(inbox.warehouse.snapshot()), "n_calls"
    ) == [(288,)]
    late_call = make_call("late", "01-01 23:45", caller_name="Dialler")
    feed(inbox, sessions.start_redial_sessions, RAW_CDRS, late_call)
    assert rows(inbox.warehouse.read(sessions.CALLER_SESSIONS)) == [
        (1, "Dialler", at("01-01 23:40"), at("01-04 23:55"), 290, 0, 290)
    ]


def test_date_loads_when_fetch_completes_and_reverts_on_malformed_retry(inbox):
    original_ids = "c1 c2 c3 c4 c5 c6 c7 c8"
    loaded_ids = "c6 c7 c8 x"
    first_page = {"result": [make_api_record("x", "01-01"), {}], "more": True}
    steps = [
        (
            make_cdr_page(2, "01-01", [make_api_record("c8", "01-01")], page_no=2),
            original_ids,
        ),
        (make_cdr_page(1, "01-01", first_page), loaded_ids),
        (make_cdr_page(3, "01-01", "<html>"), original_ids),
        (make_cdr_page(1, "01-01", first_page), original_ids),
    ]
    for page, expected in steps:
        feed(inbox, pages.start_call_load, CDR_PAGES, page)
        assert read_call_ids(inbox) == expected
    assert_results_equal(
        inbox.warehouse.read(RAW_CDRS), inbox.warehouse.snapshot(1).read(RAW_CDRS)
    )
    assert rows(inbox.warehouse.read(schemas.QUARANTINE_TABLES["cdrs"]), "reason") == [
        ("no_id",)
    ]


def test_call_stream_does_not_overwrite_another_jobs_load(spark, tmp_path):
    landed_pages = [make_cdr_page(1, "01-01", [make_api_record("x", "01-01")])]
    inbox = Inbox(
        str(tmp_path / "landing"),
        make_warehouse(spark, tmp_path, cdr_pages=landed_pages),
    )
    feed(
        inbox,
        pages.start_call_load,
        CDR_PAGES,
        make_cdr_page(2, "01-02", [make_api_record("y", "01-02")]),
    )
    with inbox.warehouse.transaction("batch load") as txn:
        load_calls(txn)
    with pytest.raises(StreamingQueryException, match="another job"):
        feed(
            inbox,
            pages.start_call_load,
            CDR_PAGES,
            make_cdr_page(3, "01-03", [make_api_record("z", "01-01")]),
        )
    assert read_call_ids(inbox) == "x y"


def test_late_stale_report_does_not_overwrite_newer_report(inbox):
    job = partial(queues.start_queue_load, load=queue_load.STATS)
    for response_id, calls_offered in [(2, 20), (1, 10), (3, "n/a")]:
        response = make_queue_response(
            response_id, "en", "02-01", {"calls_offered": calls_offered}
        )
        feed(inbox, job, schemas.STATS_RESPONSES, response)
    stats_df = inbox.warehouse.read(schemas.RAW_QUEUE_STATS, [day("02-01")])
    assert rows(stats_df, "calls_offered") == [(20,)]


@pytest.mark.parametrize(
    "load", [queue_load.STATS, queue_load.SPLITS], ids=lambda load: load.feed
)
def test_queue_stream_broadcasts_only_settings(inbox, monkeypatch, load):
    plans = []
    original_stage = Transaction.stage
    original_replace = Transaction.replace

    def capture_plan(df):
        plans.append(get_plan(df))
        return df

    # Run jobs sequentially: plans are captured from stdout, which threads would share.
    monkeypatch.setattr(
        queues, "run_together", lambda _, *jobs: [job() for job in jobs]
    )
    monkeypatch.setattr(
        Transaction, "stage", lambda self, df: original_stage(self, capture_plan(df))
    )
    monkeypatch.setattr(
        Transaction,
        "replace",
        lambda self, table, df, days: original_replace(
            self, table, capture_plan(df), days
        ),
    )
    response = make_queue_response(
        1, "en", "01-01", [{"calls_offered": 5, "volume": 5}]
    )
    feed(
        inbox,
        partial(queues.start_queue_load, load=load),
        schemas.FEEDS[load.feed],
        response,
    )
    assert set(re.findall(r"(\w+Join) .*\], (\w+)", "".join(plans))) == {
        ("BroadcastHashJoin", "Inner"),
        ("SortMergeJoin", "LeftSemi"),
        ("SortMergeJoin", "LeftAnti"),
    }


def test_results_are_independent_of_file_order_and_batching(spark, tmp_path):
    tables = MessyDataGenerator(seed=2).tables()
    warehouse = make_warehouse(spark, tmp_path, **tables)
    inbox = Inbox(str(tmp_path / "landing"), warehouse, max_files=1)
    for table in (CDR_PAGES, schemas.SPLIT_RESPONSES, RAW_CDRS):
        shuffled_rows = random.Random(0).sample(
            tables[table.name], len(tables[table.name])
        )
        for n in range(4):
            write_landing_file(inbox.folder, table, shuffled_rows[n::4])
    run_to_completion(
        inbox,
        pages.start_call_load,
        pages.start_fetch_progress,
        partial(queues.start_queue_load, load=queue_load.SPLITS),
        sessions.start_redial_sessions,
    )
    snapshot = warehouse.snapshot()
    assert snapshot.mark("call_load batch") == 3
    results = {
        "replace_cdr_day": snapshot.read(RAW_CDRS),
        "stream_fetch_progress": date_progress(snapshot.read(pages.FETCH_STATUS)),
        "upsert_queue_splits": snapshot.read(RAW_QUEUE_SPLITS),
        "stream_redial_sessions": sessions.get_redial_sessions(snapshot),
    }
    for name, result_df in results.items():
        assert_results_equal(
            result_df.drop("ingested_at"), run_plain_sql(tmp_path / "export", name)
        )


def write_inbox_lines(inbox: Inbox, relative_path: str, *lines) -> None:
    path = Path(inbox.folder) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    ]
    path.write_text("\n".join(serialized_lines))


def test_collected_responses_are_deduplicated_and_loaded_by_daily_job(inbox):
    valid_page = make_cdr_page(1, "02-29", [make_api_record("new", "02-29T09:00")])
    write_inbox_lines(
        inbox,
        "feed=cdrs/2024-03-01/a.json",
        valid_page,
        valid_page,
        "{cut",
        {"response_id": 2},
    )
    run_to_completion(inbox, collector.start_collector)
    write_inbox_lines(inbox, "feed=cdrs/2024-03-02/b.json", valid_page)
    write_inbox_lines(
        inbox, "feed=stats/b.json", make_queue_response(1, "007", "02-29", "")
    )
    run_to_completion(inbox, collector.start_collector)
    version = inbox.warehouse.history.newest_version()
    run_to_completion(inbox, collector.start_collector)

    assert inbox.warehouse.history.newest_version() == version
    assert rows(inbox.warehouse.read(RESPONSES)) == [
        ("cdrs", 1, 1, None, day("02-29"), 1, NOW, valid_page["body"]),
        ("stats", 1, None, "007", day("02-29"), None, NOW, ""),
    ]
    assert rows(inbox.warehouse.read(collector.REJECTED_LINES), "line") == [
        ('{"response_id":2}',),
        ("{cut",),
    ]
    result_df = backfill.run_daily(inbox.warehouse)
    assert rows(result_df, "outcome", "kpi1_total_incoming") == [("loaded", 1)]
