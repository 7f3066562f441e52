"""Test which rows each load overwrites, preserves and rejects. Malformed responses are synthetic."""

import pytest

from ringledger.operators.days import collect_distinct_dates
from ringledger.plans import queue_load
from ringledger.plans.call_load import load_calls
from ringledger.plans.queries import quarantine_summary
from ringledger.schemas import CDR_PAGES, QUARANTINE_TABLES, RAW_CDRS
from ringledger.warehouse import Warehouse
from tests.builders import (
    NOW,
    at,
    day,
    make_response,
    export_tables,
    make_cdr_page,
    make_api_record,
    make_queue_response,
    make_warehouse,
)
from tests.compare import assert_results_equal, rows
from tests.week import WEEK_TABLES


def run(warehouse: Warehouse, load, days=None) -> None:
    with warehouse.transaction("test") as txn:
        load(txn, days)


CALL_CASES = {
    "an empty date changes nothing": (
        [make_cdr_page(1, "01-01", [])],
        "c1 c2 c3 c4 c5 c6 c7 c8",
    ),
    "a date of rejects changes nothing": (
        [make_cdr_page(1, "01-01", [{}])],
        "c1 c2 c3 c4 c5 c6 c7 c8",
    ),
    "a date is replaced": (
        [make_cdr_page(1, "01-01", [make_api_record("c1", "01-01")])],
        "c1 c6 c7 c8",
    ),
    "a stray record spares its date": (
        [make_cdr_page(1, "01-01", [make_api_record("x", "01-02")])],
        "c6 c7 c8 x",
    ),
    "a resent id leaves its date": (
        [make_cdr_page(1, "01-02", [make_api_record("c8", None)])],
        "c1 c2 c3 c4 c5 c8",
    ),
    "a later date deletes an earlier stray": (
        [
            make_cdr_page(1, "01-01", [make_api_record("c8", "01-02")]),
            make_cdr_page(2, "01-02", [make_api_record("x", "01-01")]),
        ],
        "x",
    ),
    "far-off times are stored like any other": (
        [
            make_cdr_page(
                1,
                "01-01",
                [{"id": y, "start_time": f"{y}-01-01"} for y in ("0001", "9999")],
            )
        ],
        "0001 9999 c6 c7 c8",
    ),
    "one broken account holds the date back": (
        [
            make_cdr_page(1, "01-01", [make_api_record("x", "01-01")]),
            make_cdr_page(2, "01-01", "<html>", account_id=2),
        ],
        "c1 c2 c3 c4 c5 c6 c7 c8",
    ),
}


@pytest.mark.parametrize(("pages", "expected"), CALL_CASES.values(), ids=CALL_CASES)
def test_call_load(spark, tmp_path, pages, expected):
    warehouse = make_warehouse(spark, tmp_path, **WEEK_TABLES, cdr_pages=pages)
    run(warehouse, load_calls)
    assert [
        cdr_id for (cdr_id,) in rows(warehouse.read(RAW_CDRS), "cdr_id")
    ] == expected.split()


def test_call_load_keeps_last_duplicate_and_quarantines_rejects_once(spark, tmp_path):
    records = [
        make_api_record("x", "01-03", duration=2),
        make_api_record("x", "01-03", duration=3),
        {"duration": 4},
    ]
    pages = [
        make_cdr_page(1, "01-03", records, account_id=2),
        make_cdr_page(
            2,
            "01-03",
            [make_api_record("x", "01-03", duration=1), make_api_record("y", None)],
        ),
    ]
    warehouse = make_warehouse(spark, tmp_path, cdr_pages=pages + pages)
    for _ in range(2):
        run(warehouse, load_calls)
        assert rows(
            warehouse.read(RAW_CDRS), "cdr_id", "duration", *RAW_CDRS.columns[-2:]
        ) == [
            ("x", 3, NOW, "daily-2024-01-03"),
            ("y", 0, NOW, "daily-2024-01-03"),
        ]
        assert rows(warehouse.read(QUARANTINE_TABLES["cdrs"])) == [
            (day("01-03"), 1, 2, "no_id", '{"duration":4}', NOW)
        ]


def test_bulk_load_matches_sequential_daily_loads(spark, messy):
    source = Warehouse(spark, messy, clock=lambda: NOW)
    bulk = source.branch()
    sequential = source.branch()
    run(bulk, load_calls)
    for target_date in sorted(
        collect_distinct_dates(source.read(CDR_PAGES), "target_date")
    ):
        run(sequential, load_calls, [target_date])
    assert_results_equal(bulk.read(RAW_CDRS), sequential.read(RAW_CDRS))
    run(bulk, load_calls)
    assert_results_equal(bulk.read(RAW_CDRS), sequential.read(RAW_CDRS))


def test_daily_stats_are_overwritten_only_by_valid_responses(spark, tmp_path):
    responses = [
        make_queue_response(1, "en", "01-01", {"abandoned_calls": 7}),
        make_queue_response(2, "en", "01-01", "{cut"),
        make_queue_response(3, "fr", "01-01", {"data": []}),
        make_queue_response(4, "ai2", "01-01", []),
        make_queue_response(5, "untracked", "01-01", {"abandoned_calls": 9}),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, **WEEK_TABLES, stats_responses=responses
    )
    for _ in range(2):
        run(warehouse, queue_load.STATS.run)
        stored_df = warehouse.read(queue_load.STATS.table)
        assert rows(
            stored_df, "queue_id", "queue_label", "abandoned_calls", "ingested_at"
        ) == [
            ("ai1", "ai", 0, None),
            ("ai2", "ai", 0, NOW),
            ("en", "english", 7, NOW),
            ("fr", "french", 0, None),
        ]
        assert rows(
            warehouse.read(QUARANTINE_TABLES["stats"]),
            "response_id",
            "reason",
            "payload",
        ) == [
            (2, "unparsable", "{cut"),
            (3, "not_object", '{"data": []}'),
        ]


def test_splits_are_upserted_by_interval(spark, tmp_path):
    responses = [
        make_queue_response(
            1, "en", "01-02", [{"interval": "2024-01-01", "volume": 30}]
        ),
        make_queue_response(
            2,
            "en",
            "01-01",
            [{"volume": 10}, {"interval": "2024-01-01 09:00", "count": 5}],
        ),
        make_queue_response(
            3, "en", "01-08", [{"volume": 1}, {"volume": 2}, {"volume": "n/a"}]
        ),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, **WEEK_TABLES, split_responses=responses
    )
    run(warehouse, queue_load.SPLITS.run)
    stored_df = warehouse.read(queue_load.SPLITS.table).filter("queue_id = 'en'")
    assert rows(stored_df, "interval_ts", "period_type", "volume", "ingested_at") == [
        (at("01-01"), "day", 30, NOW),
        (at("01-01 09:00"), "day", 5, NOW),
        (at("01-01 09:00"), "hour", 99, None),
        (at("01-02"), "day", 2, None),
        (at("01-08"), "day", 2, NOW),
        (at("02-05"), "day", 2, None),
    ]
    quarantine_df = warehouse.read(QUARANTINE_TABLES["splits"])
    assert rows(quarantine_df, "response_id", "pos", "reason") == [(3, 2, "bad_value")]


def test_directory_load_upserts_queues_without_deleting(spark, tmp_path):
    existing_queues = [
        {"queue_id": "1", "description": "old"},
        {"queue_id": "2", "description": "gone"},
    ]
    responses = [
        make_response(
            2, [{"id": 1, "name": "French"}, {"name": "no id"}], account_id=1
        ),
        make_response(
            1, [{"id": "1", "name": "English"}, {"id": "3", "name": None}], account_id=1
        ),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, queue_config=existing_queues, queue_lists=responses
    )
    run(warehouse, queue_load.DIRECTORY.run)
    assert rows(warehouse.read(queue_load.DIRECTORY.table)) == [
        ("1", "french", "French", NOW),
        ("2", None, "gone", None),
        ("3", "unknown", None, NOW),
    ]
    assert rows(warehouse.read(QUARANTINE_TABLES["queues"]), "pos", "reason") == [
        (1, "no_id")
    ]


def test_rejects_are_summarised_by_feed_and_reason(spark, tmp_path):
    folder = export_tables(
        tmp_path,
        cdr_pages=[make_cdr_page(1, "01-01", [{}, {}, None])],
        stats_responses=[
            make_queue_response(n, "en", "01-02", None) for n in (5, 5, 6)
        ],
        queue_lists=[make_response(9, "<html>", account_id=1)],
    )
    assert rows(quarantine_summary(spark, folder)) == [
        ("cdrs", day("01-01"), "no_id", 2, 1),
        ("cdrs", day("01-01"), "not_object", 1, 1),
        ("queues", NOW.date(), "failed_response", 1, 9),
        ("stats", day("01-02"), "unparsable", 2, 5),
    ]
