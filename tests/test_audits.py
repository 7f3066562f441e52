"""Test audits, repairs and the caller patience curve on synthetic, hand-calculated cases."""

from datetime import timedelta

import pytest

from ringledger.audits import queries
from ringledger.plans.repair import BACKUP_TABLES, repair_history
from ringledger.schemas import FACT_TABLES, RAW_CDRS
from ringledger.traffic.queries import caller_patience
from tests.builders import (
    MAIN,
    at,
    make_call,
    day,
    make_response,
    export_tables,
    make_cdr_page,
    make_api_record,
    make_queue_report,
    make_queue_response,
)
from tests.builders import split, make_warehouse
from tests.compare import rows
from tests.plans import configured

START = at("01-01 09:00")


def make_ended_call(cdr_id: str, seconds: int) -> dict:
    return make_call(cdr_id, "01-01 09:00", end_time=START + timedelta(seconds=seconds))


@pytest.mark.parametrize("cutoff", [5, 20, 45])
def test_known_hangup_cutoff_is_marked_as_best(spark, tmp_path, cutoff):
    stats = [make_queue_report("en", "english", "01-01", abandoned_calls=60 - cutoff)]
    folder = export_tables(
        tmp_path,
        raw_cdrs=[make_ended_call(str(n), n) for n in range(60)],
        raw_queue_stats=stats,
    )
    assert rows(queries.short_hangup_cutoff(spark, folder).filter("is_best")) == [
        (cutoff, 1, 1, 0, True)
    ]


def test_calls_answered_early_no_longer_count_as_waiting(spark, tmp_path):
    answered_early = [
        make_call(str(n), "01-01 09:00", "01-01 09:00:01") for n in range(8)
    ]
    calls = [
        *answered_early,
        make_ended_call("lost", 9),
        make_call("slow", "01-01 09:00", "01-01 09:00:15"),
    ]
    curve_df = caller_patience(spark, export_tables(tmp_path, raw_cdrs=calls))
    assert rows(curve_df) == [(1, 10, 10, 1, 50.0), (1, 20, 1, 0, 50.0)]


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(spark, tmp_path):
    folder = export_tables(
        tmp_path, cdr_pages=[make_cdr_page(1, "01-01", '{"more": true, "more": false}')]
    )
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert rows(queries.cdr_fetch_status(spark, folder), "status") == [
            ("complete",)
        ]


@pytest.mark.parametrize("third_fails", [False, True])
def test_load_report_counts_records_for_single_date(spark, tmp_path, third_fails):
    pages = [
        make_cdr_page(1, "01-01", [make_api_record("old", "01-01")], account_id=3),
        *[
            make_cdr_page(
                2,
                "01-02",
                [make_api_record("a", "01-02"), make_api_record("b", "01-02"), {}],
            )
        ]
        * 2,
        make_cdr_page(3, "01-02", [make_api_record("b", "01-02")], account_id=2),
        *[make_cdr_page(4, "01-02", "<html>", account_id=3)] * third_fails,
    ]
    reports = [("en", {}), ("en", []), ("fr", "")]
    stats = [
        make_queue_response(n, queue, "01-02", body)
        for n, (queue, body) in enumerate(reports)
    ]
    splits = [
        make_queue_response(1, "en", "01-02", [{}, {}, 5]),
        make_queue_response(2, "fr", "01-02", []),
    ]
    splits += [
        make_queue_response(3, "ai1", "01-02", None),
        make_queue_response(4, "untracked", "01-02", [{}]),
    ]
    landed_tables = {
        "cdr_pages": pages,
        "stats_responses": stats,
        "split_responses": splits,
    }
    folder = export_tables(
        tmp_path, queue_lists=[make_response(1, [], account_id=4)], **landed_tables
    )
    report_rows = rows(queries.daily_load_report(spark, folder))
    n_loaded = int(not third_fails)
    assert len(report_rows) == 12 and {row[0] for row in report_rows} == {day("01-02")}
    assert [row[1:] for row in report_rows if row[3:] != ("missing", 0, 0, 0)] == [
        ("cdrs", "1", "ok", 3, 1, n_loaded),
        ("cdrs", "2", "ok", 1, 0, n_loaded),
        *[("cdrs", "3", "failed", 0, 0, 0)] * third_fails,
        ("splits", "ai1", "failed", 0, 0, 0),
        ("splits", "en", "ok", 3, 1, 1),
        ("splits", "fr", "ok", 0, 0, 0),
        ("stats", "en", "ok", 2, 0, 1),
        ("stats", "fr", "failed", 0, 0, 0),
    ]
    dates = [day("01-01")]
    assert rows(queries.load_counts(spark, folder, dates), "feed", "n_records") == [
        ("cdrs", 1)
    ]
    assert (
        rows(queries.skip_failed_reports(spark, folder, dates), "target_date")
        == [(*dates,)] * 8
    )


def test_repair_fixes_rows_backs_up_originals_and_is_idempotent(spark, tmp_path):
    calls = [
        make_call("a", "01-01 09:00"),
        make_call("b", "01-01 09:00", to_id=f"+{MAIN}"),
    ]
    calls += [
        make_call("c", "01-01 09:00", duration=5),
        make_call("d", "01-03 10:00", to_id=f"sip:{MAIN}"),
    ]
    splits = [split("en", None, "01-01", 2), split("stranger", None, "01-01", 9)]
    stats = [make_queue_report("fr", "French", "01-03")]
    input_tables = {
        "raw_cdrs": calls,
        "raw_queue_splits": splits,
        "raw_queue_stats": stats,
    }
    warehouse = make_warehouse(spark, tmp_path, **input_tables)
    assert rows(repair_history(warehouse)) == [
        (day("01-01"), 1, 1, 1, 2, 2, 0, 2, "review_required", "clean"),
        (day("01-02"), 0, 0, 0, None, None, None, None, "failed", "failed"),
        (day("01-03"), 1, 0, 1, None, 1, None, 0, "failed", "review_required"),
    ]
    assert rows(warehouse.read(BACKUP_TABLES[RAW_CDRS]), "to_id", "reason") == [
        (f"+{MAIN}", "removed"),
        (f"+{MAIN}", "respelled"),
        (f"sip:{MAIN}", "respelled"),
    ]
    repaired = warehouse.snapshot()
    repair_history(warehouse)
    assert all(
        warehouse.snapshot().changed_days(table, repaired) == set()
        for table in FACT_TABLES
    )
