"""Tests for parsing the landed feeds. All responses, including malformed ones, are synthetic."""

import json

import pytest

from ringledger import schemas
from ringledger.registry import QUERIES
from ringledger.sources import cdr_pages, queue_feeds
from tests.builders import (
    at,
    make_response,
    make_df,
    make_cdr_page,
    make_queue_response,
)
from tests.compare import to_dicts, rows, run_plain_sql

NON_FINAL_PAGE = {"result": [{"id": "a"}], "more": True}
FINAL_PAGE = {"data": [{"id": "b"}, "junk"]}

# Each case: (page number, body) pairs in response order, then (status, stop_page, n_records).
PAGINATION_CASES = [
    ([(1, NON_FINAL_PAGE), (2, FINAL_PAGE), (3, "<html>")], ("complete", 2, 3)),
    ([(1, NON_FINAL_PAGE), (3, FINAL_PAGE)], ("missing_page", 2, None)),
    ([(1, NON_FINAL_PAGE), (2, NON_FINAL_PAGE)], ("missing_page", 3, None)),
    ([(0, NON_FINAL_PAGE), (2**31 - 1, NON_FINAL_PAGE)], ("missing_page", 1, None)),
    ([(1, NON_FINAL_PAGE), (2, None)], ("bad_page", 2, None)),
    ([(1, "{cut"), (1, FINAL_PAGE)], ("complete", 1, 2)),
    ([(1, FINAL_PAGE), (1, "{cut")], ("bad_page", 1, None)),
    ([(1, NON_FINAL_PAGE), (2, FINAL_PAGE), (1, FINAL_PAGE)], ("complete", 1, 2)),
    ([(1, {"result": None, "data": []})], ("bad_page", 1, None)),
    ([(1, {"result": [], "data": [{"id": "x"}]})], ("complete", 1, 0)),
    ([(1, {"more": "true"})], ("complete", 1, 0)),
    ([(1, "[]")], ("bad_page", 1, None)),
]


def test_pagination_stops_at_first_final_missing_or_bad_page(spark):
    pages = [
        make_cdr_page(100 * account_id + n, "01-01", body, page_no, account_id)
        for account_id, (responses, _) in enumerate(PAGINATION_CASES)
        for n, (page_no, body) in enumerate(responses)
    ]
    page_states_df = cdr_pages.stage_page_states(
        make_df(spark, schemas.CDR_PAGES, pages + pages)
    )
    fetch_status_df = cdr_pages.fetch_status(page_states_df)
    assert rows(fetch_status_df, "account_id", "status", "stop_page", "n_records") == [
        (account_id, *expected)
        for account_id, (_, expected) in enumerate(PAGINATION_CASES)
    ]


def test_defaults_apply_to_missing_fields_but_not_explicit_nulls(spark):
    records = [
        {"id": "a", "to": {"id": "0613"}},
        {"id": 7, "to": "x", "to_id": 613, "duration": None, "caller_name": None},
        {"id": "c", "to": {}, "to_id": "613", "duration": "2.5"},
        {"id": "d", "to": {"id": None}},
        {"id": "e", "start_time": ""},
        {"id": None, "duration": "n/a"},
        None,
    ]
    pages_df = make_df(spark, schemas.CDR_PAGES, [make_cdr_page(1, "01-01", records)])
    parsed_df = cdr_pages.get_complete_fetch_records(pages_df).drop("record")
    assert rows(
        parsed_df, "pos", "cdr_id", "to_id", "duration", "caller_name", "problem"
    ) == [
        (0, "a", "0613", 0, "", None),
        (1, "7", "613", None, None, None),
        (2, "c", "", 2, "", None),
        (3, "d", None, 0, "", None),
        (4, None, None, None, None, "bad_value"),
        (5, None, None, None, None, "no_id"),
        (6, None, None, None, None, "not_object"),
    ]


def test_stats_report_is_parsed_from_any_envelope(spark):
    report = {"calls_offered": 4}
    cases = [
        ([report, {"calls_offered": 9}], (4, 0, None)),
        ({"data": report}, (4, 0, None)),
        (report | {"calls_handled": None}, (4, None, None)),
        ([], (0, 0, None)),
        ({"data": []}, (0, 0, "not_object")),
        ([None, report], (0, 0, "not_object")),
        (report | {"abandoned_rate": "n/a"}, (4, 0, "bad_value")),
        ("{oops", (0, 0, "unparsable")),
    ]
    responses = [
        make_queue_response(n, "en", "01-01", body) for n, (body, _) in enumerate(cases)
    ]
    parsed_df = queue_feeds.parse_stats_reports(
        make_df(spark, schemas.STATS_RESPONSES, responses)
    )
    assert rows(
        parsed_df, "response_id", "calls_offered", "calls_handled", "problem"
    ) == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_split_records_apply_fallbacks_per_field(spark):
    records = [
        {"timestamp": "2024-01-01T08:00:00", "count": 4},
        {"volume": None, "count": 4},
        {},
        {"interval": None, "timestamp": "2024-01-01"},
    ]
    responses = [
        make_queue_response(1, "en", "01-01", {"results": records}),
        make_queue_response(2, "en", "01-01", {"data": None, "results": records}),
        make_queue_response(3, "en", "01-01", {}),
    ]
    parsed_df = queue_feeds.parse_split_records(
        make_df(spark, schemas.SPLIT_RESPONSES, responses)
    )
    assert rows(
        parsed_df.select("response_id", "pos", "interval_ts", "volume", "problem")
    ) == [
        (1, 0, at("01-01 08:00"), 4, None),
        (1, 1, at("01-01"), None, None),
        (1, 2, at("01-01"), 0, None),
        (1, 3, None, 0, "no_time"),
        (2, None, at("01-01"), 0, "failed_response"),
    ]


def test_directory_records_require_id(spark):
    records = [
        {"queue_id": 42, "name": "English"},
        {"id": "042"},
        {"id": None, "queue_id": "9"},
    ]
    queue_lists_df = make_df(
        spark, schemas.QUEUE_LISTS, [make_response(1, records, account_id=1)]
    )
    parsed_df = queue_feeds.parse_directory_records(queue_lists_df)
    assert rows(parsed_df.select("pos", "queue_id", "description", "problem")) == [
        (0, "42", "English", None),
        (1, "042", "", None),
        (2, None, "", "no_id"),
    ]


def parse_json_by_origin(records: list[dict], column: str) -> dict:
    return {
        (row["response_id"], row.get("pos")): json.loads(row[column]) for row in records
    }


@pytest.mark.parametrize(
    ("name", "feed"), [("scan_queue_splits", "splits"), ("scan_queue_list", "queues")]
)
def test_scans_return_each_listed_record_once(spark, messy, name, feed):
    expected = [
        row
        for row in to_dicts(run_plain_sql(messy, "listed_records"))
        if row["feed"] == feed
    ]
    actual = to_dicts(QUERIES[name](spark, messy))
    assert len(actual) == len(expected)
    assert parse_json_by_origin(actual, "record") == parse_json_by_origin(
        expected, "record"
    )


def test_stats_scan_returns_each_report(spark, messy):
    responses = to_dicts(run_plain_sql(messy, "unwrapped_responses"))
    expected = [row for row in responses if row["feed"] == "stats" and row["content"]]
    actual = to_dicts(QUERIES["scan_queue_stats"](spark, messy))
    assert parse_json_by_origin(actual, "report") == parse_json_by_origin(
        expected, "content"
    )


def test_cdr_scan_returns_same_records_as_parser(spark, messy):
    actual = QUERIES["scan_cdr_pages"](spark, messy).toArrow()
    key_columns = ("account_id", "target_date", "page_no", "pos")
    assert rows(actual, *key_columns) == rows(
        run_plain_sql(messy, "parse_cdr_pages"), *key_columns
    )
    expected = parse_json_by_origin(
        to_dicts(run_plain_sql(messy, "listed_records")), "record"
    )
    for key, record in parse_json_by_origin(to_dicts(actual), "record").items():
        assert record == expected[key]
