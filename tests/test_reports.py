"""Check rollups, demand patterns, queue audits and load previews against hand-computed results."""

import pytest

from ringledger.registry import QUERIES
from tests.builders import (
    MAIN,
    at,
    make_call,
    day,
    export_tables,
    make_cdr_page,
    make_api_record,
    make_queue_report,
    split,
)
from tests.compare import rows

SECOND_NUMBER = "16135550111"
TWO_CENTRES = [
    {"to_id": MAIN, "centre_id": 1},
    {"to_id": SECOND_NUMBER, "centre_id": 2},
]
VALID_REPORT = {
    "calls_offered": 10,
    "calls_handled": 8,
    "abandoned_calls": 2,
    "abandoned_rate": 0.2,
    "average_talk_time": 60,
    "average_handle_time": 60,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects selected columns."""

    def run_query(name: str, columns: str, **tables) -> list[tuple]:
        return rows(
            QUERIES[name](spark, export_tables(tmp_path / name, **tables)),
            *columns.split(),
        )

    return run_query


def calls(
    start: str, answered: int = 0, lost: int = 0, to_id: str = MAIN
) -> list[dict]:
    outcomes = [(start, 60)] * answered + [(None, 0)] * lost
    return [
        make_call(f"{to_id} {start} {n}", start, *x, to_id=to_id)
        for n, x in enumerate(outcomes)
    ]


def test_rollup_computes_ratios_from_totals_for_week_spanning_two_months(run):
    result = run(
        "kpi_period_rollup",
        "grain period_start centre_id incoming pct_dropped drift_pct",
        raw_cdrs=[
            *calls("01-31 09:00", lost=1),
            *calls("02-01 09:00", answered=3),
            *calls("02-01 09:00", lost=1, to_id=SECOND_NUMBER),
        ],
        raw_queue_splits=[split("en", "english", "02-01 00:00", 3)],
        tracked_numbers=TWO_CENTRES,
    )
    assert result == [
        ("month", day("01-01"), None, 1, 100, 100),
        ("month", day("01-01"), 1, 1, 100, 100),
        ("month", day("02-01"), None, 4, 25, 25),
        ("month", day("02-01"), 1, 3, 0, 0),
        ("month", day("02-01"), 2, 1, 100, 100),
        ("week", day("01-29"), None, 5, 40, 40),
        ("week", day("01-29"), 1, 4, 25, 25),
        ("week", day("01-29"), 2, 1, 100, 100),
    ]


def test_rolling_7d_window_includes_dates_without_calls(run):
    result = run(
        "kpi_trend",
        "call_date incoming incoming_7d pct_dropped_7d week_change_pct",
        raw_cdrs=calls("01-01 09:00", 1, 1) + calls("01-08 09:00", 3),
    )
    zero_filled = [(day(f"01-0{n}"), 0, 2, 50, None) for n in range(2, 8)]
    assert result == [
        (day("01-01"), 2, 2, 50, None),
        *zero_filled,
        (day("01-08"), 3, 3, 0, 50),
    ]


def test_slow_low_volume_queue_dominates_kpi_but_not_weighted_talk_time(run):
    reports = [
        make_queue_report("ai1", "ai", "01-01", calls_handled=9, average_talk_time=60),
        make_queue_report("ai2", "ai", "01-01", calls_handled=1, average_talk_time=660),
    ]
    columns = "queue_label handled weighted_min kpi8_mean_min"
    assert run("weighted_talk_time", columns, raw_queue_stats=reports) == [
        ("ai", 10, 2, 11)
    ]


def test_hourly_profile_averages_over_all_active_dates_per_weekday(run):
    result = run(
        "hour_weekday_profile",
        "weekday_num call_hour n_calls avg_calls pct_dropped pct_of_centre",
        raw_cdrs=calls("01-01 09:00", 3, 1) + calls("01-08 10:00", 1),
    )
    assert result == [(1, 9, 4, 2, 25, 80), (1, 10, 1, 0.5, 0, 20)]


def test_worst_drop_hours_breaks_ties_by_earliest_hour(run):
    dropped_calls = [
        call for hour in range(10, 16) for call in calls(f"01-01 {hour}:00", lost=1)
    ]
    result = run(
        "worst_drop_hours",
        "place hour_start",
        raw_cdrs=dropped_calls + calls("01-02 09:30", 9, 2),
    )
    hours = ["01-02 09:00", "01-01 10:00", "01-01 11:00", "01-01 12:00", "01-01 13:00"]
    assert result == list(enumerate(map(at, hours), 1))


def test_volume_anomalies_require_minimum_dates_per_weekday(run):
    mondays = {"01-01": 8, "01-08": 10, "01-15": 12, "01-22": 14, "01-29": 40}
    tuesdays = {"01-02": 10, "01-09": 10, "01-16": 90}
    input_rows = [
        x for date, n in (mondays | tuesdays).items() for x in calls(f"{date} 09:00", n)
    ]
    result = run(
        "volume_anomalies", "call_date usual deviation score", raw_cdrs=input_rows
    )
    assert result == [(day("01-29"), 12, 2, 14)]


def test_queue_stats_validation_reports_each_violated_rule(run):
    overrides_by_rule = {
        "negative_measure": {"average_talk_time": -1},
        "null_measure": {"calls_handled": None},
        "outcomes_exceed_offered": {"calls_handled": 9},
        "rate_mismatch": {"abandoned_rate": 20.0},
        "reversed_range": {"last": "01-01"},
        "talk_exceeds_handle": {"average_talk_time": 61},
    }
    reports = [
        make_queue_report(queue_id, "english", "01-02", **VALID_REPORT | overrides)
        for queue_id, overrides in (overrides_by_rule | {"sound": {}}).items()
    ]
    result = run("queue_stats_violations", "queue_id rule", raw_queue_stats=reports)
    assert result == [(rule, rule) for rule in overrides_by_rule]


def test_offered_calls_are_reconciled_when_present_in_multiple_feeds(run):
    result = run(
        "queue_feed_reconciliation",
        "queue_id spread status",
        raw_queue_stats=[
            make_queue_report(x, "english", "01-01", calls_offered=10) for x in "abc"
        ],
        raw_queue_splits=[
            split("a", "english", "01-01 00:00", 6),
            split("a", "english", "01-01 08:00", 4),
            split("b", "english", "01-01 00:00", 11),
            split("b", "english", "01-01 09:00", 7, "hour"),
        ],
    )
    assert result == [("a", 0, "agree"), ("b", 4, "differ"), ("c", None, "unchecked")]


def test_overlapping_ranges_are_each_reconciled_against_daily_totals(run):
    offered = {
        ("01-01", "01-01"): 1,
        ("01-02", "01-02"): 2,
        ("01-03", "01-03"): 4,
        ("01-01", "01-02"): 3,
        ("01-02", "01-03"): 7,
        ("01-03", "01-05"): 4,
    }
    reports = [
        make_queue_report("en", "english", *dates, calls_offered=n, abandoned_calls=0)
        for dates, n in offered.items()
    ]
    columns = "date_start days_missing daily_offered status"
    assert run("multi_day_stats_check", columns, raw_queue_stats=reports) == [
        (day("01-01"), 0, 3, "agree"),
        (day("01-02"), 0, 6, "differ"),
        (day("01-03"), 2, 4, "incomplete"),
    ]


def test_labels_are_audited_against_queue_directory(run):
    descriptions = {"en": "English", "fr": "English", "old": "French"}
    result = run(
        "queue_label_audit",
        "queue_id finding total_volume",
        queue_config=[
            {"queue_id": x, "description": text} for x, text in descriptions.items()
        ],
        raw_queue_splits=[
            split("old", "french", "01-01 00:00", 5, x) for x in ("day", "hour")
        ],
    )
    assert result == [
        ("ai1", "not_in_directory", 0),
        ("ai2", "not_in_directory", 0),
        ("en", "agrees", 0),
        ("fr", "label_differs", 0),
        ("old", "untracked", 5),
    ]


def test_load_preview_reports_cdr_diff_and_kpi_restatement(run):
    existing = [
        make_call(x, "01-02 09:00") for x in ("same", "longer", "gone", "gone too")
    ]
    incoming = [
        make_api_record(x, "01-02T09:00", caller_name=None, user=None)
        for x in ("same", "moved")
    ]
    incoming += [
        make_api_record(
            "longer", "01-02T09:00", caller_name=None, user=None, duration=9
        )
    ]
    tables = {
        "raw_cdrs": [*existing, make_call("moved", "01-01 09:00")],
        "cdr_pages": [
            make_cdr_page(1, "01-02", incoming),
            make_cdr_page(2, "01-03", [make_api_record("new", "01-03T09:00")]),
        ],
    }
    assert run("cdr_reload_diff", "cdr_id change changed_columns", **tables) == [
        ("gone", "removed", None),
        ("gone too", "removed", None),
        ("longer", "changed", "duration"),
        ("moved", "changed", "start_time"),
        ("new", "added", None),
    ]
    columns = "call_date old_incoming new_incoming new_abandoned change_pct"
    assert run("kpi_restatement", columns, **tables) == [
        (day("01-01"), 1, 0, 0, -100),
        (day("01-02"), 4, 3, 2, -25),
    ]
