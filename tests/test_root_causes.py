"""Tests for drift root cause analysis, using synthetic data with one injected fault per day."""

from collections import defaultdict

from ringledger.audits.causes import compute_gap_effects
from ringledger.audits.queries import drift_root_causes
from ringledger.sources.facts import Facts
from tests.builders import make_call, day, export_tables, make_queue_report, split
from tests.compare import to_dicts, rows, run_plain_sql
from tests.plans import assert_distributed


def make_calls_at(start: str, count: int) -> list[dict]:
    return [make_call(f"{start} {n}", start) for n in range(count)]


def test_each_injected_fault_is_top_ranked_cause(spark, tmp_path):
    calls = [
        c for n in (1, 2, 3, 4, 5, 6, 7, 9) for c in make_calls_at(f"01-0{n} 09:00", 10)
    ]
    folder = export_tables(
        tmp_path,
        raw_cdrs=calls + make_calls_at("01-02 18:00", 4),
        raw_queue_stats=[
            make_queue_report("fr", "french", "01-03", calls_offered=3),
            make_queue_report("en", "english", "01-07", calls_offered=10),
        ],
        raw_queue_splits=[
            *[split("en", "english", f"01-0{n}", 10) for n in (1, 2, 4, 6)],
            split("en", "english", "01-03", 7),
            split("ai1", "ai", "01-04", 2),
            split("en", "English", "01-05", 10),
            split("stranger", "english", "01-06", 5),
            split("en", "english", "01-07", 20),
            split("en", "english", "01-09", 16),
        ],
    )
    causes = drift_root_causes(spark, folder)
    assert_distributed(causes)
    assert rows(causes, "call_date", "gap", "cause", "slice_value", "pct_of_gap") == [
        (day("01-02"), 4, "after_hours", "16135550100", 100.0),
        (day("01-03"), 3, "volume_missing", "fr", 100.0),
        (day("01-04"), -2, "overflow_counted_twice", "1", 100.0),
        (day("01-05"), 10, "label_not_counted", "en", 100.0),
        (day("01-06"), -5, "queue_not_tracked", "stranger", 100.0),
        (day("01-07"), -10, "volume_inflated", "en", 100.0),
        (day("01-08"), 0, "no_data", None, None),
        (day("01-09"), -6, "records_missing", "1", 100.0),
    ]


def test_effects_sum_to_daily_gap(spark, folder):
    gaps = defaultdict(int)
    for date, effect in rows(
        compute_gap_effects(Facts.at(spark, folder)), "call_date", "effect"
    ):
        gaps[date] += effect
    for row in to_dicts(run_plain_sql(folder, "kpi_daily")):
        if row["call_date"]:
            assert (
                gaps[row["call_date"]]
                == row["kpi1_total_incoming"] - row["queue_offered_total"]
            )


def test_every_untrusted_day_has_explanation(spark, folder):
    statuses = rows(
        run_plain_sql(folder, "classify_drift"), "call_date", "drift_status"
    )
    statuses += rows(
        run_plain_sql(folder, "no_data_verdict"), "call_date", "drift_status"
    )
    causes = drift_root_causes(spark, folder).filter(
        "place = 1 AND explanation IS NOT NULL"
    )
    expected = [
        (date, status) for date, status in statuses if date and status != "clean"
    ]
    assert rows(causes, "call_date", "drift_status") == sorted(expected)


def test_reports_missing_hours_and_attributes_outage_to_all_centres(spark, tmp_path):
    centres = (1, 2, 3)
    hours = {"01-01": (9, 10, 12, 13), "01-02": (9, 10), "01-04": (9, 10, 12, 13)}
    start_times = [f"{date} {hour:02}:00" for date in hours for hour in hours[date]]
    folder = export_tables(
        tmp_path,
        tracked_numbers=[{"to_id": str(n), "centre_id": n} for n in centres],
        tracked_queues=[
            {"queue_id": str(n), "queue_label": "english", "centre_id": n}
            for n in centres
        ],
        raw_cdrs=[
            make_call(f"{start} {n}", start, to_id=str(n))
            for start in start_times
            for n in centres
        ],
        raw_queue_splits=[
            split(str(n), "english", f"01-0{x}", 4)
            for n in centres
            for x in range(1, 5)
        ],
    )
    assert rows(
        drift_root_causes(spark, folder), "call_date", "slice_by", "slice_value"
    ) == [
        (day("01-02"), "call_hour", "12:00 to 14:00"),
        (day("01-03"), "all_centres", None),
    ]
