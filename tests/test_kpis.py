"""Test KPIs and validation results against hand-calculated values."""

import pytest

from ringledger.kpis import queries, verdicts
from ringledger.kpis.steps import kpi_for_date
from ringledger.plans.validation import validate
from ringledger.schemas import TRUST_STATE, VALIDATION_DAYS
from tests.builders import (
    NOW,
    make_call,
    day,
    export_tables,
    make_df_from_tuples,
    make_warehouse,
)
from tests.compare import rows
from tests.week import WEEK_TABLES

APPROVED = [{"id": 1, "state": "approved"}]


@pytest.fixture(scope="module")
def week(tmp_path_factory) -> str:
    calls = [*WEEK_TABLES["raw_cdrs"], make_call("undated", None, "01-01 09:00", 60)]
    return export_tables(
        tmp_path_factory.mktemp("week"), **WEEK_TABLES | {"raw_cdrs": calls}
    )


def collect_in_order(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_daily_report_is_sorted_by_date_with_nulls_last(spark, week):
    assert collect_in_order(queries.kpi_daily(spark, week)) == [
        (
            day("01-01"),
            4,
            1,
            2,
            1,
            1,
            2,
            25.0,
            25.0,
            25.0,
            50.0,
            2.5,
            1.5,
            0.75,
            4,
            0.0,
        ),
        (day("01-02"), 2, 0, 0, 2, 1, 0, 0.0, 100.0, 50.0, 0.0, 0.0, 0.0, 0.0, 3, 50.0),
        (day("01-07"), 1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 100.0),
        (None, 1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 100.0),
    ]


def test_weekday_averages_include_all_labels_and_start_on_sunday(spark, week):
    assert collect_in_order(queries.kpi9_dow_avg(spark, week)) == [
        (day("01-01"), "Sunday", 0, 5.0),
        (day("01-01"), "Monday", 1, 5.5),
        (day("01-01"), "Tuesday", 2, 3.0),
        (day("02-01"), "Monday", 1, 2.0),
    ]


def test_null_durations_are_counted_but_excluded_from_hourly_average(spark, week):
    assert collect_in_order(queries.kpi10_hourly_duration(spark, week)) == [
        (day("01-01"), 9, 2, 0.57),
        (day("01-02"), 8, 2, 0.0),
        (None, None, 1, 1.0),
    ]


def test_kpi_for_date_filters_to_requested_dates(spark, week):
    result_df = kpi_for_date(spark, week, [day("01-02"), day("01-08")])
    assert rows(result_df, "call_date", "kpi1_total_incoming") == [(day("01-02"), 2)]


def test_drift_threshold_is_strict_and_any_overcount_fails(spark):
    kpis_df = make_df_from_tuples(
        spark,
        "kpi1_total_incoming bigint, kpi2_dropped_cdr bigint, kpi3_english bigint, "
        "kpi4_french bigint, kpi5_ai bigint, reconciliation_drift_pct double",
        [
            (0, 0, 0, 0, 0, None),
            (2, 3, 1, 1, 1, 50.0),
            (49, 0, 48, 0, 0, 2.04),
            (50, 0, 49, 0, 0, 2.0),
            (1000, 0, 1000, 0, 1, 0.1),
        ],
    )
    both_violations = (
        "queue_sum(1+1+1=3) > total_incoming(2); dropped(3) > total_incoming(2)"
    )
    validated_df = verdicts.validate_kpis(kpis_df)
    assert rows(
        validated_df, "kpi1_total_incoming", "drift_pct", "drift_status", "evidence"
    ) == [
        (0, 0.0, "clean", None),
        (2, 50.0, "failed", both_violations),
        (49, 2.04, "review_required", None),
        (50, 2.0, "clean", None),
        (1000, 0.1, "failed", "queue_sum(1000+0+1=1001) > total_incoming(1000)"),
    ]
    assert ("review_required",) not in rows(
        verdicts.validate_kpis(kpis_df, 2.5), "drift_status"
    )


def test_validation_preserves_manually_entered_fields(spark, tmp_path):
    stale = {
        "drift_pct": 9.0,
        "evidence": "old",
        "tech_approver": "kim",
        "final_decision": "pass",
    }
    existing_rows = [
        {"call_date": day(text), **stale} for text in ("01-01", "01-08", "01-09")
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        **WEEK_TABLES,
        validation_days=existing_rows,
        trust_state=APPROVED,
    )
    overcount = "queue_sum(2+1+0=3) > total_incoming(2)"
    for _ in range(2):
        with warehouse.transaction("validate") as txn:
            assert validate(txn, [day(f"01-0{n}") for n in (1, 2, 7, 8)]) == 1
        stored_df = warehouse.read(VALIDATION_DAYS)
        assert rows(
            stored_df, "call_date", "invariant_pass", "drift_status", *stale
        ) == [
            (day("01-01"), True, "clean", 0.0, None, "kim", "pass"),
            (day("01-02"), False, "failed", 50.0, overcount, None, None),
            (day("01-07"), True, "review_required", 100.0, None, None, None),
            (day("01-08"), False, "failed", 9.0, "old", "kim", "fail"),
            (day("01-09"), None, None, 9.0, "old", "kim", "pass"),
        ]
    assert rows(warehouse.read(TRUST_STATE), "state", "updated_at") == [
        ("blocked", NOW)
    ]


def test_drift_and_missing_data_leave_trust_state_approved(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, **WEEK_TABLES, trust_state=APPROVED)
    with warehouse.transaction("validate") as txn:
        assert validate(txn, [day("01-07"), day("01-08")]) == 0
    assert rows(warehouse.read(TRUST_STATE), "state", "updated_at") == [
        ("approved", None)
    ]
