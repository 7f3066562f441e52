"""Tests for trust blocking, daily sign-off and trust release. Approver names are fictional."""

from datetime import timedelta
from itertools import count

import pytest

from ringledger.plans import queries, trust
from ringledger.plans.validation import validate
from ringledger.schemas import LEDGER_REVISIONS, TRUST_STATE, VALIDATION_DAYS
from tests.builders import (
    NOW,
    at,
    make_call,
    day,
    export_tables,
    make_df,
    split,
    make_warehouse,
)
from tests.compare import assert_results_equal, to_dicts, rows, run_plain_sql

BLOCKED = {"id": 1, "state": "blocked", "approved_week": "2023-W52"}
FIRST_WEEK = [day(f"01-0{n}") for n in range(1, 8)]
SIGNOFFS = {"tech_signoff_at": at("01-09 10:00"), "ops_signoff_at": at("01-10 11:00")}
SIGNED_OFF_DAYS = [
    {"call_date": date, "invariant_pass": True, **SIGNOFFS} for date in FIRST_WEEK
]
LATER_FAILURE = {"call_date": day("01-09"), "invariant_pass": False}


def test_trust_is_blocked_by_any_overcounted_day(spark, folder):
    state_df = queries.update_trust_state(spark, folder)
    assert_results_equal(
        state_df.drop("updated_at", "n_blocking_days"),
        run_plain_sql(folder, "block_trust_state"),
    )
    daily_checks = to_dicts(run_plain_sql(folder, "check_queue_sum"))
    n_blocking_days = sum(row["queue_sum_exceeds"] for row in daily_checks)
    assert set(rows(state_df, "n_blocking_days")) == {(n_blocking_days,)}


@pytest.mark.parametrize(
    ("ledger", "expected"),
    [
        (SIGNED_OFF_DAYS, ("signed_off", "approved", "2024-W01")),
        (SIGNED_OFF_DAYS[1:], ("incomplete", "blocked", "2023-W52")),
        (
            [SIGNED_OFF_DAYS[0] | {"ops_signoff_at": None}, *SIGNED_OFF_DAYS[1:]],
            ("awaiting_signoff", "blocked", "2023-W52"),
        ),
        (
            [SIGNED_OFF_DAYS[0] | {"final_decision": "fail"}, *SIGNED_OFF_DAYS[1:]],
            ("rejected", "blocked", "2023-W52"),
        ),
        ([*SIGNED_OFF_DAYS, LATER_FAILURE], ("signed_off", "blocked", "2023-W52")),
        (
            [*SIGNED_OFF_DAYS, LATER_FAILURE | SIGNOFFS],
            ("signed_off", "blocked", "2023-W52"),
        ),
        (
            [*SIGNED_OFF_DAYS, LATER_FAILURE | SIGNOFFS | {"final_decision": "pass"}],
            ("signed_off", "approved", "2024-W01"),
        ),
    ],
)
def test_trust_release_requires_fully_signed_off_week(
    spark, tmp_path, ledger, expected
):
    folder = export_tables(tmp_path, validation_days=ledger, trust_state=[BLOCKED])
    week_df = queries.release_trust_after_signoff(spark, folder).filter(
        "week = '2024-W01'"
    )
    assert rows(week_df, "decision", "trust", "approved_week") == [expected]


def test_already_approved_week_cannot_release_trust_again(spark, tmp_path):
    state_rows = [BLOCKED | {"approved_week": "2024-W01"}]
    folder = export_tables(
        tmp_path, validation_days=SIGNED_OFF_DAYS, trust_state=state_rows
    )
    assert rows(queries.release_trust_after_signoff(spark, folder), "trust") == [
        ("blocked",)
    ]


def test_signoff_by_both_approvers_releases_trust(spark, tmp_path):
    ledger = [{"call_date": date} for date in [*FIRST_WEEK, day("01-08")]]
    warehouse = make_warehouse(spark, tmp_path, validation_days=ledger)
    with warehouse.transaction("test") as txn:
        trust.sign_off(txn, FIRST_WEEK, "tech", "kim", explanation="checked")
        trust.sign_off(txn, FIRST_WEEK, "ops", "lee", decision="pass")
        trust.release_after_signoff(txn)
        with pytest.raises(LookupError, match="2024-02-01"):
            trust.sign_off(txn, [day("02-01")], "ops", "lee")
    signoff_columns = (
        "explanation",
        "tech_approver",
        "ops_approver",
        "ops_signoff_at",
        "final_decision",
    )
    assert set(rows(warehouse.read(VALIDATION_DAYS), *signoff_columns)) == {
        (None, None, None, None, None),
        ("checked", "kim", "lee", NOW, "pass"),
    }
    assert rows(warehouse.read(TRUST_STATE)) == [
        (1, "approved", None, "2024-W01", NOW, NOW)
    ]


def state_after_release(warehouse) -> str:
    with warehouse.transaction("release") as txn:
        trust.release_after_signoff(txn)
    return warehouse.read(TRUST_STATE).first().state


@pytest.mark.parametrize("failing", ["01-03", "01-09"])
def test_new_failure_blocks_trust_until_signed_off(spark, tmp_path, failing):
    tables = {
        "raw_cdrs": [make_call("a", failing)],
        "raw_queue_splits": [split("en", "ai", failing, 50)],
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        validation_days=SIGNED_OFF_DAYS,
        trust_state=[BLOCKED],
        **tables,
    )
    minutes = count()
    warehouse.clock = lambda: NOW + timedelta(minutes=next(minutes))
    with warehouse.transaction("validate") as txn:
        validate(txn, [day(failing)])
    assert state_after_release(warehouse) == "blocked"
    with warehouse.transaction("sign") as txn:
        for role in trust.ROLES:
            trust.sign_off(txn, [day(failing)], role, "kim")
    with warehouse.transaction("validate again") as txn:
        validate(txn, [day(failing)])
    assert state_after_release(warehouse) == "approved"


@pytest.mark.parametrize(
    ("judged", "expected"), [("01-08", "approved"), ("01-10", "blocked")]
)
def test_latest_revision_requires_signoff_after_validation(
    spark, tmp_path, judged, expected
):
    latest_revisions = [
        row | {"revision_id": 10 + n, "verdict_at": at(judged)}
        for n, row in enumerate(SIGNED_OFF_DAYS)
    ]
    revisions = [
        *latest_revisions,
        latest_revisions[0],
        {"revision_id": 1, "call_date": FIRST_WEEK[0]},
    ]
    warehouse = make_warehouse(spark, tmp_path, trust_state=[BLOCKED])
    with warehouse.transaction("revise") as txn:
        trust.apply_revisions(txn, make_df(spark, LEDGER_REVISIONS, revisions))
    assert state_after_release(warehouse) == expected
