"""Test the daily job, backfills and failure recovery."""

from datetime import timedelta

import pytest

from ringledger.plans import backfill, queries
from ringledger.schemas import (
    FACT_TABLES,
    RAW_CDRS,
    STORED_TABLES,
    TRUST_STATE,
    VALIDATION_DAYS,
)
from ringledger.warehouse import Warehouse
from tests.builders import (
    NOW,
    day,
    export_tables,
    make_cdr_page,
    make_api_record,
    make_queue_response,
    make_warehouse,
)
from tests.compare import ALL_TABLES, connect, to_dicts, rows, run_plain_sql

APPROVED = [{"id": 1, "state": "approved"}]

# Three synthetic dates: one with a queue overcount, one with an incomplete fetch, and a clean one.
LANDED_TABLES = {
    "trust_state": APPROVED,
    "cdr_pages": [
        make_cdr_page(1, "02-27", [make_api_record("a", "02-27T09:00")]),
        make_cdr_page(
            2, "02-28", {"result": [make_api_record("b", "02-28T09:00")], "more": True}
        ),
        make_cdr_page(
            3,
            "02-29",
            [
                make_api_record("c", "02-29T09:00"),
                make_api_record("d", "02-29T10:00", duration=5),
            ],
        ),
    ],
    "split_responses": [
        make_queue_response(n, "en", f"02-{n}", [{"volume": 2}]) for n in (27, 28, 29)
    ],
    "stats_responses": [
        make_queue_response(1, "en", "02-28", {"average_talk_time": 60}),
        make_queue_response(2, "en", "02-29", {"average_talk_time": 90}),
        make_queue_response(3, "fr", "02-29", None),
    ],
}


class SimulatedInterruption(Exception):
    pass


def read_stored_tables(warehouse: Warehouse) -> dict:
    return {table.name: rows(warehouse.read(table)) for table in STORED_TABLES}


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory) -> dict:
    warehouse = make_warehouse(
        spark, tmp_path_factory.mktemp("backfill"), **LANDED_TABLES
    )
    outcomes_df = backfill.backfill(warehouse)
    assert rows(
        outcomes_df, "call_date", "outcome", "queue_offered_total", "drift_status"
    ) == [
        (day("02-27"), "loaded", 2, "failed"),
        (day("02-28"), "fetch_failed", None, None),
        (day("02-29"), "loaded", 2, "clean"),
    ]
    assert all(warehouse.read(table, [day("02-28")]).isEmpty() for table in FACT_TABLES)
    assert rows(warehouse.read(TRUST_STATE), "state") == [("blocked",)]
    return read_stored_tables(warehouse)


def test_daily_job_defaults_to_yesterday_and_is_idempotent(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, **LANDED_TABLES)
    first_run = rows(backfill.run_daily(warehouse))
    stored = read_stored_tables(warehouse)
    kpis = (2, 1, 0, 2, 0, 0, 50.0, 100.0, 0.0, 0.0, 1.5, 0.0, 0.0, 2, 0.0)
    validation_result = (True, 0.0, "clean", None, None)
    assert first_run == [
        (NOW.date() - timedelta(days=1), "loaded", *kpis, *validation_result)
    ]
    assert (rows(backfill.run_daily(warehouse)), read_stored_tables(warehouse)) == (
        first_run,
        stored,
    )


@pytest.mark.parametrize(
    "target", ["02-28", "02-01"], ids=["broken fetch", "nothing landed"]
)
def test_incomplete_fetch_writes_nothing(spark, tmp_path, target):
    warehouse = make_warehouse(spark, tmp_path, **LANDED_TABLES)
    original_manifest = warehouse.snapshot().manifest
    ((_, outcome, *rest),) = rows(backfill.run_daily(warehouse, day(target)))
    assert (outcome, set(rest)) == ("fetch_failed", {None})
    assert warehouse.snapshot().manifest == original_manifest


def test_complete_fetch_without_calls_fails_validation(spark, tmp_path):
    folder = export_tables(
        tmp_path, cdr_pages=[make_cdr_page(1, "02-29", [])], trust_state=APPROVED
    )
    outcome_df = queries.daily_run(spark, folder)
    assert rows(
        outcome_df, "outcome", "kpi1_total_incoming", "final_decision", "trust"
    ) == [("loaded", None, "fail", "approved")]


@pytest.mark.parametrize(("target", "trust"), [("02-27", "blocked"), ("02-28", None)])
def test_daily_dry_run_reports_resulting_trust_state(spark, tmp_path, target, trust):
    outcome_df = queries.daily_run(
        spark, export_tables(tmp_path, **LANDED_TABLES), day(target)
    )
    assert rows(outcome_df, "trust") == [(trust,)]


@pytest.mark.parametrize(
    "last_step", [backfill.PLANNED, backfill.LOADED, backfill.VALIDATED]
)
def test_resume_completes_run_interrupted_between_steps(
    spark, tmp_path, uninterrupted, last_step
):
    def interrupt_after_step(step: str) -> None:
        if step == last_step:
            raise SimulatedInterruption

    warehouse = make_warehouse(spark, tmp_path, **LANDED_TABLES)
    with pytest.raises(SimulatedInterruption):
        backfill.backfill(warehouse, on_step=interrupt_after_step)
    assert warehouse.read(RAW_CDRS).isEmpty() == (last_step == backfill.PLANNED)
    assert warehouse.read(VALIDATION_DAYS).isEmpty() == (
        last_step != backfill.VALIDATED
    )
    restarted = Warehouse(spark, warehouse.root.path, clock=lambda: NOW)
    backfill.resume(restarted)
    assert read_stored_tables(restarted) == uninterrupted


def test_crash_between_table_writes_exposes_no_partial_data(
    spark, tmp_path, monkeypatch, uninterrupted
):
    def simulate_crash(*_):
        raise SimulatedInterruption

    warehouse = make_warehouse(spark, tmp_path, **LANDED_TABLES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(backfill.queue_load.QueueLoad, "run", simulate_crash)
        backfill.backfill(warehouse)
    assert (tmp_path / "warehouse" / "raw_cdrs").exists()
    assert all(warehouse.read(table).isEmpty() for table in FACT_TABLES)
    backfill.resume(warehouse)
    assert read_stored_tables(warehouse) == uninterrupted


def test_backfill_rejects_incomplete_or_reversed_date_range(spark, empty):
    for bounds in ([day("01-02")], [day("01-02"), day("01-01")]):
        with pytest.raises(ValueError, match="range"):
            backfill.backfill(Warehouse(spark, empty), *bounds)


def run_sql_backfill(folder: str, tmp_dir) -> tuple[str, dict]:
    """Backfill the fact tables in SQL; return the export path and each landed date's readiness."""
    is_ready = dict(
        rows(run_plain_sql(folder, "stream_fetch_progress"), "target_date", "ready")
    )
    with connect(folder) as connection:
        tables = {
            t.name: to_dicts(connection.table(t.name).to_arrow_table())
            for t in ALL_TABLES
        }
    for feed in ("stats_responses", "split_responses"):
        tables[feed] = [row for row in tables[feed] if is_ready.get(row["target_date"])]
    staging_dir = export_tables(tmp_dir / "accepted", **tables)
    merges = ("replace_cdr_day", "replace_queue_stats", "upsert_queue_splits")
    tables |= {
        t.name: to_dicts(run_plain_sql(staging_dir, merge))
        for t, merge in zip(FACT_TABLES, merges)
    }
    return export_tables(tmp_dir / "loaded", **tables), is_ready


def test_backfill_and_recovery_match_plain_sql(spark, folder, tmp_path):
    loaded_dir, is_ready = run_sql_backfill(folder, tmp_path)
    kpis, validations = (
        {row["call_date"]: row for row in to_dicts(run_plain_sql(loaded_dir, name))}
        for name in ("kpi_daily", "validate_days")
    )
    no_data = {
        "invariant_pass": False,
        "drift_status": "failed",
        "final_decision": "fail",
    }
    outcomes = to_dicts(queries.backfill_days(spark, folder))
    assert [row["call_date"] for row in outcomes] == sorted(is_ready)
    for row in outcomes:
        date = row.pop("call_date")
        expected = {
            "outcome": "loaded",
            **kpis.get(date, {}),
            **validations.get(date, no_data),
        }
        expected = expected if is_ready[date] else {"outcome": "fetch_failed"}
        assert row == {name: expected.get(name) for name in row}

    control_totals = rows(queries.resume_backfill(spark, folder))
    control_columns = {
        "raw_cdrs": ("start_time", "duration"),
        "raw_queue_stats": ("date_start", "calls_offered"),
        "raw_queue_splits": ("interval_ts", "volume"),
    }
    with connect(loaded_dir) as connection:
        for name, (time_col, measure_col) in control_columns.items():
            agg_expr = (
                f"{time_col}::DATE, count(*), ifnull(sum({measure_col}), 0)::BIGINT"
            )
            expected_totals = (
                connection.table(name).aggregate(agg_expr).to_arrow_table()
            )
            assert [row[1:] for row in control_totals if row[0] == name] == rows(
                expected_totals
            )
        stored = connection.sql(
            "SELECT call_date, invariant_pass FROM validation_days"
        ).fetchall()
    validated = {
        d: validations.get(d, no_data)["invariant_pass"]
        for d in is_ready
        if is_ready[d]
    }
    pass_counts = sorted(
        (d, 1, int(bool(passed))) for d, passed in (dict(stored) | validated).items()
    )
    assert [
        row[1:] for row in control_totals if row[0] == "validation_days"
    ] == pass_counts
