"""Tests for incremental and full refreshes of the materialized KPI table."""

from ringledger.kpis.daily import centre_kpis
from ringledger.plans.backfill import load_feeds
from ringledger.plans.queries import refresh_kpi_table
from ringledger.plans.refresh import CENTRE_KPIS
from ringledger.plans.setup import update_settings
from ringledger.schemas import FACT_TABLES, SETTINGS_TABLES
from ringledger.sources.facts import Facts
from ringledger.warehouse import Warehouse
from tests.builders import (
    UNTRACKED,
    day,
    export_tables,
    make_cdr_page,
    make_api_record,
    make_warehouse,
)
from tests.compare import assert_results_equal, to_dicts, rows, run_plain_sql
from tests.week import WEEK_TABLES


def test_incremental_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    pages = [
        make_cdr_page(
            1,
            "01-09",
            [
                make_api_record("c8", "01-09T10:00"),
                make_api_record("late", "01-02T10:00"),
            ],
        )
    ]
    warehouse = make_warehouse(spark, tmp_path, **WEEK_TABLES, cdr_pages=pages)
    assert CENTRE_KPIS.refresh(warehouse) is None
    original_files = warehouse.read(CENTRE_KPIS.table, [day("01-01")]).inputFiles()
    with warehouse.transaction("test") as txn:
        load_feeds(txn)

    assert CENTRE_KPIS.refresh(warehouse) == {day("01-02"), day("01-07"), day("01-09")}
    stored = warehouse.read(CENTRE_KPIS.table)
    assert_results_equal(stored, centre_kpis(Facts(warehouse.snapshot())))
    assert (day("01-07"),) not in rows(stored, "call_date")
    assert (
        warehouse.read(CENTRE_KPIS.table, [day("01-01")]).inputFiles() == original_files
    )

    version = warehouse.history.newest_version()
    assert CENTRE_KPIS.refresh(warehouse) == set()
    assert warehouse.history.newest_version() == version


def test_settings_change_triggers_full_refresh(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, **WEEK_TABLES)
    CENTRE_KPIS.refresh(warehouse)
    settings = export_tables(
        tmp_path / "new", tracked_numbers=[{"to_id": UNTRACKED, "centre_id": 2}]
    )
    update_settings(warehouse, Warehouse(spark, settings).snapshot())
    assert CENTRE_KPIS.refresh(warehouse) is None
    assert rows(warehouse.read(CENTRE_KPIS.table), "centre_id", "call_date") == [
        (2, day("01-01"))
    ]


def test_refreshed_table_matches_full_recompute(spark, folder, tmp_path):
    tables = {
        t.name: to_dicts(Warehouse(spark, folder).read(t)) for t in SETTINGS_TABLES
    }
    merges = ("replace_cdr_day", "replace_queue_stats", "upsert_queue_splits")
    tables |= {
        t.name: to_dicts(run_plain_sql(folder, merge))
        for t, merge in zip(FACT_TABLES, merges)
    }
    expected = run_plain_sql(export_tables(tmp_path, **tables), "centre_kpi_daily")
    assert_results_equal(refresh_kpi_table(spark, folder), expected)
