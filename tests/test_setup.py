"""Tests for setting up a warehouse and its catalog database."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from ringledger.plans.queries import setup_warehouse
from ringledger.plans.setup import set_up, update_settings
from ringledger.registry import QUERIES
from ringledger.schemas import RAW_CDRS, STORED_TABLES, TRUST_STATE
from ringledger.warehouse import Warehouse
from ringledger.warehouse.catalog import VIEWS
from tests.builders import NOW, UNTRACKED, make_call, day, export_tables, make_df
from tests.compare import assert_results_equal, rows, run_plain_sql
from tests.plans import get_plan
from tests.week import WEEK_TABLES


def create_warehouse(spark, root, source: str) -> tuple[Warehouse, str]:
    warehouse = Warehouse(spark, root, clock=lambda: NOW)
    database = f"test_{uuid.uuid4().hex}"
    set_up(warehouse, Warehouse(spark, source).snapshot(), database)
    return warehouse, database


@pytest.fixture(scope="module")
def taken_over(spark, messy, tmp_path_factory) -> tuple[Warehouse, str]:
    return create_warehouse(spark, tmp_path_factory.mktemp("warehouse"), messy)


@pytest.mark.parametrize("table", STORED_TABLES, ids=lambda table: table.name)
def test_setup_imports_rows_unchanged(spark, messy, taken_over, table):
    catalog_df = spark.table(f"{taken_over[1]}.{table.name}")
    source_df = Warehouse(spark, messy).read(table)
    if table is TRUST_STATE:
        catalog_df = catalog_df.join(source_df, "id", "left_semi")
    assert_results_equal(catalog_df, source_df)


def test_sql_insert_cannot_bypass_key_validation(spark, taken_over):
    table_name = f"{taken_over[1]}.queue_config"
    original_rows = rows(spark.table(table_name))
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO {table_name} (queue_id) VALUES ('q'), (NULL)")
    assert rows(spark.table(table_name)) == original_rows


@pytest.mark.parametrize("view", VIEWS)
def test_views_match_reports(spark, messy, taken_over, view):
    report = QUERIES[view.removeprefix("v_")](spark, messy)
    assert_results_equal(spark.table(f"{taken_over[1]}.{view}"), report)


def test_view_date_filter_prunes_partitions_in_every_table(spark, taken_over):
    filtered_df = spark.sql(
        f"SELECT * FROM {taken_over[1]}.v_kpi_daily WHERE call_date = '2024-03-10'"
    )
    filters = [
        line
        for line in get_plan(filtered_df, "formatted").splitlines()
        if "PartitionF" in line
    ]
    assert len(filters) == 3
    assert all("= 2024-03-10" in line for line in filters)


def test_repeated_setup_is_noop(spark, empty, taken_over):
    warehouse, database = taken_over
    original_manifest = warehouse.snapshot().manifest
    set_up(warehouse, Warehouse(spark, empty).snapshot(), database)
    assert warehouse.snapshot().manifest == original_manifest


def test_initial_trust_state_is_blocked(spark, empty, tmp_path):
    warehouse, database = create_warehouse(spark, tmp_path, empty)
    assert rows(warehouse.read(TRUST_STATE)) == [(1, "blocked", None, None, None, NOW)]
    assert all(spark.table(f"{database}.{view}").isEmpty() for view in VIEWS)


def test_views_reflect_subsequent_commits(spark, tmp_path):
    calls = [*WEEK_TABLES["raw_cdrs"], make_call("undated", None)]
    source = export_tables(tmp_path / "export", raw_cdrs=calls)
    warehouse, database = create_warehouse(spark, tmp_path / "it's a warehouse", source)

    def get_incoming_counts() -> list[tuple]:
        return rows(
            spark.table(f"{database}.v_kpi_daily"), "call_date", "kpi1_total_incoming"
        )

    assert get_incoming_counts() == [
        (None, 1),
        (day("01-01"), 4),
        (day("01-02"), 2),
        (day("01-07"), 1),
    ]
    new_calls = [
        make_call("x", "01-01"),
        make_call("y", "01-03"),
        make_call("z", "01-03", to_id=UNTRACKED),
    ]
    with warehouse.transaction("test") as txn:
        partition_dates = [None, day("01-01"), day("01-02"), day("01-03")]
        txn.replace(RAW_CDRS, make_df(spark, RAW_CDRS, new_calls), partition_dates)
    assert get_incoming_counts() == [
        (day("01-01"), 1),
        (day("01-03"), 1),
        (day("01-07"), 1),
    ]
    settings = export_tables(
        tmp_path / "new", tracked_numbers=[{"to_id": UNTRACKED, "centre_id": 1}]
    )
    update_settings(warehouse, Warehouse(spark, settings).snapshot())
    assert get_incoming_counts() == [(day("01-03"), 1)]


def test_setup_dry_run_reports_row_counts_for_all_tables_and_views(spark, sample):
    source = Warehouse(spark, sample)
    tables = [
        (table.name, "table", source.read(table).count()) for table in STORED_TABLES
    ]
    views = [
        (view, "view", run_plain_sql(sample, view.removeprefix("v_")).num_rows)
        for view in VIEWS
    ]
    assert rows(setup_warehouse(spark, sample)) == sorted(tables + views)
