"""Tests for the warehouse's write-audit-publish workflow."""

from pathlib import Path

import pytest

from ringledger.plans.setup import set_up
from ringledger.schemas import RAW_CDRS, RAW_QUEUE_SPLITS, TRUST_STATE, Table
from ringledger.warehouse import ConstraintViolation, Warehouse, store
from tests.builders import (
    NOW,
    make_call,
    day,
    make_df,
    split,
    make_df_from_tuples,
    make_warehouse,
)
from tests.compare import rows

CALLS = [
    make_call("a", "01-01 09:00"),
    make_call("b", "01-02 09:00"),
    make_call("c", None),
]


@pytest.fixture(params=["inherited", "owned"])
def warehouse(request, spark, tmp_path) -> Warehouse:
    """Return a warehouse backed by either the exported files or its own copy of the rows."""
    warehouse = make_warehouse(spark, tmp_path, raw_cdrs=CALLS)
    if request.param == "owned":
        with warehouse.transaction("copy") as txn:
            txn.replace(RAW_CDRS, txn.read(RAW_CDRS))
    return warehouse


def ids(source, days=None) -> str:
    return "".join(cdr_id for (cdr_id,) in rows(source.read(RAW_CDRS, days), "cdr_id"))


def replace_calls(txn, days, *calls: dict) -> None:
    txn.replace(RAW_CDRS, make_df(txn.spark, RAW_CDRS, list(calls)), days)


def test_replace_overwrites_or_clears_only_target_partitions(warehouse):
    old_snapshot = warehouse.snapshot()
    unchanged_files = warehouse.read(RAW_CDRS, [day("01-02")]).inputFiles()
    with warehouse.transaction("test") as txn:
        replace_calls(txn, [day("01-01"), None], make_call("x", "01-01 10:00"))
        assert (ids(txn), ids(warehouse)) == ("bx", "abc")
    assert (ids(warehouse), ids(old_snapshot)) == ("bx", "abc")
    assert (ids(warehouse, [day("01-01"), None]), ids(old_snapshot, [None])) == (
        "x",
        "c",
    )
    assert warehouse.read(RAW_CDRS, [day("01-02")]).inputFiles() == unchanged_files
    assert warehouse.snapshot().changed_days(RAW_CDRS, old_snapshot) == {
        day("01-01"),
        None,
    }


def test_failed_transaction_commits_nothing(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction("test") as txn:
        replace_calls(txn, [day("01-01")])
        raise ZeroDivisionError
    assert ids(warehouse) == "abc"


def test_rejects_rows_outside_replaced_partitions(warehouse):
    with pytest.raises(ValueError, match="outside"), warehouse.transaction(
        "test"
    ) as txn:
        replace_calls(txn, [day("01-01")], make_call("x", "01-02 10:00"))


@pytest.mark.parametrize(
    ("calls", "violation"),
    [
        (
            [make_call("x", "01-01 10:00"), make_call("x", "01-03 10:00")],
            "repeated_key",
        ),
        ([make_call("b", "01-05 10:00")], "repeated_key"),
        ([make_call(None, "01-01 10:00")], "null_key"),
    ],
)
def test_rejects_null_and_duplicate_keys(spark, warehouse, calls, violation):
    with pytest.raises(ConstraintViolation, match=violation):
        with warehouse.transaction("test") as txn:
            txn.insert(RAW_CDRS, make_df(spark, RAW_CDRS, calls))
    assert ids(warehouse) == "abc"


def test_rejects_null_trust_state(spark, tmp_path):
    with pytest.raises(ConstraintViolation, match="null_value"):
        with make_warehouse(spark, tmp_path).transaction("test") as txn:
            txn.insert(TRUST_STATE, make_df(spark, TRUST_STATE, [{"id": 2}]))


def test_insert_defaults_missing_columns_and_preserves_explicit_nulls(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    with warehouse.transaction("test") as txn:
        txn.insert(
            TRUST_STATE,
            make_df_from_tuples(spark, "counting_model string", [("legs",)]),
        )
        txn.insert(
            TRUST_STATE, make_df(spark, TRUST_STATE, [{"id": 2, "state": "approved"}])
        )
    assert rows(warehouse.read(TRUST_STATE)) == [
        (1, "blocked", "legs", None, None, NOW),
        (2, "approved", None, None, None, None),
    ]


def test_append_compacts_partition_only_above_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_DAY", 2)
    log_table = Table("log", "logged_on date, n int", dated_by="logged_on")
    warehouse = Warehouse(spark, tmp_path)
    file_sets = []
    for n in range(3):
        with warehouse.transaction("test") as txn:
            txn.append(
                log_table,
                make_df_from_tuples(spark, log_table.ddl, [(day("01-01"), n)]),
            )
        file_sets.append(set(warehouse.read(log_table).inputFiles()))
    assert file_sets[0] < file_sets[1]
    assert len(file_sets[2]) == 1
    assert rows(warehouse.read(log_table), "n") == [(0,), (1,), (2,)]


def test_concurrent_transactions_on_different_tables_both_commit(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, raw_cdrs=CALLS)
    splits_df = make_df(spark, RAW_QUEUE_SPLITS, [split("en", "english", "01-01", 1)])
    with warehouse.transaction("slow") as slow_txn:
        replace_calls(slow_txn, [day("01-01")])
        with warehouse.transaction("fast") as fast_txn:
            fast_txn.insert(RAW_QUEUE_SPLITS, splits_df)
    assert (ids(warehouse), warehouse.read(RAW_QUEUE_SPLITS).count()) == ("bc", 1)


def test_branch_and_base_are_isolated(warehouse):
    branch = warehouse.branch()
    with branch.transaction("test") as txn:
        replace_calls(txn, [day("01-01")])
    with warehouse.transaction("test") as txn:
        replace_calls(txn, [day("01-02")])
    assert (ids(branch), ids(warehouse)) == ("bc", "ac")


def test_reading_missing_table_raises_instead_of_returning_empty(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "mistyped")
    with pytest.raises(LookupError, match="raw_cdrs"):
        warehouse.read(RAW_CDRS)
    set_up(warehouse)
    assert ids(warehouse) == ""


def test_retired_folders_are_listed_but_not_deleted(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    for cdr_id, start in [("a", "01-01"), ("b", "01-02"), ("c", "01-01")]:
        with warehouse.transaction("test") as txn:
            replace_calls(txn, [day(start)], make_call(cdr_id, start))
    assert warehouse.history.retired_folders(keep_versions=2) == []
    (retired_folder,) = warehouse.history.retired_folders(keep_versions=1)
    assert Path(retired_folder).name == "day=2024-01-01"
    assert rows(spark.read.parquet(retired_folder), "cdr_id") == [("a",)]
