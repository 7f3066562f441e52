"""Repair historical data flagged by the audits, back up the originals and revalidate all dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, count_if, explode, lit

from ringledger.audits.records import (
    find_number_format_variants,
    find_duplicate_records,
)
from ringledger.functions.rules import matching_condition_names
from ringledger.functions.times import date_of
from ringledger.kpis.daily import INCOMING, compute_overall_kpis
from ringledger.kpis.verdicts import FAILED, validate_kpis
from ringledger.operators.days import build_date_spine, collect_distinct_dates
from ringledger.operators.joins import bloom_semi_join, join_dimension, union_by_name
from ringledger.plans.validation import validate
from ringledger.runtime import materialize, run_together
from ringledger.schemas import (
    FACT_TABLES,
    RAW_CDRS,
    TRACKED_NUMBERS,
    TRACKED_QUEUES,
    Table,
)
from ringledger.sources.facts import Facts
from ringledger.warehouse import Snapshot, Transaction, Warehouse

RESPELLED, REMOVED, RELABELLED = REASONS = ("respelled", "removed", "relabelled")

# The original version of each updated or deleted row, stored once per repair reason.
BACKUP_TABLES = {
    table: Table(
        f"original_{table.name}",
        f"{table.ddl}, reason string, repaired_at timestamp_ntz",
        dated_by=table.dated_by,
        audit_time="repaired_at",
    )
    for table in FACT_TABLES
}


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Normalize tracked phone numbers, remove exact duplicates and correct tracked queue labels.

    The tables, backups and new verdicts are committed atomically, and only dates with a repair
    are rewritten. Returns each validated date's repair counts and before/after metrics.
    """
    before = warehouse.snapshot()
    with warehouse.transaction("repair") as txn:
        relabel_tasks = [
            partial(_relabel, txn, table)
            for table in FACT_TABLES
            if table is not RAW_CDRS
        ]
        repairs = run_together(txn.spark, partial(_repair_calls, txn), *relabel_tasks)
        counts = [
            count_if(col("reason") == reason).alias(f"n_{reason}") for reason in REASONS
        ]
        counts = materialize(union_by_name(*repairs).groupBy("call_date").agg(*counts))
        validate(txn)
    after = warehouse.snapshot()
    return (
        build_date_spine(after.read(RAW_CDRS), "start_time", "call_date")
        .join(counts, "call_date", "left")
        .fillna(0)
        .join(_compute_daily_metrics(before, "old"), "call_date", "left")
        .join(_compute_daily_metrics(after, "new"), "call_date", "left")
        .fillna(FAILED)
        .select(
            *counts.columns,
            *[
                f"{prefix}_{name}"
                for name in ("incoming", "offered", "status")
                for prefix in ("old", "new")
            ],
        )
    )


def _compute_daily_metrics(snapshot: Snapshot, prefix: str) -> DataFrame:
    metrics = {
        "incoming": INCOMING,
        "offered": "queue_offered_total",
        "status": "drift_status",
    }
    metric_cols = [
        col(column).alias(f"{prefix}_{name}") for name, column in metrics.items()
    ]
    return validate_kpis(compute_overall_kpis(Facts(snapshot))).select(
        "call_date", *metric_cols
    )


def _repair_calls(changes: Transaction) -> DataFrame:
    number_variants = find_number_format_variants(
        changes.read(RAW_CDRS), changes.read(TRACKED_NUMBERS)
    )
    number_variants = changes.stage(number_variants.select("to_id", "tracked_as"))
    calls = join_dimension(changes.read(RAW_CDRS), number_variants, "to_id", "left")
    corrections = {"to_id": coalesce("tracked_as", "to_id")}
    duplicates = find_duplicate_records(calls.withColumns(corrections)).filter(
        "identical"
    )
    duplicates = changes.stage(duplicates.select("cdr_id", "identical"))
    is_variant = col("tracked_as").isNotNull()
    invalid_rows = union_by_name(
        calls.filter(is_variant),
        bloom_semi_join(calls.filter(~is_variant), duplicates, "cdr_id"),
    )
    reasons = matching_condition_names(
        {RESPELLED: is_variant, REMOVED: col("identical")}
    )
    invalid_rows = invalid_rows.join(duplicates, "cdr_id", "left").withColumn(
        "reasons", reasons
    )
    return _apply_corrections(changes, RAW_CDRS, invalid_rows, corrections)


def _relabel(changes: Transaction, table: Table) -> DataFrame:
    expected_labels = changes.read(TRACKED_QUEUES).select(
        "queue_id", col("queue_label").alias("right")
    )
    rows = join_dimension(changes.read(table), expected_labels, "queue_id")
    invalid_rows = rows.filter(~col("queue_label").eqNullSafe(col("right")))
    invalid_rows = invalid_rows.withColumn("reasons", lit([RELABELLED]))
    return _apply_corrections(
        changes, table, invalid_rows, {"queue_label": col("right")}
    )


def _apply_corrections(
    changes: Transaction,
    table: Table,
    invalid_rows: DataFrame,
    corrections: dict[str, Column],
) -> DataFrame:
    """Update or delete rows based on ``reasons``, and return each repair's date and ``reason``."""
    invalid_rows = changes.stage(invalid_rows)
    backup_rows = invalid_rows.withColumn("reason", explode("reasons"))
    if days := collect_distinct_dates(invalid_rows, table.dated_by):
        valid_rows = changes.read(table, days).join(
            invalid_rows, list(table.key), "left_anti"
        )
        corrected_rows = invalid_rows.filter(
            ~array_contains("reasons", REMOVED)
        ).withColumns(corrections)
        changes.replace(table, union_by_name(valid_rows, corrected_rows), days)
        changes.append(BACKUP_TABLES[table], backup_rows)
    return backup_rows.select(date_of(table.dated_by).alias("call_date"), "reason")
