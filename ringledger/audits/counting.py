"""Compare call counting models by how well they reconcile with the queue reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from ringledger.audits.records import find_duplicate_records
from ringledger.functions.numbers import or_zero
from ringledger.functions.rules import in_business_hours
from ringledger.kpis.verdicts import (
    CLEAN,
    FAILED,
    REVIEW_REQUIRED,
    compute_centre_verdicts,
    reconcile,
)
from ringledger.operators.joins import union_by_name
from ringledger.sources.facts import BY_CENTRE_DAY, Facts, centre_calls
from ringledger.traffic.callers import merge_legs

_MODEL_KEY = ["counting_model", "business_hours"]
_STATUS_COUNTS = {"n_clean": CLEAN, "n_review": REVIEW_REQUIRED, "n_failed": FAILED}


def compare_models(facts: Facts) -> DataFrame:
    """Reconcile each centre's daily calls under six counting models.

    Rows with a null ``centre_id`` hold the totals across all centres.
    """
    verdicts = compute_centre_verdicts(
        facts.centre_calls, facts.centre_splits, facts.tracked_numbers
    )
    daily_counts = verdicts.join(
        _compute_daily_counts(facts), list(BY_CENTRE_DAY), "left"
    )
    reconciled = reconcile(
        daily_counts.select("centre_id", "offered", inline(_build_counting_models()))
    )
    totals = reconciled.groupingSets(
        [["centre_id", *_MODEL_KEY], _MODEL_KEY], "centre_id", *_MODEL_KEY
    ).agg(
        F.sum("incoming").alias("incoming"),
        F.sum(F.abs(col("incoming") - col("offered"))).alias("abs_gap"),
        *[
            count_if(col("drift_status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        ],
    )
    min_gap = F.min("abs_gap").over(Window.partitionBy("centre_id"))
    return totals.withColumn("is_best", col("abs_gap") == min_gap)


def _compute_daily_counts(facts: Facts) -> DataFrame:
    """Count records, duplicates and merged calls per centre and day.

    Each count is a two-element array: all hours, then business hours only.
    """
    calls_by_kind = {
        "records": facts.centre_calls,
        "doubles": centre_calls(
            _find_duplicate_calls(facts.raw_cdrs), facts.tracked_numbers
        ),
        "merged": merge_legs(facts.centre_calls),
    }
    call_starts = [
        df.select("centre_id", "start_time", lit(kind).alias("kind"))
        for kind, df in calls_by_kind.items()
    ]

    def count_calls(kind: str) -> Column:
        is_kind = col("kind") == kind
        return array(count_if(is_kind), count_if(is_kind & in_business_hours())).alias(
            kind
        )

    call_date = col("start_time").cast("date").alias("call_date")
    return (
        union_by_name(*call_starts)
        .groupBy("centre_id", call_date)
        .agg(*map(count_calls, calls_by_kind))
    )


def _find_duplicate_calls(raw_cdrs: DataFrame) -> DataFrame:
    """Return each duplicate's phone number and start time, padded with the call table's columns."""
    return union_by_name(raw_cdrs.limit(0), find_duplicate_records(raw_cdrs))


def _build_counting_models() -> Column:
    def build_variants(business_hours_only: bool) -> list[Column]:
        n_records, n_duplicates, n_merged = (
            or_zero(col(kind)[int(business_hours_only)])
            for kind in ("records", "doubles", "merged")
        )
        models = {
            "one_per_record": n_records,
            "without_doubles": n_records - n_duplicates,
            "merged_legs": n_merged,
        }
        hours_flag = lit(business_hours_only).alias("business_hours")
        return [
            struct(
                lit(name).alias("counting_model"),
                hours_flag,
                incoming.alias("incoming"),
            )
            for name, incoming in models.items()
        ]

    return array(*build_variants(False), *build_variants(True))
