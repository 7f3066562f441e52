"""Dry-run previews of what loading the landed call pages would change. Nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, lit, struct, when

from ringledger.functions.numbers import percent
from ringledger.functions.rules import is_abandoned, matching_condition_names
from ringledger.functions.times import date_of
from ringledger.operators.joins import union_by_name
from ringledger.plans.call_load import (
    get_pending_records,
    build_call_rows,
    with_replaced_flag,
)
from ringledger.runtime import get_session_time
from ringledger.sources.cdr_pages import CALL_COLUMNS
from ringledger.sources.facts import BY_CENTRE_DAY


def preview_load(raw_cdrs: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the stored calls with a ``replaced`` flag, and the calls that the load would write."""
    records, loaded = get_pending_records(pages)
    now = get_session_time(pages.sparkSession)
    return with_replaced_flag(raw_cdrs, records, loaded), build_call_rows(
        records, loaded, now
    )


def find_changed_calls(raw_cdrs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the calls that the load would add, remove or change, ignoring audit columns."""
    stored, incoming = preview_load(raw_cdrs, pages)
    compared_columns = CALL_COLUMNS[1:]
    before = stored.filter("replaced").select(
        "cdr_id", struct(*compared_columns).alias("old")
    )
    after = incoming.select("cdr_id", struct(*compared_columns).alias("new"))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in compared_columns}
    )
    return (
        before.join(after, "cdr_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "cdr_id",
            change_type.alias("change"),
            when(change_type == "changed", array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
            date_of(old["start_time"]).alias("old_date"),
            date_of(new["start_time"]).alias("new_date"),
        )
    )


def find_restated_counts(
    raw_cdrs: DataFrame, pages: DataFrame, tracked_numbers: DataFrame
) -> DataFrame:
    """Return the previously reported daily counts per centre that the load would restate."""
    stored, incoming = preview_load(raw_cdrs, pages)
    combined = union_by_name(
        stored.withColumns({"old": lit(True), "new": ~col("replaced")}),
        incoming.withColumns({"old": lit(False), "new": lit(True)}),
    )
    last_reported_date = raw_cdrs.select(date_of(F.max("start_time"))).scalar()
    in_old, in_new = col("old"), col("new")
    count_conditions = {
        "old_incoming": in_old,
        "new_incoming": in_new,
        "old_abandoned": in_old & is_abandoned(),
        "new_abandoned": in_new & is_abandoned(),
    }
    incoming_delta = col("new_incoming") - col("old_incoming")
    return (
        combined.groupBy("to_id", date_of("start_time").alias("call_date"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .filter(col("call_date") <= last_reported_date)
        .join(tracked_numbers, "to_id")
        .groupBy(*BY_CENTRE_DAY)
        .agg(*[F.sum(name).alias(name) for name in count_conditions])
        .filter((incoming_delta != 0) | (col("new_abandoned") != col("old_abandoned")))
        .withColumn("change_pct", percent(incoming_delta, "old_incoming"))
    )
