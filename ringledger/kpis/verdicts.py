"""Daily data quality verdicts and the validation ledger that stores them.

Call records and queue reports are separate feeds from the same phone system. If queue volume
exceeds incoming calls, one feed is wrong and the day fails. A shortfall above the drift threshold
requires manual review. A day with no calls also fails, but is non-blocking for other days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from ringledger.functions.numbers import or_zero, rounded
from ringledger.functions.times import explode_date_range, week_start
from ringledger.kpis.daily import (
    DRIFT,
    DROPPED,
    INCOMING,
    VOLUMES,
    drift_pct,
    count_incoming_calls,
    sum_offered_calls,
    compute_overall_kpis,
)
from ringledger.operators.days import (
    build_date_spine,
    find_date_runs,
    create_dates_df,
    get_date_bounds,
)
from ringledger.runtime import materialize
from ringledger.settings import DRIFT_THRESHOLD_PCT
from ringledger.sources.facts import BY_CENTRE_DAY, Facts

CLEAN = "clean"
REVIEW_REQUIRED = "review_required"
FAILED = "failed"

# Message templates for the ledger's ``evidence`` column, one per invariant violation.
QUEUE_SUM_EVIDENCE = "queue_sum(%d+%d+%d=%d) > total_incoming(%d)"
DROPPED_EVIDENCE = "dropped(%d) > total_incoming(%d)"


def drift_status(
    is_failed: Column, drift: Column, threshold: float = DRIFT_THRESHOLD_PCT
) -> Column:
    """Return the status. Failures take precedence; drift must exceed the threshold for review."""
    return (
        when(is_failed, FAILED)
        .when(drift > threshold, REVIEW_REQUIRED)
        .otherwise(CLEAN)
    )


def validate_kpis(kpis: DataFrame, threshold: float = DRIFT_THRESHOLD_PCT) -> DataFrame:
    """Add the two invariant checks and the verdict to daily KPI rows."""
    volumes = [col(name) for name in VOLUMES.values()]
    queue_sum_exceeds = sum(volumes) > col(INCOMING)
    dropped_exceeds = col(DROPPED) > col(INCOMING)
    is_failed = queue_sum_exceeds | dropped_exceeds
    evidence = concat_ws(
        "; ",
        when(
            queue_sum_exceeds,
            format_string(QUEUE_SUM_EVIDENCE, *volumes, sum(volumes), INCOMING),
        ),
        when(dropped_exceeds, format_string(DROPPED_EVIDENCE, DROPPED, INCOMING)),
    )
    return kpis.withColumns(
        {
            "queue_sum_exceeds": queue_sum_exceeds,
            "dropped_exceeds": dropped_exceeds,
            "invariant_pass": ~is_failed,
            "drift_pct": or_zero(DRIFT),
            "drift_status": drift_status(is_failed, col(DRIFT), threshold),
            "evidence": when(is_failed, evidence),
        }
    )


def assign_daily_verdicts(
    dates: DataFrame, kpis: DataFrame, threshold: float = DRIFT_THRESHOLD_PCT
) -> DataFrame:
    """Return one verdict per ``call_date`` in ``dates``. ``has_data`` flags those in ``kpis``."""
    has_data = col("invariant_pass").isNotNull()
    return dates.join(validate_kpis(kpis, threshold), "call_date", "left").select(
        "call_date",
        col("invariant_pass").eqNullSafe(True).alias("invariant_pass"),
        "drift_pct",
        coalesce("drift_status", lit(FAILED)).alias("drift_status"),
        "evidence",
        when(~has_data, "fail").alias("final_decision"),
        has_data.alias("has_data"),
        col("invariant_pass").eqNullSafe(False).alias("blocks_trust"),
    )


def compute_verdicts(facts: Facts, threshold: float = DRIFT_THRESHOLD_PCT) -> DataFrame:
    """Compute verdicts for ``facts.days`` or, if unset, the full date range of stored calls."""
    if facts.days is None:
        dates = build_date_spine(facts.raw_cdrs, "start_time", "call_date")
    else:
        dates = create_dates_df(facts.tables.spark, facts.days, "call_date")
    return assign_daily_verdicts(dates, compute_overall_kpis(facts), threshold)


def merge_verdicts(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the ledger with verdicts upserted, preserving manual notes and sign-offs.

    Days with data overwrite drift and evidence, even with null. Days without data leave those
    columns unchanged and set the final decision instead.
    """
    new_verdict = col("fresh")
    update_conditions = {
        "invariant_pass": new_verdict.isNotNull(),
        "drift_status": new_verdict.isNotNull(),
        "drift_pct": new_verdict["has_data"],
        "evidence": new_verdict["has_data"],
        "final_decision": ~new_verdict["has_data"],
    }
    updates = {
        name: when(cond, new_verdict[name]).otherwise(col(name))
        for name, cond in update_conditions.items()
    }
    source_df = verdicts.select(
        "call_date", struct(*update_conditions, "has_data").alias("fresh")
    )
    return (
        ledger.join(source_df, "call_date", "full")
        .withColumns(updates)
        .select(*ledger.columns)
    )


def is_signed_off() -> Column:
    """Check whether a ledger row has both tech and ops sign-off."""
    return col("tech_signoff_at").isNotNull() & col("ops_signoff_at").isNotNull()


def summarise_weekly_signoffs(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count current verdicts by status, and completed, pending and outdated sign-offs, per week."""
    status = col("drift_status")
    merged = merge_verdicts(ledger.withColumn("signed_status", status), verdicts)
    return merged.groupBy(week_start("call_date").alias("week_start")).agg(
        count("*").alias("n_days"),
        count_if(status == CLEAN).alias("n_clean"),
        count_if(status == REVIEW_REQUIRED).alias("n_review"),
        count_if(status == FAILED).alias("n_failed"),
        count_if(is_signed_off()).alias("n_signed"),
        count_if(~is_signed_off() & ~status.eqNullSafe(CLEAN)).alias("n_waiting"),
        count_if(is_signed_off() & ~status.eqNullSafe(col("signed_status"))).alias(
            "n_outdated"
        ),
        F.max("drift_pct").alias("worst_drift_pct"),
    )


def reconcile(totals: DataFrame, threshold: float = DRIFT_THRESHOLD_PCT) -> DataFrame:
    """Compare each row's ``incoming`` and ``offered`` counts and add the verdict columns."""
    incoming = col("incoming")
    offered = col("offered")
    drift = rounded(drift_pct(incoming, offered))
    return totals.withColumns(
        {
            "drift_pct": drift,
            "drift_status": drift_status(
                (incoming == 0) | (offered > incoming), drift, threshold
            ),
            "blocks_trust": (incoming > 0) & (offered > incoming),
        }
    )


def compute_centre_verdicts(
    calls: DataFrame, splits: DataFrame, tracked_numbers: DataFrame
) -> DataFrame:
    """Compute a verdict for every centre on every date from the first call to the last."""
    incoming = materialize(count_incoming_calls(calls))
    centres = tracked_numbers.select("centre_id").distinct()
    date_spine = centres.withColumn(
        "call_date", explode_date_range(*get_date_bounds(incoming, "call_date"))
    )
    totals = (
        date_spine.join(incoming, list(BY_CENTRE_DAY), "left")
        .join(sum_offered_calls(splits), list(BY_CENTRE_DAY), "left")
        .fillna(0, ["incoming", "offered"])
    )
    return reconcile(totals)


def find_untrusted_streaks(verdicts: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive dates on which a centre's verdict isn't clean."""
    final_date = F.max("call_date").over(Window.partitionBy("centre_id"))
    return find_date_runs(
        verdicts.withColumn("final_date", final_date).filter(
            col("drift_status") != CLEAN
        ),
        ["centre_id"],
        "call_date",
        count_if(col("incoming") == 0).alias("n_no_data"),
        count_if("blocks_trust").alias("n_blocking"),
        count_if(col("drift_status") == REVIEW_REQUIRED).alias("n_review"),
        F.max("drift_pct").alias("worst_drift_pct"),
        bool_or(col("call_date") == col("final_date")).alias("still_open"),
    )
