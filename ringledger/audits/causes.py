"""Root cause analysis for days that do not reconcile cleanly.

A day's gap is its incoming calls minus the calls that its queues report. The gap is decomposed
into signed effects that sum to it exactly, each with a cause and dimension values. Causes are then
ranked by their contribution in the direction of the gap, and each is attributed to the centre,
phone number, hour, label or queue where it is concentrated. Missing or surplus records cannot be
tied directly to an hour or number, so each hour and number is compared with its baseline share of
its centre's calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    rint,
    row_number,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ringledger.functions.numbers import or_zero, percent, total
from ringledger.functions.rules import has_kpi_label, in_business_hours
from ringledger.functions.times import hour_of
from ringledger.kpis.verdicts import CLEAN, compute_verdicts
from ringledger.operators.joins import join_group_summary, union_by_name
from ringledger.runtime import materialize
from ringledger.settings import OVERFLOW_LABEL
from ringledger.sources.facts import BY_CENTRE_DAY, Facts
from ringledger.warehouse import Snapshot

# Explanation text for each cause. Each phrase follows a call count, as in "12 calls ...".
CAUSE_DESCRIPTIONS = {
    "after_hours": "came outside the hours that queue reports cover",
    "volume_missing": "are in the statistics of queues whose volume report is missing",
    "volume_inflated": "are in queue volumes but not in the same queues' statistics",
    "volume_short": "are in queue statistics but not in the same queues' volumes",
    "label_not_counted": "were offered to tracked queues under a label that no KPI counts",
    "queue_not_tracked": "were offered to queues that belong to no centre",
    "overflow_counted_twice": "overflowed and were also counted by the queue that they left",
    "records_missing": "were reported by queues but have no call record",
    "records_unreported": "have a call record but appear in no queue report",
}

# Dimensions to slice a cause by, from finest to coarsest.
DIMENSIONS = ("queue_id", "to_id", "centre_id", "call_hour", "queue_label")

# A cause is concentrated in a slice that accounts for at least this share of its calls.
CONCENTRATION_THRESHOLD = 0.5

# Hours, a number or centres with a baseline share above this are too broad to isolate a cause.
WIDESPREAD_THRESHOLD = 0.8

_DAY_CAUSE_KEY = ("call_date", "cause")


def _effect_struct(cause: Column | str, call_count: Column) -> Column:
    return struct(lit(cause).alias("cause"), call_count.cast("bigint").alias("effect"))


def _compute_queue_day_effects(facts: Facts) -> DataFrame:
    """Compute the effects and estimated true call count (``real_calls``) per queue and day."""
    queue_day_key = ["queue_id", "call_date"]
    volumes = facts.day_splits.groupBy(*queue_day_key).agg(
        F.sum("volume").alias("volume"),
        F.sum(when(has_kpi_label(), col("volume"))).alias("counted"),
    )
    # An empty statistics response is stored as zeros, so only positive counts are reliable.
    stats = facts.one_day_stats.filter("calls_offered > 0").select(
        *queue_day_key, "calls_offered"
    )
    queue_days = volumes.join(stats, queue_day_key, "full").join(
        facts.tracked_queues, "queue_id", "left"
    )
    volume = or_zero("volume")
    kpi_volume = or_zero("counted")
    real_calls = coalesce("calls_offered", volume)
    mismatch_cause = (
        when(isnull("volume"), "volume_missing")
        .when(volume > real_calls, "volume_inflated")
        .otherwise("volume_short")
    )
    effects = when(
        col("centre_id").isNotNull(),
        array(
            _effect_struct(mismatch_cause, real_calls - volume),
            _effect_struct("label_not_counted", volume - kpi_volume),
        ),
    ).otherwise(array(_effect_struct("queue_not_tracked", -kpi_volume)))
    return queue_days.withColumns({"effects": effects, "real_calls": real_calls})


def _compute_residuals(calls: DataFrame, queue_days: DataFrame) -> DataFrame:
    """Compute business-hour calls minus the queues' ``real_calls`` per centre and day."""
    overflow = when(col("queue_label") == OVERFLOW_LABEL, col("real_calls"))
    effect = col("effect")
    cause = (
        when(effect > 0, "records_unreported")
        .when(-effect == col("overflow"), "overflow_counted_twice")
        .otherwise("records_missing")
    )
    return (
        union_by_name(
            calls.filter(in_business_hours()),
            queue_days.filter(col("centre_id").isNotNull()),
        )
        .groupBy(*BY_CENTRE_DAY)
        .agg(
            (count("start_time") - total("real_calls")).alias("effect"),
            F.sum(overflow).alias("overflow"),
            total("real_calls").alias("reported"),
        )
        .select(*BY_CENTRE_DAY, cause.alias("cause"), effect, "reported")
    )


def compute_gap_effects(facts: Facts) -> DataFrame:
    """Decompose each gap into rows of ``call_date``, ``cause``, ``DIMENSIONS`` and ``effect``."""
    calls = facts.centre_calls
    queue_days = materialize(_compute_queue_day_effects(facts))
    after_hours = (
        calls.filter(~in_business_hours())
        .groupBy(*BY_CENTRE_DAY, "to_id", hour_of("start_time").alias("call_hour"))
        .agg(lit("after_hours").alias("cause"), count("*").alias("effect"))
    )
    queue_effects = queue_days.select(
        *BY_CENTRE_DAY, "queue_id", "queue_label", inline("effects")
    )
    return union_by_name(
        after_hours, queue_effects, _compute_residuals(calls, queue_days)
    ).filter("effect <> 0")


def find_root_causes(tables: Snapshot, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` causes for each non-clean day, each with a slice and an explanation."""
    facts = Facts(tables)
    verdicts = materialize(compute_verdicts(facts).filter(col("drift_status") != CLEAN))
    effects = materialize(
        compute_gap_effects(facts).join(verdicts, "call_date", "left_semi")
    )
    slices = union_by_name(
        _aggregate_effects_by_dimension(effects),
        _find_anomalous_slices(facts.centre_calls, effects),
    )
    n_centres = facts.tracked_numbers.select("centre_id").distinct().count()
    findings = _with_best_slice(_rank_top_causes(effects, top_n), slices, n_centres)
    return (
        verdicts.select("call_date", "drift_status")
        .join(findings, "call_date", "left")
        .fillna({"gap": 0, "place": 1, "cause": "no_data"})
        .withColumn("explanation", _format_explanation())
        .orderBy("call_date", "place")
    )


def _rank_top_causes(effects: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` contributors to each day's gap, with their rank in ``place``."""
    day_window = Window.partitionBy("call_date")
    return (
        effects.groupBy(*_DAY_CAUSE_KEY)
        .agg(
            F.sum("effect").alias("net"), count_distinct("centre_id").alias("n_centres")
        )
        .withColumn("gap", F.sum("net").over(day_window))
        .withColumn("direction", signum("gap").cast("int"))
        .withColumn("cause_calls", col("net") * col("direction"))
        .withColumn(
            "place", row_number().over(day_window.orderBy(desc("cause_calls"), "cause"))
        )
        .filter((col("cause_calls") > 0) & (col("place") <= top_n))
    )


def _aggregate_effects_by_dimension(effects: DataFrame) -> DataFrame:
    """Sum each cause's daily effect by each non-null dimension value."""
    dimension_values = array(*[col(name).cast("string") for name in DIMENSIONS])
    return (
        effects.select(
            *_DAY_CAUSE_KEY,
            "effect",
            posexplode(dimension_values).alias("breadth", "slice_value"),
        )
        .filter(col("slice_value").isNotNull())
        .groupBy(*_DAY_CAUSE_KEY, "breadth", "slice_value")
        .agg(F.sum("effect").alias("effect"))
    )


def _compare_to_baseline_shares(calls: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute ``expected`` and ``found`` record counts for each phone number and hour.

    The expected count is the slice's baseline share of the calls that the queues reported.
    """
    slice_key = ["breadth", "slice_value"]
    hour = format_string("%02d", F.hour("start_time"))
    dimension_indices = lit([DIMENSIONS.index("to_id"), DIMENSIONS.index("call_hour")])
    slice_cols = explode(
        map_from_arrays(dimension_indices, array("to_id", hour))
    ).alias(*slice_key)
    counts = calls.filter(in_business_hours()).select(*BY_CENTRE_DAY, slice_cols)
    counts = materialize(counts.groupBy(*BY_CENTRE_DAY, *slice_key).count())
    share = col("n") / F.sum("n").over(Window.partitionBy("centre_id", "breadth"))
    baseline = counts.groupBy("centre_id", *slice_key).agg(F.sum("count").alias("n"))
    return (
        effects.filter(col("cause").isin("records_missing", "records_unreported"))
        .join(baseline.withColumn("share", share), "centre_id")
        .join(counts, [*BY_CENTRE_DAY, *slice_key], "left")
        .groupBy(*_DAY_CAUSE_KEY, *slice_key)
        .agg(
            F.sum(col("share") * col("reported")).alias("expected"),
            total("count").alias("found"),
            F.sum("reported").alias("reported"),
        )
    )


def _find_anomalous_slices(calls: DataFrame, effects: DataFrame) -> DataFrame:
    """Find the phone numbers and hour range whose record counts are 50% or more off baseline."""
    effect = col("found") - col("expected")
    directional_effect = when(col("cause") == "records_missing", -effect).otherwise(
        effect
    )
    phone_number = when(col("breadth") == DIMENSIONS.index("to_id"), col("slice_value"))
    end_hour = F.max("slice_value").try_cast("bigint") + 1
    hour_range = format_string("%s:00 to %02d:00", F.min("slice_value"), end_hour)
    return (
        _compare_to_baseline_shares(calls, effects)
        .filter(directional_effect >= col("expected") / 2)
        .groupBy(*_DAY_CAUSE_KEY, "breadth", phone_number.alias("number"))
        .agg(
            hour_range.alias("hours"),
            rint(F.sum(effect)).cast("bigint").alias("effect"),
            try_divide(F.sum("expected"), F.max("reported")).alias("usual_share"),
        )
        .filter(col("usual_share") <= WIDESPREAD_THRESHOLD)
        .select(
            *_DAY_CAUSE_KEY,
            "breadth",
            coalesce("number", "hours").alias("slice_value"),
            "effect",
        )
    )


def _with_best_slice(causes: DataFrame, slices: DataFrame, n_centres: int) -> DataFrame:
    """Add the finest slice in which each cause is concentrated, falling back to its largest slice.

    A cause with no concentrated slice that affects nearly every centre is marked ``all_centres``.
    """
    slice_calls = col("effect") * col("direction")
    is_concentrated = slice_calls >= col("cause_calls") * CONCENTRATION_THRESHOLD
    sort_key = struct(
        when(is_concentrated, col("breadth")).otherwise(len(DIMENSIONS)),
        -slice_calls,
        "breadth",
        "slice_value",
    )
    is_widespread = ~is_concentrated & (
        col("n_centres") > max(1, WIDESPREAD_THRESHOLD * n_centres)
    )
    dimension = get(lit(list(DIMENSIONS)), "breadth")
    slice_struct = struct(
        when(is_widespread, "all_centres").otherwise(dimension).alias("slice_by"),
        when(~is_widespread, col("slice_value")).alias("slice_value"),
        when(is_widespread, col("cause_calls"))
        .otherwise(slice_calls)
        .alias("slice_calls"),
    )
    return (
        join_group_summary(slices, causes, _DAY_CAUSE_KEY)
        .groupBy("call_date", "gap", "place", "cause", "cause_calls", "n_centres")
        .agg(min_by(slice_struct, sort_key).alias("slice"))
        .withColumn("pct_of_gap", percent("cause_calls", F.abs("gap")))
        .select("*", "slice.*")
        .drop("slice")
    )


def _format_explanation() -> Column:
    descriptions = map_from_arrays(
        lit(list(CAUSE_DESCRIPTIONS)), lit(list(CAUSE_DESCRIPTIONS.values()))
    )
    slice_description = when(
        col("slice_by") == "all_centres", "all centres are affected"
    ).otherwise(
        format_string("%s %s accounts for %d", "slice_by", "slice_value", "slice_calls")
    )
    explanation = format_string(
        "%d calls %s, against a gap of %d; %s.",
        "cause_calls",
        try_element_at(descriptions, "cause"),
        F.abs("gap"),
        slice_description,
    )
    return when(isnull("cause_calls"), "Neither feed counts a call.").otherwise(
        explanation
    )
