"""Speed-of-answer, peak concurrency and staffing metrics for call centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    lit,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from ringledger.functions.numbers import floor_div, percent, total
from ringledger.functions.rules import is_answered
from ringledger.functions.times import SECOND, hour_start, micros_between
from ringledger.operators.intervals import daily_peak_concurrency
from ringledger.operators.joins import join_group_summary
from ringledger.operators.quantiles import exact_quantiles
from ringledger.runtime import materialize
from ringledger.sources.facts import BY_CENTRE_DAY

# Service level target: this fraction of calls is answered within this many seconds.
TARGET_LEVEL = 0.8
TARGET_WAIT_SECONDS = 20


def speed_of_answer(calls: DataFrame) -> DataFrame:
    """Compute the service level over all calls and exact wait statistics per centre and day."""
    elapsed = micros_between("start_time", "answer_time")
    wait_counts = materialize(
        calls.groupBy(*BY_CENTRE_DAY, when(elapsed >= 0, elapsed).alias("wait")).count()
    )
    wait, count = col("wait"), col("count")
    totals = wait_counts.groupBy(*BY_CENTRE_DAY).agg(
        F.sum(count).alias("incoming"),
        total(when(wait.isNotNull(), count)).alias("n_waits"),
        total(when(wait <= TARGET_WAIT_SECONDS * SECOND, count)).alias("n_within_20s"),
        F.sum(wait.cast("double") * count).alias("waited"),
    )
    quantiles = exact_quantiles(
        wait_counts, BY_CENTRE_DAY, "wait", {"p50": 50, "p90": 90}, SECOND
    )
    return totals.join(quantiles, list(BY_CENTRE_DAY), "left").select(
        *BY_CENTRE_DAY,
        "incoming",
        "n_waits",
        "n_within_20s",
        percent("n_within_20s", "incoming").alias("service_level_pct"),
        (try_divide("waited", "n_waits") / SECOND).alias("avg_wait"),
        (col("p50") / SECOND).alias("median_wait"),
        (col("p90") / SECOND).alias("p90_wait"),
    )


def wait_survival_curves(calls: DataFrame, step_seconds: int = 10) -> DataFrame:
    """Estimate the percentage of callers still on hold after each wait-time bucket, per centre.

    Using only abandoned calls underestimates patience, since patient callers get answered.
    The Kaplan-Meier estimator treats all other calls as right-censored at their observed wait,
    which for a voicemail call ends when the message starts.

    The product is taken over exact wait times, first within each bucket and then across buckets,
    so no window partition holds all of a centre's calls. ``waited_seconds`` is the bucket's
    inclusive upper bound.
    """
    voicemail_micros = when(is_answered(), 0).otherwise(
        col("duration").cast("bigint") * SECOND
    )
    wait_micros = (
        micros_between("start_time", coalesce("answer_time", "end_time"))
        - voicemail_micros
    )
    bucket_index = floor_div(greatest(wait_micros, lit(1)) - 1, step_seconds * SECOND)
    bucket_end = (bucket_index + 1) * step_seconds
    bucket_key = ["centre_id", "waited_seconds"]
    centre_window = Window.partitionBy("centre_id")
    wait_counts = materialize(
        calls.filter(wait_micros >= 0)
        .groupBy(
            "centre_id", bucket_end.alias("waited_seconds"), wait_micros.alias("waited")
        )
        .agg(F.count("*").alias("n"), count_if("is_abandoned").alias("lost"))
    )
    n_at_risk = F.sum("n").over(centre_window.orderBy(desc("waited_seconds")))
    buckets = wait_counts.groupBy(*bucket_key).agg(F.sum("n").alias("n"))
    buckets = buckets.select(*bucket_key, n_at_risk.alias("n_waiting"))
    n_exited = F.sum("n").over(Window.partitionBy(*bucket_key).orderBy("waited")) - col(
        "n"
    )
    survival = product("holds_on").over(centre_window.orderBy("waited_seconds"))
    return (
        join_group_summary(wait_counts, buckets, bucket_key)
        .withColumn("holds_on", 1 - col("lost") / (col("n_waiting") - n_exited))
        .groupBy(*bucket_key, "n_waiting")
        .agg(F.sum("lost").alias("n_abandoned"), product("holds_on").alias("holds_on"))
        .select(
            *bucket_key,
            "n_waiting",
            "n_abandoned",
            (survival * 100).alias("pct_holding"),
        )
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Return the peak number of concurrent calls per centre and day, and when it first occurred."""
    peaks = daily_peak_concurrency(calls, ["centre_id"], "start_time", "end_time")
    return peaks.withColumnsRenamed({"day": "call_date", "peak": "peak_calls"})


def erlang_staffing(load: Column, handle_seconds: Column) -> Column:
    """Return a struct of the minimum ``agents`` and their service ``level``, using Erlang C.

    The search for an agent count that meets the target uses the Erlang B recurrence, which never
    overflows. The effect of its initial value decays quickly below the offered load, so starting
    ten standard deviations below the load gives full double precision in O(sqrt(load)) steps.
    """
    stddev = sqrt(load)
    lower_bound = greatest(floor(load - 10 * stddev), lit(1))
    candidates = sequence(lower_bound, ceil(load + 4 * stddev) + 4)

    def make_state(blocking_prob: Column, agents: Column, level: Column) -> Column:
        return struct(
            blocking_prob.alias("blocking"),
            agents.alias("agents"),
            level.alias("level"),
        )

    def add_agent(acc: Column, agents: Column) -> Column:
        overflow = load * acc["blocking"]
        blocking_prob = overflow / (agents + overflow)
        wait_prob = agents * blocking_prob / (agents - load * (1 - blocking_prob))
        level = 1 - wait_prob * exp(
            (load - agents) * TARGET_WAIT_SECONDS / handle_seconds
        )
        return when(acc["level"] >= TARGET_LEVEL, acc).otherwise(
            make_state(
                blocking_prob,
                agents.cast("int"),
                when(agents > load, level).otherwise(0.0),
            )
        )

    return aggregate(candidates, make_state(lit(1.0), lit(0), lit(0.0)), add_agent)


def hourly_staffing(calls: DataFrame) -> DataFrame:
    """Compute the agents required per centre and hour, using the centre's average handle time."""
    handled_duration = when(is_answered() & (col("duration") > 0), col("duration"))
    centre_window = Window.partitionBy("centre_id")
    handle_seconds = col("handle_seconds")
    load = col("load_erlangs")
    return (
        calls.groupBy("centre_id", hour_start("start_time").alias("hour_start"))
        .agg(
            F.count("*").alias("incoming"),
            F.sum(handled_duration).alias("seconds"),
            F.count(handled_duration).alias("n_handled"),
        )
        .withColumn(
            "handle_seconds",
            try_divide(
                F.sum("seconds").over(centre_window),
                F.sum("n_handled").over(centre_window),
            ),
        )
        .filter(handle_seconds.isNotNull())
        .withColumn("load_erlangs", col("incoming") * handle_seconds / 3600)
        .withColumn("staffing", erlang_staffing(load, handle_seconds))
        .select(
            "centre_id",
            "hour_start",
            "incoming",
            handle_seconds,
            load,
            "staffing.agents",
            col("staffing.level").alias("service_level"),
        )
    )
