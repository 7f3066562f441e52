"""Predict a call's abandonment probability from its centre, hour and weekday.

The model is additive in log-odds: a baseline from the overall rate, plus one effect each for the
call's centre, hour and weekday. It is fitted from counts alone, in one pass over the calls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from ringledger.functions.numbers import or_zero, total
from ringledger.functions.rules import in_business_hours
from ringledger.functions.times import weekday_number
from ringledger.operators.joins import join_dimension
from ringledger.runtime import materialize

# Smoothing pseudo-count: each rate is computed as if it had this many extra calls at the base rate.
PRIOR_CALLS = 30

FACTORS = ("hour", "weekday", "centre_id")

_AFTER_HOURS_BUCKET = -1


def _with_factors(calls: DataFrame) -> DataFrame:
    """Add ``hour`` and ``weekday``. Non-business hours are similar and sparse, so share a bucket."""
    hour = when(in_business_hours(), F.hour("start_time")).otherwise(
        _AFTER_HOURS_BUCKET
    )
    return calls.withColumns({"hour": hour, "weekday": weekday_number("start_time")})


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def score(training: DataFrame, calls: DataFrame) -> DataFrame:
    """Add each call's abandonment ``probability``. An unseen centre, hour or weekday has no effect."""
    factor_counts = materialize(
        _with_factors(training)
        .groupingSets([[name] for name in FACTORS], *FACTORS)
        .agg(count("*").alias("n_calls"), count_if("is_abandoned").alias("n_lost"))
    )
    hourly_counts = factor_counts.filter(col("hour").isNotNull())
    base_rate = lit(
        hourly_counts.select((total("n_lost") + 1) / (total("n_calls") + 2)).first()[0]
    )
    smoothed_rate = (col("n_lost") + base_rate * PRIOR_CALLS) / (
        col("n_calls") + PRIOR_CALLS
    )
    effect = _log_odds(smoothed_rate) - _log_odds(base_rate)

    def get_effects(name: str) -> DataFrame:
        return factor_counts.filter(col(name).isNotNull()).select(
            name, effect.alias(f"{name}_effect")
        )

    # Hours and weekdays are always small enough to broadcast; the number of centres is unbounded.
    scored = (
        join_dimension(
            _with_factors(calls), get_effects("centre_id"), "centre_id", "left"
        )
        .join(broadcast(get_effects("hour")), "hour", "left")
        .join(broadcast(get_effects("weekday")), "weekday", "left")
    )
    log_odds = _log_odds(base_rate) + sum(or_zero(f"{name}_effect") for name in FACTORS)
    clipped_log_odds = least(greatest(log_odds, lit(-20.0)), lit(20.0))
    return scored.select(
        *calls.columns, (1 / (1 + exp(-clipped_log_odds))).alias("probability")
    )


def backtest(calls: DataFrame, cut_off: date) -> DataFrame:
    """Train on the calls before ``cut_off`` and score the calls on or after it."""
    is_training = col("call_date") < cut_off
    scored = score(calls.filter(is_training), calls.filter(~is_training))
    return scored.select("cdr_id", "centre_id", "is_abandoned", "probability")
