"""Shared column expressions for business rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    hour,
    lit,
    lower,
    when,
)

from ringledger import settings
from ringledger.functions.numbers import as_column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def is_answered() -> Column:
    return col("answer_time").isNotNull()


def is_abandoned() -> Column:
    """Check for an unanswered, zero-duration call. Never null: a null duration gives false."""
    return ~is_answered() & col("duration").eqNullSafe(0)


def is_known_caller() -> Column:
    """Check that the caller name is present and not withheld (exact match). Never null."""
    name = col("caller_name")
    return name.isNotNull() & ~name.isin(*settings.WITHHELD_NAMES)


def has_kpi_label() -> Column:
    """Check whether the stored queue label exactly matches one of the KPI labels."""
    return col("queue_label").isin(*settings.LABELS)


def in_business_hours(time: Column | str = "start_time") -> Column:
    """Check whether a timestamp falls within the business hours covered by queue reports."""
    return hour(time).between(settings.OPENING_HOUR, settings.CLOSING_HOUR - 1)


def batch_name(day: Column | str) -> Column:
    """Build the load batch name for a date."""
    return concat(lit(settings.BATCH_PREFIX), as_column(day).cast("string"))


def label_from_description(
    description: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = settings.LABEL_RULES,
) -> Column:
    """Return the label of the first rule with a keyword in the lower-cased description.

    Keywords match as substrings, so the default rules label "Main English" as ``ai``. KPIs take
    their labels from ``tracked_queues`` and aren't affected.
    """
    text = lower(description)
    matches = [
        when(any_of(map(text.contains, keywords)), label) for label, keywords in rules
    ]
    return coalesce(*matches, lit(settings.UNKNOWN_LABEL))
