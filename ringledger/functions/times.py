"""Date and time helpers for wall-clock timestamps.

All table timestamps are ``timestamp_ntz``. Built-ins such as ``date_trunc``, ``date_format``
and ``unix_micros`` first convert these to the session time zone, which shifts values near a
daylight-saving transition. These helpers are independent of time zone and locale.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofweek,
    explode,
    get,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    unix_date,
)

from ringledger.functions.numbers import as_column

# Durations in microseconds, matching the timestamp precision of the tables.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def date_literal(day: date | None) -> Column:
    """Create a date literal. Unlike ``F.lit``, this supports sentinel dates such as year 1."""
    return lit(day and day.isoformat()).cast("date")


def time_literal(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, avoiding the time zone conversion in ``F.lit``."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    return as_column(time).cast("date")


def start_of_day(time: Column | str) -> Column:
    return date_of(time).cast("timestamp_ntz")


def at_hour(day: Column | str, hour: Column | int) -> Column:
    return start_of_day(day) + make_dt_interval(hours=lit(hour))


def hour_of(time: Column | str) -> Column:
    return F.hour(time).cast("bigint")


def hour_start(time: Column | str) -> Column:
    return at_hour(time, F.hour(time))


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_of(time), "week")


def month_start(time: Column | str) -> Column:
    return trunc(date_of(time), "month")


def weekday_number(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(date_of(time)) - 1).cast("bigint")


def weekday_name(time: Column | str) -> Column:
    return get(lit(list(WEEKDAY_NAMES)), weekday_number(time))


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if either is null."""
    return explode(sequence(date_of(start), date_of(end)))


def epoch_micros(time: Column | str) -> Column:
    """Return the exact microseconds since 1970-01-01 00:00, without time zone conversion."""
    # Casting an interval truncates to whole seconds, so multiply by a million first.
    micros_since_midnight = ((as_column(time) - start_of_day(time)) * SECOND).cast(
        "bigint"
    )
    return unix_date(date_of(time)).cast("bigint") * DAY + micros_since_midnight


def micros_between(start: Column | str, end: Column | str) -> Column:
    return epoch_micros(end) - epoch_micros(start)
