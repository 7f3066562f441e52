"""Streaming call metrics: hourly KPIs, abandonment alerts and daily reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.numbers import percent, rounded
from ringledger.functions.rules import is_answered
from ringledger.functions.times import hour_start
from ringledger.kpis.daily import count_incoming_calls, sum_offered_calls
from ringledger.kpis.verdicts import reconcile
from ringledger.operators.days import collect_distinct_dates
from ringledger.operators.joins import union_by_name
from ringledger.operators.merge import get_latest_per_key
from ringledger.schemas import (
    RAW_CDRS,
    RAW_QUEUE_SPLITS,
    TRACKED_NUMBERS,
    TRACKED_QUEUES,
    DerivedTable,
)
from ringledger.sources.facts import (
    BY_CENTRE_DAY,
    centre_calls,
    day_splits,
    with_centre,
)
from ringledger.streaming.batches import Inbox, running_totals
from ringledger.warehouse import Snapshot, Transaction

_BY_WINDOW = ["centre_id", "window_start", "window_end"]


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "pct_dropped": rounded(percent("abandoned", "incoming")),
            "avg_duration_min": rounded(try_divide("talk_seconds", "n_timed") / 60.0),
        }
    )


def _get_active_alerts(versions: DataFrame) -> DataFrame:
    """Return each window's latest version (highest call count) unless its alert rate is null."""
    return get_latest_per_key(versions, _BY_WINDOW, ["incoming"]).dropna(
        subset="pct_dropped"
    )


# Averages aren't additive, so the duration sum and count are stored as well.
HOURLY_KPIS = DerivedTable(
    "hourly_kpis",
    "centre_id bigint, hour_start timestamp_ntz, incoming bigint, abandoned bigint, "
    "answered bigint, pct_dropped double, avg_duration_min double, talk_seconds bigint, "
    "n_timed bigint",
    dated_by="hour_start",
    combine=running_totals(
        ["centre_id", "hour_start"],
        ["incoming", "abandoned", "answered", "talk_seconds", "n_timed"],
        _with_ratios,
    ),
)
_WINDOW = (
    "centre_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, incoming bigint, "
    "abandoned bigint"
)
SLIDING_HOURS = DerivedTable(
    "sliding_hours",
    _WINDOW,
    dated_by="window_start",
    combine=running_totals(_BY_WINDOW, ["incoming", "abandoned"]),
)
ABANDON_ALERTS = DerivedTable(
    "abandon_alerts",
    f"{_WINDOW}, pct_dropped double",
    dated_by="window_start",
    combine=_get_active_alerts,
)
CENTRE_LEDGER = DerivedTable(
    "centre_ledger",
    "centre_id bigint, call_date date, incoming bigint, offered bigint, drift_pct double, "
    "drift_status string, blocks_trust boolean",
    dated_by="call_date",
    combine=running_totals(BY_CENTRE_DAY, ["incoming", "offered"], reconcile),
)

# A one-hour window raises an alert when its abandoned call count and rate reach both thresholds.
ALERT_MIN_CALLS = 3
ALERT_MIN_PCT = 30


def read_call_stream(inbox: Inbox, *extra_columns: str) -> DataFrame:
    """Read the call stream, pruning columns here since a micro-batch can't push that down."""
    required_columns = ("to_id", "start_time", "answer_time", "duration")
    return inbox.arrivals(RAW_CDRS).select(*required_columns, *extra_columns)


def tracked_calls(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Map a batch's calls to centres using the tracked numbers in effect for that batch."""
    return centre_calls(batch, snapshot.read(TRACKED_NUMBERS))


def start_hourly_kpis(inbox: Inbox) -> StreamingQuery:
    """Start the stream that updates ``hourly_kpis``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        keys = ["centre_id", "hour_start"]
        talk_seconds = when(is_answered(), col("duration"))
        calls = tracked_calls(txn, batch).withColumn(
            "hour_start", hour_start("start_time")
        )
        counts = calls.groupBy(*keys).agg(
            count("*").alias("incoming"),
            count_if("is_abandoned").alias("abandoned"),
            count("answer_time").alias("answered"),
            F.sum(talk_seconds).alias("talk_seconds"),
            count(talk_seconds).alias("n_timed"),
        )
        txn.append(HOURLY_KPIS, counts)

    return inbox.start("hourly_kpis", read_call_stream(inbox), process_batch)


def start_abandon_alerts(
    inbox: Inbox, min_calls: int = ALERT_MIN_CALLS, min_pct: int = ALERT_MIN_PCT
) -> StreamingQuery:
    """Start the stream that updates ``abandon_alerts``. Later calls can raise or clear an alert."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        counts = txn.stage(
            tracked_calls(txn, batch)
            .withColumn("window", window("start_time", "60 minutes", "15 minutes"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .groupBy(*_BY_WINDOW)
            .agg(
                count("*").alias("incoming"),
                count_if("is_abandoned").alias("abandoned"),
            )
        )
        txn.append(SLIDING_HOURS, counts)
        totals = txn.read(SLIDING_HOURS, collect_distinct_dates(counts, "window_start"))
        abandoned = col("abandoned")
        is_alert = abandoned * 100 >= col("incoming") * min_pct
        versions = totals.join(counts, _BY_WINDOW, "left_semi").filter(
            abandoned >= min_calls
        )
        rate = when(is_alert, percent(abandoned, "incoming"))
        txn.append(ABANDON_ALERTS, versions.withColumn("pct_dropped", rate))

    return inbox.start("abandon_alerts", read_call_stream(inbox), process_batch)


def start_reconciliation(inbox: Inbox) -> StreamingQuery:
    """Start the query that updates ``centre_ledger`` from the call and queue volume streams.

    Both streams feed one query, so the ledger has a single writer. They are unioned rather than
    joined: each increments its own total, so either may lag the other by any amount.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        splits = with_centre(day_splits(batch), txn.read(TRACKED_QUEUES))
        counts = union_by_name(
            count_incoming_calls(tracked_calls(txn, batch)), sum_offered_calls(splits)
        )
        txn.append(CENTRE_LEDGER, counts)

    volumes = inbox.arrivals(RAW_QUEUE_SPLITS).drop("ingested_at")
    return inbox.start(
        "reconciliation", union_by_name(read_call_stream(inbox), volumes), process_batch
    )
