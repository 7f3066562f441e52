"""Gap-based sessionization of calls per known caller and centre, used to detect redials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.rules import is_answered, is_known_caller
from ringledger.functions.times import MINUTE
from ringledger.operators.intervals import merge_intervals
from ringledger.schemas import DerivedTable
from ringledger.streaming.batches import Inbox
from ringledger.streaming.boards import read_call_stream, tracked_calls
from ringledger.traffic.callers import CALLER
from ringledger.warehouse import Snapshot, Transaction

# A gap of at least this long between consecutive call starts begins a new session.
SESSION_GAP = 30 * MINUTE


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each caller's sessions less than ``SESSION_GAP`` apart, including across batches."""
    aggregations = dict.fromkeys(["n_calls", "n_answered", "n_abandoned"], F.sum)
    return merge_intervals(
        sessions, CALLER, "first_start", "last_start", SESSION_GAP - 1, aggregations
    )


# Single-call sessions are stored too, since a late-arriving call may turn one into a redial.
CALLER_SESSIONS = DerivedTable(
    "caller_sessions",
    "centre_id bigint, caller_name string, first_start timestamp_ntz, last_start timestamp_ntz, "
    "n_calls bigint, n_answered bigint, n_abandoned bigint",
    dated_by="last_start",
    combine=_merge_sessions,
)


def start_redial_sessions(inbox: Inbox) -> StreamingQuery:
    """Start the stream that updates ``caller_sessions``. Late data may extend or merge sessions."""
    return inbox.start(
        "redial_sessions", read_call_stream(inbox, "caller_name"), _add_calls
    )


def get_redial_sessions(snapshot: Snapshot) -> DataFrame:
    """Return sessions with at least two calls, including sessions that are still open."""
    return snapshot.read(CALLER_SESSIONS).filter(col("n_calls") >= 2)


def _add_calls(changes: Transaction, batch: DataFrame) -> None:
    """Convert new calls to single-call sessions, merge them and append the result."""
    single_call_sessions = (
        tracked_calls(changes, batch)
        .filter(is_known_caller())
        .select(
            *CALLER,
            col("start_time").alias("first_start"),
            col("start_time").alias("last_start"),
            lit(1).alias("n_calls"),
            is_answered().cast("int").alias("n_answered"),
            col("is_abandoned").cast("int").alias("n_abandoned"),
        )
    )
    changes.append(CALLER_SESSIONS, _merge_sessions(single_call_sessions))
