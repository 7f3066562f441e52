"""Parse the queue feeds: statistics, interval volumes ("splits") and the queue directory.

Each parser returns invalid rows, flagged with a ``problem``, alongside the valid ones, so a single
pass over the response bodies serves both the load and its quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    parse_json,
    posexplode_outer,
    size,
    when,
)

from ringledger.functions import payload
from ringledger.functions.payload import (
    as_any_text,
    as_int,
    as_number,
    as_wall_time,
    get_field,
)
from ringledger.functions.times import start_of_day
from ringledger.sources.fields import (
    Field,
    with_columns_evaluated_once,
    with_typed_fields,
    with_parsed_body,
)

# JSON keys that may hold a response's records, in order of precedence.
RECORD_MEMBERS = ("data", "results")

# The measures in a statistics report, mapped to their type converters.
MEASURES = {
    "calls_offered": as_int,
    "calls_handled": as_int,
    "abandoned_calls": as_int,
    "abandoned_rate": as_number,
    "average_talk_time": as_int,
    "average_handle_time": as_int,
}


def with_report(responses: DataFrame) -> DataFrame:
    """Add ``report``: an array's first element, else the ``data`` field, else the body itself.

    The phone system returns an empty array when there were no calls, which yields an empty report.
    """
    root = col("root")
    root_array = payload.as_array(root)
    first_element = coalesce(get(root_array, 0), parse_json(lit("{}")))
    report = when(root_array.isNotNull(), first_element).otherwise(
        coalesce(get_field(root, "data"), root)
    )
    return with_columns_evaluated_once(with_parsed_body(responses), {"report": report})


def parse_stats_reports(responses: DataFrame) -> DataFrame:
    """Parse the six measures (0 if absent) from each delivery, setting ``problem`` if invalid."""
    report = col("report")
    fields = {
        name: Field(get_field(report, name), convert, 0)
        for name, convert in MEASURES.items()
    }
    rejection_reason = (
        when(isnull("root"), "unparsable")
        .when(~payload.is_object(report), "not_object")
        .when(col("bad_value"), "bad_value")
    )
    typed_reports = with_typed_fields(with_report(responses), fields)
    return typed_reports.withColumn("problem", rejection_reason).drop(
        "root", "report", "bad_value"
    )


def with_records(responses: DataFrame) -> DataFrame:
    """Add ``records`` from a top-level array or an envelope; null if the response failed."""
    root = col("root")
    records = coalesce(
        payload.as_array(root), payload.unwrap_records(root, RECORD_MEMBERS)
    )
    return with_columns_evaluated_once(
        with_parsed_body(responses), {"records": records}
    )


def listed_records(responses: DataFrame) -> DataFrame:
    """Explode responses into records. A failed one yields one row with its body and null ``pos``."""
    failed = isnull("records")
    return (
        with_records(responses)
        .filter(failed | (size("records") > 0))
        .withColumn("body", when(failed, col("body")))
        .select(*responses.columns, posexplode_outer("records").alias("pos", "record"))
    )


def _record_rejection_reason() -> Column:
    return when(isnull("pos"), "failed_response").when(
        ~payload.is_object(col("record")), "not_object"
    )


def parse_split_records(responses: DataFrame) -> DataFrame:
    """Parse ``interval_ts`` and ``volume`` from each record, setting ``problem`` if invalid."""
    record = col("record")
    fields = {
        "interval_ts": Field(
            get_field(record, "interval", "timestamp"),
            as_wall_time,
            start_of_day("target_date"),
        ),
        "volume": Field(get_field(record, "volume", "count"), as_int, 0),
    }
    rejection_reason = (
        _record_rejection_reason()
        .when(col("bad_value"), "bad_value")
        .when(isnull("interval_ts"), "no_time")
    )
    typed_records = with_typed_fields(listed_records(responses), fields)
    return typed_records.withColumn("problem", rejection_reason).drop("bad_value")


def parse_directory_records(responses: DataFrame) -> DataFrame:
    """Parse ``queue_id`` and ``description`` from each record, setting ``problem`` if invalid."""
    record = col("record")
    fields = {
        "queue_id": Field(get_field(record, "id", "queue_id"), as_any_text),
        "description": Field(get_field(record, "description", "name"), as_any_text, ""),
    }
    rejection_reason = _record_rejection_reason().when(isnull("queue_id"), "no_id")
    typed_records = with_typed_fields(listed_records(responses), fields)
    return typed_records.withColumn("problem", rejection_reason).drop("bad_value")
