"""Parse the call feed: paginated JSON responses of call detail records (CDRs).

A fetch is the sequence of pages returned for one account and date. Loading an incomplete fetch
would overwrite a stored day with partial data, so pagination is validated before using any record.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    col,
    count,
    count_if,
    explode,
    isnull,
    max_by,
    min_by,
    posexplode,
    to_json,
    when,
)

from ringledger.functions import payload
from ringledger.functions.numbers import total
from ringledger.functions.payload import as_int, as_text, as_wall_time, get_field
from ringledger.operators.days import Days, is_on_dates
from ringledger.operators.joins import join_group_summary
from ringledger.runtime import materialize
from ringledger.sources.fields import (
    Field,
    deduplicate_responses,
    with_columns_evaluated_once,
    with_typed_fields,
    with_parsed_body,
)

FETCH_KEY = ("account_id", "target_date")

# JSON keys that may hold a page's records, in order of precedence.
RECORD_MEMBERS = ("result", "data", "results")

CALL_COLUMNS = (
    "cdr_id",
    "to_id",
    "start_time",
    "answer_time",
    "end_time",
    "duration",
    "caller_name",
    "user_extension",
)

COMPLETE = "complete"
MISSING_PAGE = "missing_page"
BAD_PAGE = "bad_page"
CONTINUES = "continues"


def with_records(pages: DataFrame) -> DataFrame:
    """Add ``root`` and ``records``, the page's array of variants (null for a malformed page)."""
    records = payload.unwrap_records(col("root"), RECORD_MEMBERS)
    return with_columns_evaluated_once(with_parsed_body(pages), {"records": records})


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each delivery's keys, ``more`` flag and ``n_records`` (null for a malformed page)."""
    has_more = to_json(get_field(col("root"), "more")).eqNullSafe("true")
    return with_records(pages).select(
        *FETCH_KEY,
        "page_no",
        "response_id",
        has_more.alias("more"),
        array_size("records").cast("bigint").alias("n_records"),
    )


def get_page_states(summaries: DataFrame) -> DataFrame:
    """Return one row per received or expected page, with its latest response's ``status``.

    To avoid traversing pages sequentially, each page emits a placeholder for page 1 and, if
    ``more`` is set, for the next page. Real responses take precedence, so any remaining
    placeholders are missing pages. Aggregations can then validate a fetch of any length.
    """
    page_no = col("page_no").cast("bigint")
    expected_pages = array(
        page_no, when(page_no != 1, 1), when(col("more"), page_no + 1)
    )
    response_id = when(col("slot") == page_no, col("response_id"))
    status = (
        when(isnull("response_id"), MISSING_PAGE)
        .when(isnull("n_records"), BAD_PAGE)
        .when(col("more"), CONTINUES)
        .otherwise(COMPLETE)
    )
    return (
        summaries.withColumn("slot", explode(expected_pages))
        .filter(col("slot") >= 1)
        .groupBy(*FETCH_KEY, "slot")
        .agg(
            F.max(response_id).alias("response_id"),
            *[max_by(name, response_id).alias(name) for name in ("more", "n_records")],
        )
        .withColumn("status", status)
        .withColumnRenamed("slot", "page_no")
    )


def stage_page_states(
    pages: DataFrame, stage: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Stage the result of ``get_page_states`` so downstream steps don't reparse the pages."""
    return stage(get_page_states(summarize_pages(pages)))


def find_pagination_stops(states: DataFrame) -> DataFrame:
    """Return the first page where each fetch stops (``stop_page``) and its status (``outcome``)."""
    stop_page = when(col("status") != CONTINUES, col("page_no"))
    return states.groupBy(*FETCH_KEY).agg(
        F.min(stop_page).alias("stop_page"),
        min_by("status", stop_page).alias("outcome"),
    )


def _get_reachable_pages(states: DataFrame) -> DataFrame:
    return join_group_summary(states, find_pagination_stops(states), FETCH_KEY).filter(
        "page_no <= stop_page"
    )


def fetch_status(states: DataFrame) -> DataFrame:
    """Return each fetch's ``status``, ``stop_page`` and, if it is complete, ``n_records``."""
    outcome = col("outcome")
    return (
        _get_reachable_pages(states)
        .groupBy(
            *FETCH_KEY,
            outcome.alias("status"),
            col("stop_page").cast("int").alias("stop_page"),
        )
        .agg(F.sum(when(outcome == COMPLETE, col("n_records"))).alias("n_records"))
    )


def date_progress(fetches: DataFrame) -> DataFrame:
    """Count fetches by status per date. A date is ``ready`` to load once all are complete."""
    status_counts = [
        count_if(col("status") == status).alias(f"n_{status}")
        for status in (COMPLETE, MISSING_PAGE, BAD_PAGE)
    ]
    return (
        fetches.groupBy("target_date")
        .agg(
            count("*").alias("n_fetches"),
            *status_counts,
            total("n_records").alias("n_records"),
        )
        .withColumn("ready", col("n_complete") == col("n_fetches"))
    )


def split_dates_by_readiness(states: DataFrame) -> tuple[set[date], set[date]]:
    """Return the dates whose fetches are all complete, and the dates with an incomplete fetch."""
    readiness = (
        find_pagination_stops(states)
        .groupBy("target_date")
        .agg(bool_and(col("outcome") == COMPLETE))
    )
    is_ready = dict(readiness.collect())
    ready_dates = {day for day in is_ready if is_ready[day]}
    return ready_dates, is_ready.keys() - ready_dates


def extract_page_records(
    pages: DataFrame, states: DataFrame, days: Days | None = None
) -> DataFrame:
    """Explode complete fetches into records with source metadata, optionally only for ``days``."""
    complete_fetch_pages = _get_reachable_pages(states).filter(
        col("outcome") == COMPLETE
    )
    filtered_pages = (
        pages if days is None else pages.filter(is_on_dates("target_date", days))
    )
    responses = deduplicate_responses(filtered_pages).join(
        complete_fetch_pages, "response_id", "left_semi"
    )
    return with_records(responses).select(
        *FETCH_KEY,
        "page_no",
        "response_id",
        posexplode("records").alias("pos", "record"),
    )


def parse_call_records(
    pages: DataFrame, states: DataFrame, days: Days | None = None
) -> DataFrame:
    """Parse ``extract_page_records`` into typed ``CALL_COLUMNS``, or set ``problem`` if invalid."""
    record = col("record")
    to_field = get_field(record, "to")
    to_id = when(payload.is_object(to_field), get_field(to_field, "id"))
    fields = {
        "cdr_id": Field(get_field(record, "id"), as_text),
        "to_id": Field(to_id.otherwise(get_field(record, "to_id")), as_text, ""),
        "start_time": Field(get_field(record, "start_time"), as_wall_time),
        "answer_time": Field(get_field(record, "answer_time"), as_wall_time),
        "end_time": Field(get_field(record, "end_time"), as_wall_time),
        "duration": Field(get_field(record, "duration"), as_int, 0),
        "caller_name": Field(get_field(record, "caller_name"), as_text, ""),
        "user_extension": Field(get_field(record, "user"), as_text),
    }
    rejection_reason = (
        when(~payload.is_object(record), "not_object")
        .when(payload.is_missing(get_field(record, "id")), "no_id")
        .when(col("bad_value"), "bad_value")
    )
    typed_records = with_typed_fields(extract_page_records(pages, states, days), fields)
    return (
        with_columns_evaluated_once(typed_records, {"problem": rejection_reason})
        .withColumns(
            {name: when(isnull("problem"), col(name)) for name in CALL_COLUMNS}
        )
        .drop("bad_value")
    )


def get_complete_fetch_records(pages: DataFrame) -> DataFrame:
    """Return the records of every complete fetch, even if others for its date are incomplete."""
    return parse_call_records(pages, stage_page_states(pages))
