"""Check that each query with a plain SQL equivalent matches it and has a distributed plan."""

import pytest

from ringledger import plain_sql
from ringledger.registry import QUERIES
from tests.compare import assert_results_equal, run_plain_sql
from tests.plans import assert_distributed

PLAIN_SQL_QUERIES = [name for name in QUERIES if name in plain_sql.names()]


@pytest.mark.parametrize("name", PLAIN_SQL_QUERIES)
def test_query_matches_plain_sql(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert_distributed(result)
    assert_results_equal(result, run_plain_sql(folder, name))


@pytest.mark.parametrize(
    ("name", "statement", "audit_time"),
    [
        ("ingest_cdrs", "replace_cdr_day", "ingested_at"),
        ("stream_ingest_cdrs", "replace_cdr_day", "ingested_at"),
        ("ingest_queue_stats", "replace_queue_stats", "ingested_at"),
        ("ingest_queue_splits", "upsert_queue_splits", "ingested_at"),
        ("bootstrap_queues", "upsert_queue_config", "discovered_at"),
        ("apply_column_defaults", "normalize_cdrs", "ingested_at"),
    ],
)
def test_written_table_matches_sql_preview(spark, folder, name, statement, audit_time):
    assert_results_equal(
        QUERIES[name](spark, folder).drop(audit_time), run_plain_sql(folder, statement)
    )
