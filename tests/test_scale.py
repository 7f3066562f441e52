"""Tests for cluster scalability: pruning, single-pass scans and data skew handling."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ringledger.audits.records import find_duplicate_records
from ringledger.operators import joins, merge
from ringledger.plain_sql import names
from ringledger.registry import QUERIES
from ringledger.runtime import materialize, create_scratch_folder
from ringledger.schemas import RAW_CDRS, Table
from ringledger.warehouse import Warehouse
from tests.builders import make_call, day, make_df
from tests.compare import assert_results_equal, rows, run_plain_sql
from tests.plans import assert_distributed, configured, get_final_plan, get_plan

# Simulate tables too large to broadcast and partitions too large for one task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where every third row has key 0 and a few keys are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 1000 != 1, row_id % 5000)
    return spark.range(0, 120_000, 1, 8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_dimension_join_is_exact_and_avoids_partition_skew(
    spark, skewed, monkeypatch, how
):
    dimension = materialize(
        spark.range(0, 4000, 2).toDF("key").withColumn("value", -col("key"))
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_dimension(skewed, dimension, "key", how)
        assert_results_equal(joined, skewed.join(dimension, "key", how))
        partition_sizes = joined.groupBy(spark_partition_id()).count()
        assert max(rows(partition_sizes, "count")) <= (120_000 / 8,)


@pytest.mark.parametrize("n_rows", [0, 5000])
def test_large_dimension_join_writes_no_scratch_files(spark, monkeypatch, n_rows):
    dimension = materialize(spark.range(10_000))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    joined = joins.join_dimension(spark.range(n_rows), dimension, "id")
    assert set(joined.inputFiles()) <= set(dimension.inputFiles())
    assert joined.count() == n_rows


def test_group_summary_join_splits_skewed_partition(spark, skewed):
    with configured(spark, LARGE_SCALE_CONF):
        joined = joins.join_group_summary(
            skewed, skewed.groupBy("key").count(), ["key"]
        )
        assert "skew=true" in get_final_plan(joined)
        assert joined.count() == 120_000


@pytest.mark.parametrize(
    "name", ["kpi_daily", "centre_kpi_daily", "duplicate_calls", "replace_queue_stats"]
)
def test_results_match_plain_sql_above_broadcast_threshold(
    spark, sample, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_results_equal(QUERIES[name](spark, sample), run_plain_sql(sample, name))


def test_key_validation_scales_partitions_with_row_count(spark):
    duplicates = spark.range(1_500_000).select(
        (col("id") % 750_000).cast("string").alias("cdr_id")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        violations = merge.find_key_violations(duplicates, RAW_CDRS)
        partition_sizes = [
            n
            for (n,) in rows(violations.groupBy(spark_partition_id()).count(), "count")
        ]
    assert sum(partition_sizes) == 750_000
    assert max(partition_sizes) < 300_000


def test_large_key_validation_is_exact_and_isolates_hot_key(spark, skewed, monkeypatch):
    table = Table(
        "keyed", "key bigint, value bigint", key=("key",), required=("value",)
    )
    input_df = skewed.withColumn("value", when(col("id") % 997 != 0, 1))
    expected = rows(merge.find_key_violations(input_df, table))
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 10_000)
    violations = merge.find_key_violations(input_df, table)
    assert rows(violations) == expected
    assert {("null", "null_key", 80), ("0", "null_value", 40_016)} <= set(expected)
    hot_key_hash = spark.range(1).select(xxhash64("id")).first()[0]
    assert re.search(
        rf"Filter NOT \(xxhash64.* = {hot_key_hash}\)", get_plan(violations)
    )


def test_bloom_semi_join_is_exact_with_saturated_filter(spark, skewed, monkeypatch):
    keys = spark.range(0, 5000, 7).toDF("key")
    for n_words in (joins.SIEVE_WORDS, 2):
        monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
        assert_results_equal(
            joins.bloom_semi_join(skewed, keys, "key"),
            skewed.join(keys, "key", "left_semi"),
        )


def test_daily_report_scans_cdrs_once_with_large_settings_tables(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert (
        get_plan(QUERIES["kpi_daily"](spark, sample), "formatted").count(
            "raw_cdrs.parquet"
        )
        == 1
    )


def test_large_duplicate_group_returns_one_row_per_duplicate(spark):
    original = make_df(spark, RAW_CDRS, [make_call("original", "01-01 09:00")])
    copies = original.withColumn("n", explode(sequence(lit(1), lit(200_000))))
    duplicates = find_duplicate_records(
        copies.withColumn("cdr_id", col("n").cast("string"))
    )
    assert rows(duplicates.groupBy("kept_cdr_id", "n_copies").count()) == [
        ("1", 200_000, 199_999)
    ]


def test_daily_report_uses_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_plan(QUERIES["kpi_daily"](spark, sample), "formatted")
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        *("to_id", "start_time", "answer_time", "duration"),
        *("queue_label", "interval_ts", "volume", "period_type"),
        *("date_start", "date_end", "abandoned_calls", "average_talk_time"),
    }
    assert "EqualTo(period_type,day)" in plan


def test_date_filter_is_pushed_down_to_unpartitioned_export(spark, sample):
    plan = get_plan(
        Warehouse(spark, sample).read(RAW_CDRS, [day("01-02")]), "formatted"
    )
    assert "GreaterThanOrEqual(start_time,2024-01-02T00:00)" in plan


@pytest.mark.parametrize(
    "name", ["normalize_cdrs", "normalize_queue_stats", "normalize_queues"]
)
def test_filtering_parsed_rows_does_not_reparse_json(spark, sample, name):
    assert get_plan(QUERIES[name](spark, sample)).count("parseJson(concat(") == 1


def test_audit_sample_applies_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_plan(QUERIES["audit_sample"](spark, sample))
    )


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    scratch_path = Path(folder.path.removeprefix("file:"))
    assert scratch_path.parent == Path(checkpoint_dir.removeprefix("file:"))
    folder.discard()
    assert scratch_path.parent.exists() and not scratch_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - names()))
def test_queries_handle_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty)
    assert_distributed(result)
    expected_counts = {"setup_warehouse": 10, "daily_run": 1, "daily_load_report": 8}
    assert result.toArrow().num_rows == expected_counts.get(
        name, name.endswith("trust_state")
    )
