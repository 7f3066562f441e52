"""Validate sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from ringledger.estimates import queries, sampling, sketches
from ringledger.sources.facts import Facts
from tests.compare import to_dicts, rows, run_plain_sql


@pytest.fixture
def calls(folder) -> list[dict]:
    return to_dicts(run_plain_sql(folder, "centre_calls"))


def assert_counts_callers(
    estimates: list[tuple], names_by_group: dict[tuple, list[str]]
) -> None:
    assert {(centre, period): n for centre, period, n, _ in estimates} == {
        group: len(names) for group, names in names_by_group.items()
    }
    for centre, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(names_by_group[centre, period])), rel=0.05, abs=2
        )


def test_distinct_callers(spark, folder, calls):
    names_by_group = defaultdict(list)
    for call in filter(lambda call: call["is_known"], calls):
        for group in product(
            [call["centre_id"], None], [call["call_date"].replace(day=1), None]
        ):
            names_by_group[group].append(call["caller_name"])
    assert_counts_callers(
        rows(queries.approx_distinct_callers(spark, folder)), names_by_group
    )


def test_rolling_callers(spark, folder, calls):
    daily_names = defaultdict(list)
    for call in filter(lambda call: call["is_known"], calls):
        daily_names[call["centre_id"], call["call_date"]].append(call["caller_name"])
    names_by_group = {
        (centre, date): [
            name
            for n in range(28)
            for name in daily_names.get((centre, date - timedelta(days=n)), [])
        ]
        for centre, date in daily_names
    }
    assert_counts_callers(
        rows(queries.approx_rolling_callers(spark, folder)), names_by_group
    )


def test_duration_quantiles(spark, folder, calls):
    durations = defaultdict(list)
    for call in calls:
        if call["answer_time"] and call["duration"] is not None:
            for centre in (call["centre_id"], None):
                durations[centre, call["start_time"].hour].append(call["duration"])
    estimates = rows(queries.approx_duration_quantiles(spark, folder))
    assert len(estimates) == len(durations)
    for centre, hour, n_calls, *quantiles in estimates:
        sorted_durations = sorted(durations[centre, hour])
        assert n_calls == len(sorted_durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_durations
            assert (
                bisect_left(sorted_durations, value)
                <= (probability + 0.005) * n_calls + 1
            )
            assert (
                bisect_right(sorted_durations, value)
                >= (probability - 0.005) * n_calls - 1
            )


def assert_finds_frequent_callers(estimates: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {name for name, _, _ in estimates} >= {
        n for n in counts if counts[n] * 1000 >= total
    }
    for name, estimate, total_calls in estimates:
        assert total_calls == total
        assert counts[name] * 2000 >= total
        assert abs(estimate - counts[name]) * 2000 <= total


def test_frequent_callers(spark, folder, calls):
    counts = Counter(call["caller_name"] for call in calls if call["is_known"])
    assert_finds_frequent_callers(
        rows(queries.approx_frequent_callers(spark, folder)), counts
    )


def test_frequent_callers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    name = (
        when(row_id % 1000 == 1, "exactly on the limit")
        .when(row_id % 2500 == 2, "too rare")
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    calls = spark.range(0, 600_000, 1, 5).select(name.alias("caller_name"))
    counts = Counter(calls.toArrow()["caller_name"].to_pylist())
    assert_finds_frequent_callers(rows(sketches.find_frequent_callers(calls)), counts)


def test_stratified_sample_is_unbiased_and_weights_sum_to_population_size(
    spark, folder, calls
):
    strata = defaultdict(list)
    for call in sorted(calls, key=lambda call: (call["start_time"], call["cdr_id"])):
        week_start = call["call_date"] - timedelta(days=call["call_date"].weekday())
        strata[call["centre_id"], week_start].append(call["cdr_id"])
    sampled_rows = to_dicts(queries.audit_sample(spark, folder))
    sample_sizes = Counter(
        (row["centre_id"], row["week_start"]) for row in sampled_rows
    )
    assert sample_sizes == {
        stratum: min(len(ids), 10) for stratum, ids in strata.items()
    }
    assert sum(row["weight"] for row in sampled_rows) == pytest.approx(len(calls))
    relative_ranks = [
        (strata[row["centre_id"], row["week_start"]].index(row["cdr_id"]) + 0.5)
        / row["stratum_calls"]
        for row in sampled_rows
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_not_row_order(spark, messy):
    calls = Facts.at(spark, messy).centre_calls
    sampled_rows = rows(sampling.sample_weekly_calls(calls, seed=1))
    assert sampled_rows == rows(
        sampling.sample_weekly_calls(calls.repartition(5), seed=1)
    )
    assert sampled_rows != rows(sampling.sample_weekly_calls(calls, seed=2))
