"""Validate the generic operators against brute-force reference implementations.

Each generated example is a batch of independent groups, so one Spark job checks many cases.
"""

import math
from collections import Counter
from datetime import datetime, time, timedelta
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from ringledger.functions.times import DAY, HOUR, MINUTE, SECOND
from ringledger.operators.asof import count_followed, with_next_event
from ringledger.operators.graph import to_symmetric_edges, connected_components
from ringledger.operators.intervals import daily_peak_concurrency, merge_intervals
from ringledger.operators.quantiles import exact_quantiles
from tests.builders import make_df_from_tuples
from tests.compare import rows

MICROSECOND = timedelta(microseconds=1)
INTERVAL_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz"

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

# Durations on or adjacent to second, minute and day boundaries.
durations = st.builds(
    lambda unit, count, offset: max(unit * count + offset, 0) * MICROSECOND,
    st.sampled_from([SECOND // 4, SECOND, 5 * SECOND, MINUTE, HOUR, DAY]),
    st.integers(0, 3),
    st.integers(-1, 1),
)
# Start just before the Unix epoch to cover the sign change in epoch microseconds.
timestamps = durations.map(lambda offset: datetime(1969, 12, 31, 23, 59, 59) + offset)
intervals = st.builds(
    lambda start, duration: (start, start + duration), timestamps, durations
)


def groups_of(elements):
    return st.lists(
        st.lists(elements, min_size=1, max_size=12), min_size=30, max_size=30
    )


def flatten_with_keys(groups: list[list[tuple]]) -> list[tuple]:
    return [(key, *row) for key, group in enumerate(groups) for row in group]


@few_examples
@given(groups_of(intervals))
def test_merge_intervals(spark, groups):
    input_df = make_df_from_tuples(
        spark, INTERVAL_SCHEMA, flatten_with_keys(groups)
    ).withColumn("n", lit(1))
    for gap in (0, 5 * SECOND):
        expected = []
        for key, start, end in sorted(flatten_with_keys(groups)):
            last = expected[-1] if expected else None
            if last and last[0] == key and start <= last[2] + gap * MICROSECOND:
                expected[-1] = (key, last[1], max(end, last[2]), last[3] + 1)
            else:
                expected.append((key, start, end, 1))
        merged = merge_intervals(input_df, ["key"], "start", "end", gap, {"n": F.sum})
        assert rows(merged) == expected


def test_intervals_one_microsecond_apart_are_not_merged_at_bucket_boundaries(spark):
    epoch, input_rows = datetime(1970, 1, 1), []
    for key, (sign, power) in enumerate(product((1, -1), range(1, 55))):
        boundary = epoch + sign * 2**power * MICROSECOND
        duration = (2**power - 2) * MICROSECOND
        input_rows += [
            (key, boundary - MICROSECOND - duration, boundary - MICROSECOND),
            (key, boundary, boundary),
            (key, boundary + MICROSECOND, boundary + MICROSECOND + duration),
        ]
    merged = merge_intervals(
        make_df_from_tuples(spark, INTERVAL_SCHEMA, input_rows), ["key"], "start", "end"
    )
    assert rows(merged) == input_rows


@few_examples
@given(groups_of(intervals))
def test_daily_peak_concurrency(spark, groups):
    expected = {}
    midnights = [datetime(1970, 1, n) for n in range(1, 9)]
    for key, group in enumerate(groups):
        for ts in sorted([start for start, _ in group] + midnights):
            concurrency = sum(start <= ts < end for start, end in group)
            if concurrency > expected.get((key, ts.date()), (0,))[0]:
                expected[key, ts.date()] = (concurrency, ts)
    peaks = daily_peak_concurrency(
        make_df_from_tuples(spark, INTERVAL_SCHEMA, flatten_with_keys(groups)),
        ["key"],
        "start",
        "end",
    )
    assert rows(peaks) == sorted(
        (*group_key, *peak) for group_key, peak in expected.items()
    )


def test_multi_year_interval_peaks_at_every_midnight(spark):
    start = datetime(2020, 1, 1, 9)
    end = datetime(2024, 1, 1)
    peaks = rows(
        daily_peak_concurrency(
            make_df_from_tuples(spark, INTERVAL_SCHEMA, [(1, start, end)]),
            ["key"],
            "start",
            "end",
        )
    )
    assert len(peaks) == (end.date() - start.date()).days
    assert {(peak, ts.time()) for _, _, peak, ts in peaks[1:]} == {(1, time(0))}


@few_examples
@given(groups_of(st.tuples(timestamps, st.sampled_from(["probe", "event", "neither"]))))
def test_with_next_event(spark, groups):
    input_rows = [(n, *row) for n, row in enumerate(flatten_with_keys(groups))]
    events = sorted((ts, n, key) for n, key, ts, kind in input_rows if kind == "event")
    expected = [
        (
            n,
            next(
                (
                    event_id
                    for event_ts, event_id, event_key in events
                    if event_key == key and event_ts > ts
                ),
                None,
            ),
        )
        for n, key, ts, kind in input_rows
        if kind == "probe"
    ]
    input_df = make_df_from_tuples(
        spark, "n int, key int, at timestamp_ntz, kind string", input_rows
    )
    kind = col("kind")
    result = with_next_event(
        input_df, ["key"], "at", "n", kind == "probe", kind == "event"
    )
    assert rows(result.select("n", col("next_event.n").alias("next"))) == expected


@few_examples
@given(groups_of(st.tuples(timestamps, st.booleans())))
def test_count_followed(spark, groups):
    input_df = make_df_from_tuples(
        spark,
        "key int, moment timestamp_ntz, probes boolean",
        flatten_with_keys(groups),
    )
    for lower, upper in [(SECOND, 2 * SECOND), (HOUR, DAY)]:
        expected = Counter(
            (
                key,
                ts.date(),
                any(lower < (t - ts) // MICROSECOND <= upper for t, _ in groups[key]),
            )
            for key, ts, is_probe in flatten_with_keys(groups)
            if is_probe
        )
        counts = count_followed(
            input_df, ["key"], "moment", col("probes"), (lower, upper), by=["key"]
        )
        totals = counts.groupBy("key", "day", "followed").sum("n_probes")
        assert rows(totals) == sorted((*group, n) for group, n in expected.items())


@few_examples
@given(groups_of(st.tuples(st.integers(-30, 30))))
def test_exact_quantiles(spark, groups):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        (
            key,
            *[
                sorted(group)[math.ceil(len(group) * p / 100) - 1][0]
                for p in percentiles.values()
            ],
        )
        for key, group in enumerate(groups)
    ]
    input_df = make_df_from_tuples(
        spark, "key int, value bigint", [*flatten_with_keys(groups), (0, None)]
    )
    histogram = input_df.groupBy("key", "value").count()
    assert (
        rows(exact_quantiles(histogram, ["key"], "value", percentiles, bin_width=7))
        == expected
    )


def collect_components(spark, pairs: list[tuple[int, int]]) -> list[list[int]]:
    edges = to_symmetric_edges(
        make_df_from_tuples(spark, "one int, other int", pairs), "one", "other"
    )
    components = (
        connected_components(edges).groupBy("component").agg(collect_list("node"))
    )
    return sorted(sorted(nodes) for _, nodes in components.collect())


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(499)]
    star = [(1000, n) for n in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    assert collect_components(spark, [*chain, *star, *cycle, (3000, 3000)]) == [
        list(range(500)),
        list(range(1000, 1300)),
        [2000, 2001, 2002],
    ]


def test_empty_graph_has_no_components(spark):
    assert collect_components(spark, []) == []
