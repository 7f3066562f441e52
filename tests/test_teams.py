"""Tests that teams are independent of the skew threshold and dense buckets skip pairwise joins."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence

from ringledger.schemas import RAW_CDRS
from ringledger.sources.facts import Facts
from ringledger.traffic.teams import transfer_teams
from tests.builders import at, make_call, export_tables, make_df
from tests.compare import assert_results_equal, rows, run_plain_sql


@pytest.fixture(scope="module")
def bursts(tmp_path_factory) -> str:
    """Export synthetic call legs for one caller, with heavily skewed burst sizes."""
    rng, legs = random.Random(0), []
    for n in range(400):
        burst_index = int(rng.expovariate(0.15))
        start = at("01-01 09:00") + timedelta(
            minutes=burst_index, seconds=rng.randrange(0, 24, 3)
        )
        end = start + timedelta(
            seconds=rng.choice([0, 1, 8, 30]), microseconds=rng.randint(0, 1)
        )
        extension = str(rng.randrange(30) + 25 * burst_index)
        leg = make_call(
            str(n), None, "01-01", caller_name="Dialler", user_extension=extension
        )
        legs.append(leg | {"start_time": start, "end_time": end})
    return export_tables(tmp_path_factory.mktemp("bursts"), raw_cdrs=legs)


@pytest.mark.parametrize("crowd", [0, 6, 1000])
def test_teams_are_independent_of_skew_threshold(spark, bursts, crowd):
    teams_df = transfer_teams(Facts.at(spark, bursts).raw_cdrs, crowd=crowd)
    assert_results_equal(teams_df, run_plain_sql(bursts, "transfer_teams"))


def test_scales_to_call_with_100k_extensions(spark):
    leg = make_call(
        "c",
        "01-01 09:00",
        "01-01 09:00",
        caller_name="Ada",
        end_time=at("01-01 09:00:02"),
    )
    extensions = explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    teams_df = transfer_teams(
        make_df(spark, RAW_CDRS, [leg]).withColumn("user_extension", extensions)
    )
    assert rows(teams_df.groupBy("team", "team_size", "n_partners").count()) == [
        ("1", 100_000, 99_999, 100_000)
    ]
