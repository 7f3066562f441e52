"""Validate the models against brute-force reference results and held-out data."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from ringledger.estimates import abandonment, clusters, forecast, labels, queries
from ringledger.estimates.queries import DEFAULT_CUT_OFF
from ringledger.schemas import QUEUE_CONFIG, TRACKED_QUEUES
from ringledger.sources.facts import Facts
from ringledger.traffic.service import erlang_staffing
from tests.builders import make_df, make_df_from_tuples
from tests.compare import to_dicts, rows, run_plain_sql
from tests.plans import assert_distributed


def test_imputation_matches_dense_reference(spark, folder):
    cells = defaultdict(int)
    for row in to_dicts(run_plain_sql(folder, "centre_splits")):
        if row["volume"] is not None and row["volume"] >= 0:
            cells[row["queue_id"], row["call_date"]] += row["volume"]
    queues, dates = (sorted(set(axis)) for axis in zip(*cells))
    observed = np.array(
        [[(queue, date) in cells for date in dates] for queue in queues]
    )
    volumes = np.array(
        [[cells.get((queue, date), 0) for date in dates] for queue in queues]
    )

    def safe_divide(numerator, denominator):
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )

    factors = np.ones(len(dates))
    for _ in range(10):
        levels = safe_divide(volumes.sum(axis=1), observed @ factors)
        factors = safe_divide(volumes.sum(axis=0), levels @ observed)
    missing_cells = np.argwhere(~observed)
    estimates = rows(queries.impute_missing_volumes(spark, folder))
    assert [row[:2] for row in estimates] == [
        (queues[q], dates[d]) for q, d in missing_cells
    ]
    expected = [
        (levels[q], factors[d], levels[q] * factors[d]) for q, d in missing_cells
    ]
    np.testing.assert_allclose([row[2:] for row in estimates], expected, rtol=1e-11)


def test_forecast_includes_actuals_and_naive_baseline(spark, folder):
    counts = defaultdict(int)
    for call in to_dicts(run_plain_sql(folder, "centre_calls")):
        counts[call["centre_id"], (call["call_date"] - DEFAULT_CUT_OFF).days] += 1
    centres = sorted({centre for centre, offset in counts if offset < 0})
    result = queries.forecast_daily_volume(spark, folder)
    assert_distributed(result)
    result = rows(result)
    assert [row[:4] for row in result] == [
        (
            centre,
            DEFAULT_CUT_OFF + timedelta(days=n),
            counts[centre, n],
            counts[centre, n % 7 - 7],
        )
        for centre in centres
        for n in range(14)
    ]
    assert all(0 <= row[4] < math.inf for row in result)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample):
    calls = Facts.at(spark, sample).centre_calls
    result = rows(forecast.backtest(calls, DEFAULT_CUT_OFF))
    actual, naive, predicted = np.array([row[2:] for row in result]).T
    assert abs(predicted - actual).sum() < abs(naive - actual).sum()
    train_df = calls.filter(col("call_date") < DEFAULT_CUT_OFF).repartition(3)
    assert [
        row[4] for row in rows(forecast.backtest(train_df, DEFAULT_CUT_OFF))
    ] == list(predicted)


def test_abandonment_model_beats_base_rate(spark, sample):
    calls = to_dicts(run_plain_sql(sample, "centre_calls"))
    scored = queries.predict_abandonment(spark, sample).toArrow()
    holdout_calls = [call for call in calls if call["call_date"] >= DEFAULT_CUT_OFF]
    expected_labels = sorted(
        (call["cdr_id"], call["is_abandoned"]) for call in holdout_calls
    )
    assert rows(scored, "cdr_id", "is_abandoned") == expected_labels
    y_true = scored["is_abandoned"].to_numpy()
    y_prob = scored["probability"].to_numpy()

    def log_loss(predicted) -> float:
        return -np.log(np.where(y_true, predicted, 1 - predicted)).mean()

    base_rate = np.mean(
        [call["is_abandoned"] for call in calls if call["call_date"] < DEFAULT_CUT_OFF]
    )
    roc_auc = (
        np.sign(np.subtract.outer(y_prob[y_true], y_prob[~y_true])).mean() + 1
    ) / 2
    assert roc_auc >= 0.62
    assert log_loss(y_prob) < log_loss(base_rate)


def test_abandonment_model_ignores_holdout_labels_and_handles_empty_training_set(
    spark, messy
):
    calls = Facts.at(spark, messy).centre_calls
    is_holdout = col("call_date") >= DEFAULT_CUT_OFF
    flipped = calls.withColumn("is_abandoned", col("is_abandoned") != is_holdout)
    predictions, flipped_predictions = (
        rows(abandonment.backtest(input_df, DEFAULT_CUT_OFF), "cdr_id", "probability")
        for input_df in (calls, flipped)
    )
    assert predictions == flipped_predictions
    assert all(0 < probability < 1 for _, probability in predictions)
    assert set(rows(abandonment.score(calls.limit(0), calls), "probability")) == {
        (0.5,)
    }


def test_clusters_are_compact_sequentially_numbered_and_deterministic(spark, sample):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for call in to_dicts(run_plain_sql(sample, "centre_calls")):
        hourly_counts[call["centre_id"]][call["start_time"].hour] += 1
    result = rows(queries.cluster_centre_profiles(spark, sample))
    centres, n_calls, cluster_ids, distances = map(np.array, zip(*result))
    assert list(centres) == sorted(
        centre for centre in hourly_counts if hourly_counts[centre].sum() >= 100
    )
    profiles = (
        np.array([hourly_counts[centre] for centre in centres]) / n_calls[:, None]
    )
    centroids = np.array([profiles[cluster_ids == n].mean(axis=0) for n in cluster_ids])
    np.testing.assert_allclose(
        distances, ((profiles - centroids) ** 2).sum(axis=1), atol=1e-15
    )
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    assert distances.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 3
    shuffled = clusters.build_hourly_profiles(
        Facts.at(spark, sample).centre_calls
    ).repartition(5)
    assert rows(clusters.cluster_profiles(shuffled), "centre_id", "cluster") == [
        (centre, cluster_id) for centre, _, cluster_id, _ in result
    ]


@pytest.mark.parametrize("busy_hours", [(9,), (9, 9, 9), (15, 9), (15, 9, 15, 10, 9)])
def test_identical_profiles_share_cluster_with_fewer_than_k_distinct_profiles(
    spark, busy_hours
):
    centres = make_df_from_tuples(
        spark, "centre_id bigint, hour int", list(enumerate(busy_hours))
    )
    profile = array(*[(col("hour") == hour).cast("double") for hour in clusters.HOURS])
    profiles = centres.select(
        "centre_id", lit(100).alias("n_calls"), profile.alias("profile")
    )
    distinct_hours = list(dict.fromkeys(busy_hours))
    assert rows(clusters.cluster_profiles(profiles)) == [
        (centre, 100, distinct_hours.index(hour), 0.0)
        for centre, hour in enumerate(busy_hours)
    ]


def test_label_classifier_meets_accuracy_threshold(spark, sample):
    result = queries.learn_queue_labels(spark, sample)
    assert_distributed(result)
    pairs = rows(result, "true_label", "predicted_label")
    assert len(pairs) >= 50
    assert np.mean([actual == predicted for actual, predicted in pairs]) >= 0.85


def predicted_labels(spark, queues: list[tuple[int, str, str | None]]) -> list[tuple]:
    tracked_rows = [
        {"queue_id": str(n), "centre_id": centre, "queue_label": label}
        for n, (centre, label, _) in enumerate(queues)
    ]
    config_rows = [
        {"queue_id": str(n), "description": queue[2]} for n, queue in enumerate(queues)
    ]
    result = labels.cross_validate(
        make_df(spark, QUEUE_CONFIG, config_rows),
        make_df(spark, TRACKED_QUEUES, tracked_rows),
    )
    return rows(result, "queue_id", "fold", "predicted_label")


def test_cross_validation_trains_only_on_other_folds_and_ignores_case(spark):
    queues = [
        (-1, "english", "ROBOT"),
        (4, "english", "robot"),
        (0, "ai", "Robot"),
        (0, "french", "Équipe"),
        (2, "french", ""),
        (2, "french", None),
    ]
    assert predicted_labels(spark, queues) == [
        ("0", 4, "ai"),
        ("1", 4, "ai"),
        ("2", 0, "english"),
        ("3", 0, "english"),
    ]
    assert predicted_labels(spark, [(1, "ai", "?!")]) == [("0", 1, "unknown")]


def service_level(agents: int, load: float, handle_seconds: float) -> float:
    """Return the 20-second Erlang C service level, computing the summation terms in log space."""
    terms = np.array(
        [n * math.log(load) - math.lgamma(n + 1) for n in range(agents + 1)]
    )
    terms = np.exp(terms - terms.max())
    wait_term = terms[-1] * agents / (agents - load)
    wait_probability = wait_term / (terms[:-1].sum() + wait_term)
    return 1 - wait_probability * math.exp((load - agents) * 20 / handle_seconds)


def test_staffing_matches_erlang_c_across_load_range(spark):
    cases = [
        (load, h)
        for load in (1e-4, 0.9, 1.0, 7.0, 99.5, 4000.0, 5e4)
        for h in (1.0, 9e8)
    ]
    input_df = make_df_from_tuples(spark, "load double, handle double", cases)
    staffing = erlang_staffing(input_df.load, input_df.handle)
    result = input_df.withColumns(
        {"agents": staffing["agents"], "level": staffing["level"]}
    )
    for load, handle_seconds, agents, level in rows(result):
        assert level == pytest.approx(
            service_level(agents, load, handle_seconds), rel=1e-9
        )
        assert level >= 0.8
        assert (
            agents - 1 <= load or service_level(agents - 1, load, handle_seconds) < 0.8
        )
