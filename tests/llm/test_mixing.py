"""Tests for data mixing: hand-computed targets, balanced sampling and inclusion probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from ringledger.llm import mixing
from tests.compare import to_dicts, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 60, "é": 100, None: 30}
    docs = make_documents_df(
        spark,
        [(doc_id, "w " * n, name) for doc_id, (name, n) in enumerate(sizes.items())],
    )
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(5, 2, 1), total_share=1.5, max_repeats=2
    )
    # With a 300-word budget, "B" and the null source are capped at 20 and 60.
    # Source "a" is then capped at 120, leaving 100.
    assert dict(rows(plan, "source", "target")) == {
        "B": 20,
        "a": 120,
        "é": 100,
        None: 60,
    }
    assert rows(plan, "doc_id", "copies") == [(0, 2), (1, 2), (2, 1), (3, 2)]


def test_balances_word_and_document_counts_across_cells_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "small", "unwanted", None], [12, 1, 1, 2], k=1500)
    input_rows = [
        (doc_id, "w " * rng.randint(0, 300), source)
        for doc_id, source in enumerate(sources)
    ]
    weight = mixing.weights_by_name({"hot": 6, "small": 1, None: 1})
    plan, repartitioned_plan = (
        mixing.plan_mix(
            make_documents_df(spark, input_rows, n), weight, 0.8, 2, cell_size=100
        )
        for n in (2, 7)
    )
    assert rows(plan) == rows(repartitioned_plan)
    for source in set(sources):
        source_rows = [row for row in to_dicts(plan) if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        sampled_words = sum(row["size"] * row["copies"] for row in source_rows)
        assert sampled_words == pytest.approx(source_rows[0]["target"], abs=20)
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert {row["copies"] for row in source_rows} <= {int(rate), int(rate) + 1}
        assert (rate == 0) == (source == "unwanted")


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(40)
    word_counts = np.append(rng.integers(0, 500, 34), [7] * 6).astype(float)
    results = np.array(
        [
            mixing.run_flight_phase(inclusion_probs, word_counts, rng)
            for _ in range(2000)
        ]
    )
    assert np.allclose(results.sum(axis=1), inclusion_probs.sum())
    assert np.allclose(results @ word_counts, inclusion_probs @ word_counts)
    assert np.count_nonzero(results % 1, axis=1).max() <= mixing.LANDING_SIZE
    assert np.abs(results.mean(axis=0) - inclusion_probs).max() < 0.04


def test_apply_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, "twice over")] * 2,
        (21, "w " * 90_000),
    ]
    docs = make_documents_df(spark, input_rows)
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(1), total_share=1.5, max_repeats=2
    )
    assert dict(rows(plan, "doc_id", "size")) == {
        **dict(enumerate([0, 0, 0, 1, 1, 1, 4, 1])),
        **{None: 2, 20: 2, 21: 90_000},
    }
    expected_counts = Counter(
        doc_id for doc_id, n in rows(plan, "doc_id", "copies") for _ in range(n)
    )
    mixed_docs = mixing.apply_mix(docs, plan)
    assert mixed_docs.columns == docs.columns
    assert Counter(doc_id for doc_id, in rows(mixed_docs, "doc_id")) == expected_counts
    assert set(rows(mixed_docs)) == set(rows(docs))


def test_empty_input_produces_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert (
        mixing.apply_mix(
            docs, mixing.plan_mix(docs, mixing.round_robin_weights(1))
        ).count()
        == 0
    )
