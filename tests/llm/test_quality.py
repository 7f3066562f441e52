"""Test text statistics, recovery of a known rule, and accuracy on held-out labels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, avg, col, inline, struct

from ringledger.llm import quality, queries, rule_ensemble
from ringledger.llm.frames import bounded_sample, read_table
from tests.compare import to_dicts, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.plans import assert_distributed, get_plan

LABEL_SCHEMA = "doc_id long, quality int"


def test_statistics_for_short_and_null_text(spark):
    docs = make_documents_df(
        spark, [(1, "Go go go 42!\nÉté.\nÉté."), (2, None)]
    ).orderBy("doc_id")
    text_stats, null_stats = to_dicts(
        docs.select(inline(array(quality.compute_text_statistics(col("text")))))
    )
    assert set(null_stats.values()) == {0}
    assert text_stats == {
        "n_words": 6,
        "chars_per_word": 22 / 6,
        "words_per_line": 2,
        "distinct_word_share": 4 / 6,
        "stutter_share": 2 / 6,
        "distinct_line_share": 2 / 3,
        "sentence_line_share": 2 / 3,
        "capital_share": 3 / 22,
        "digit_share": 2 / 22,
        "punctuation_share": 2 / 22,
        "symbol_share": 1 / 22,
    }


def test_sparse_rules_recover_known_conjunction_and_compile_to_columns(spark):
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    train_labels, test_labels = (
        (x["a"] > 0.5) & (x["b"] <= 0.4) for x in (train, test)
    )
    model = rule_ensemble.fit_rules(
        train, (train_labels ^ (rng.random(3000) < 0.02)) * 1.0, penalty=0.005
    )
    assert model.statistics == ["a", "b"] and len(model.weights) <= 6
    scores = spark.createDataFrame(pd.DataFrame(test)).select(
        model.probability(struct(*"abcd"))
    )
    assert np.mean((scores.toArrow()[0].to_numpy() > 0.5) == test_labels) > 0.99


def test_filters_low_quality_docs_without_shuffle_and_scores_edge_cases(spark):
    good_docs = [(i, generate_text(i, 30 + i)) for i in range(60)]
    low_quality_docs = [
        (i, generate_text(i, 50).replace(" ", "### ")) for i in range(60, 90)
    ]
    labels = [(i, int(i < 60)) for i in range(0, 90, 2)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    docs = make_documents_df(
        spark,
        [
            *good_docs,
            *low_quality_docs,
            good_docs[0],
            (None, generate_text(0, 40)),
            (500, generate_text(0, 60_000)),
        ],
    )
    model = quality.train_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert get_plan(filtered_df).count("Exchange") == get_plan(docs).count("Exchange")
    assert rows(filtered_df) == rows(docs.where(~col("text").contains("###")))
    edge_case_scores = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        quality.quality_score(model, col("text"))
    )
    assert all(0 <= score <= 1 for score, in rows(edge_case_scores))


def test_scores_default_to_prior_without_labels(spark):
    model = quality.train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    docs = make_documents_df(spark, [(1, "any"), (2, None)])
    scores = rows(docs.select(quality.quality_score(model, col("text"))))
    assert scores == [(pytest.approx(rule_ensemble.PRIOR),)] * 2


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(bounded_sample(spark.range(0, 5000, 1, n), 40)) for n in (1, 9)
    )
    assert first == second and len(first) == 40


def test_accuracy_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scores = queries.quality_scores(spark, input_dir)
    assert_distributed(scores)
    held_out_df = scores.where("held_out").join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy = dict(rows(held_out_df.groupBy("quality").agg(avg(is_correct))))
    assert accuracy[0] > 0.95 and accuracy[1] > 0.99
