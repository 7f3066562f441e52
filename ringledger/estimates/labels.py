"""Predict queue labels from queue descriptions with a naive Bayes classifier.

The model is a table of counts, so all cross-validation folds are fitted in one pass: a fold's
training counts are the totals minus its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
)

from ringledger.operators.joins import join_group_summary
from ringledger.runtime import materialize
from ringledger.settings import UNKNOWN_LABEL

# A bias feature added to every description. Its counts give the number of queues per label.
_WILDCARD = "*"


def extract_features(description: Column | str) -> Column:
    """Extract distinct words and their two-letter prefixes, so that "FR" matches "French"."""
    words = regexp_extract_all(lower(upper(description)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    prefixes = transform(words, lambda word: concat(word.substr(1, 2), lit("*")))
    return array_distinct(concat(words, prefixes, array(lit(_WILDCARD))))


def cross_validate(
    queue_config: DataFrame, tracked_queues: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Predict an out-of-fold label for each tracked queue with a description, split by centre."""
    queues = materialize(
        queue_config.filter(col("description") != "")
        .select("queue_id", extract_features("description").alias("features"))
        .join(tracked_queues, "queue_id")
        .select(
            "queue_id",
            pmod("centre_id", lit(n_folds)).cast("int").alias("fold"),
            col("queue_label").alias("true_label"),
            "features",
        )
    )
    queue_features = queues.withColumn("feature", explode("features"))
    scores = (
        join_group_summary(
            queue_features,
            _fit_feature_weights(queue_features, n_folds),
            ["fold", "feature"],
        )
        .groupBy("queue_id", "label")
        .agg(F.sum("weight").alias("score"))
    )
    best_label = min_by("label", struct(-col("score"), "label"))
    predictions = scores.groupBy("queue_id").agg(best_label.alias("predicted_label"))
    return (
        queues.drop("features")
        .join(predictions, "queue_id", "left")
        .fillna({"predicted_label": UNKNOWN_LABEL})
    )


def _fit_feature_weights(queue_features: DataFrame, n_folds: int) -> DataFrame:
    """Fit log-score weights per feature and label for each fold, using the other folds' counts.

    Each feature is smoothed with a pseudo-count of one, split among the labels by their priors. A
    label never seen with a feature then has weight 0 and needs no row. Weights are scaled to
    integers so that their sum is independent of row order.
    """
    folds = lit(list(range(n_folds)))
    counts = (
        queue_features.groupBy("fold", "feature", col("true_label").alias("label"))
        .count()
        .withColumn("fold", explode(array_remove(folds, col("fold"))))
        .groupBy("fold", "feature", "label")
        .agg(F.sum("count").alias("n_with"))
    )
    is_wildcard = col("feature") == _WILDCARD
    feature_count = col("n_with")
    prior = col("prior")
    label_share = feature_count / F.sum(feature_count).over(Window.partitionBy("fold"))
    label_priors = counts.filter(is_wildcard).select(
        "fold", "label", label_share.alias("prior")
    )
    weight = when(is_wildcard, log(prior)).otherwise(log1p(feature_count / prior))
    return join_group_summary(counts, label_priors, ["fold", "label"]).select(
        "fold", "feature", "label", (weight * 1e6).cast("bigint").alias("weight")
    )
