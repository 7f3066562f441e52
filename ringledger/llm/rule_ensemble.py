"""A sparse rule ensemble (RuleFit) that is interpretable and cheap to apply as a column expression.

Candidate rules are the decision paths of shallow boosted trees, and a lasso logistic regression
selects a small subset. See Friedman and Popescu, "Predictive learning via rule ensembles" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

# Prior probability of a positive label, weighted as one additional labelled row.
PRIOR = 0.75

_LEARNING_RATE = 0.2
_MIN_LEAF = 2

Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on one statistic: ``> bound`` if ``above``, otherwise ``<= bound``."""

    statistic: str
    above: bool
    bound: float

    def holds(self, statistics: Sample | Column):
        """Evaluate the condition on a sample's arrays or a struct column with the same names."""
        value = statistics[self.statistic]
        return value > self.bound if self.above else value <= self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Sample | Column):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @property
    def statistics(self) -> list[str]:
        """The sorted names of the statistics referenced by the rules."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def probability(self, statistics: Column) -> Column:
        """Return the probability of a positive label, given a struct column of statistics."""
        terms = (
            when(_evaluate_rule(rule, statistics), w).otherwise(0.0)
            for rule, w in self.weights.items()
        )
        return 1.0 / (1.0 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rules(
    sample: Sample,
    labels: np.ndarray,
    n_trees: int = 50,
    max_depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary (0/1) labels.

    A larger ``penalty`` selects fewer rules. The model is intercept-only unless both classes occur.
    """
    prior_log_odds = math.log((labels.sum() + PRIOR) / ((1 - labels).sum() + 1 - PRIOR))
    rules = (
        _generate_candidate_rules(sample, labels, n_trees, max_depth)
        if len(set(labels)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior_log_odds, {})
    indicators = np.array(
        [np.ones(len(labels), bool), *(_evaluate_rule(rule, sample) for rule in rules)]
    )
    intercept, *weights = _fit_lasso_logistic(
        indicators, labels, penalty, prior_log_odds
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _generate_candidate_rules(
    sample: Sample, labels: np.ndarray, n_trees: int, max_depth: int
) -> list[Rule]:
    """Extract rules from boosted tree paths, keeping the shortest for each set of matched rows."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    paths: list[Rule] = []
    for _ in range(n_trees):
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        names = rng.permutation(sorted(sample))[: math.ceil(len(sample) / 2)].tolist()
        leaves = list(
            _grow_tree(
                {name: sample[name] for name in names}, residuals, rows, (), max_depth
            )
        )
        for path, mean in leaves:
            paths += [path[:length] for length in range(1, len(path) + 1)]
            if path:
                residuals = residuals - _LEARNING_RATE * mean * _evaluate_rule(
                    path, sample
                )
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(dict.fromkeys(map(_simplify_rule, paths)), key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, sample)).tobytes(), rule
        )
    return list(rules_by_mask.values())


def _simplify_rule(path: Rule) -> Rule:
    """Keep only the deepest condition per statistic and direction, as it has the tightest bound."""
    return tuple(sorted({(cond.statistic, cond.above): cond for cond in path}.values()))


def _grow_tree(
    sample: Sample, targets: np.ndarray, rows: np.ndarray, path: Rule, max_depth: int
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree on ``rows`` and yield each leaf's path and mean target."""
    if max_depth and len(rows) >= 2 * _MIN_LEAF:
        gain, bound, name = max(
            (*_find_best_split(sample[x][rows], targets[rows]), x) for x in sample
        )
        if gain > 1e-9:
            for cond in (Condition(name, False, bound), Condition(name, True, bound)):
                child_rows = rows[cond.holds(sample)[rows]]
                yield from _grow_tree(
                    sample, targets, child_rows, (*path, cond), max_depth - 1
                )
            return
    yield path, targets[rows].sum() / max(len(rows), 1)


def _find_best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared error reduction and threshold, midway between two values."""
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    gains = (
        np.cumsum(targets[order] - targets.mean())[:-1] ** 2
        * len(values)
        / (n_left * n_right)
    )
    gains[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < _MIN_LEAF)] = 0
    best = np.argmax(gains)
    return float(gains[best]), float(values[best : best + 2].mean())


def _fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float, intercept: float
) -> np.ndarray:
    """Fit one weight per row of ``indicators``, where the first is the unpenalized intercept.

    Each iteration minimizes a quadratic approximation of the loss over a working set: the active
    rules plus the few inactive ones whose gradient magnitude most exceeds the penalty.
    """
    weights = np.zeros(len(indicators))
    penalties = np.full(len(indicators), penalty)
    weights[0], penalties[0] = intercept, 0.0
    for _ in range(60):
        active_set = np.union1d([0], np.flatnonzero(weights))
        probs = 1 / (1 + np.exp(-weights[active_set] @ indicators[active_set]))
        gradient = np.einsum("ij,j->i", indicators, probs - labels) / len(labels)
        kkt_violations = np.where(weights == 0, np.abs(gradient) - penalties, 0)
        candidates = np.argsort(-kkt_violations, kind="stable")[:10]
        working_set = np.union1d(active_set, candidates[kkt_violations[candidates] > 0])
        design = indicators[working_set] * np.sqrt(
            np.maximum(probs * (1 - probs), 1e-5) / len(labels)
        )
        step = _coordinate_descent(
            design @ design.T,
            gradient[working_set],
            weights[working_set],
            penalties[working_set],
        )
        weights[working_set] += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-2:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step minimizing an L1-penalized quadratic, by coordinate-wise soft-thresholding."""
    step = np.zeros(len(weights))
    for _ in range(50):
        for i, row in enumerate(hessian):
            unpenalized = weights[i] + step[i] - (gradient[i] + row @ step) / row[i]
            thresholded = math.copysign(
                max(abs(unpenalized) - penalties[i] / row[i], 0), unpenalized
            )
            step[i] = thresholded - weights[i]
    return step
