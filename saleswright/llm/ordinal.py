"""Cumulative-link regression on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Features summed at a time, which bounds the memory of a step.
_SPAN = 1 << 20


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``P(grade >= k) = sigmoid(weights . x - thresholds[k - 1])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the probabilities of grade 1 or more, 2 or more, ..."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    features: int,
    penalty: float,
    steps: int = 300,
    stands_for: np.ndarray | None = None,
) -> OrdinalModel:
    """Fit shared weights and ordered thresholds by maximum likelihood.

    The features are sparse triples; ``grades`` are 0, 1, ... per row, and a row
    counts as often as ``stands_for`` says, or once. With
    two grades this is logistic regression. ``penalty`` is that of the squared
    weights. Thresholds are a first one and positive distances. A constant
    grade gives a model that always returns it.
    """
    count, levels = len(grades), max(2, int(grades.max(initial=0)) + 1)
    times = np.ones(count) if stands_for is None else stands_for
    share = np.array([(times[grades >= k].sum() + 0.5) / (times.sum() + 1) for k in range(1, levels)])
    times = times / max(1, times.sum())
    start = np.maximum.accumulate(np.log((1 - share) / share) + 1e-3 * np.arange(levels - 1))
    theta = np.concatenate([np.zeros(features), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    spans = [slice(a, a + _SPAN) for a in range(0, len(rows), _SPAN)]
    for step in range(1, steps + 1):
        weights, cuts = theta[:features], np.cumsum(np.concatenate([theta[features : features + 1], np.exp(theta[features + 1 :])]))
        scores = sum((np.bincount(rows[s], values[s] * weights[columns[s]], minlength=count) for s in spans), np.zeros(count))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        over, above = sigmoid(scores - edges[grades]), sigmoid(scores - edges[grades + 1])
        slope = times * (over + above - 1)
        chance = np.maximum(over - above, 1e-12)
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades, times * over * (1 - over) / chance)
        np.add.at(by_cut, grades + 1, -times * above * (1 - above) / chance)
        by_cut = by_cut[1:-1]
        steps_down = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1], np.exp(theta[features + 1 :])])
        pull = sum((np.bincount(columns[s], values[s] * slope[rows[s]], minlength=features) for s in spans), penalty * weights)
        gradient = np.concatenate([pull, steps_down])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = 0.1 * min(1, 2 * (1 - step / (steps + 1)))
        theta = theta - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = np.cumsum(np.concatenate([theta[features : features + 1], np.exp(theta[features + 1 :])]))
    return OrdinalModel(theta[:features].astype(np.float32), cuts)
