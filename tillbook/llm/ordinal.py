"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

Given the score s = w . x, P(grade <= k) = sigmoid(thresholds[k] - s). The weights are shared across
thresholds (proportional odds), so a higher score always means a higher grade.
"""

from __future__ import annotations

import numpy as np

_ROUNDS = 40
_SWEEPS = 8
_NEW_FEATURES_PER_ROUND = 25
_TOLERANCE = 1e-3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    return np.diff(sigmoid(thresholds - scores[:, None]), prepend=0.0, append=1.0)


def fit_ordinal(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    grades: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float = 0.03,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by penalised maximum likelihood.

    The L1 term is ``l1_penalties @ |weights|``. A small ``l2_penalty`` spreads weight across
    correlated features.

    The input is in COO format: row ``row_ids[i]`` has feature ``feature_ids[i]``. Grades are
    zero-based, and each must occur at least once. Uses coordinate descent over an active set, adding
    the features with the largest gradient-to-penalty ratio in each round.
    """
    order = np.argsort(feature_ids, kind="stable")
    rows_by_feature = np.split(
        row_ids[order],
        np.searchsorted(feature_ids[order], np.arange(1, len(l1_penalties))),
    )
    cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    thresholds = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
    weights = np.zeros(len(l1_penalties))
    scores = np.zeros(len(grades))

    def loss_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its score."""
        lower, upper = (
            sigmoid(thresholds[grades[rows] + side] - scores[rows]) for side in (0, 1)
        )
        return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)

    for round_idx in range(_ROUNDS):
        gradients = np.bincount(
            feature_ids, loss_derivatives(slice(None))[0][row_ids], len(l1_penalties)
        )
        priority = np.where(weights == 0, np.abs(gradients) / l1_penalties, 0)
        candidates = np.argsort(-priority, kind="stable")[
            : _NEW_FEATURES_PER_ROUND * (round_idx + 1)
        ]
        active_set = [*np.flatnonzero(weights), *candidates[priority[candidates] > 1]]
        prev_params = np.concatenate([weights, thresholds[1:-1]])
        for _ in range(_SWEEPS):
            for j in active_set:
                gradient, hessian = (
                    values.sum() for values in loss_derivatives(rows_by_feature[j])
                )
                gradient = gradient + l2_penalty * weights[j]
                hessian = hessian + l2_penalty
                newton_weight = weights[j] - gradient / hessian
                shrinkage = l1_penalties[j] / hessian
                step = min(
                    1.0,
                    max(
                        -1.0,
                        newton_weight
                        - min(shrinkage, max(-shrinkage, newton_weight))
                        - weights[j],
                    ),
                )
                weights[j] += step
                scores[rows_by_feature[j]] += step
            for k in range(1, len(thresholds) - 1):
                thresholds[k] += _threshold_step(thresholds, k, scores, grades)
        if np.allclose(
            prev_params, np.concatenate([weights, thresholds[1:-1]]), 0, _TOLERANCE
        ):
            break
    return weights, thresholds[1:-1]


def _threshold_step(
    thresholds: np.ndarray, k: int, scores: np.ndarray, grades: np.ndarray
) -> float:
    """Return the Newton step for the threshold between grades k - 1 and k.

    The step is clipped to [-1, 1] and to half the distance to each adjacent threshold.
    """
    gradient = hessian = 0.0
    for grade, adjacent_threshold in (
        (k - 1, thresholds[k - 1]),
        (k, thresholds[k + 1]),
    ):
        grade_scores = scores[grades == grade]
        cdf = sigmoid(thresholds[k] - grade_scores)
        cdf_diff = cdf - sigmoid(adjacent_threshold - grade_scores)
        ratio = (
            cdf
            * (1 - cdf)
            / (cdf_diff + np.copysign(1e-12, thresholds[k] - adjacent_threshold))
        )
        gradient -= ratio.sum()
        hessian += (ratio**2 - ratio * (1 - 2 * cdf)).sum()
    min_step = max(-1, (thresholds[k - 1] - thresholds[k]) / 2)
    max_step = min(1, (thresholds[k + 1] - thresholds[k]) / 2)
    return min(max_step, max(min_step, -gradient / max(hessian, 1e-9)))
