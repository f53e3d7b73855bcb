"""Minimum covariance determinant (MCD) estimation with FAST-MCD (Rousseeuw and Van Driessen, 1999).

Features must be scaled so that one unit is the smallest meaningful difference. Every covariance
matrix is regularised by adding the identity, so a near-constant feature cannot make it singular.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

_N_STARTS = 20
_N_BEST_CANDIDATES = 3
_REWEIGHTING_LEVEL = 0.975


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3


def mean_and_covariance(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centre = points.mean(axis=0)
    deviations = points - centre
    return centre, deviations.T @ deviations / len(points) + np.eye(points.shape[1])


def squared_mahalanobis_distances(
    points: np.ndarray, centre: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    deviations = points - centre
    return (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)


def find_mcd_subset(points: np.ndarray) -> np.ndarray:
    """Return the subset of (n + p + 1) // 2 points with the lowest covariance determinant found."""
    n, p = points.shape
    support_size = min(n, (n + p + 1) // 2)

    def log_det(subset: np.ndarray) -> float:
        return np.linalg.slogdet(mean_and_covariance(subset)[1])[1]

    def c_step(subset: np.ndarray) -> np.ndarray:
        distances = squared_mahalanobis_distances(points, *mean_and_covariance(subset))
        return points[
            np.sort(np.argpartition(distances, support_size - 1)[:support_size])
        ]

    def run_to_convergence(subset: np.ndarray) -> np.ndarray:
        while log_det(next_subset := c_step(subset)) < log_det(subset):
            subset = next_subset
        return subset

    rng = np.random.default_rng(0)
    initial_subsets = [
        rng.choice(points, min(n, p + 1), replace=False) for _ in range(_N_STARTS)
    ]
    initial_subsets.append(np.median(points, axis=0, keepdims=True))
    candidates = sorted(
        (c_step(c_step(initial)) for initial in initial_subsets), key=log_det
    )
    return min(map(run_to_convergence, candidates[:_N_BEST_CANDIDATES]), key=log_det)


def find_inliers(points: np.ndarray) -> np.ndarray:
    """Return the points within the reweighting cutoff of the raw MCD estimate."""
    dof = points.shape[1]
    distances = squared_mahalanobis_distances(
        points, *mean_and_covariance(find_mcd_subset(points))
    )
    # Consistency correction: the MCD subset underestimates the covariance, so rescale it to match
    # the median distance.
    correction = max(1.0, np.median(distances) / chi_square_quantile(0.5, dof))
    return points[
        distances <= correction * chi_square_quantile(_REWEIGHTING_LEVEL, dof)
    ]
