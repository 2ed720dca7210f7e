"""Maximum likelihood estimation of a beta-binomial model from Spark-aggregated histograms."""

from __future__ import annotations

import numpy as np
import pandas as pd

MEAN_RANGE = (0.005, 0.45)
STRENGTH_RANGE = (2.0, 1000.0)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive ``x`` using Stirling's series, shifted by 6 for accuracy."""
    y = x + 6
    series = (
        (y - 0.5) * np.log(y)
        - y
        + np.log(2 * np.pi) / 2
        + (1 - 1 / (30 * y * y)) / (12 * y)
    )
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def fit_industry(histograms: pd.DataFrame) -> pd.DataFrame:
    """Fit the maximum likelihood prior for one industry.

    ``histograms`` holds the number of ``merchants`` per ``measure`` and ``value``. For a fixed
    strength the likelihood is concave in the mean, so the mean is found by bisection. It may have
    several local maxima in the strength, so that uses a coarse-to-fine grid search. An industry
    with no payments falls back to its mean configured rate and the minimum strength.
    """
    histogram_by_measure = {
        measure: (group["value"].to_numpy(), group["merchants"].to_numpy(float))
        for measure, group in histograms.groupby("measure")
    }

    def log_term(measure: str, shape: np.ndarray) -> np.ndarray:
        values, merchant_counts = histogram_by_measure[measure]
        log_rising_factorial = (
            log_gamma(shape[:, None] + values) - log_gamma(shape)[:, None]
        )
        return (log_rising_factorial * merchant_counts).sum(axis=1)

    def outcome_loglik(mean: np.ndarray, strength: np.ndarray) -> np.ndarray:
        return log_term("failed", mean * strength) + log_term(
            "succeeded", (1 - mean) * strength
        )

    def estimate_mean(strength: np.ndarray) -> np.ndarray:
        low, high = (np.full_like(strength, bound) for bound in MEAN_RANGE)
        for _ in range(20):
            mid = (low + high) / 2
            increasing = outcome_loglik(mid + 1e-5, strength) > outcome_loglik(
                mid - 1e-5, strength
            )
            low = np.where(increasing, mid, low)
            high = np.where(increasing, high, mid)
        return (low + high) / 2

    mean, strength = (
        np.clip(histogram_by_measure["configured"][0][0], *MEAN_RANGE),
        STRENGTH_RANGE[0],
    )
    if histogram_by_measure["txns"][0].any():
        min_strength, max_strength = STRENGTH_RANGE
        for grid_size in (17, 9, 9):
            grid = np.geomspace(min_strength, max_strength, grid_size)
            means = estimate_mean(grid)
            best = int(np.argmax(outcome_loglik(means, grid) - log_term("txns", grid)))
            mean, strength = means[best], grid[best]
            min_strength = grid[max(best - 1, 0)]
            max_strength = grid[min(best + 1, grid_size - 1)]
    return (
        histograms[["industry"]]
        .head(1)
        .assign(prior_mean=mean, prior_strength=strength)
    )
