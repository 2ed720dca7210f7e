"""Tests for burst-free baseline failure rates and fitted decline-rate priors."""

from collections import Counter, defaultdict
from math import lgamma

import numpy as np
import pytest

from tests.support import (
    TODAY,
    ago,
    create_df,
    merchant,
    collect_rows,
    daily_stats_row,
    make_events,
)
from tillwatch.functions import beta_binomial
from tillwatch.functions.beta_binomial import MEAN_RANGE, STRENGTH_RANGE
from tillwatch.operators.baselines import burst_free_baselines, fit_decline_priors
from tillwatch.queries import detection
from tillwatch.schemas import DAILY_STATS, EVENTS, MERCHANTS
from tillwatch.sources.dataset import Dataset


def test_bursts_are_removed_iteratively(spark):
    windows = [(400, 8), (200, 190), (100, 45), (100, 20), (19, 19)]
    rows = [
        row
        for hours_ago, counts in enumerate(windows)
        for row in make_events("A", ago(hours=hours_ago), *counts)
    ]
    rows += make_events("always", ago(hours=1), 30, 30)
    assert sorted(
        collect_rows(burst_free_baselines(create_df(spark, EVENTS, rows)))
    ) == [
        ("A", 282 / 819, 27 / 419, 3, 400, 3),
        ("always", 1.0, 1.0, 0, 0, 0),
    ]


def log_likelihood(outcomes, mean, strength):
    alpha = mean * strength
    beta = (1 - mean) * strength

    def log_gamma_ratio(shape, count):
        return lgamma(shape + count) - lgamma(shape) - lgamma(count + 1)

    return sum(
        merchant_count
        * (
            log_gamma_ratio(alpha, failed)
            + log_gamma_ratio(beta, txns - failed)
            - log_gamma_ratio(strength, txns)
        )
        for (txns, failed), merchant_count in outcomes.items()
    )


def test_fitted_priors_are_at_least_as_good_as_grid_search(spark, data_dir):
    rows = detection.fit_decline_priors(spark, data_dir).collect()
    assert len(rows) == Dataset(spark, data_dir).merchants.count()

    outcomes_by_industry = defaultdict(Counter)
    for row in rows:
        outcomes_by_industry[row.industry, row.prior_mean, row.prior_strength][
            row.txns, row.failed
        ] += 1
        alpha = row.prior_mean * row.prior_strength
        assert row.fitted_rate == (row.failed + alpha) / (row.txns + row.prior_strength)
    assert len(outcomes_by_industry) == len({row.industry for row in rows})

    grid = [
        (m, s)
        for m in np.geomspace(*MEAN_RANGE, 80)
        for s in np.geomspace(*STRENGTH_RANGE, 25)
    ]
    for (_, mean, strength), outcomes in outcomes_by_industry.items():
        assert MEAN_RANGE[0] <= mean <= MEAN_RANGE[1]
        assert STRENGTH_RANGE[0] <= strength <= STRENGTH_RANGE[1]
        best_log_likelihood = max(log_likelihood(outcomes, *point) for point in grid)
        assert log_likelihood(outcomes, mean, strength) >= best_log_likelihood - 0.01


def test_fitted_rates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(5)
    true_rates = rng.beta(0.1 * 60, 0.9 * 60, 3000)
    txns = rng.choice([3, 10, 40, 50_000], 3000) + rng.integers(0, 3, 3000)
    failed = rng.binomial(txns, true_rates)
    merchants = [merchant(f"{n:04d}") for n in range(3000)]
    merchants.append(merchant("new", 0.25, industry="Kites"))
    daily_stats = [
        daily_stats_row(f"{n:04d}", TODAY, int(txns[n]), int(failed[n]))
        for n in range(3000)
    ]

    priors_df = fit_decline_priors(
        create_df(spark, MERCHANTS, merchants),
        create_df(spark, DAILY_STATS, daily_stats),
    )
    *existing_merchants, new_merchant = priors_df.orderBy("merchant_id").collect()
    assert existing_merchants[0].prior_mean == pytest.approx(0.1, rel=0.05)
    assert existing_merchants[0].prior_strength == pytest.approx(60, rel=0.2)
    fitted_rates = np.array([row.fitted_rate for row in existing_merchants])
    assert (
        np.mean((fitted_rates - true_rates) ** 2)
        < np.mean((failed / txns - true_rates) ** 2) / 4
    )
    assert new_merchant.fitted_rate == 0.25


def test_large_counts_are_not_rounded_before_fitting(spark, monkeypatch):
    def fake_fit_industry(histograms):
        txn_counts = histograms.value[histograms.measure == "txns"]
        return (
            histograms[["industry"]]
            .head(1)
            .assign(prior_mean=0.0, prior_strength=len(txn_counts))
        )

    monkeypatch.setattr(beta_binomial, "fit_industry", fake_fit_industry)
    merchants_df = create_df(spark, MERCHANTS, [merchant(f"{n}") for n in range(50)])
    daily_stats_df = create_df(
        spark,
        DAILY_STATS,
        [daily_stats_row(f"{n}", TODAY, 10**9 + n) for n in range(50)],
    )
    assert fit_decline_priors(merchants_df, daily_stats_df).first().prior_strength == 50
