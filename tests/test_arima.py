from functools import cache
from itertools import product

import numpy as np
import pytest

from areacast.models import arima
from areacast.models.arima_orders import search_orders
from areacast.operators.rows import create_small_df
from areacast.preparation.scenarios import LONG, SCENARIOS
from tests import brute_force
from tests.support import assert_same_rows

rng = np.random.default_rng(3)
CONSTANT, TOO_SHORT, WITH_GAP, ENDS_EARLY, JUST_ENOUGH = range(100, 105)
SERIES = {
    **{
        area: dict(enumerate(rng.integers(50, 90, 10).tolist(), 2012))
        for area in range(8)
    },
    8: {year: 10 + 3 * (year - 2012) for year in range(2012, 2022)},
    9: {year: 10**12 * (year % 2) for year in range(2012, 2022)},
    CONSTANT: dict.fromkeys(range(2012, 2022), 7),
    TOO_SHORT: {2015: 1, 2016: 5, 2017: 2, 2018: 8},
    WITH_GAP: {2012: 1, 2013: 4, 2015: 1, 2016: 5, 2017: 2, 2018: 8},
    ENDS_EARLY: {2012: 1, 2013: 4, 2014: 1, 2015: 1, 2016: 5, 2017: 2},
    JUST_ENOUGH: {2014: 3, 2015: 1, 2016: 5, 2017: 2, 2018: 8, 2020: 4},
}


@pytest.fixture(scope="module")
def series(spark):
    rows = (
        (area, *entry) for area, counts in SERIES.items() for entry in counts.items()
    )
    return create_small_df(spark, rows, "zip bigint, year int, est bigint")


@pytest.fixture(scope="module")
def fits(series):
    rows = arima.fit_parameters(series, SCENARIOS).collect()
    return {(row.scenario, row.zip): row for row in rows}


def train_differences(fit):
    return np.diff(
        [float(est) for year, est in SERIES[fit.zip].items() if year <= fit.cutoff]
    )


def test_fit_requires_gapless_series_of_at_least_five_years_up_to_cutoff(fits):
    edge_case_keys = {key for key in fits if key[1] >= CONSTANT}
    assert edge_case_keys == {
        ("short", CONSTANT),
        ("long", CONSTANT),
        ("long", JUST_ENOUGH),
    }
    constant = fits["long", CONSTANT]
    assert (constant.phi, constant.theta, constant.sigma2, constant.loglik) == (
        0,
        0,
        0,
        None,
    )


def test_likelihood_is_exact_and_maximal_over_grid(fits):
    grid = list(product(np.arange(-9, 10) / 10, repeat=2))
    for fit in (fit for fit in fits.values() if fit.zip != CONSTANT):
        diffs = train_differences(fit)
        assert fit.n == len(diffs) and max(abs(fit.phi), abs(fit.theta)) <= 0.99
        expected = brute_force.arma_likelihood(diffs, fit.phi, fit.theta)
        assert (fit.sigma2, fit.loglik) == pytest.approx(expected)
        best_loglik = max(
            brute_force.arma_likelihood(diffs, *point)[1] for point in grid
        )
        assert fit.loglik >= best_loglik - 1e-9


def test_forecasts_match_conditional_expectation_given_full_series(series, fits):
    predictions = arima.ArimaModels.fit(series, LONG, 2021).predict(series).collect()
    assert len(predictions) == 3 * sum(scenario == "long" for scenario, _ in fits)
    for row in predictions:
        fit = fits["long", row.zip]
        future_diffs = brute_force.arma_expectation(
            train_differences(fit), fit.phi, fit.theta, row.year - 2018
        )
        assert row.est_pred == pytest.approx(fit.last_est + future_diffs.sum())
        assert row.est_true == SERIES[row.zip].get(row.year)


def test_backtest_scores_only_years_with_actuals(series):
    forecasts = arima.forecast(arima.fit_parameters(series, SCENARIOS), 2021)
    joined_df = arima.join_actuals(forecasts, series)
    expected = []
    for key, group in (
        joined_df.toPandas().dropna(subset="est_true").groupby(["scenario", "year"])
    ):
        errors, baseline_errors = (
            group[name] - group["est_true"] for name in ("est_pred", "last_est")
        )
        rmse, baseline_rmse = map(
            brute_force.root_mean_square, (errors, baseline_errors)
        )
        expected.append(
            (key[0], int(key[1]), len(group), rmse, errors.mean(), baseline_rmse)
        )
    assert_same_rows(arima.score_by_year(joined_df), expected)


def test_fits_batch_with_only_constant_series(series):
    assert (
        arima.fit_parameters(series.where(f"zip = {CONSTANT}"), [LONG]).first().sigma2
        == 0
    )


@cache
def covariance(ar, ma, size):
    """Compute the autocovariance matrix of an ARMA process from its impulse response."""
    response = np.zeros(4000)
    response[: len(ma) + 1] = [1, *ma]
    for t in range(1, len(response) if ar else 0):
        response[t] += sum(
            ar[lag] * response[t - lag - 1] for lag in range(min(len(ar), t))
        )
    autocov = np.array(
        [response[lag:] @ response[: len(response) - lag] for lag in range(size)]
    )
    return autocov[np.abs(np.subtract.outer(np.arange(size), np.arange(size)))]


def likelihood(x, cov):
    sigma2 = x @ np.linalg.solve(cov, x) / len(x)
    return (
        sigma2,
        -(len(x) * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(cov)[1]) / 2,
    )


@cache
def tenths(degree, sign):
    candidates = product(np.arange(-19, 20) / 10, repeat=degree)
    return [
        c for c in candidates if all(abs(np.roots([1, *(sign * v for v in c)])) <= 0.99)
    ]


@pytest.fixture(scope="module")
def searched(series):
    fits = search_orders(series, [LONG], 2021).collect()
    return (
        fits
        + search_orders(
            series, [LONG], 2021, [(2, 3, 1), (0, 3, 3), (0, 7, 0)]
        ).collect()
    )


def get_train_levels(fit):
    return np.array(
        [est for year, est in SERIES[fit.zip].items() if year <= 2018], float
    )


def test_likelihood_and_forecasts_are_exact_for_every_order(searched):
    assert len(searched) == 12 * 20
    for fit in searched:
        x = np.diff(get_train_levels(fit), fit.d) - fit.mu
        assert (fit.n, len(fit.ar), len(fit.ma)) == (len(x), fit.p, fit.q)
        cov = covariance(tuple(fit.ar), tuple(fit.ma), fit.n + 3)
        train_cov = cov[: fit.n, : fit.n]
        future_diffs = (
            np.diff(np.append(get_train_levels(fit), fit.forecasts), fit.d)[-3:]
            - fit.mu
        )
        expected = cov[fit.n :, : fit.n] @ np.linalg.solve(train_cov, x)
        assert future_diffs == pytest.approx(
            expected, abs=1e-7 * get_train_levels(fit).max()
        )
        if x.any():
            assert (fit.sigma2, fit.loglik) == pytest.approx(likelihood(x, train_cov))
            assert fit.aic == pytest.approx(
                2 * (fit.p + fit.q + 1 + (fit.d == 0) - fit.loglik)
            )
        else:
            assert (
                not any([*fit.ar, *fit.ma, fit.sigma2])
                and fit.loglik is fit.aic is None
            )


def test_order_search_maximizes_likelihood_over_grid_and_selects_lowest_aic(searched):
    for fit in searched:
        candidates = [
            other for other in searched if (other.zip, other.d) == (fit.zip, fit.d)
        ]
        assert fit.chosen == (
            fit is min(candidates, key=lambda r: (r.aic or 0, r.p, r.q))
        )
    for fit in (fit for fit in searched if fit.zip < 2 and fit.d < 3):
        values = np.diff(get_train_levels(fit), fit.d)
        ones = np.ones(fit.n)
        for ar, ma in product(tenths(fit.p, -1), tenths(fit.q, 1)):
            cov = covariance(ar, ma, 7)[: fit.n, : fit.n]
            mu = 0 if fit.d else np.average(values, weights=np.linalg.solve(cov, ones))
            assert likelihood(values - mu, cov)[1] <= fit.loglik + 1e-9
