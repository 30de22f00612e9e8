"""Per-area ARIMA order selection by AIC, using exact Gaussian likelihoods.

Series of equal length share a covariance matrix under the same parameters. Each worker therefore
inverts the matrices of a parameter grid once, then scores every candidate for a batch of areas
with one matrix product. No step can fail for an individual area.
"""

import math
from collections.abc import Sequence
from functools import cache, partial
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from areacast.models.arima import PARAMETER_LIMIT, collect_train_levels
from areacast.operators.summaries import Batches, ship_package
from areacast.preparation.scenarios import Scenario


class Order(NamedTuple):
    """The autoregressive order, degree of differencing and moving-average order."""

    p: int
    d: int
    q: int


SMALL_ORDERS = [Order(p, d, q) for p, d, q in product(range(3), repeat=3) if p + q <= 2]

_FIT_SCHEMA = (
    "scenario string, zip bigint, p int, d int, q int, n int, mu double, ar array<double>, "
    "ma array<double>, sigma2 double, loglik double, aic double, chosen boolean, "
    "forecasts array<double>"
)
_FINE_STEPS = np.r_[np.arange(-39, 40) / 20, -PARAMETER_LIMIT, PARAMETER_LIMIT]
_COARSE_CANDIDATES = 5_000
_AREA_BATCH_SIZE = 512


class _CandidateGrid(NamedTuple):
    """Candidate coefficients with likelihood and forecast terms precomputed for one series length."""

    ar: np.ndarray
    ma: np.ndarray
    precision: np.ndarray
    log_determinant: np.ndarray
    forecast_weights: np.ndarray


def search_orders(
    series: DataFrame,
    scenarios: Sequence[Scenario],
    last_year: int,
    orders: Sequence[tuple[int, int, int]] = SMALL_ORDERS,
) -> DataFrame:
    """Fit each order to each row of ``collect_train_levels`` and forecast through ``last_year``.

    Likelihoods are only comparable at the same degree of differencing, so one order is ``chosen``
    for each ``d``. An order is skipped for a series if differencing leaves no observations.
    """
    ship_package(series.sparkSession)
    sorted_orders = sorted(
        {Order(*order) for order in orders}, key=lambda order: (order.d, order)
    )
    if any(min(order) < 0 for order in sorted_orders):
        raise ValueError("An order can't be negative.")
    horizon = f"greatest({last_year} - cutoff, 0) AS ahead"
    areas = collect_train_levels(series, scenarios).selectExpr(
        "scenario", "zip", "levels", horizon
    )
    return areas.mapInArrow(partial(_search_batches, sorted_orders), _FIT_SCHEMA)


def _search_batches(orders: Sequence[Order], batches: Batches) -> Batches:
    for batch in batches:
        shapes = np.column_stack(
            [pc.list_value_length(batch["levels"]), batch["ahead"]]
        )
        for length, horizon in np.unique(shapes, axis=0).tolist():
            shape_group = batch.filter((shapes == (length, horizon)).all(axis=1))
            for start in range(0, len(shape_group), _AREA_BATCH_SIZE):
                valid_orders = (order for order in orders if order.d < length)
                for _, candidates in groupby(valid_orders, key=lambda order: order.d):
                    yield from _compare_orders(
                        shape_group[start : start + _AREA_BATCH_SIZE],
                        list(candidates),
                        horizon,
                    )


def _compare_orders(
    areas: pa.RecordBatch, candidates: Sequence[Order], ahead: int
) -> Batches:
    levels = areas["levels"].flatten().to_numpy().reshape(len(areas), -1)
    fits = [_fit(levels, order, ahead) for order in candidates]
    best = np.nan_to_num([fit["aic"] for fit, _ in fits]).argmin(axis=0)
    for index, (order, (fit, forecasts)) in enumerate(
        zip(candidates, fits, strict=True)
    ):
        sizes = order._asdict() | {"n": levels.shape[1] - order.d}
        columns = {
            name: np.full(len(areas), size, np.int32) for name, size in sizes.items()
        }
        columns |= fit | {"chosen": best == index, "forecasts": forecasts}
        keys = {name: areas[name] for name in ("scenario", "zip")}
        yield pa.record_batch(
            keys | {name: _as_arrow(values) for name, values in columns.items()}
        )


def _as_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def _fit(levels: np.ndarray, order: Order, ahead: int) -> tuple[dict, np.ndarray]:
    """Return each series' maximum-likelihood fit and forecasts. Perfect fits get a NaN ``loglik``."""
    values = np.diff(levels, order.d)
    size, has_mean = values.shape[1], order.d == 0
    grid = _build_grid(order.p, order.q, size, ahead)
    mu = values[:, 0] * float(has_mean)
    x = values - mu[:, None]

    outer_products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    sum_squares = outer_products @ grid.precision.reshape(-1, size * size).T
    weighted_sums = x @ grid.precision.sum(axis=2).T * has_mean
    mean_shifts = weighted_sums / grid.precision.sum(axis=(1, 2))
    best = (
        (sum_squares - weighted_sums * mean_shifts)
        * np.exp(grid.log_determinant / size)
    ).argmin(axis=1)

    best_shift = mean_shifts[np.arange(len(x)), best]
    mu, x = mu + best_shift, x - best_shift[:, None]
    sigma2 = np.einsum("ai,aij,aj->a", x, grid.precision[best], x) / size
    log_variance = np.log(2 * np.pi * np.where(sigma2 > 0, sigma2, np.nan))
    loglik = -(size * (log_variance + 1) + grid.log_determinant[best]) / 2
    forecasts = mu[:, None] + np.einsum("ahi,ai->ah", grid.forecast_weights[best], x)
    for diff_order in reversed(range(order.d)):
        forecasts = np.diff(levels, diff_order)[:, -1:] + forecasts.cumsum(axis=1)
    fit = {
        "mu": mu,
        "ar": grid.ar[best],
        "ma": grid.ma[best],
        "sigma2": sigma2,
        "loglik": loglik,
    }
    return fit | {"aic": 2 * (order.p + order.q + 1 + has_mean - loglik)}, forecasts


@cache
def _build_grid(p: int, q: int, size: int, ahead: int) -> _CandidateGrid:
    """Build the candidate grid, deriving autocovariances from the stationary state-space form."""
    ar, ma = _candidate_coefficients(p, q)
    dim = max(p, q + 1)
    transition = _companion_matrices(np.pad(ar, [(0, 0), (0, dim - p)]))
    loading = np.pad(
        np.column_stack([np.ones(len(ma)), ma]), [(0, 0), (0, dim - q - 1)]
    )
    kronecker = np.einsum("cij,ckl->cikjl", transition, transition).reshape(
        -1, dim**2, dim**2
    )
    noise_cov = (loading[:, :, None] * loading[:, None, :]).reshape(-1, dim**2, 1)
    autocovs = [
        np.linalg.solve(np.eye(dim**2) - kronecker, noise_cov).reshape(-1, dim, dim)
    ]
    while len(autocovs) < size + ahead:
        autocovs.append(transition @ autocovs[-1])
    lags = np.abs(np.subtract.outer(np.arange(size + ahead), np.arange(size)))
    cov, cross_cov = np.split(np.array(autocovs)[:, :, 0, 0].T[:, lags], [size], axis=1)
    precision = np.linalg.inv(cov)
    return _CandidateGrid(
        ar, ma, precision, np.linalg.slogdet(cov).logabsdet, cross_cov @ precision
    )


@cache
def _candidate_coefficients(p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all AR/MA coefficient pairs, sorted by norm so ties resolve to the smallest."""
    n_points = max(math.floor(_COARSE_CANDIDATES ** (1 / max(p + q, 1))) - 1, 2) | 1
    polynomial_fn = (
        _fine_polynomials
        if p + q <= 2
        else partial(_coarse_polynomials, points=n_points)
    )
    pairs = np.array(
        [[*ar, *(0 - ma)] for ar, ma in product(polynomial_fn(p), polynomial_fn(q))]
    )
    pairs = pairs[np.argsort(np.square(pairs).sum(axis=1), kind="stable")]
    return pairs[:, :p], pairs[:, p:]


def _fine_polynomials(degree: int) -> np.ndarray:
    """Generate coefficients in steps of 0.05 with inverse roots within ``PARAMETER_LIMIT``."""
    coefficients = np.array(list(product(_FINE_STEPS, repeat=degree)))
    moduli = np.abs(np.linalg.eigvals(_companion_matrices(coefficients)))
    return coefficients[(moduli <= PARAMETER_LIMIT).all(axis=1)]


def _coarse_polynomials(degree: int, points: int) -> np.ndarray:
    """Generate coefficients from evenly spaced partial autocorrelations, ensuring stability."""
    pacf_grid = np.array(
        list(product(np.linspace(-1, 1, points + 2)[1:-1], repeat=degree))
    )
    coefficients = pacf_grid[:, :0]
    for pacf in pacf_grid.T[:, :, None]:
        coefficients = np.hstack([coefficients - pacf * coefficients[:, ::-1], pacf])
    return coefficients * PARAMETER_LIMIT ** np.arange(1, degree + 1)


def _companion_matrices(coefficients: np.ndarray) -> np.ndarray:
    count, degree = coefficients.shape
    matrices = np.tile(np.eye(degree, k=1), (count, 1, 1))
    matrices[:, :, :1] = coefficients[:, :, None]
    return matrices
