"""Lasso regression on all predictors and per-area indicators, with a cross-validated penalty.

All 600 fits in a search are computed from the QR factors of five blocks. An indicator's coefficient
can only be nonzero if its area's residuals exceed the penalty. Few areas qualify, and fewer still
as the number of areas grows. The search therefore starts without indicators, checks the KKT
conditions for every area and fit in one pass, and adds violating areas until none remain. The
result is the exact minimizer over all indicators.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from areacast.models.design import (
    BLOCKS,
    DESIGN_COLUMNS,
    Areas,
    TrainingSet,
    leave_one_out,
)
from areacast.models.least_squares import Factor, merge_factors
from areacast.models.linear import LinearModel

PATH_STEPS = 100
SMALLEST_ALPHA_RATIO = 1e-3

# Areas with the largest KKT violations are added first. The next check finds any that remain.
AREAS_PER_CHECK = 128

_TOLERANCE = 1e-10
# Diagonal jitter that makes exactly collinear columns solvable; too small to affect results.
_JITTER = 1e-12
_ALL_BLOCKS = -1


@dataclass(frozen=True)
class LassoSearch:
    """Search results: penalties in descending order, their CV errors, and the best model."""

    alphas: list[float]
    cv_mse: list[float]
    chosen: int
    model: LinearModel


def search_lasso(train: TrainingSet) -> LassoSearch | None:
    """Cross-validate the regularization path over blocks.

    Returns None if there are fewer than five rows or the target is constant.
    """
    if train.size < BLOCKS or not train.overall.std[0]:
        return None
    indicators: list[int] = []
    while True:
        blocks = train.by_block(indicators)
        train_factors = leave_one_out(blocks) | {
            _ALL_BLOCKS: merge_factors(blocks.values())
        }
        scale = np.append(train.overall.scale, np.ones(len(indicators)))
        alpha_max = np.abs(_gram(train_factors[_ALL_BLOCKS], scale)[0, 1:]).max()
        alphas = alpha_max * np.geomspace(1.0, SMALLEST_ALPHA_RATIO, PATH_STEPS)
        paths = {
            fold: _residual_weights(factor, scale, alphas)
            for fold, factor in train_factors.items()
        }
        violations = _find_kkt_violations(
            train, indicators, train_factors, paths, alphas
        )
        if not violations:
            break
        indicators = sorted(indicators + violations)

    fold_mse = [
        np.square(block.around(train_factors[fold].mean) @ paths[fold]).sum(axis=0)
        / block.rows
        for fold, block in blocks.items()
    ]
    cv_mse = np.mean(fold_mse, axis=0)
    best_idx = int(cv_mse.argmin())
    slopes = -paths[_ALL_BLOCKS][1:, best_idx] / scale[0]
    model = LinearModel.of(train, train_factors[_ALL_BLOCKS], slopes, indicators)
    model = replace(model, settings={"alpha": float(alphas[best_idx])})
    return LassoSearch(alphas.tolist(), cv_mse.tolist(), best_idx, model)


def fit_lasso(train: TrainingSet) -> LinearModel | None:
    """Fit the lasso with a cross-validated penalty, stored in ``settings["alpha"]``."""
    search = search_lasso(train)
    return search.model if search else None


def refit_lasso(train: TrainingSet, alpha: float) -> LinearModel:
    """Refit the lasso with a penalty previously selected on a smaller training set."""
    indicators, alphas = [], np.array([alpha])
    while True:
        factor = merge_factors(train.by_year(indicators).values())
        scale = np.append(train.overall.scale, np.ones(len(indicators)))
        path = _residual_weights(factor, scale, alphas)
        fits = {_ALL_BLOCKS: factor}, {_ALL_BLOCKS: path}
        if not (violations := _find_kkt_violations(train, indicators, *fits, alphas)):
            model = LinearModel.of(train, factor, -path[1:, 0] / scale[0], indicators)
            return replace(model, settings={"alpha": alpha})
        indicators = sorted(indicators + violations)


def _gram(factor: Factor, scale: np.ndarray) -> np.ndarray:
    standardized = factor.centered * scale
    return standardized.T @ standardized / factor.rows


def _residual_weights(
    factor: Factor, scale: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """Return a weight column per penalty that maps a centered row to its standardized residual."""
    gram = _gram(factor, scale)
    feature_gram = gram[1:, 1:] + _JITTER * np.eye(len(gram) - 1)
    slopes, columns = np.zeros(len(feature_gram)), []
    for alpha in alphas:
        slopes = _solve_active_set(feature_gram, gram[0, 1:], alpha, slopes)
        columns.append(np.append(1.0, -slopes) * scale)
    return np.column_stack(columns)


def _solve_active_set(
    gram: np.ndarray, xty: np.ndarray, alpha: float, slopes: np.ndarray
) -> np.ndarray:
    """Solve the lasso exactly by the active-set method of Osborne, Presnell and Turlach (2000)."""
    signs = np.sign(slopes)
    for _ in range(100 * len(slopes)):
        active = np.flatnonzero(signs)
        candidate = np.zeros_like(slopes)
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (xty - alpha * signs)[active]
        )
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if len(sign_changes):
            step_sizes = slopes[sign_changes] / (slopes - candidate)[sign_changes]
            signs[sign_changes[step_sizes.argmin()]] = 0
            slopes = (slopes + step_sizes.min() * (candidate - slopes)) * np.abs(signs)
            continue
        slopes = candidate
        residual_corr = np.where(signs == 0, xty - gram @ slopes, 0.0)
        entering_idx = np.abs(residual_corr).argmax()
        if abs(residual_corr[entering_idx]) <= alpha + _TOLERANCE:
            return slopes
        signs[entering_idx] = np.sign(residual_corr[entering_idx])
    raise ArithmeticError(f"The lasso did not converge at penalty {alpha}.")


def _find_kkt_violations(
    train: TrainingSet,
    indicators: Sequence[int],
    train_factors: dict[int, Factor],
    paths: dict[int, np.ndarray],
    alphas: np.ndarray,
) -> list[int]:
    """Return the areas without an indicator whose residuals most exceed the penalty in any fit."""
    block_starts = train.block_starts
    num_columns = len(DESIGN_COLUMNS)
    fits = {
        fold: (factor.rows, paths[fold][:num_columns], factor.mean @ paths[fold])
        for fold, factor in train_factors.items()
    }

    def select_top_violations(*partials: dict[int, float]) -> dict[int, float]:
        entries = (
            entry for excess_by_area in partials for entry in excess_by_area.items()
        )
        return dict(
            heapq.nlargest(AREAS_PER_CHECK, entries, key=lambda entry: entry[::-1])
        )

    def compute_violations(areas: Areas) -> Iterator[tuple[int, dict[int, float]]]:
        blocks = areas.blocks(block_starts)
        lacks_indicator = ~np.isin(areas.zips, indicators)
        for fold, (num_rows, weights, offsets) in fits.items():
            zips, counts, means = areas.where(
                lacks_indicator & (blocks != fold)
            ).means()
            residual_corr = (
                np.abs(means @ weights - offsets) * (counts / num_rows)[:, None]
            )
            excess = (residual_corr - alphas).max(axis=1)
            is_violation = excess > _TOLERANCE
            yield fold, select_top_violations(
                dict(
                    zip(zips[is_violation].tolist(), excess[is_violation], strict=True)
                )
            )

    return sorted(
        set().union(
            *train.summarize(compute_violations, select_top_violations).values()
        )
    )
