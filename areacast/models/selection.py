"""Three feature selection methods for the linear model, and a comparison of their results."""

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np

from areacast.columns import PREDICTORS
from areacast.functions.statistics import RANKING_DECIMALS
from areacast.models import linear
from areacast.models.design import (
    BLOCKS,
    INDICATOR_PREFIX,
    Areas,
    TrainingSet,
    leave_one_out,
)
from areacast.models.forest import fit_forest
from areacast.models.least_squares import least_norm, least_norm_by_last_column
from areacast.runtime import run_concurrently

FEATURE_COUNT = 30
ALL_FEATURES = "all"

# Scores within this tolerance are tied. Ties are broken by column order for reproducibility.
_SCORE_TIE_TOLERANCE = 1e-11

# Incremental fits round differently, so candidates this close to the best are refit from scratch.
_ROUNDING_TOLERANCE = 1e-7


class SelectedFeature(NamedTuple):
    """A selected feature and its selection score."""

    feature: str
    score: float


class FeatureSet(NamedTuple):
    """A candidate for the linear model. ``features`` is None for all predictors and areas."""

    name: str
    features: list[str] | None
    cv_rmse: float


def most_correlated(
    train: TrainingSet, count: int = FEATURE_COUNT
) -> list[SelectedFeature]:
    """Select the predictors and area indicators most strongly correlated with the target.

    Indicators are never materialized: their correlations derive from per-area row counts and means.
    """
    factor = train.overall
    if not factor or not factor.std[0]:
        return []
    normalized = factor.centered * factor.scale / np.sqrt(factor.rows - 1)
    predictors = map(
        SelectedFeature, PREDICTORS, (normalized[:, 0] @ normalized[:, 1:]).tolist()
    )
    target_norm = np.linalg.norm(factor.centered[:, 0])

    def score_indicators(areas: Areas) -> Iterator[tuple[str, list[tuple[str, float]]]]:
        zips, row_counts, means = areas.means()
        varies = row_counts < factor.rows
        zips, row_counts, mean_diff = (
            zips[varies],
            row_counts[varies],
            (means[varies, 0] - factor.mean[0]) / target_norm,
        )
        scores = mean_diff * np.sqrt(row_counts / (1 - row_counts / factor.rows))
        names = (f"{INDICATOR_PREFIX}{area}" for area in zips)
        yield "areas", _top_by_abs_score(
            count, zip(names, scores.tolist(), strict=True)
        )

    indicators = train.summarize(score_indicators, partial(_top_by_abs_score, count))[
        "areas"
    ]
    non_constant = compress(predictors, factor.std[1:])
    return [
        SelectedFeature(*pair)
        for pair in _top_by_abs_score(count, non_constant, indicators)
    ]


def _top_by_abs_score(
    count: int, *picks: Iterable[tuple[str, float]]
) -> list[tuple[str, float]]:
    return heapq.nsmallest(
        count,
        chain(*picks),
        key=lambda pair: (-round(abs(pair[1]), RANKING_DECIMALS), pair[0]),
    )


def select_forward(
    train: TrainingSet, count: int = FEATURE_COUNT
) -> list[SelectedFeature]:
    """Run forward selection, adding the predictor with the best R-squared on held-out row blocks.

    The several thousand fits all reuse per-block summary statistics computed in a single pass.
    """
    if train.size < 2 * BLOCKS:
        return []
    blocks = train.by_block()
    scale = np.append(1.0, train.overall.scale[1:])
    train_folds = leave_one_out(blocks)
    total_ss = {fold: np.square(blocks[fold].centered[:, 0]).sum() for fold in blocks}
    train_matrices = {fold: train_folds[fold].centered * scale for fold in blocks}
    val_matrices = {
        fold: blocks[fold].around(train_folds[fold].mean) * scale for fold in blocks
    }

    def compute_r_squared(
        fold: int, candidates: np.ndarray, solver: Callable
    ) -> np.ndarray:
        if not total_ss[fold]:
            return np.zeros(len(candidates))
        coefficients = solver(
            train_matrices[fold].T[candidates].mT,
            train_matrices[fold][:, :1],
            train_folds[fold].rows,
        )
        residuals = (
            val_matrices[fold][:, :1]
            - val_matrices[fold].T[candidates].mT @ coefficients
        )
        return 1 - np.square(residuals).sum(axis=(1, 2)) / total_ss[fold]

    def cross_validate(candidates: np.ndarray, solver: Callable) -> np.ndarray:
        return sum(
            compute_r_squared(fold, candidates, solver) for fold in blocks
        ) / len(blocks)

    selected_cols, selected_features = [], []
    for _ in range(min(count, len(PREDICTORS))):
        remaining_cols = [
            column for column in range(1, len(scale)) if column not in selected_cols
        ]
        candidates = np.array([[*selected_cols, column] for column in remaining_cols])
        approx_scores = cross_validate(candidates, least_norm_by_last_column)
        top_candidates = candidates[
            approx_scores
            >= approx_scores.max()
            - _ROUNDING_TOLERANCE * (1 + abs(approx_scores.max()))
        ]
        scores = cross_validate(top_candidates, least_norm)
        best_idx = int(np.argmax(scores >= scores.max() - _SCORE_TIE_TOLERANCE))
        selected_cols.append(int(top_candidates[best_idx, -1]))
        selected_features.append(
            SelectedFeature(PREDICTORS[selected_cols[-1] - 1], float(scores[best_idx]))
        )
    return selected_features


def most_important(
    train: TrainingSet, count: int = FEATURE_COUNT
) -> list[SelectedFeature]:
    """Select the top predictors by feature importance in a random forest with default settings."""
    forest = fit_forest(train.rows)
    ranked = forest.importances().limit(count).collect() if forest else []
    return [SelectedFeature(row.feature, row.importance) for row in ranked]


SELECTORS = {
    "correlation": most_correlated,
    "forward": select_forward,
    "importance": most_important,
}


def compare_feature_sets(train: TrainingSet) -> list[FeatureSet]:
    """Backtest each selector's features, and all features, on every training year but the first."""
    if len(train.yearly) < 2:
        return []
    selections = run_concurrently(
        train.spark, lambda name: SELECTORS[name](train), SELECTORS
    )
    return compare_selections(train, selections.values())


def compare_selections(
    train: TrainingSet, picks: Iterable[list[SelectedFeature]]
) -> list[FeatureSet]:
    """Like ``compare_feature_sets``, but with precomputed results for each of the ``SELECTORS``."""
    feature_sets = [
        *(sorted(item.feature for item in selection) for selection in picks),
        None,
    ]
    return list(
        map(
            FeatureSet,
            [*SELECTORS, ALL_FEATURES],
            feature_sets,
            backtest(train, feature_sets),
        )
    )


def backtest(
    train: TrainingSet, feature_sets: Sequence[list[str] | None]
) -> list[float]:
    """Return each feature set's mean RMSE over yearly folds. None means all predictors and areas."""
    subset_rmses = iter(
        linear.backtest_subsets(
            train, [names for names in feature_sets if names is not None]
        )
    )
    full_rmse = linear.backtest_all_indicators(train) if None in feature_sets else None
    return [
        full_rmse if names is None else next(subset_rmses) for names in feature_sets
    ]


def fit_features(
    train: TrainingSet, names: list[str] | None
) -> linear.LinearModel | None:
    """Fit the linear model on the named features, or on all predictors and areas if None."""
    return (
        linear.fit_all_indicators(train)
        if names is None
        else linear.fit_subset(train, names)
    )


def best_feature_set(candidates: list[FeatureSet]) -> FeatureSet | None:
    """Return the first candidate with the lowest cross-validation RMSE."""
    return min(candidates, key=lambda candidate: candidate.cv_rmse, default=None)


def fit_feature_set(
    train: TrainingSet, chosen: FeatureSet | None
) -> linear.LinearModel | None:
    """Fit the linear model on the chosen features, using all training rows."""
    if chosen is None:
        return None
    return replace(fit_features(train, chosen.features), settings=chosen._asdict())


def fit_best_linear(train: TrainingSet) -> linear.LinearModel | None:
    """Fit the linear model on the best feature set. Return None if there is no validation year."""
    return fit_feature_set(train, best_feature_set(compare_feature_sets(train)))
