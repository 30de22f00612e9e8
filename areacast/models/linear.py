"""Linear regression of establishments on last year's features, with or without area fixed effects.

One-hot encoding areas would add a design matrix column per area. Demeaning within each area gives
the same slopes from forty columns, and the effects are then recovered with a single aggregation.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from areacast.columns import AREA_YEAR, PREDICTORS, TARGET
from areacast.models.design import (
    DESIGN_COLUMNS,
    Areas,
    TrainingSet,
    design_column_names,
    get_indicator_areas,
)
from areacast.models.evaluation import predictions
from areacast.models.least_squares import (
    Factor,
    null_space_basis,
    least_norm,
    merge_factors,
)
from areacast.preparation.scenarios import Scenario
from areacast.preparation.selector import match_names


@dataclass(frozen=True)
class LinearModel:
    """``est = intercept + sum(slope * (feature - mean)) + area effect``, in establishments.

    ``effects`` has one row per area with an effect. Other areas default to 0, or are dropped if
    ``known_areas_only`` is set. ``mean`` and ``std`` hold each column's training statistics.
    """

    intercept: float
    slopes: dict[str, float]
    mean: dict[str, float]
    std: dict[str, float]
    effects: DataFrame | dict[int, float]
    known_areas_only: bool = False
    settings: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        train: TrainingSet,
        factor: Factor,
        slopes: np.ndarray,
        indicators: Sequence[int] = (),
    ) -> "LinearModel":
        """Build a model from predictor and indicator slopes, passing through ``factor.mean``."""
        predictor_slopes, effects = np.split(slopes, [len(PREDICTORS)])
        nonzero_effects = [
            entry
            for entry in zip(indicators, effects.tolist(), strict=True)
            if entry[1]
        ]
        return cls(
            intercept=float(
                factor.mean[0] - factor.mean[len(DESIGN_COLUMNS) :] @ effects
            ),
            slopes=dict(zip(PREDICTORS, predictor_slopes.tolist(), strict=True)),
            mean=dict(zip(DESIGN_COLUMNS, factor.mean.tolist(), strict=False)),
            std=dict(zip(DESIGN_COLUMNS, factor.std.tolist(), strict=False)),
            effects=train.effects(nonzero_effects),
        )

    def shared_part(self, prefix: str = "") -> Column:
        """Build the prediction expression, excluding the area effect, from columns with ``prefix``."""
        terms = (
            f"{slope!r}D * ({prefix}{name} - ({self.mean[name]!r}D))"
            for name, slope in self.slopes.items()
            if slope
        )
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def shared_values(self, values: np.ndarray) -> np.ndarray:
        """Compute ``shared_part`` in NumPy within a task, for a matrix of ``DESIGN_COLUMNS``."""
        mean, slopes = (
            [mapping[name] for name in PREDICTORS]
            for mapping in (self.mean, self.slopes)
        )
        return self.intercept + (values[:, 1:] - mean) @ slopes

    def predict(self, df: DataFrame) -> DataFrame:
        """Score model input rows, returning ``zip``, ``year``, ``est_true`` and ``est_pred``."""
        shared_df = df.select(*AREA_YEAR, TARGET, self.shared_part().alias("shared"))
        joined_df = shared_df.join(
            self.effects, "zip", "inner" if self.known_areas_only else "left"
        )
        return joined_df.selectExpr(
            *AREA_YEAR,
            f"{TARGET} AS est_true",
            "shared + coalesce(effect, 0D) AS est_pred",
        )

    def standardized_slope(self, feature: str) -> float:
        """Return the slope in target standard deviations per feature standard deviation."""
        target_std = self.std[TARGET]
        return (
            self.slopes[feature] * self.std[feature] / target_std if target_std else 0.0
        )

    def to_saved(self) -> tuple[DataFrame, dict]:
        return self.effects, {
            key: value for key, value in vars(self).items() if key != "effects"
        }

    @classmethod
    def from_saved(cls, df: DataFrame, attributes: dict) -> "LinearModel":
        return cls(effects=df, **attributes)


def features_containing(substrings: Sequence[str]) -> list[str]:
    """Return the predictors whose names contain any of the substrings."""
    return match_names([re.escape(substring) for substring in substrings], PREDICTORS)


def fit_subset(train: TrainingSet, features: Sequence[str]) -> LinearModel | None:
    """Fit OLS with an intercept on the given predictors and area indicators."""
    if not train.overall:
        return None
    indicators = get_indicator_areas(features)
    factor = (
        merge_factors(train.by_year(indicators).values())
        if indicators
        else train.overall
    )
    slopes = _subset_slopes(factor, _column_scales(train, features, indicators))
    return LinearModel.of(train, factor, slopes, indicators)


def fit_area_intercepts(train: TrainingSet) -> LinearModel | None:
    """Fit OLS on all predictors with a fixed effect for each area in the training set."""
    factors = train.factors(
        lambda areas: [("all", areas.values), *_decompose_within_between(areas)]
    )
    if not factors:
        return None
    slopes = _subset_slopes(factors["within"], factors["all"].scale[1:])
    model = LinearModel.of(train, factors["all"], slopes)
    return _with_area_effects(replace(model, known_areas_only=True), train)


def area_intercept_forecast(df: DataFrame, scenario: Scenario) -> DataFrame:
    """Return ``fit_area_intercepts`` predictions for the scenario's training and test rows."""
    return predictions(fit_area_intercepts(TrainingSet(df, scenario)), df, scenario)


def fit_all_indicators(train: TrainingSet) -> LinearModel | None:
    """Fit OLS with an intercept on all predictors and an indicator for every area."""
    if not train.overall:
        return None
    factors = train.factors(_decompose_within_between)
    scale = train.overall.scale[1:]
    slopes = _slopes_with_indicators(factors["within"], factors["between"], scale)
    between_mean = factors["between"].mean
    intercept = float(
        between_mean[0] + (train.overall.mean - between_mean)[1:] @ slopes
    )
    model = LinearModel.of(train, train.overall, slopes)
    return _with_area_effects(replace(model, intercept=intercept), train)


def backtest_subsets(
    train: TrainingSet, feature_sets: Sequence[Sequence[str]]
) -> list[float]:
    """Return the mean RMSE of ``fit_subset`` per feature set over yearly expanding-window folds."""
    indicators = get_indicator_areas(
        name for features in feature_sets for name in features
    )
    yearly_factors = list(
        (train.by_year(indicators) if indicators else train.yearly).values()
    )
    folds = [
        (merge_factors(yearly_factors[:i]), yearly_factors[i])
        for i in range(1, len(yearly_factors))
    ]

    def rmse(train_factor: Factor, test_factor: Factor, scale: np.ndarray) -> float:
        return np.sqrt(
            _squared_error(
                test_factor, train_factor.mean, _subset_slopes(train_factor, scale)
            )
            / test_factor.rows
        )

    scales = (_column_scales(train, features, indicators) for features in feature_sets)
    return [float(np.mean([rmse(*fold, scale) for fold in folds])) for scale in scales]


def backtest_all_indicators(train: TrainingSet) -> float:
    """Return the mean backtest RMSE of ``fit_all_indicators``, aggregating all folds in one pass."""
    test_years = list(train.yearly)[1:]
    scale = train.overall.scale[1:]

    def iter_fold_matrices(
        areas: Areas,
    ) -> Iterator[tuple[tuple[int, str], np.ndarray]]:
        for year in test_years:
            train_fold, test_fold = areas.where(areas.years < year), areas.where(
                areas.years == year
            )
            zips, _, means = train_fold.means()
            is_known = np.isin(test_fold.zips, zips)
            yield from (
                ((year, component), matrix)
                for component, matrix in _decompose_within_between(train_fold)
            )
            yield (year, "known"), test_fold.values[is_known] - means[
                np.isin(zips, test_fold.zips)
            ]
            yield (year, "new"), test_fold.values[~is_known]

    factors = train.factors(iter_fold_matrices)
    fold_rmses = []
    for year in test_years:
        between = factors[year, "between"]
        slopes = _slopes_with_indicators(factors[year, "within"], between, scale)
        sse = sum(
            _squared_error(factors[year, component], origin, slopes)
            for component, origin in {"known": 0.0, "new": between.mean}.items()
            if (year, component) in factors
        )
        fold_rmses.append(np.sqrt(sse / train.yearly[year].rows))
    return float(np.mean(fold_rmses))


def _decompose_within_between(areas: Areas) -> list[tuple[str, np.ndarray]]:
    """Return the rows demeaned by area (within) and the area means (between)."""
    _, counts, means = areas.means()
    return [
        ("within", areas.values - np.repeat(means, counts, axis=0)),
        ("between", means),
    ]


def _column_scales(
    train: TrainingSet, features: Sequence[str], indicators: Sequence[int]
) -> np.ndarray:
    """Return 1 / std for selected predictors, 1 for selected indicators and 0 for other columns."""
    scale = np.append(train.overall.scale[1:], np.ones(len(indicators)))
    return scale * np.isin(design_column_names(indicators)[1:], features)


def _subset_slopes(factor: Factor, scale: np.ndarray) -> np.ndarray:
    target, design = np.hsplit(factor.centered, [1])
    return least_norm(design * scale, target, factor.rows)[:, 0] * scale


def _slopes_with_indicators(
    within: Factor, between: Factor, scale: np.ndarray
) -> np.ndarray:
    """Return the least-squares slopes that minimize the joint norm of slopes and area effects.

    Within-area variation identifies the slopes up to the null space of the demeaned design (every
    direction, given a single training year). There, the fit is shared between slopes and effects.
    """
    target, design = np.hsplit(within.centered, [1])
    within_slopes = least_norm(design * scale, target, within.rows)[:, 0]
    null_basis = null_space_basis(design * scale, within.rows)
    area_design = between.centered[:, 1:] * scale
    effects = between.centered[:, 0] - area_design @ within_slopes
    penalized_design = np.vstack(
        [area_design @ null_basis, np.eye(null_basis.shape[1])]
    )
    null_coefs = np.linalg.lstsq(
        penalized_design, np.append(effects, np.zeros(null_basis.shape[1]))
    )[0]
    return (within_slopes + null_basis @ null_coefs) * scale


def _squared_error(
    test_factor: Factor, origin: np.ndarray | float, slopes: np.ndarray
) -> float:
    """Return the sum of squared errors of the regression plane through ``origin``."""
    return float(
        np.sum(np.square(test_factor.around(origin) @ np.append(1.0, -slopes)))
    )


def _with_area_effects(model: LinearModel, train: TrainingSet) -> LinearModel:
    return replace(model, effects=train.mean_residuals(model))
