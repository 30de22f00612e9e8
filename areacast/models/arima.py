"""Per-area ARIMA(1,1,1) models, fitted by exact Gaussian maximum likelihood.

An area's yearly changes follow ``d[t] = phi * d[t-1] + e[t] + theta * e[t-1]``. Series this short
have several local optima, so each fit uses a grid search followed by local refinement. Fitting is
vectorized over a batch of areas, and no step can fail for an individual area.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, pandas_udf, sequence

from areacast.columns import AREA_YEAR
from areacast.operators.summaries import ship_package
from areacast.preparation.scenarios import Scenario, expand_by_scenario

MIN_YEARS = 5
PARAMETER_LIMIT = 0.99

_GRID = np.r_[-PARAMETER_LIMIT, np.arange(-9, 10) / 10, PARAMETER_LIMIT]
_REFINEMENT_STEPS = 0.05 * 0.5 ** np.arange(10)
_NEIGHBOUR_OFFSETS = np.array([0, -1, 1, -2, 2])
_AREA_BATCH_SIZE = 64
_FIT_FIELDS = ["phi", "theta", "sigma2", "loglik", "next_change"]


def collect_train_levels(
    series: DataFrame, scenarios: Sequence[Scenario], by: Sequence[str] = ()
) -> DataFrame:
    """Collect each area's ``levels`` up to each scenario's cutoff, dropping short or gapped series."""
    history = expr("sort_array(collect_list((year, est))) AS history")
    return (
        expand_by_scenario(series.groupBy(*by, "zip").agg(history), scenarios)
        .withColumn(
            "levels", expr("filter(history, entry -> entry.year <= cutoff).est")
        )
        .where(
            f"size(levels) >= {MIN_YEARS} AND size(levels) = cutoff - history[0].year + 1"
        )
    )


def fit_parameters(
    series: DataFrame, scenarios: Sequence[Scenario], by: Sequence[str] = ()
) -> DataFrame:
    """Fit one set of parameters per row of ``collect_train_levels``.

    ``by`` lists extra grouping columns for inputs with multiple panels. ``next_change`` is the
    expected change in the first year after the cutoff.
    """
    ship_package(series.sparkSession)
    fit_udf = pandas_udf(
        _fit_batch, ", ".join(f"{name} double" for name in _FIT_FIELDS)
    )
    return (
        collect_train_levels(series, scenarios, by)
        .withColumn("fit", fit_udf("levels"))
        .selectExpr(
            *by,
            "scenario",
            "cutoff",
            "zip",
            "size(levels) - 1 AS n",
            "element_at(levels, -1) AS last_est",
            "fit.*",
        )
    )


def forecast(parameters: DataFrame, last_year: int) -> DataFrame:
    """Explode the parameters to one row per ``year`` after the cutoff and add ``est_pred``."""
    years = explode(sequence(col("cutoff") + 1, lit(last_year)))
    # Each later change is phi times the previous one, so the changes sum as a geometric series.
    level = expr("last_est + next_change * (1 - pow(phi, year - cutoff)) / (1 - phi)")
    future_df = parameters.where(col("cutoff") < last_year).withColumn("year", years)
    return future_df.withColumn("est_pred", level)


def join_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Left join the actual counts as ``est_true``, which is null where the series has no count."""
    return forecasts.join(
        series.selectExpr(*AREA_YEAR, "est AS est_true"), AREA_YEAR, "left"
    )


def score_by_year(joined_df: DataFrame) -> DataFrame:
    """Score the output of ``join_actuals`` and the no-change baseline by scenario and year."""
    return (
        joined_df.where("est_true IS NOT NULL")
        .groupBy("scenario", "year")
        .agg(
            count("*").alias("areas"),
            expr("sqrt(avg(pow(est_pred - est_true, 2))) AS rmse"),
            expr("avg(est_pred - est_true) AS bias"),
            expr("sqrt(avg(pow(last_est - est_true, 2))) AS baseline_rmse"),
        )
    )


@dataclass(frozen=True)
class ArimaModels:
    """Per-area models fitted for one cutoff, which forecast through ``last_year``."""

    parameters: DataFrame
    last_year: int

    @classmethod
    def fit(cls, panel: DataFrame, scenario: Scenario, last_year: int) -> "ArimaModels":
        return cls(
            fit_parameters(panel.where("est IS NOT NULL"), [scenario]), last_year
        )

    def predict(self, panel: DataFrame) -> DataFrame:
        """Return ``zip``, ``year``, ``est_true`` and ``est_pred``. The panel only supplies actuals."""
        joined_df = join_actuals(forecast(self.parameters, self.last_year), panel)
        return joined_df.select(*AREA_YEAR, "est_true", "est_pred")

    def to_saved(self) -> tuple[DataFrame, dict]:
        return self.parameters, {"last_year": self.last_year}

    @classmethod
    def from_saved(cls, table: DataFrame, attributes: dict) -> "ArimaModels":
        return cls(table, **attributes)


def _fit_batch(levels: pd.Series) -> pd.DataFrame:
    fits = np.empty((len(levels), len(_FIT_FIELDS)))
    lengths = levels.map(len).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for batch in np.split(
            indices, range(_AREA_BATCH_SIZE, len(indices), _AREA_BATCH_SIZE)
        ):
            fits[batch] = _fit(
                np.diff(np.stack(levels.to_numpy()[batch])).astype(float)
            )
    return pd.DataFrame(fits, columns=_FIT_FIELDS)


def _fit(changes: np.ndarray) -> np.ndarray:
    """Estimate ``_FIT_FIELDS`` for equal-length series. Constant series get a NaN ``loglik``."""
    fits = np.tile([0.0, 0.0, 0.0, np.nan, 0.0], (len(changes), 1))
    is_nonconstant = changes.any(axis=1)
    phi = theta = np.zeros((is_nonconstant.sum(), 1))
    for offsets in [_GRID, *np.outer(_REFINEMENT_STEPS, _NEIGHBOUR_OFFSETS)]:
        phi = np.clip(
            phi + np.repeat(offsets, len(offsets)), -PARAMETER_LIMIT, PARAMETER_LIMIT
        )
        theta = np.clip(
            theta + np.tile(offsets, len(offsets)), -PARAMETER_LIMIT, PARAMETER_LIMIT
        )
        sigma2, loglik, next_change = _likelihood(changes[is_nonconstant], phi, theta)
        best = loglik.argmax(axis=1, keepdims=True)
        estimates = [
            np.take_along_axis(v, best, 1)
            for v in (phi, theta, sigma2, loglik, next_change)
        ]
        phi, theta = estimates[:2]
    fits[is_nonconstant] = np.hstack(estimates)
    return fits


def _likelihood(
    changes: np.ndarray, phi: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the variance MLE, log-likelihood and next expected change per area and candidate.

    Uses the innovations algorithm; ``variance`` is the innovation variance in units of sigma2.
    """
    n_obs, theta2 = changes.shape[1], np.square(theta)
    variance = (1 + 2 * phi * theta + theta2) / (1 - np.square(phi))
    expected, sum_squares, determinant = 0.0, 0.0, 1.0
    for change in changes.T[:, :, None]:
        innovation = change - expected
        weighted = innovation / variance
        sum_squares = sum_squares + innovation * weighted
        determinant = determinant * variance
        expected = phi * change + theta * weighted
        variance = 1 + theta2 - theta2 / variance
    sigma2 = sum_squares / n_obs
    return (
        sigma2,
        -(n_obs * (np.log(2 * np.pi * sigma2) + 1) + np.log(determinant)) / 2,
        expected,
    )
