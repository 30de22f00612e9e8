"""Grid search over the forest's tree count and depth, using expanding-window cross-validation.

A smaller forest is a prefix of a larger one, and a shallower tree is a truncation of a deeper
one. A single forest per fold therefore scores the whole grid, and scenarios reuse common folds.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from areacast.models.forest import DEFAULT_FOREST, Forest, fit_and_predict, fit_forest
from areacast.models.trees import ForestSettings
from areacast.operators.rows import get_distinct_years, create_small_df, union_all
from areacast.preparation.scenarios import Scenario, split_by_year
from areacast.runtime import run_concurrently

TREE_COUNTS = (10, 20, 30, 40, 50)
DEPTHS = (10, 20, 30, 40, 50)

_OOB_ERROR_SCHEMA = (
    "scenario string, trees int, max_depth int, sample string, rows bigint, "
    "rmse double, bias double"
)


class GridScore(NamedTuple):
    """The mean RMSE of one setting over a scenario's folds."""

    settings: ForestSettings
    folds: int
    cv_rmse: float


def score_grid(
    df: DataFrame,
    scenarios: Sequence[Scenario],
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    base_settings: ForestSettings = DEFAULT_FOREST,
) -> dict[Scenario, list[GridScore]]:
    """Validate every setting on each training year except the first, fitting on earlier years."""
    grid = build_grid(tree_counts, depths, base_settings)

    def compute_fold_rmse(year: int) -> Sequence[float]:
        train_df = df.where(col("year") < year)
        validation_df = df.where(col("year") == year)
        predictions_df = fit_and_predict(train_df, validation_df, grid)
        rmse_exprs = (
            f"sqrt(avg(pow(means[{i}] - est_true, 2)))" for i in range(len(grid))
        )
        return predictions_df.selectExpr(*rmse_exprs).first()

    fold_years = [
        y for y in get_distinct_years(df)[1:] if any(y <= s.cutoff for s in scenarios)
    ]
    rmse_by_year = run_concurrently(
        df.sparkSession, compute_fold_rmse, reversed(fold_years)
    )
    return {
        scenario: average_fold_scores(grid, rmse_by_year, scenario)
        for scenario in scenarios
    }


def compute_oob_errors(
    df: DataFrame, scenario: Scenario, grid: Sequence[ForestSettings]
) -> DataFrame:
    """Compute the scored ``rows``, ``rmse`` and ``bias`` for each setting from a single forest.

    ``sample`` is "train" for in-sample error, "out_of_bag" for error on held-out rows from the
    same years, and "test" for error on later years. Samples with no scored rows are omitted.
    """
    predictions_df = fit_and_predict(scenario.train(df), df, grid, out_of_bag=True)
    if predictions_df is None:
        return create_small_df(df.sparkSession, [], _OOB_ERROR_SCHEMA)
    error_structs = ", ".join(
        f"({s.trees} AS trees, {s.max_depth} AS max_depth, means[{i}] - est_true AS error)"
        for i, s in enumerate(grid)
    )
    return (
        split_by_year(predictions_df, [scenario])
        .where("split = 'train' OR NOT out_of_bag")
        .selectExpr(
            "if(out_of_bag, 'out_of_bag', split) AS sample",
            f"inline(array({error_structs}))",
        )
        .where("error IS NOT NULL")
        .groupBy(lit(scenario.name).alias("scenario"), "trees", "max_depth", "sample")
        .agg(
            count("*").alias("rows"),
            expr("sqrt(avg(error * error)) AS rmse"),
            avg("error").alias("bias"),
        )
    )


def build_grid(
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    base_settings: ForestSettings = DEFAULT_FOREST,
) -> list[ForestSettings]:
    """Return all tree count and depth combinations. The last is largest and contains the rest."""
    pairs = product(sorted(depths), sorted(tree_counts))
    return [
        replace(base_settings, trees=trees, max_depth=depth) for depth, trees in pairs
    ]


def average_fold_scores(
    grid: Sequence[ForestSettings],
    rmse_by_year: dict[int, Sequence[float]],
    scenario: Scenario,
) -> list[GridScore]:
    """Average each setting's RMSE over the scenario's folds; empty if there are no folds."""
    folds = [errors for year, errors in rmse_by_year.items() if year <= scenario.cutoff]
    rmse_by_setting = zip(grid, zip(*folds, strict=True), strict=False)
    return [
        GridScore(settings, len(folds), fmean(errors))
        for settings, errors in rmse_by_setting
    ]


def best_score(scores: Sequence[GridScore]) -> GridScore | None:
    """Return the score with the lowest RMSE, breaking ties by lower depth, then fewer trees."""
    return min(
        scores,
        key=lambda s: (s.cv_rmse, s.settings.max_depth, s.settings.trees),
        default=None,
    )


def fit_best_forest(train_df: DataFrame, scores: Sequence[GridScore]) -> Forest | None:
    """Fit a forest on all training rows with the best settings; None if there are no scores."""
    return fit_forest(train_df, best_score(scores).settings) if scores else None
