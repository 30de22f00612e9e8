import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from areacast.columns import PREDICTORS, SECTOR_SHARES
from areacast.models import forest as forests
from areacast.models import forest_search
from areacast.models.binning import BINS, BinScale, bin_features, fit_scales
from areacast.models.forest import ForestSettings, fit_forest
from areacast.models.saving import save_model
from areacast.models.trees import AREA
from areacast.preparation.scenarios import LONG, Scenario
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas

# A low gathered_draws threshold forces several tree levels to be built from merged histograms.
MULTI_LEVEL_FOREST_SETTINGS = ForestSettings(trees=6, gathered_draws=200)


def bootstrap_first_tree(df, forest):
    """Return the first tree's sample with feature bins and Poisson ``draws``, using Spark's hash."""
    hash_expr = "xxhash64(xxhash64(zip, year, 42), 0L)"
    uniform = expr(f"shiftrightunsigned({hash_expr}, 11) / pow(2, 53) AS chance")
    pdf = to_sorted_pandas(
        df.select("zip", "est", uniform, bin_features(forest.scales)), "est"
    )
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(draws) for draws in range(12)]
    )
    return pdf.assign(draws=np.searchsorted(poisson_cdf, pdf["chance"])).query(
        "draws > 0"
    )


@pytest.mark.parametrize(
    "depth, indicators", [(1, False), (3, False), (50, False), (4, True)]
)
def test_tree_selects_best_split_at_every_node(odd_rows, depth, indicators):
    est_expr = (
        f"abs(hash(zip, year)) % 99991L + if({indicators}, abs(hash(zip)) % 999983, 0)"
    )
    df = odd_rows.where("year < 2017").withColumn("est", expr(est_expr))
    forest = fit_forest(
        df, ForestSettings(1, depth, 42, 60, area_indicators=indicators)
    )
    sample = bootstrap_first_tree(df, forest)
    x = np.array([list(bins) for bins in sample["bins"]])
    x = np.hstack([x, pd.get_dummies(sample["zip"])]) if indicators else x
    y = sample["est"].to_numpy(float)
    weights = sample["draws"].to_numpy()
    predictions = (
        forest.predict(df).toPandas().set_index("est_true")["est_pred"][sample["est"]]
    )

    assert 0.5 < len(sample) / df.count() < 0.75
    assert_allclose(predictions, brute_force.fit_predict_tree(x, y, weights, depth))
    expected_gain = weights @ np.square(predictions - np.average(y, weights=weights))
    assert forest.splits.agg(F.sum("gain")).first()[0] == pytest.approx(expected_gain)
    assert forest.splits.where(col("feature") == AREA).isEmpty() != indicators


def test_binning_preserves_order_and_separates_large_values(spark):
    values = [-50.0, 0.0, 1.0, 2.0, 900.0, 1000.0]
    df = spark.range(1).select(explode(lit(values)).alias("est"))
    df = df.withColumns(dict.fromkeys(PREDICTORS, col("est")))
    scales = fit_scales(df.where("est >= 0"))
    bins = [row.bins[0] for row in df.select(bin_features(scales)).collect()]
    assert bins[:3] == [0, 0, 1] and 1 < bins[3] < bins[4] < bins[5] == BINS - 1
    with_negatives = [
        row.bins[0] for row in df.select(bin_features(fit_scales(df))).collect()
    ]
    assert with_negatives == sorted(with_negatives) and with_negatives[1] > 0


def test_vectorized_binning_matches_log_scale_formula(spark):
    values = [
        None,
        -math.inf,
        -3.0,
        *np.geomspace(1e-3, 1e9, 200).tolist(),
        math.inf,
        math.nan,
    ]
    df = spark.range(1).select(explode(lit(values)).alias("est"))
    scales = [
        BinScale(name, -2.0, 1.0, 0.05 + i / 100)
        for i, name in enumerate(PREDICTORS[::-1])
    ]
    bin_sql = "if(est > -2, int(least(greatest(1.5 + (ln(est + 2) - 1) / {}D, 1), 255)), 0)".format
    expected = array(*(expr(bin_sql(scale.log_step)) for scale in scales))
    binned_df = df.withColumns(dict.fromkeys(PREDICTORS, df.est)).select(
        bin_features(scales), expected
    )
    assert all(
        list(bins) == expected_bins for bins, expected_bins in binned_df.collect()
    )
    assert (
        "ArrowEvalPython" in binned_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("constant", [["est"], PREDICTORS], ids=["target", "features"])
def test_constant_target_or_features_yield_single_leaf_trees(odd_rows, constant):
    df = odd_rows.withColumns({name: 0 * col(name) + 5 for name in constant})
    forest = fit_forest(df, ForestSettings(trees=3))
    assert [(row.node, row.gain) for row in forest.splits.collect()] == [(1, 0.0)] * 3
    assert {row.importance for row in forest.importances().collect()} == {0.0}


@pytest.mark.parametrize(
    "settings",
    [ForestSettings(), MULTI_LEVEL_FOREST_SETTINGS],
    ids=["default", "levels"],
)
def test_saved_forest_predicts_held_out_years(small_rows, workspace, settings):
    forest = save_model(
        workspace, "rf", LONG, fit_forest(LONG.train(small_rows), settings)
    )
    pdf = to_sorted_pandas(small_rows, "zip", "year")
    predictions = to_sorted_pandas(forest.predict(small_rows), "zip", "year")
    is_test = pdf["year"] > LONG.cutoff

    assert predictions["est_true"].tolist() == pdf["est"].tolist()
    assert (
        predictions["est_pred"].between(*pdf["est"][~is_test].agg(["min", "max"])).all()
    )
    rmse = brute_force.root_mean_square((predictions["est_pred"] - pdf["est"])[is_test])
    assert rmse < 0.15 * pdf["est"].std()

    importances = forest.importances().toPandas()
    assert importances["importance"].sum() == pytest.approx(1)
    assert importances["importance"].is_monotonic_decreasing
    assert importances["feature"][0] == "est_lag_1"


@pytest.mark.parametrize("indicators", [False, True])
def test_local_and_distributed_splitting_build_identical_trees(odd_rows, indicators):
    def fit_splits(df, gathered_draws):
        settings = ForestSettings(
            3, 6, gathered_draws=gathered_draws, area_indicators=indicators
        )
        return sorted(fit_forest(df, settings).splits.collect())

    expected = fit_splits(odd_rows, 10**9)
    assert max(split.node for split in expected) >= 2**5
    assert fit_splits(odd_rows, 0) == expected
    assert fit_splits(odd_rows.repartition(17), 70) == expected


def test_histogram_subtraction_matches_row_based_splits(small_rows):
    replicated_df = small_rows.selectExpr(
        "*", "explode(sequence(0, 9)) AS copy"
    ).coalesce(2)
    df = replicated_df.withColumns(
        {"zip": expr("10 * zip + copy"), "est": expr("est + copy")}
    )
    histogram_splits, row_splits = (
        sorted(
            fit_forest(df, ForestSettings(2, 5, gathered_draws=draws)).splits.collect()
        )
        for draws in (500, 10**9)
    )
    assert histogram_splits == row_splits


def test_predictions_are_unchanged_when_splits_exceed_broadcast_limit(
    odd_rows, monkeypatch
):
    settings = ForestSettings(
        trees=4, max_depth=7, gathered_draws=70, area_indicators=True
    )
    grid = [settings, replace(settings, trees=2, max_depth=2)]
    expected = fit_forest(odd_rows, settings).predict_as(odd_rows, grid).collect()
    monkeypatch.setattr(forests, "BROADCAST_SPLITS", 5)
    assert_same_rows(
        fit_forest(odd_rows, settings).predict_as(odd_rows, grid), expected
    )


def test_forest_is_independent_of_partitioning_and_batch_size(odd_rows, setting):
    settings = ForestSettings(trees=4)
    expected = fit_forest(odd_rows, settings).predict(odd_rows).collect()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    assert_same_rows(
        fit_forest(odd_rows.repartition(3), settings).predict(odd_rows), expected
    )


def test_importances_are_mean_and_std_of_normalized_tree_gains(odd_rows):
    forest = fit_forest(odd_rows, ForestSettings(trees=5))
    gains = np.zeros((5, len(PREDICTORS)))
    for split in forest.splits.collect():
        gains[
            split.tree, PREDICTORS.index(forest.scales[split.feature].feature)
        ] += split.gain
    shares = gains / gains.sum(axis=1, keepdims=True)
    actual = forest.importances().collect()
    assert_same_rows(
        actual, zip(PREDICTORS, shares.mean(axis=0), shares.std(axis=0), strict=True)
    )
    assert (SECTOR_SHARES[0], 0.0, 0.0) in map(tuple, actual)


def test_grid_scores_match_separately_fitted_forests(odd_rows):
    early = Scenario("early", 2015)
    no_folds = Scenario("one_year", 2013)
    grid_scores = forest_search.score_grid(odd_rows, [early, no_folds], (2, 5), (2, 40))
    assert grid_scores[no_folds] == []
    assert len(grid_scores[early]) == 4
    for score in grid_scores[early]:
        fold_rmses = []
        for year in (2014, 2015):
            forest = fit_forest(odd_rows.where(f"year < {year}"), score.settings)
            scored = forest.predict(odd_rows.where(f"year = {year}")).toPandas()
            fold_rmses.append(
                brute_force.root_mean_square(scored["est_pred"] - scored["est_true"])
            )
        assert (score.folds, score.cv_rmse) == (2, pytest.approx(np.mean(fold_rmses)))


def test_single_training_row_yields_constant_predictions(odd_rows):
    single_row_df = odd_rows.where("zip = 0 AND year = 2013")
    predictions = fit_forest(single_row_df).predict(odd_rows).toPandas()
    assert len(predictions) == odd_rows.count()
    assert set(predictions["est_pred"]) == {single_row_df.first().est}
    assert fit_forest(odd_rows.limit(0)) is None
