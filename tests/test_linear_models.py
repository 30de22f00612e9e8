"""Tests for the linear models against dense reference fits, on edge-case and realistic panels."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, when

from areacast.columns import PREDICTORS
from areacast.models import lasso, linear, queries, selection
from areacast.models.design import TrainingSet, build_model_rows, read_model_rows
from areacast.models.saving import fit_or_load, load_model, model_table_name
from areacast.preparation.scenarios import LONG, SHORT, Scenario
from areacast.sources.workspace import MissingOutputError, Workspace
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture(scope="module", params=["odd", "tiny"])
def rows(request, spark, odd_rows, tiny_dir):
    return odd_rows if request.param == "odd" else read_model_rows(spark, tiny_dir)


@pytest.fixture(scope="module")
def table(rows):
    return to_sorted_pandas(rows, "zip", "year")


@pytest.fixture(scope="module")
def train(rows):
    return TrainingSet(rows, LONG)


@pytest.fixture(scope="module")
def past(table):
    return table[table["year"] <= LONG.cutoff]


def predicted(model, df):
    return to_sorted_pandas(model.predict(df), "zip", "year")["est_pred"]


@pytest.mark.usefixtures("in_pieces")
@pytest.mark.parametrize("scenario", [SHORT, LONG, Scenario("one_year", 2013)], ids=str)
def test_area_intercept_forecast_matches_reference(rows, table, scenario):
    actual = to_sorted_pandas(
        linear.area_intercept_forecast(build_model_rows(rows), scenario), "zip", "year"
    )
    expected = brute_force.area_intercept_predictions(table, scenario.cutoff)
    assert actual["zip"].tolist() == expected["zip"].tolist()
    assert_allclose(actual["est_pred"], expected["est_pred"], atol=1e-6)


def test_feature_subset_slopes_match_dense_fit(train, past):
    features = linear.features_containing(queries.HEADLINE_FRAGMENTS)
    model = linear.fit_subset(train, features)
    _, slopes = brute_force.fit_least_squares(
        brute_force.build_design_matrix(past, past)[features], past["est"]
    )
    assert len(features) == 7
    actual = [model.standardized_slope(name) for name in features]
    assert_allclose(actual, slopes / past["est"].std(), atol=1e-10)


def test_forward_selection_adds_best_feature_at_every_step(train, past):
    steps = selection.select_forward(train)
    x = brute_force.build_design_matrix(past, past)
    selected = []
    assert len({step.feature for step in steps}) == 30
    for step in steps:
        remaining = (name for name in PREDICTORS if name not in selected)
        scores = {
            n: brute_force.block_r_squared(x[[*selected, n]], past["est"])
            for n in remaining
        }
        assert step.score == pytest.approx(scores[step.feature], abs=1e-9)
        assert step.score == pytest.approx(max(scores.values()), abs=1e-9)
        selected.append(step.feature)


def test_feature_set_scores_and_refits_match_dense_fits(rows, table, train, past):
    x = brute_force.build_design_matrix(table, past)
    candidates = selection.compare_feature_sets(train)
    assert [c.name for c in candidates] == [
        "correlation",
        "forward",
        "importance",
        "all",
    ]
    assert any(name.startswith("zip_") for name in candidates[0].features)
    for candidate in candidates:
        x_subset = x[candidate.features or x.columns]
        expected_rmse = brute_force.yearly_cv_rmse(x_subset.loc[past.index], past)
        assert candidate.cv_rmse == pytest.approx(expected_rmse, rel=1e-7)
        errors = brute_force.least_squares_errors(
            x_subset, table["est"], past.index, slice(None)
        )
        model = selection.fit_feature_set(train, candidate)
        assert_allclose(predicted(model, rows), table["est"] + errors, atol=1e-6)


def test_lasso_matches_dense_fit_with_all_indicators(
    rows, table, train, past, monkeypatch
):
    monkeypatch.setattr(lasso, "AREAS_PER_CHECK", 2)
    search = lasso.search_lasso(train)

    design_matrix = brute_force.build_design_matrix(table, past)
    x, (mean, std) = design_matrix.loc[past.index].to_numpy(), past["est"].agg(
        ["mean", "std"]
    )
    y = ((past["est"] - mean) / std).to_numpy()
    alphas = np.abs(x.T @ y).max() / len(y) * np.geomspace(1, 1e-3, 100)
    fold_mses = []
    for holdout in brute_force.blocks(len(y)):
        intercepts, slopes = brute_force.lasso_paths(x[~holdout], y[~holdout], alphas)
        fold_mses.append(
            np.square(intercepts + x[holdout] @ slopes - y[holdout, None]).mean(axis=0)
        )
    assert_allclose(search.alphas, alphas, rtol=1e-10)
    assert_allclose(search.cv_mse, np.mean(fold_mses, axis=0), rtol=1e-6)
    assert search.chosen == np.argmin(search.cv_mse)

    intercept, slopes = brute_force.lasso_paths(x, y, alphas[[search.chosen]])
    expected = (intercept + design_matrix.to_numpy() @ slopes)[:, 0] * std + mean
    assert_allclose(predicted(search.model, rows), expected, atol=1e-6 * std)


def test_area_indicator_can_determine_max_alpha(odd_rows):
    outlier = when(col("zip") == 5, 9000).otherwise(col("year") % 3)
    constant_cols = {name: lit(1.0) for name in PREDICTORS if name != "year"}
    df = odd_rows.withColumns({"est": outlier, **constant_cols})
    search = lasso.search_lasso(TrainingSet(df, LONG))
    train_pdf = LONG.train(df).toPandas()
    y = (train_pdf["est"] - train_pdf["est"].mean()) / train_pdf["est"].std()
    assert search.alphas[0] == pytest.approx(y[train_pdf["zip"] == 5].sum() / len(y))


def test_held_out_years_do_not_leak_into_fit(odd_rows):
    is_test = col("year") > LONG.cutoff
    modified_df = odd_rows.withColumns(
        {name: when(is_test, 1).otherwise(col(name)) for name in ("est", "emp")}
    )
    fits = [lasso.fit_lasso(TrainingSet(df, LONG)) for df in (odd_rows, modified_df)]
    assert fits[0].slopes == fits[1].slopes


def test_insufficient_data_or_constant_target_yields_no_model(odd_rows):
    empty_train = TrainingSet(odd_rows, Scenario("none", 2000))
    assert linear.fit_area_intercepts(empty_train) is None
    assert lasso.fit_lasso(empty_train) is None
    assert (
        selection.fit_best_linear(TrainingSet(odd_rows, Scenario("one_year", 2013)))
        is None
    )
    assert (
        selection.most_correlated(empty_train)
        == selection.select_forward(empty_train)
        == []
    )
    constant_train = TrainingSet(odd_rows.withColumn("est", lit(3)), LONG)
    assert lasso.fit_lasso(constant_train) is None
    assert selection.most_correlated(constant_train) == []


def test_saved_model_predicts_without_refitting(spark, odd_rows, workspace):
    # Simulate an interrupted save by writing files without a completion marker.
    spark.range(1).write.parquet(
        f"{workspace.path(model_table_name('m', LONG))}/000001"
    )
    with pytest.raises(MissingOutputError, match="'models' target"):
        load_model(workspace, "m", LONG, linear.LinearModel)

    fitted = linear.fit_area_intercepts(TrainingSet(odd_rows, LONG))
    _, first_origin = fit_or_load(
        workspace, "m", LONG, linear.LinearModel, lambda: fitted
    )
    reopened = Workspace(spark, workspace.root)
    loaded, second_origin = fit_or_load(
        reopened, "m", LONG, linear.LinearModel, pytest.fail
    )
    assert (first_origin, second_origin) == ("fitted", "loaded")
    test_df = LONG.test(odd_rows)
    assert_same_rows(loaded.predict(test_df), fitted.predict(test_df).collect())
