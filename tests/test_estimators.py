"""Tests for the Spark ML stages against dense reference implementations."""

import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import lit

from areacast.models import queries, selection
from areacast.models.design import TrainingSet, read_model_rows
from areacast.models.estimators import (
    Candidate,
    FeatureSelector,
    FeatureSetSearch,
    LeastSquares,
)
from areacast.preparation.scenarios import LONG
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas

BY_NAME = Candidate("by name", names=["emp", "year", "zip_5", "zip_100"])
BY_FRAGMENT = Candidate("by fragment", fragments=["est", "total_"])


@pytest.fixture(scope="module")
def table(odd_rows):
    return to_sorted_pandas(odd_rows, "zip", "year")


def make_pipeline_and_grid(*candidates):
    selector = FeatureSelector()
    grid = ParamGridBuilder().addGrid(selector.featureSet, candidates).build()
    return Pipeline(stages=[selector, LeastSquares()]), grid


def dense_fit(table, feature_names):
    """Return the cross-validated RMSE and predictions of a fit on the dense design matrix."""
    train_pdf = table[table["year"] <= LONG.cutoff]
    x = brute_force.build_design_matrix(table, train_pdf)
    x = x if feature_names is None else x.reindex(columns=feature_names, fill_value=0.0)
    errors = brute_force.least_squares_errors(
        x, table["est"], train_pdf.index, slice(None)
    )
    return (
        brute_force.yearly_cv_rmse(x.loc[train_pdf.index], train_pdf),
        table["est"] + errors,
    )


@pytest.mark.parametrize("candidate", [BY_NAME, "all"], ids=["names", "all"])
def test_pipeline_and_model_save_load_round_trip(odd_rows, table, tmp_path, candidate):
    Pipeline(stages=[FeatureSelector(candidate), LeastSquares()]).save(
        f"{tmp_path}/pipeline"
    )
    Pipeline.load(f"{tmp_path}/pipeline").fit(LONG.train(odd_rows)).save(
        f"{tmp_path}/model"
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    _, expected = dense_fit(table, model.stages[0].listed)
    unselected = (
        {"ap": lit(None), "est_lag_1": lit(1e9)} if candidate == BY_NAME else {}
    )
    scored_df = model.transform(odd_rows.withColumns(unselected).drop("est"))
    assert_allclose(
        to_sorted_pandas(scored_df, "zip", "year")["est_pred"], expected, atol=1e-6
    )


def test_search_refits_first_feature_set_with_lowest_error(odd_rows, table):
    tied = BY_FRAGMENT._replace(label="tied")
    empty = Candidate("empty", fragments=["nothing"])
    model = FeatureSetSearch(
        *make_pipeline_and_grid(empty, BY_NAME, BY_FRAGMENT, tied)
    ).fit(LONG.train(odd_rows))
    selector = model.stages[0]
    cv_rmse, expected = dense_fit(table, selector.listed)
    assert (selector.getOrDefault("label"), len(selector.listed)) == ("by fragment", 5)
    assert selector.getOrDefault("cvRmse") == pytest.approx(cv_rmse)
    assert cv_rmse < dense_fit(table, BY_NAME.names)[0]
    actual = to_sorted_pandas(model.transform(odd_rows), "zip", "year")
    assert_allclose(actual["est_pred"], expected, atol=1e-6)


def test_train_validation_split_tunes_feature_set(odd_rows):
    pipeline, grid = make_pipeline_and_grid(
        Candidate("empty", fragments=["nothing"]), BY_FRAGMENT
    )
    evaluator = RegressionEvaluator(labelCol="est", predictionCol="est_pred")
    tuner = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator
    )
    assert (
        tuner.fit(odd_rows).bestModel.stages[0].getOrDefault("label") == "by fragment"
    )


def test_rejects_unknown_features_and_too_few_years(odd_rows):
    for candidate in ("best", Candidate("typo", names=["employees"])):
        with pytest.raises(ValueError, match="best|employees"):
            FeatureSelector(candidate)
    with pytest.raises(ValueError, match="two years"):
        FeatureSetSearch(*make_pipeline_and_grid("all")).fit(
            odd_rows.where("year = 2013")
        )


def test_tuned_forecast_matches_direct_search(spark, tiny_dir, workspace, monkeypatch):
    forecast_df = queries.tuned_selector_forecast(spark, tiny_dir, workspace)
    df = read_model_rows(spark, tiny_dir)
    long_df = forecast_df.where("scenario = 'long'")
    best = selection.best_feature_set(
        selection.compare_feature_sets(TrainingSet(df, LONG))
    )
    assert_same_rows(
        long_df.select("feature_set", "features", "cv_rmse").distinct(), [best]
    )
    _, expected = dense_fit(to_sorted_pandas(df, "zip", "year"), best.features)
    assert_allclose(
        to_sorted_pandas(long_df, "zip", "year")["est_pred"], expected, atol=1e-6
    )

    monkeypatch.setattr(FeatureSetSearch, "_fit", pytest.fail)
    assert_same_rows(
        queries.tuned_selector_forecast(spark, tiny_dir, workspace),
        forecast_df.collect(),
    )
