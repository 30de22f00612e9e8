"""End-to-end tests for the model jobs, using raw tables with enough areas to evaluate accuracy."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from areacast.columns import PREDICTORS
from areacast.definitions import build_definition_sql
from areacast.forecasts import queries as forecasts
from areacast.models import queries as models
from areacast.models import training
from areacast.plans import queries as plans
from areacast.preparation.scenarios import LONG, SCENARIOS
from tests import brute_force
from tests.brute_force import root_mean_square
from tests.support import assert_same_rows, to_sorted_pandas, run_sql


@pytest.fixture(scope="module")
def table(small_rows):
    return to_sorted_pandas(small_rows, "zip", "year")


@pytest.fixture
def run(spark, small_dir):
    return lambda job, *sort_cols: to_sorted_pandas(job(spark, small_dir), *sort_cols)


def compute_error_threshold(train_pdf, test_pdf):
    """Return the weighted average of the naive forecast RMSE (75%) and training-mean RMSE (25%)."""
    naive_rmse = root_mean_square(test_pdf["est_lag_1"] - test_pdf["est"])
    return 0.75 * naive_rmse + 0.25 * root_mean_square(
        train_pdf["est"].mean() - test_pdf["est"]
    )


def split_train_test(pdf, scenario):
    return pdf[pdf["year"] <= scenario.cutoff], pdf[pdf["year"] > scenario.cutoff]


@pytest.mark.parametrize(
    "job",
    [
        models.lasso_forecast,
        models.forest_forecast,
        models.arima_forecast,
        models.dense_network_forecast,
        models.lstm_forecast,
    ],
)
def test_forecasts_are_accurate_on_held_out_years(run, table, job):
    predictions = run(job, "zip", "year")
    assert np.isfinite(predictions["est_pred"]).all()
    for scenario in SCENARIOS:
        _, test_pdf = split_train_test(
            predictions[predictions["scenario"] == scenario.name], scenario
        )
        rmse = root_mean_square((test_pdf["est_pred"] - test_pdf["est_true"]).dropna())
        assert rmse < compute_error_threshold(*split_train_test(table, scenario))


def test_linear_forecast_and_derived_reports_match_reference(run, table, small_dir):
    expected = brute_force.area_intercept_predictions(table, LONG.cutoff)
    _, test_pdf = split_train_test(
        expected.assign(error=expected["est_pred"] - expected["est"]), LONG
    )
    members = run_sql(small_dir, build_definition_sql("region_members")).df()

    actual = run(models.linear_forecast, "zip", "year").query("scenario == 'long'")
    assert_allclose(actual["est_pred"], expected["est_pred"], atol=1e-6)

    runs = run(models.fit_or_load_model, "run_no", "zip", "year")
    assert runs["origin"].unique().tolist() == ["fitted", "loaded"]
    assert_allclose(runs["est_pred"], np.tile(test_pdf["est_pred"], 2), atol=1e-6)

    forecast_map = run(forecasts.final_year_forecast_map, "zip").query(
        "scenario == 'long'"
    )
    assert_allclose(
        forecast_map["est"], test_pdf.query("year == 2021")["est_pred"], atol=1e-6
    )

    chart_series = run(forecasts.anchored_forecast_lines, "region_id", "year").query(
        "not is_anchor"
    )
    totals = (
        test_pdf.merge(members)
        .groupby(["region_id", "year"])[["est_pred", "est_lag_1"]]
        .sum()
    )
    assert_allclose(chart_series.query("line == 'linear'")["est"], totals["est_pred"])
    assert_allclose(
        chart_series.query("line == 'baseline'")["est"], totals["est_lag_1"]
    )

    area_rmses = test_pdf.groupby("zip")["error"].apply(root_mean_square).reset_index()
    by_region = area_rmses.merge(
        members[["region_id", "zip"]].drop_duplicates()
    ).groupby("region_id")
    worst_areas = run(forecasts.worst_forecast_areas, "region_id", "error_rank")
    assert_allclose(worst_areas["rmse"], by_region["error"].nlargest(5), atol=1e-6)


@pytest.mark.parametrize(
    ("job", "candidates", "score"),
    [
        (models.lasso_alpha_search, 100, "cv_mse"),
        (models.feature_set_search, 4, "cv_rmse"),
    ],
)
def test_search_selects_candidate_with_lowest_error(run, job, candidates, score):
    results = run(job, "scenario")
    assert len(results) == len(SCENARIOS) * candidates
    assert (
        results.query("chosen")[score].tolist()
        == results.groupby("scenario")[score].min().tolist()
    )


def test_every_forest_in_grid_is_below_error_threshold(run, table):
    results = run(models.forest_grid_search, "cv_rmse", "max_depth", "trees")
    for scenario in SCENARIOS:
        grid = results[results["scenario"] == scenario.name]
        years = range(2014, scenario.cutoff + 1)
        folds = [
            (table[table["year"] < year], table[table["year"] == year])
            for year in years
        ]
        assert grid["chosen"].tolist() == [True] + [False] * 24
        assert (grid["folds"] == len(folds)).all()
        assert (
            grid["cv_rmse"]
            < np.mean([compute_error_threshold(*fold) for fold in folds])
        ).all()


def test_lagged_target_is_top_ranked_feature(run):
    importances = run(models.forest_importances, "feature_rank")
    assert len(importances) == 30 and importances["feature"][0] == "est_lag_1"
    assert importances["spread"].between(0, 0.5).all()

    steps = run(models.forward_selection, "step")
    assert len(steps) == 60 and set(steps["feature"][:2]) == {"est_lag_1"}
    assert set(steps["feature"]) <= set(PREDICTORS)

    slopes = run(models.feature_subset_regression, "coefficient")
    assert len(slopes) == 14 and set(slopes["feature"][-2:]) == {"est_lag_1"}


def test_training_stops_at_fourth_plateau_epoch(run):
    for _, loss_curve in run(models.linear_network_training, "epoch").groupby(
        "scenario"
    ):
        plateau_count = (loss_curve["train_rmse"].diff().abs() < 0.1).cumsum()
        assert loss_curve["is_last"].tolist() == (plateau_count == 4).tolist()
        assert loss_curve["is_last"].iloc[-1]


def test_long_range_forecasts_reach_2050(run):
    areas = run(forecasts.recursive_multi_feature_forecast, "year")
    regions = run(forecasts.feedback_lstm_region_forecast, "year")
    assert areas["year"].unique().tolist() == list(range(2015, 2051))
    assert regions["year"].unique().tolist() == list(range(2012, 2051))
    assert np.isfinite(areas).all(axis=None) and (regions["est"] > 0).all()


def test_area_outlook_is_accurate_in_first_year_and_stays_non_negative(run):
    areas = run(forecasts.publish_area_outlook, "year").query("level == 'area'")
    assert areas["year"].max() == 2050 and areas["est_pred"].between(0, 1e5).all()
    first_year = (
        areas.query("year == origin + 1").dropna().groupby(["scenario", "origin"])
    )
    assert list(first_year.groups) == [
        ("long", 2014),
        ("long", 2018),
        ("short", 2014),
        ("short", 2020),
    ]
    for _, group in first_year:
        assert (
            root_mean_square(group["est_pred"] - group["est_true"])
            < 0.1 * group["est_true"].std()
        )


def test_separate_stage_runs_are_consistent_and_accurate(run, table, small_master):
    evaluations = run(plans.run_models_stage, "model").set_index("model")
    for scenario in SCENARIOS:
        errors = evaluations[f"{scenario.name}_test_rmse"]
        assert (
            errors < compute_error_threshold(*split_train_test(table, scenario))
        ).all()

    ground_truth = (
        small_master.selectExpr("zip", "year", "est AS truth").dropna().toPandas()
    )
    published = run(plans.run_forecast_stage, "zip").merge(ground_truth)
    errors = (published["est"] - published["truth"]).groupby(published["model"])
    expected = evaluations.loc[["arima", "lasso", "lr", "rf"], "short_test_rmse"]
    assert_allclose(errors.apply(root_mean_square), expected)

    next_year = run(plans.publish_next_year_forecast, "zip")
    assert set(next_year["model"]) == {expected.idxmin()}
    assert_allclose(next_year["holdout_rmse"], expected.min())
    assert (
        root_mean_square(next_year["net_births"].dropna())
        < 0.1 * next_year["last_est"].std()
    )


def test_feedback_lstm_is_accurate_for_regions_on_held_out_years(run):
    backtest = run(forecasts.feedback_lstm_backtest, "year")
    for scenario in SCENARIOS:
        test_pdf = backtest[
            (backtest["scenario"] == scenario.name)
            & (backtest["origin"] == scenario.cutoff)
        ]
        assert set(test_pdf["year"]) == set(range(scenario.cutoff + 1, 2022))
        rmse = root_mean_square(test_pdf["error"] / test_pdf["areas"])
        assert rmse < 2 * root_mean_square(
            test_pdf["baseline_error"] / test_pdf["areas"]
        )


def test_outlook_from_downloads_is_accurate_in_first_year_and_reused(
    spark, small_dir, workspace
):
    outlook = to_sorted_pandas(
        plans.run_downloads_to_outlook(spark, small_dir, workspace), "scenario", "year"
    )
    assert outlook["year"].tolist() == list(range(2012, 2051)) * 2
    assert (outlook["est_pred"].notna() == (outlook["year"] > 2014)).all()
    assert (outlook["est_true"].notna() == (outlook["year"] < 2022)).all()
    first_year = outlook.query("year == 2015")
    assert_allclose(
        first_year.eval("est_pred / areas"),
        first_year.eval("est_true / true_areas"),
        rtol=0.05,
    )

    rerun_df = plans.run_downloads_to_outlook(spark, "nowhere", workspace)
    assert to_sorted_pandas(rerun_df, "scenario", "year").equals(outlook)


def test_lstm_rerun_in_same_workspace_skips_training(spark, tiny_dir, workspace):
    expected = models.lstm_forecast(spark, tiny_dir, workspace).collect()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "train", pytest.fail)
        assert_same_rows(
            models.lstm_forecast(spark, tiny_dir, workspace), expected, 1e-6
        )


def test_arima_fit_backtest_and_order_search_are_consistent(run):
    fits = run(models.arima_fit, "scenario", "zip")
    orders = run(models.arima_order_search, "scenario", "zip")
    assert len(orders) == 18 * len(fits) and orders["chosen"].sum() == 3 * len(fits)
    assert_allclose(
        orders.query("p == d == q == 1")["loglik"], fits["loglik"], atol=0.5
    )

    scored = run(models.arima_forecast, "zip").dropna(subset="est_true").merge(fits)
    errors = scored.eval("est_pred - est_true").groupby(
        [scored["scenario"], scored["year"]]
    )
    backtest = run(models.arima_backtest, "scenario", "year")
    assert_allclose(backtest["rmse"], errors.apply(root_mean_square))
