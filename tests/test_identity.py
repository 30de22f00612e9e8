"""Tests for the random forest and LSTM models with per-area indicator features."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from areacast.cleaning.datasets import Loader
from areacast.columns import MEASURES, PREDICTORS
from areacast.models import identity, neural, queries, saving
from areacast.models.design import select_complete_rows
from areacast.models.forest import Forest
from areacast.panel.master import lagged_panel, build_unbalanced_panel
from areacast.preparation.scenarios import LONG, Scenario
from areacast.sources.workspace import Workspace
from tests.brute_force import root_mean_square
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("identity")))


@pytest.fixture(scope="module")
def effects(spark, small_dir, saved):
    return queries.area_identity_effects(spark, small_dir, saved)


@pytest.fixture(scope="module")
def found(effects):
    return to_sorted_pandas(effects, "model", "scenario", "zip", "year")


def test_scores_all_complete_rows_with_no_area_effect_for_unseen_areas(
    spark, small_dir, found
):
    panel_df = lagged_panel(
        build_unbalanced_panel(Loader.from_tables(spark, small_dir))
    )
    expected = to_sorted_pandas(select_complete_rows(panel_df), "zip", "year")
    assert len(found) == 4 * len(expected) and np.isfinite(found["est_pred"]).all()
    for _, group in found.groupby(["model", "scenario"]):
        assert group["est_true"].tolist() == expected["est"].tolist()
        unseen_pdf = group[~group["seen"]]
        test_pdf = group.query("seen and split == 'test'")
        assert len(unseen_pdf) > 10 and unseen_pdf["est_pred"].equals(
            unseen_pdf["est_anonymous"]
        )
        rmse = root_mean_square(test_pdf["est_pred"] - test_pdf["est_true"])
        assert rmse < 0.15 * expected["est"].std()


def test_lstm_learns_weights_for_each_training_area(small_master, saved, found):
    pdf = found.query("model == 'lstm' and scenario == 'long' and seen")
    areas = {
        row.zip
        for row in neural.select_complete_areas(small_master).select("zip").collect()
    }
    model = saving.load_model(
        saved, neural.LSTM_WITH_AREAS.name, LONG, neural.NetworkModel
    )
    assert set(pdf["zip"]) == areas == {row.zip for row in model.area_weights.collect()}
    assert pdf["importance"].isna().all()
    assert ((pdf["est_pred"] - pdf["est_anonymous"]).abs() > 1e-3).mean() > 0.9

    train_pdf = pdf.query("split == 'train'")
    errors, anonymous_errors = (
        train_pdf[name] - train_pdf["est_true"]
        for name in ("est_pred", "est_anonymous")
    )
    assert root_mean_square(errors) < root_mean_square(anonymous_errors)


def test_forest_feature_ranking_includes_area_indicators(small_rows, saved, found):
    pdf = found.query("model == 'rf' and scenario == 'long'")
    areas = {row.zip for row in LONG.train(small_rows).select("zip").collect()}
    ranking = to_sorted_pandas(
        saved.read(identity.ranking_table_name(LONG)), "feature_rank"
    ).set_index("feature")
    assert set(pdf.query("seen")["zip"]) == areas
    assert ranking["feature_rank"].tolist() == list(
        range(1, len(areas) + len(PREDICTORS) + 1)
    )
    assert ranking["importance"].is_monotonic_decreasing
    assert ranking["importance"].sum() == pytest.approx(1)
    expected = ranking["importance"].reindex(
        "zip_" + pdf["zip"].astype(str), fill_value=0.0
    )
    assert pdf["importance"].tolist() == expected.tolist()
    assert pdf.query("importance == 0 and est_pred != est_anonymous").empty


def test_forest_uses_indicators_when_features_do_not_distinguish_areas(
    odd_master, workspace
):
    area_effect = "abs(hash(zip)) % 500"
    noise = "abs(hash(zip, year)) % 500"
    constant_cols = {name: 0 * col(name) + 1 for name in MEASURES}
    master_df = odd_master.withColumns(
        constant_cols | {"est": expr(f"bigint({area_effect} + {noise})")}
    )
    scored_df = identity.compute_identity_effects(
        master_df, master_df, workspace, [LONG]
    ).where("model = 'rf'")
    pdf = scored_df.toPandas()
    has_effect = pdf["est_pred"] != pdf["est_anonymous"]
    test_pdf = pdf.query("split == 'test'")
    assert has_effect.mean() > 0.5 and (pdf["importance"][has_effect] > 0).all()
    errors, anonymous_errors = (
        test_pdf[name] - test_pdf["est_true"] for name in ("est_pred", "est_anonymous")
    )
    assert root_mean_square(errors) < root_mean_square(anonymous_errors)


def test_only_areas_used_in_splits_are_rescored(odd_rows, workspace, monkeypatch):
    est_expr = expr("bigint(if(zip % 5 = 0, 100 + zip, 7))")
    df = odd_rows.withColumns({name: lit(1) for name in PREDICTORS if name != "year"})
    df = df.withColumn("est", est_expr)
    original_predict = Forest.predict
    calls = {}

    def predict_spy(forest, input_df, anonymous=False):
        calls[anonymous] = forest, input_df
        return original_predict(forest, input_df, anonymous)

    monkeypatch.setattr(Forest, "predict", predict_spy)
    scored_df = identity._predict_with_forest(df, df, workspace, LONG)
    forest, rescored_df = calls[True]
    expected = original_predict(forest, df, anonymous=True).collect()
    assert_same_rows(
        scored_df.select("zip", "year", "est_true", "est_anonymous"), expected
    )
    split_areas_df = df.join(LONG.train(df).where("zip % 5 = 0"), "zip", "semi")
    assert 0 < rescored_df.count() == split_areas_df.count() < df.count()


def test_rerun_loads_both_saved_models(spark, small_dir, saved, effects, monkeypatch):
    monkeypatch.setattr(saving, "save_model", pytest.fail)
    rerun_df = queries.area_identity_effects(spark, small_dir, saved)
    assert_same_rows(rerun_df, effects.collect(), tolerance=1e-5)


def test_empty_training_set_yields_no_predictions(odd_master, workspace):
    scenarios = [Scenario("none", 2000)]
    assert identity.compute_identity_effects(
        odd_master, odd_master, workspace, scenarios
    ).isEmpty()
