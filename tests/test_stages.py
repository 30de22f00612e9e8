"""End-to-end tests of the four pipeline stages, run through the CLI into a shared workspace."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from areacast import cli
from areacast.cleaning.datasets import Loader
from areacast.models import neural, saving
from areacast.panel.master import panel_table
from areacast.plans import data, features, forecast, models, next_year, queries, targets
from areacast.plans.forecast import OutlookSettings
from areacast.preparation.scenarios import SCENARIOS, SHORT
from areacast.sources.workspace import MissingOutputError, Workspace
from tests.brute_force import root_mean_square
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture(scope="module")
def finished(spark, tiny_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stages"))
    path_args = ["--tables", tiny_dir, "--workspace", root]
    cli.main(["features", "data", *path_args])
    cli.main(["all", "--resume", "--outlook-year", "2030", "--by-region", *path_args])
    return Workspace(spark, root)


@pytest.fixture
def copy(spark, finished, tmp_path):
    return Workspace(spark, shutil.copytree(finished.root, tmp_path / "copy"))


@pytest.fixture(scope="module")
def loader(spark, tiny_dir):
    return Loader.from_tables(spark, tiny_dir)


@pytest.fixture(scope="module")
def master(finished):
    return to_sorted_pandas(finished.read(panel_table("master")), "zip", "year")


@pytest.fixture(scope="module")
def evaluations(finished):
    return finished.read(models.EVALUATIONS_TABLE).toPandas().set_index("model")


def test_every_output_is_written_once(finished):
    counts = {
        row.output: row.row_count for row in targets.count_outputs(finished).collect()
    }
    assert len(counts) == 12 and all(counts.values())
    assert counts["lagged"] == counts["change"] and counts["model_evaluations"] == 6
    assert finished.superseded(panel_table("master")) == []
    for table in (forecast.OUTLOOK_TABLE, forecast.REGION_OUTLOOK_TABLE):
        assert set(finished.read(table).toPandas()["year"]) == set(range(2012, 2031))


def test_outlooks_reuse_networks_from_models_stage(finished):
    for table in (
        saving.model_table_name(neural.FEEDBACK.name, scenario)
        for scenario in SCENARIOS
    ):
        assert finished.has(table) and finished.superseded(table) == []
    panel_level_df = finished.read(forecast.AREA_OUTLOOK_TABLE).where(
        "level = 'panel' AND origin = 2014"
    )
    outlook_df = finished.read(forecast.OUTLOOK_TABLE).where("year > 2014")
    columns = ["scenario", "year", "areas", "est_pred"]
    assert_same_rows(
        panel_level_df.select(columns), outlook_df.select(columns).collect()
    )


def test_corrected_row_marks_models_stale_until_refitted(copy, master):
    row_predicate = f"zip = {master.dropna()['zip'].mode()[0]} AND year = 2020"
    lagged_df = copy.read(panel_table("lagged"))
    copy.write(
        panel_table("lagged"),
        lagged_df.withColumn("emp", expr(f"emp + int({row_predicate})")),
    )
    for refit_stale, origin in [(False, "stale"), (True, "fitted"), (True, "loaded")]:
        models.run_models(copy, names=["arima", "lasso"], refit_stale=refit_stale)
        origins = to_sorted_pandas(
            copy.read(models.MODEL_ORIGINS_TABLE), "model", "scenario"
        )["origin"]
        assert origins.tolist() == ["loaded", "loaded", "loaded", origin]


def test_forecast_warns_only_about_stale_models(copy, master, caplog):
    assert {row.status for row in models.get_model_status(copy).collect()} == {
        "current"
    }
    row_predicate = f"zip = {master.dropna()['zip'].mode()[0]} AND year = 2019"
    corrected_df = copy.read(panel_table("master")).withColumn(
        "emp", expr(f"emp + int({row_predicate})")
    )
    copy.write(panel_table("master"), corrected_df)
    features.write_derived_panels(copy)
    copy.clear("models/lasso/long_2018")

    expected_stale = [
        (name, "short", "stale")
        for name in ("feedback_lstm", "lasso", "lr", "lstm", "rf")
    ]
    changed_df = models.get_model_status(copy).where("status != 'current'")
    assert_same_rows(changed_df, [*expected_stale, ("lasso", "long", "missing")])
    targets.run_targets(["forecast"], None, copy, resume=True)
    assert (
        caplog.text.count("(short) is stale") == len(expected_stale)
        and "(long)" not in caplog.text
    )


def test_fresh_runs_reproduce_counts_and_totals(spark, tiny_dir, finished):
    counts_df = targets.count_outputs(finished)
    totals_df = finished.read(models.YEARLY_TOTALS_TABLE)
    assert_same_rows(queries.run_all_targets(spark, tiny_dir), counts_df.collect())
    assert_same_rows(
        queries.model_yearly_totals(spark, tiny_dir), totals_df.collect(), 1e-6
    )


def test_baseline_rmse_weights_areas_equally_and_excludes_cutoff_year(
    master, evaluations
):
    squared_errors = master.assign(error=master.groupby("zip")["est"].diff() ** 2)
    for name, cutoff in SCENARIOS:
        for split, year_filter in {
            "train": f"year < {cutoff}",
            "test": f"year > {cutoff}",
        }.items():
            expected = np.sqrt(
                squared_errors.query(year_filter).groupby("zip")["error"].mean().mean()
            )
            assert evaluations.loc["baseline", f"{name}_{split}_rmse"] == pytest.approx(
                expected
            )
    is_missing = evaluations.isna().stack()
    assert set(is_missing[is_missing].index) == {
        ("arima", f"{s.name}_train_rmse") for s in SCENARIOS
    }


def test_each_forecast_table_contains_predictions_from_its_model(
    finished, master, evaluations
):
    actuals = master.query("year == 2021").set_index("zip")["est"]
    range_max_by_model = (
        finished.read(forecast.MAP_FEED_TABLE)
        .toPandas()
        .groupby("model")["range_max"]
        .first()
    )
    for name, table in forecast.FORECAST_TABLES.items():
        predictions = finished.read(table).toPandas().set_index("zip")["est"]
        rmse = root_mean_square((predictions - actuals).dropna())
        assert rmse == pytest.approx(evaluations.loc[name, "short_test_rmse"])
        assert range_max_by_model[forecast.PUBLISHED_NAMES[name]] == predictions.max()


def test_model_yearly_totals_are_anchored_to_actual_total(finished, master):
    totals = to_sorted_pandas(
        finished.read(models.YEARLY_TOTALS_TABLE), "model", "year"
    )
    actual_totals = master.groupby("year")["est"].sum()
    assert totals.query("model == 'actual'")["est"].tolist() == actual_totals.tolist()
    assert (
        totals.query("model != 'actual'")["year"].tolist()
        == [2018, 2019, 2020, 2021] * 6
    )
    anchors = totals[totals["is_anchor"]]
    assert (
        set(anchors["model"]) == set(models.MODELS) and (anchors["year"] == 2018).all()
    )
    assert (anchors[["est", "est_true", "est_all_areas"]] == actual_totals[2018]).all(
        axis=None
    )


def test_stored_outlook_is_reused_unless_settings_change(copy, loader, monkeypatch):
    monkeypatch.setattr(saving, "save_model", pytest.fail)
    unchanged_settings = OutlookSettings(through=2030, by_region=True)
    targets.run_targets(["all"], loader, copy, outlook=unchanged_settings, resume=True)
    assert copy.superseded(forecast.OUTLOOK_TABLE) == []
    targets.run_targets(["all"], loader, copy, resume=True)
    assert copy.read(forecast.OUTLOOK_TABLE).agg(F.max("year")).first()[0] == 2050


@pytest.mark.parametrize("winner", forecast.PUBLISHED_NAMES)
def test_best_holdout_model_is_refitted_for_next_year(copy, loader, master, winner):
    # The expected winner has a lower RMSE than the models listed before it and ties with the rest.
    preceding_models = list(forecast.PUBLISHED_NAMES)[
        : list(forecast.PUBLISHED_NAMES).index(winner)
    ]
    rmse_col = when(col("model").isin(preceding_models), 2.0).otherwise(1.0)
    scores_df = copy.read(models.EVALUATIONS_TABLE).withColumn(
        "short_test_rmse", rmse_col
    )
    copy.write(models.EVALUATIONS_TABLE, scores_df)
    targets.run_targets(["next_year"], loader, copy)

    result = to_sorted_pandas(copy.read(next_year.NEXT_YEAR_TABLE), "zip")
    latest_actuals = master.query("year == 2021").dropna(subset="est")
    assert result["last_est"].tolist() == latest_actuals["est"].tolist()
    assert (result[["year", "model", "holdout_rmse"]] == [2022, winner, 1.0]).all(
        axis=None
    )
    assert result["est_pred"].count() > 0.8 * len(result)
    assert (
        root_mean_square(result["net_births"].dropna())
        < 0.25 * result["last_est"].std()
    )
    assert copy.superseded(saving.model_table_name(winner, SHORT)) == []


def test_next_year_forecast_is_empty_without_evaluated_model(copy):
    copy.write(
        models.EVALUATIONS_TABLE,
        copy.read(models.EVALUATIONS_TABLE).where("model = 'baseline'"),
    )
    assert next_year.publish_next_year(copy).isEmpty()


def test_rerun_reproduces_outputs_without_refitting(
    finished, copy, loader, monkeypatch
):
    monkeypatch.setattr(saving, "save_model", pytest.fail)
    targets.run_targets(["forecast", "models"], loader, copy)
    for table in (models.EVALUATIONS_TABLE, forecast.MAP_FEED_TABLE):
        assert copy.superseded(table)
        assert_same_rows(copy.read(table), finished.read(table).collect())


def test_resume_recomputes_stages_downstream_of_rerun_stage(copy, loader, monkeypatch):
    executed_stages = []
    for stage in targets.STAGES:
        module = getattr(targets, stage)
        monkeypatch.setattr(
            module,
            f"run_{stage}",
            lambda *_, name=stage, **__: executed_stages.append(name),
        )
    targets.run_targets(["features"], loader, copy)
    targets.run_targets(["all"], loader, copy, resume=True)
    assert executed_stages == ["features", "models", "forecast"]


def test_csv_exports_match_stored_tables(spark, copy, tmp_path):
    cli.main(
        ["forecast", "--resume", "--workspace", copy.root, "--csv", f"{tmp_path}/csv"]
    )
    for table in (panel_table("change"), forecast.FORECAST_TABLES["arima"]):
        stored_df = copy.read(table)
        exported_df = spark.read.csv(
            f"{tmp_path}/csv/{table}", stored_df.schema, header=True
        )
        assert_same_rows(exported_df, stored_df.collect(), tolerance=0)


@pytest.mark.parametrize(
    "words", [["plots"], ["data"], ["all", "--downloads", "manifest.json"]]
)
def test_cli_rejects_invalid_or_incomplete_arguments(words):
    with pytest.raises(SystemExit):
        cli.parse_arguments([*words, "--workspace", "anywhere"])


def test_forecast_without_model_raises_actionable_error(copy):
    copy.clear(saving.model_table_name("lasso", SHORT))
    with pytest.raises(MissingOutputError, match="'lasso' model.*'models' target"):
        forecast.run_forecast(copy)


def test_unknown_target_is_rejected_before_any_stage_runs(
    workspace, loader, monkeypatch
):
    monkeypatch.setattr(data, "run_data", pytest.fail)
    with pytest.raises(ValueError, match="plots"):
        targets.run_targets(["data", "plots"], loader, workspace)


def test_clean_clears_all_pipeline_outputs_and_preserves_other_tables(
    spark, copy, loader
):
    output_tables = {
        str(marker.parent.parent.relative_to(copy.root))
        for marker in Path(copy.root).rglob("_FINISHED.json")
    }
    copy.write("panels/my_own", spark.range(3))
    targets.run_targets(["clean"], loader, copy)
    assert output_tables and not any(map(copy.has, output_tables))
    assert copy.read("panels/my_own").count() == 3
