"""Test the per-region modeling pipeline against running the stages on a single region."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from areacast.cleaning.datasets import Loader
from areacast.panel.master import lagged_panel, master_panel, panel_table
from areacast.plans import each_region, forecast, models, targets, queries
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace
from tests import made_up
from tests.support import assert_same_rows, to_sorted_pandas

YEARS = [2015, 2016, 2017, 2018, 2019, 2020, 2021]


@pytest.fixture(scope="module")
def given(spark, tiny_dir):
    return Loader.from_tables(spark, tiny_dir)


@pytest.fixture(scope="module")
def lists(given):
    """Return overlapping region configs: typical, one area, one year, no test year and unknown area."""
    sizes = master_panel(given).groupBy("zip").agg(F.sum("est").alias("est"))
    areas = [row.zip for row in sizes.orderBy(desc("est"), "zip").collect()]
    sparse_configs = [
        (areas[:1], made_up.YEARS),
        (areas[:3], [2021]),
        (areas[:2], [2012, 2013, 2014]),
    ]
    return [(areas[:9] * 2, YEARS), *sparse_configs, ([1], YEARS)]


@pytest.fixture(scope="module")
def studied(spark, given, lists, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("regions")))
    each_region.run_regional_models(
        Loader(given.raw, made_up.regions(spark, *lists)), workspace
    )
    return workspace


def test_regional_results_match_single_region_distributed_run(
    spark, given, lists, studied
):
    regions = Regions(made_up.regions(spark, lists[0]).configs, broadcast_pairs=0)
    loader = Loader(given.raw, regions)
    workspace = Workspace.scratch(spark)
    distributed = each_region.run_regional_models(loader, workspace, held_areas=0)
    actual = studied.read(each_region.EVALUATIONS_TABLE).where("region_id = 1")
    assert_same_rows(actual, distributed.collect(), tolerance=1e-6)

    # The standard stages reuse the saved models and evaluate them on a panel built the standard way.
    region_ws = Workspace(spark, workspace.path("regions/large/1"))
    master = master_panel(loader)
    region_ws.write(panel_table("master"), master)
    region_ws.write(panel_table("lagged"), lagged_panel(master))
    panel = studied.read(each_region.PANELS_TABLE).where("region_id = 1 AND areas = 9")
    assert_same_rows(panel.select(master.columns), master.collect())
    rmse_aggs = (F.max(name) for name in ("train_rmse", "test_rmse"))
    by_model = (
        actual.groupBy("model").pivot("scenario", ["short", "long"]).agg(*rmse_aggs)
    )
    assert_same_rows(
        by_model, models.run_models(region_ws, names=each_region.MODELS).collect(), 1e-6
    )
    forecasts = (
        studied.read(each_region.FORECASTS_TABLE)
        .where("region_id = 1")
        .drop("region_id")
    )
    assert_same_rows(
        forecasts, forecast.run_forecast(region_ws).collect(), tolerance=1e-6
    )
    assert "regions/large/1/models/rf/long_2018" in each_region.list_owned_tables(
        workspace
    )


def test_regions_with_insufficient_data_have_null_metrics(studied):
    original_regions_df = studied.read(each_region.EVALUATIONS_TABLE).where(
        "region_id < 6"
    )
    actual = to_sorted_pandas(original_regions_df, "region_id").set_index("region_id")
    assert actual["areas"].tolist() == [
        areas for areas in (9, 1, 3, 2) for _ in range(10)
    ]
    assert actual.loc[2]["test_rmse"].notna().all()
    assert (
        actual.loc[3].drop(columns=["scenario", "model", "areas"]).isna().all(axis=None)
    )
    train_only = actual.loc[4]
    assert train_only["test_rmse"].isna().all()
    # Four training rows are too few for the lasso's CV folds, and three years are too few for ARIMA.
    assert set(train_only.dropna(subset="train_rmse")["model"]) == {
        "baseline",
        "lr",
        "rf",
    }


def test_fits_only_new_region_and_leaves_others_unchanged(spark, given, lists, studied):
    before = studied.read(each_region.EVALUATIONS_TABLE).collect()
    table = "regions/models/tuned_2021"
    old_files = set(studied.read(table).inputFiles())
    regions = made_up.regions(spark, *lists, lists[0])
    after = each_region.run_regional_models(Loader(given.raw, regions), studied)
    assert_same_rows(after.where("region_id < 6"), before)
    duplicate_region_df = after.where("region_id = 6").withColumn("region_id", lit(1))
    assert_same_rows(duplicate_region_df, [row for row in before if row.region_id == 1])
    added_df = spark.read.parquet(*set(studied.read(table).inputFiles()) - old_files)
    assert_same_rows(added_df.select("region_id").distinct(), [[6]])


def test_forest_and_arima_outperform_train_mean_in_most_regions(
    spark, small_dir, workspace
):
    evaluations = queries.run_each_region(spark, small_dir, workspace).where(
        "scenario = 'long'"
    )
    panels = workspace.read(each_region.PANELS_TABLE).toPandas()
    train_mean = panels.query("year <= 2018").groupby("region_id")["est"].mean()
    test_actuals = panels.query("year > 2018").set_index("region_id")["est"]
    train_mean_rmse = ((test_actuals - train_mean) ** 2).groupby(
        "region_id"
    ).mean() ** 0.5
    scored = evaluations.where("areas >= 5 AND test_rmse IS NOT NULL").toPandas()
    rmse = scored.pivot(index="region_id", columns="model", values="test_rmse")
    assert len(rmse) >= 10 and rmse.notna().all(axis=None)
    for name in ("rf", "arima"):
        assert (
            rmse[name] <= (rmse["baseline"] + train_mean_rmse[rmse.index]) / 2
        ).mean() >= 0.8


def test_clean_removes_outputs_of_each_region_target(
    spark, given, lists, studied, tmp_path
):
    workspace_copy = Workspace(spark, shutil.copytree(studied.root, tmp_path / "copy"))
    loader = Loader(given.raw, made_up.regions(spark, lists[0]))
    targets.run_targets(["each_region"], loader, workspace_copy)
    assert workspace_copy.read(each_region.EVALUATIONS_TABLE).count() == 2 * len(
        each_region.MODELS
    )
    tables = each_region.list_owned_tables(workspace_copy)
    assert len(tables) == 5 and all(map(workspace_copy.has, tables))
    targets.run_targets(["clean"], loader, workspace_copy)
    assert not any(map(workspace_copy.has, tables))
