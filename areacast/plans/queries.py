"""Batch jobs that read a directory of raw tables and write to ``workspace`` or a scratch one."""

from pyspark.sql import DataFrame, SparkSession

from areacast.cleaning.datasets import Loader
from areacast.forecasts.long_range import HORIZON_YEAR
from areacast.functions.text import extract_year_from_path
from areacast.operators.rows import union_all
from areacast.panel.master import (
    PANEL_DATASETS,
    lagged_panel,
    panel_table,
    read_master_panel,
)
from areacast.plans import (
    data,
    features,
    forecast,
    models,
    new_year,
    refresh,
    targets,
    totals_updates,
    vintages,
)
from areacast.plans.each_region import write_region_panels, run_regional_models
from areacast.plans.next_year import publish_next_year
from areacast.preparation.scenarios import LAST_YEAR, LONG, SHORT
from areacast.runtime import run_concurrently
from areacast.sources.download_files import with_download_files
from areacast.sources.tables import parquet_tables
from areacast.sources.totals_files import FILE_SUFFIX
from areacast.sources.workspace import Workspace


def run_data_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Clean and write all seven sources; return their control totals by year."""
    workspace = workspace or Workspace.scratch(spark)
    data.run_data(Loader.from_tables(spark, data_dir), workspace)
    return data.compute_dataset_totals(workspace)


def run_features_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the five processed tables, build the panels from them, and return control totals."""
    workspace = workspace or Workspace.scratch(spark)
    data.run_data(Loader.from_tables(spark, data_dir), workspace, PANEL_DATASETS)
    features.run_features(workspace)
    return features.compute_panel_totals(workspace)


def run_models_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train and save six models on both holdouts; return their train and test errors."""
    return models.run_models(_prepare_panel_workspace(spark, data_dir, workspace))


def model_yearly_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the actual yearly totals and all six models' totals over the three-year holdout."""
    workspace = _prepare_panel_workspace(spark, data_dir, workspace)
    models.run_models(workspace, scenarios=[LONG])
    return workspace.read(models.YEARLY_TOTALS_TABLE)


def run_forecast_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save the four one-year models, then load them and publish a forecast per model and area."""
    workspace = _prepare_panel_workspace(spark, data_dir, workspace)
    models.run_models(
        workspace, names=list(forecast.PUBLISHED_NAMES), scenarios=[SHORT]
    )
    return forecast.run_forecast(workspace)


def run_all_targets(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run all four stages in two separate runs; return the row count of every output."""
    root_dir = (workspace or Workspace.scratch(spark)).root
    for stages in (["data", "features"], ["models", "forecast"]):
        targets.run_targets(
            stages, Loader.from_tables(spark, data_dir), Workspace(spark, root_dir)
        )
    return targets.count_outputs(Workspace(spark, root_dir))


def run_downloads_to_outlook(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    horizon_year: int = HORIZON_YEAR,
) -> DataFrame:
    """Run all stages from downloaded report files; return the actual totals and the outlook.

    In an existing workspace, the job resumes where the last run stopped.
    """
    workspace = workspace or Workspace.scratch(spark)
    loader = Loader(with_download_files(parquet_tables(spark, data_dir), workspace))
    outlook = forecast.OutlookSettings(through=horizon_year)
    targets.run_targets(["all"], loader, workspace, outlook=outlook, resume=True)
    return workspace.read(forecast.OUTLOOK_TABLE)


def publish_next_year_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compare the four one-year models, refit the best on all years, and forecast the next year."""
    workspace = _prepare_panel_workspace(spark, data_dir, workspace)
    models.run_models(
        workspace, names=list(forecast.PUBLISHED_NAMES), scenarios=[SHORT]
    )
    return publish_next_year(workspace)


def upsert_totals_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the current totals, upsert the delivered files into them, and return the result."""
    loader = Loader.from_tables(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark)
    totals_updates.start_table(loader.raw("business_totals"), loader.regions, workspace)
    return totals_updates.merge_files(
        loader.raw("totals_files"), loader.regions, workspace
    )


def totals_revisions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return a change log of the totals as of each holdout cutoff and as of the latest release."""
    loader = Loader.from_tables(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark)
    releases_df = loader.raw("business_totals")
    cutoff_years = [LONG.cutoff, SHORT.cutoff]
    return vintages.write_vintages(releases_df, loader.regions, workspace, cutoff_years)


def refresh_after_corrections(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply the holdout years' totals files, then all files; return linear forecast revisions."""
    loader, workspace = Loader.from_tables(
        spark, data_dir
    ), workspace or Workspace.scratch(spark)
    refresh.start(loader, workspace)
    files_df = loader.raw("totals_files")
    holdout_files_df = files_df.where(
        extract_year_from_path(FILE_SUFFIX, "path") > LONG.cutoff
    )
    return union_all(
        refresh.apply_delivery(
            delivery_id, delivery_df, loader.regions, Workspace(spark, workspace.root)
        )
        for delivery_id, delivery_df in enumerate([holdout_files_df, files_df], start=1)
    )


def build_region_panels(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write a master panel per region, balanced over that region's areas and years."""
    loader = Loader.from_tables(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark)
    return write_region_panels(loader, workspace)


def run_each_region(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train models for each region independently; return their errors and hyperparameters."""
    return run_regional_models(
        Loader.from_tables(spark, data_dir), workspace or Workspace.scratch(spark)
    )


def append_panel_year(
    spark: SparkSession,
    data_dir: str,
    year: int = LAST_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the panel for the years before ``year``, add that year, and return changes by area."""
    loader = Loader.from_tables(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark)
    data.run_data(
        Loader(loader.raw, loader.regions.through(year - 1)), workspace, PANEL_DATASETS
    )
    before_df = features.write_master_panel(workspace)
    return new_year.compare_panels(
        before_df, new_year.upsert_year(loader, workspace, year), year
    )


def _prepare_panel_workspace(
    spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> Workspace:
    """Write the master and lagged panels that the models stage reads; return the workspace."""
    workspace, master_df = workspace or Workspace.scratch(spark), read_master_panel(
        spark, data_dir
    )
    panels = {"master": master_df, "lagged": lagged_panel(master_df)}
    run_concurrently(
        spark, lambda name: workspace.write(panel_table(name), panels[name]), panels
    )
    return workspace
