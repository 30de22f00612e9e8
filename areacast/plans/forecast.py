"""The forecast stage: publish area forecasts from the saved one-year models, and the outlook."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from areacast.cleaning.datasets import Loader
from areacast.columns import AREA_YEAR
from areacast.forecasts import outlook
from areacast.forecasts.long_range import HORIZON_YEAR, INPUT_YEARS
from areacast.forecasts.outlook import (
    build_outlook_by_level,
    build_panel_outlook,
    build_region_outlook,
    write_outlook_by_level,
)
from areacast.forecasts.reports import build_final_year_map
from areacast.models import neural
from areacast.models.design import select_complete_rows
from areacast.models.evaluation import predictions
from areacast.models.saving import load_model
from areacast.operators.rows import union_all
from areacast.panel.master import panel_table
from areacast.plans.models import SAVED_MODELS
from areacast.preparation.scenarios import LAST_YEAR, Scenario, build_holdout_scenarios
from areacast.runtime import run_concurrently
from areacast.sources.workspace import Workspace

# The name under which each saved model is published.
PUBLISHED_NAMES = {
    "lr": "lin_reg",
    "lasso": "lasso",
    "rf": "random_forest",
    "arima": "arima",
}
FORECAST_TABLES = {
    name: f"forecasts/{published_name}"
    for name, published_name in PUBLISHED_NAMES.items()
}
MAP_FEED_TABLE = "forecasts/map_feed"
OUTLOOK_TABLE = "forecasts/outlook"
REGION_OUTLOOK_TABLE = "forecasts/region_outlook"
AREA_OUTLOOK_TABLE = outlook.AREA_OUTLOOK


class OutlookSettings(NamedTuple):
    """Outlook options. Input is three observed years from ``first_year``; ``by_region`` adds finer levels."""

    first_year: int = INPUT_YEARS[0]
    through: int = HORIZON_YEAR
    by_region: bool = False


def run_forecast(workspace: Workspace, last_year: int = LAST_YEAR) -> DataFrame:
    """Overwrite each model's forecast table and the map feed, and return the forecasts.

    No models are fitted here. If one is missing, the stage fails before anything is written.
    """
    short_scenario, _ = build_holdout_scenarios(last_year)
    models = {
        name: load_model(workspace, name, short_scenario, SAVED_MODELS[name])
        for name in PUBLISHED_NAMES
    }
    master_df = workspace.read(panel_table("master"))
    test_df = select_complete_rows(
        short_scenario.test(workspace.read(panel_table("lagged")))
    )

    def publish_forecast(name: str) -> DataFrame:
        predictions_df = predictions(
            models[name], master_df if name == "arima" else test_df, short_scenario
        )
        model_expr = f"'{PUBLISHED_NAMES[name]}' AS model"
        forecast_df = predictions_df.selectExpr(
            model_expr, *AREA_YEAR, "est_pred AS est"
        )
        return workspace.write(FORECAST_TABLES[name], forecast_df)

    forecasts_df = union_all(
        run_concurrently(workspace.spark, publish_forecast, models).values()
    )
    workspace.write(MAP_FEED_TABLE, build_final_year_map(forecasts_df, by="model"))
    return forecasts_df


def train_outlook_networks(
    workspace: Workspace, last_year: int = LAST_YEAR, refit_stale: bool = False
) -> None:
    """Train and save any missing neural networks ahead of ``run_outlook``."""
    master_df = workspace.read(panel_table("master"))

    def train(scenario: Scenario) -> None:
        neural.train_or_load(
            workspace, neural.FEEDBACK, master_df, scenario, refit_stale
        )

    run_concurrently(workspace.spark, train, build_holdout_scenarios(last_year))


def run_outlook(
    loader: Loader,
    workspace: Workspace,
    settings: OutlookSettings,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Overwrite the long-range totals. Saved networks are reused; missing ones are trained and saved."""
    master_df = workspace.read(panel_table("master"))
    outlook_args = (
        settings.first_year,
        settings.through,
        build_holdout_scenarios(last_year),
    )
    if settings.by_region:
        workspace.write(
            REGION_OUTLOOK_TABLE,
            build_region_outlook(master_df, loader.regions, workspace, *outlook_args),
        )
        outlook_by_level = build_outlook_by_level(
            master_df, loader.regions, workspace, *outlook_args
        )
        write_outlook_by_level(outlook_by_level, workspace)
    totals_df = build_panel_outlook(master_df, workspace, *outlook_args)
    return workspace.write(OUTLOOK_TABLE, totals_df, attributes=settings._asdict())


def has_outlook(workspace: Workspace, settings: OutlookSettings) -> bool:
    """Return whether a stored outlook exists and was built with these settings."""
    return (
        workspace.has(OUTLOOK_TABLE)
        and workspace.attributes(OUTLOOK_TABLE) == settings._asdict()
    )
