"""Publish the forecast for the first year without data, using the best saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from areacast.models import selection
from areacast.models.arima import ArimaModels
from areacast.models.design import TrainingSet, select_complete_rows, build_model_rows
from areacast.models.evaluation import Forecaster
from areacast.models.forest import fit_forest
from areacast.models.lasso import refit_lasso
from areacast.models.saving import load_model, save_model
from areacast.operators.rows import create_small_df
from areacast.panel.master import panel_table
from areacast.plans.forecast import PUBLISHED_NAMES
from areacast.plans.models import EVALUATIONS_TABLE, SAVED_MODELS
from areacast.preparation.scenarios import LAST_YEAR, Scenario, build_holdout_scenarios
from areacast.sources.workspace import Workspace

NEXT_YEAR_TABLE = "forecasts/next_year"

_SCHEMA = (
    "zip bigint, year int, model string, holdout_rmse double, last_est bigint, est_pred double, "
    "net_births double"
)


def publish_next_year(workspace: Workspace, last_year: int = LAST_YEAR) -> DataFrame:
    """Refit the best one-year holdout model on all years and overwrite the next-year forecast.

    Every area with a count in ``last_year`` gets a row, with a null prediction if the model lacks
    data for it. The result is empty if no model has been scored. Holdout models are not modified.
    """
    rmse_by_model = dict(
        workspace.read(EVALUATIONS_TABLE)
        .select("model", "short_test_rmse")
        .dropna()
        .collect()
    )
    best_name = min(
        filter(rmse_by_model.__contains__, PUBLISHED_NAMES),
        key=rmse_by_model.get,
        default=None,
    )
    if best_name is None:
        return workspace.write(
            NEXT_YEAR_TABLE, create_small_df(workspace.spark, [], _SCHEMA)
        )

    all_years = Scenario("all", last_year)
    model = save_model(
        workspace, best_name, all_years, _refit(workspace, best_name, all_years)
    )
    latest_df = workspace.read(panel_table("master")).where(
        f"year = {last_year} AND est IS NOT NULL"
    )
    lagged_df = latest_df.withColumns(
        {"year": col("year") + 1, "est_lag_1": col("est")}
    )
    predictions_df = model.predict(select_complete_rows(lagged_df)).select(
        "zip", "est_pred"
    )
    forecast_df = lagged_df.join(predictions_df, "zip", "left").select(
        "zip",
        "year",
        lit(best_name).alias("model"),
        lit(rmse_by_model[best_name]).alias("holdout_rmse"),
        col("est").alias("last_est"),
        "est_pred",
        (col("est_pred") - col("est")).alias("net_births"),
    )
    return workspace.write(NEXT_YEAR_TABLE, forecast_df)


def _refit(workspace: Workspace, name: str, all_years: Scenario) -> Forecaster:
    """Refit a model on all years with the features and hyperparameters of its holdout fit."""
    if name == "arima":
        master_df = workspace.read(panel_table("master"))
        return ArimaModels.fit(master_df, all_years, all_years.cutoff + 1)
    short_holdout, _ = build_holdout_scenarios(all_years.cutoff)
    settings = load_model(workspace, name, short_holdout, SAVED_MODELS[name]).settings
    training_set = TrainingSet(
        build_model_rows(workspace.read(panel_table("lagged"))), all_years
    )
    if name == "rf":
        return fit_forest(training_set.rows, settings)
    if name == "lasso":
        return refit_lasso(training_set, settings["alpha"])
    return selection.fit_feature_set(training_set, selection.FeatureSet(**settings))
