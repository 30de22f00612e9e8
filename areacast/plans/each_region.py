"""The full pipeline run independently per region: panel, tuned models, evaluation and forecasts.

Panels, ARIMA models, baselines and errors are computed for all regions together. A small region's
tuned models are fitted in a single task. A large region runs the distributed models stage in its own
workspace. Both paths produce the same models, so ``held_areas`` only affects the execution plan.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, expr, lit

from areacast.cleaning.datasets import Loader
from areacast.columns import AREA_YEAR, TARGET
from areacast.models import arima
from areacast.models.design import DESIGN_COLUMNS
from areacast.models.saving import load_model
from areacast.models.small_panels import (
    SETTINGS,
    TUNED_MODELS,
    fit_small_panels,
    predict_small_panels,
)
from areacast.operators.rows import create_small_df, union_all, drop_null_rows
from areacast.operators.series import lag_features
from areacast.panel.master import join_datasets, lagged_panel, panel_table
from areacast.plans.forecast import PUBLISHED_NAMES
from areacast.plans.models import SAVED_MODELS, Trainer, compute_model_errors
from areacast.preparation.scenarios import (
    LAST_YEAR,
    Scenario,
    build_holdout_scenarios,
    expand_by_scenario,
)
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace

PANELS_TABLE = "regions/panels"
EVALUATIONS_TABLE = "regions/evaluations"
FORECASTS_TABLE = "regions/forecasts"

MODELS = (*TUNED_MODELS, "arima", "baseline")

# Regions up to this many areas are fitted in a single task: 3 MB of data and about a minute of work.
MAX_IN_MEMORY_AREAS = 1_000

_SAVED, _LARGE = "regions/models", "regions/large"
_REGION_KEY = ["region_id"]
_MODEL_KEY = ["region_id", "scenario", "model"]
_PREDICTION_COLUMNS = [*_MODEL_KEY, *AREA_YEAR, "est_true", "est_pred"]
_SETTINGS_SCHEMA = (
    "region_id bigint, scenario string, model string, "
    "features array<string>, alpha double, trees int, max_depth int"
)


def run_regional_models(
    loader: Loader,
    workspace: Workspace,
    last_year: int = LAST_YEAR,
    held_areas: int = MAX_IN_MEMORY_AREAS,
) -> DataFrame:
    """Overwrite all regions' panels, forecasts and evaluations, and return the evaluations.

    Saved models are reused; regions without any have theirs fitted and saved. Every region with
    panel data gets one row per scenario and model, with its errors and selected hyperparameters.
    These are null where there is too little data to fit or score.
    """
    scenarios = build_holdout_scenarios(last_year)
    panels_df = write_region_panels(loader, workspace)
    region_sizes_df = checkpoint(panels_df.select("region_id", "areas").distinct())
    lagged_df = checkpoint(lag_features(panels_df, [TARGET], by=_REGION_KEY))

    def run_job(job: int | str) -> tuple[DataFrame, ...]:
        if job == "series":
            return (
                _predict_series_models(
                    panels_df, lagged_df, workspace, scenarios, last_year
                ),
            )
        if job == "small":
            return _predict_small_regions(
                lagged_df.where(col("areas") <= held_areas), workspace, last_year
            )
        return _predict_large_region(job, panels_df, workspace, last_year)

    # Each collected ID represents more than ``held_areas`` areas and triggers many Spark jobs.
    large_region_ids = [
        row.region_id
        for row in region_sizes_df.where(col("areas") > held_areas).collect()
    ]
    results = run_concurrently(
        workspace.spark, run_job, ["series", "small", *large_region_ids]
    ).values()
    predictions_df = _with_split(
        union_all(df.select(_PREDICTION_COLUMNS) for df, *_ in results), scenarios
    )
    settings_dfs = [df for _, *job_settings_dfs in results for df in job_settings_dfs]

    published_name_map = create_map(
        *(lit(name) for pair in PUBLISHED_NAMES.items() for name in pair)
    )
    forecasts_df = (
        predictions_df.where(f"scenario = '{scenarios[0].name}' AND split = 'test'")
        .withColumn("model", published_name_map[col("model")])
        .where("model IS NOT NULL")
        .selectExpr("region_id", "model", *AREA_YEAR, "est_pred AS est")
    )
    workspace.write(FORECASTS_TABLE, forecasts_df, ["model"])
    return workspace.write(
        EVALUATIONS_TABLE,
        _build_evaluations(region_sizes_df, predictions_df, settings_dfs, scenarios),
    )


def write_region_panels(loader: Loader, workspace: Workspace) -> DataFrame:
    """Rebuild the region panels from the raw tables, and return the overwritten table."""
    joined_df = checkpoint(join_datasets(loader.clean))
    return workspace.write(PANELS_TABLE, build_region_panels(joined_df, loader.regions))


def build_region_panels(joined_df: DataFrame, regions: Regions) -> DataFrame:
    """Build each region's master panel, balanced within the region, with its number of ``areas``."""
    region_keys_df = regions.by_area_year(joined_df.select(AREA_YEAR))
    year_counts_df = region_keys_df.groupBy("region_id", "zip").agg(
        count("*").alias("most_years")
    )
    area_counts_df = year_counts_df.groupBy("region_id", "most_years").agg(
        count("*").alias("areas")
    )
    max_years_df = area_counts_df.groupBy(_REGION_KEY).agg(
        expr("max((most_years, areas)) AS longest")
    )
    listings = regions.listings(
        checkpoint(max_years_df.select("region_id", "longest.*"))
    )
    year_count = count("*").over(Window.partitionBy("region_id", "zip"))
    unbalanced_df = regions.by_area_year(joined_df, listings).withColumn(
        "years", year_count
    )
    return unbalanced_df.where("years = most_years").select(
        "region_id", "areas", *joined_df.columns
    )


def list_owned_tables(workspace: Workspace) -> list[str]:
    """List every table and model written by ``run_regional_models``."""
    large_region_dirs = workspace.names_under(_LARGE)
    model_dirs = [
        path
        for region in large_region_dirs
        for path in workspace.names_under(f"{region}/models")
    ]
    parent_dirs = [
        _SAVED,
        *model_dirs,
        *(f"{region}/panels" for region in large_region_dirs),
    ]
    return [
        PANELS_TABLE,
        EVALUATIONS_TABLE,
        FORECASTS_TABLE,
        *chain(*map(workspace.names_under, parent_dirs)),
    ]


def _predict_series_models(
    panels_df: DataFrame,
    lagged_df: DataFrame,
    workspace: Workspace,
    scenarios: Sequence[Scenario],
    last_year: int,
) -> DataFrame:
    """Return predictions from the two per-area models: ARIMA and the no-change baseline."""
    series_df = panels_df.select("region_id", *AREA_YEAR, TARGET).where(
        "est IS NOT NULL"
    )
    params_df = _fit_missing_models(
        workspace,
        f"{_SAVED}/arima_{last_year}",
        ["region_id", "scenario", "zip"],
        series_df,
        lambda df: arima.fit_parameters(df, scenarios, _REGION_KEY),
    )
    arima_df = (
        arima.forecast(
            params_df.join(series_df, ["region_id", "zip"], "left_semi"), last_year
        )
        .join(
            series_df.withColumnRenamed(TARGET, "est_true"),
            ["region_id", *AREA_YEAR],
            "left",
        )
        .withColumn("model", lit("arima"))
    )
    baseline_df = expand_by_scenario(
        drop_null_rows(lagged_df, [TARGET, "est_lag_1"]), scenarios
    ).selectExpr(
        "*", "'baseline' AS model", "est AS est_true", "double(est_lag_1) AS est_pred"
    )
    return checkpoint(
        arima_df.select(_PREDICTION_COLUMNS).union(
            baseline_df.select(_PREDICTION_COLUMNS)
        )
    )


def _predict_small_regions(
    lagged_df: DataFrame, workspace: Workspace, last_year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tuned models' predictions and hyperparameters for the small regions."""
    design_df = drop_null_rows(
        lagged_df.select("region_id", "zip", *DESIGN_COLUMNS), DESIGN_COLUMNS
    )

    def fit(df: DataFrame) -> DataFrame:
        return fit_small_panels(
            df,
            df.select(_REGION_KEY).distinct().count(),
            build_holdout_scenarios(last_year),
        )

    models_df = _fit_missing_models(
        workspace, f"{_SAVED}/tuned_{last_year}", _MODEL_KEY, design_df, fit
    )
    return checkpoint(predict_small_panels(design_df, models_df)), models_df.select(
        *_MODEL_KEY, *SETTINGS
    )


def _predict_large_region(
    region_id: int, panels_df: DataFrame, workspace: Workspace, last_year: int
) -> tuple[DataFrame, DataFrame]:
    """Return one region's tuned model predictions and hyperparameters, using distributed training."""
    region_workspace = Workspace(
        workspace.spark, workspace.path(f"{_LARGE}/{region_id}")
    )
    master_df = panels_df.where(col("region_id") == region_id).drop(
        "region_id", "areas"
    )
    master_df = region_workspace.write(
        panel_table("master"), master_df, bucket_by="zip"
    )
    region_workspace.write(panel_table("lagged"), lagged_panel(master_df))
    trainer = Trainer(region_workspace, build_holdout_scenarios(last_year), last_year)
    predictions_df = union_all(
        run_concurrently(
            region_workspace.spark, trainer.predictions, TUNED_MODELS
        ).values()
    )

    def load_settings_record(scenario: Scenario, name: str) -> tuple:
        model = load_model(region_workspace, name, scenario, SAVED_MODELS[name])
        settings = model.to_saved()[1]["settings"] if model else {}
        return region_id, scenario.name, name, *map(settings.get, SETTINGS)

    records = [
        load_settings_record(scenario, name)
        for scenario in trainer.scenarios
        for name in TUNED_MODELS
    ]
    predictions_df = predictions_df.withColumn(
        "region_id", lit(region_id).cast("bigint")
    )
    return predictions_df, create_small_df(
        region_workspace.spark, records, _SETTINGS_SCHEMA
    )


def _fit_missing_models(
    workspace: Workspace,
    table: str,
    key_cols: Sequence[str],
    df: DataFrame,
    fit: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fit and upsert models for regions that have none, then return all saved models."""
    if workspace.has(table):
        df = df.join(
            workspace.read(table).select(_REGION_KEY).distinct(),
            _REGION_KEY,
            "left_anti",
        )
    workspace.upsert(table, fit(df), key_cols)
    return workspace.read(table)


def _with_split(predictions_df: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    cutoff_map = create_map(
        *(lit(field) for scenario in scenarios for field in scenario)
    )
    split = expr("if(year <= cutoff, 'train', 'test')")
    return predictions_df.withColumn("cutoff", cutoff_map[col("scenario")]).withColumn(
        "split", split
    )


def _build_evaluations(
    region_sizes_df: DataFrame,
    predictions_df: DataFrame,
    settings_dfs: Sequence[DataFrame],
    scenarios: Sequence[Scenario],
) -> DataFrame:
    all_keys_df = expand_by_scenario(region_sizes_df, scenarios).withColumn(
        "model", explode(lit(list(MODELS)))
    )
    errors_df = compute_model_errors(predictions_df, _REGION_KEY).selectExpr(
        *_MODEL_KEY,
        *(
            f"if(split = '{split}', rmse, NULL) AS {split}_rmse"
            for split in ("train", "test")
        ),
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("areas", "train_rmse", "test_rmse", *SETTINGS)
    )
    merged_df = (
        union_all([all_keys_df, errors_df, *settings_dfs])
        .groupBy(_MODEL_KEY)
        .agg(*agg_exprs)
    )
    return merged_df.where("areas IS NOT NULL")
