"""Pipeline orchestration: run the requested stages in order and report on their outputs."""

import logging
from collections.abc import Iterable
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areacast.cleaning.datasets import (
    DATASETS,
    DETAIL_QUARANTINE,
    Loader,
    processed_table,
)
from areacast.models.neural import FEEDBACK
from areacast.operators.rows import union_all
from areacast.panel.master import panel_table
from areacast.plans import data, each_region, features, forecast, models, next_year
from areacast.plans.forecast import OutlookSettings
from areacast.preparation.scenarios import LAST_YEAR
from areacast.runtime import run_concurrently
from areacast.sources import download_files, totals_files
from areacast.sources.tables import REPORT_TABLES
from areacast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# The stages in execution order, each with its outputs and the tables that hold them.
OUTPUTS = {
    "data": {name: [processed_table(name)] for name in DATASETS},
    "features": {name: [panel_table(name)] for name in features.PANEL_TARGETS},
    "models": {"model_evaluations": [models.EVALUATIONS_TABLE]},
    "forecast": {"area_forecasts": list(forecast.FORECAST_TABLES.values())},
}
STAGES = tuple(OUTPUTS)
TARGETS = (*STAGES, "all", "next_year", "each_region", "status", "clean")

_OUTPUT_TABLES = [
    table
    for outputs in OUTPUTS.values()
    for tables in outputs.values()
    for table in tables
]
_CHART_TABLES = [
    models.YEARLY_TOTALS_TABLE,
    forecast.MAP_FEED_TABLE,
    forecast.OUTLOOK_TABLE,
    forecast.REGION_OUTLOOK_TABLE,
    forecast.AREA_OUTLOOK_TABLE,
    next_year.NEXT_YEAR_TABLE,
]
_DOWNLOADED_TABLES = (*REPORT_TABLES, download_files.SERIES_TABLE)
_AUXILIARY_TABLES = [
    DETAIL_QUARANTINE,
    totals_files.QUARANTINE_TABLE,
    features.UNBALANCED_TABLE,
    features.BUSINESS_MIX_TABLE,
    models.MODEL_ORIGINS_TABLE,
    *map(download_files.parsed_table, _DOWNLOADED_TABLES),
    *map(
        download_files.quarantine_table, (*_DOWNLOADED_TABLES, download_files.REPORTS)
    ),
]

# Steps with a completion marker. Running a step invalidates its marker and all downstream ones.
_STEPS = (*STAGES, "outlook")


def run_targets(
    targets: Iterable[str],
    loader: Loader,
    workspace: Workspace,
    last_year: int = LAST_YEAR,
    outlook: OutlookSettings = OutlookSettings(),
    resume: bool = False,
    refit_stale: bool = False,
) -> None:
    """Run the targets in pipeline order; "all" selects the four stages, and "clean" runs last.

    Saved models are reused, unless ``refit_stale`` is set and their training data has changed. With
    ``resume``, a stage is skipped if it has completed since its upstream stage last ran.

    "forecast" includes the long-range outlook. "next_year" refits the best model on all years and
    forecasts the following year. "each_region" runs the full analysis per region. "status" warns
    about each stale model, as does any forecast run without the "models" stage.
    """
    targets = set(targets)
    if unknown := targets.difference(TARGETS):
        raise ValueError(
            f"Unknown target {sorted(unknown)}. Choose from {', '.join(TARGETS)}."
        )
    stages = [stage for stage in STAGES if targets & {stage, "all"}]
    fit_tasks = [
        partial(models.run_models, workspace, last_year, refit_stale=refit_stale)
    ]
    if "forecast" in stages or refit_stale:
        # Train networks alongside the other models: their many short jobs underuse the cluster.
        fit_tasks.append(
            partial(forecast.train_outlook_networks, workspace, last_year, refit_stale)
        )
    stage_runners = {
        "data": lambda: data.run_data(loader, workspace),
        "features": lambda: features.run_features(workspace),
        "models": lambda: run_concurrently(workspace.spark, call, fit_tasks),
        "forecast": lambda: forecast.run_forecast(workspace, last_year),
    }
    for stage in stages:
        if resume and workspace.has(_completion_marker(stage)):
            logger.info("Stage '%s' is already finished.", stage)
            continue
        logger.info("Running stage '%s'.", stage)
        for invalidated_step in _STEPS[_STEPS.index(stage) :]:
            workspace.clear(_completion_marker(invalidated_step))
        stage_runners[stage]()
        workspace.mark(_completion_marker(stage))
    has_outlook = workspace.has(_completion_marker("outlook")) and forecast.has_outlook(
        workspace, outlook
    )
    if "forecast" in stages and not has_outlook:
        logger.info("Rolling the outlook forward to %d.", outlook.through)
        forecast.run_outlook(loader, workspace, outlook, last_year)
        workspace.mark(_completion_marker("outlook"))
    if "next_year" in targets:
        next_year.publish_next_year(workspace, last_year)
    if "each_region" in targets:
        each_region.run_regional_models(loader, workspace, last_year)
    if "status" in targets or (
        "models" not in stages and targets & {"forecast", "next_year"}
    ):
        _warn_of_stale_models(workspace, last_year)
    if "clean" in targets:
        for table in own_tables(workspace):
            workspace.clear(table)


def own_tables(workspace: Workspace) -> list[str]:
    """List the tables and models the pipeline writes. "clean" leaves everything else untouched."""
    model_names = (*models.SAVED_MODELS, FEEDBACK.name)
    saved_models = [
        table
        for name in model_names
        for table in workspace.names_under(f"models/{name}")
    ]
    tables = [
        *map(_completion_marker, _STEPS),
        *_OUTPUT_TABLES,
        *_CHART_TABLES,
        *_AUXILIARY_TABLES,
    ]
    return [*tables, *saved_models, *each_region.list_owned_tables(workspace)]


def count_outputs(workspace: Workspace) -> DataFrame:
    """Return the stored row count for each output of each stage."""
    counts_df = union_all(
        workspace.read(table).selectExpr(
            f"'{stage}' AS target", f"'{output}' AS output", "count(*) AS n"
        )
        for stage, outputs in OUTPUTS.items()
        for output, tables in outputs.items()
        for table in tables
    )
    return counts_df.groupBy("target", "output").agg(F.sum("n").alias("row_count"))


def export_csv(workspace: Workspace, output_dir: str) -> None:
    """Export every stored output to ``<output_dir>/<table>`` as CSV, without overwriting."""
    for table in filter(workspace.has, [*_OUTPUT_TABLES, *_CHART_TABLES]):
        workspace.read(table).write.csv(
            f"{output_dir}/{table}", header=True, escape='"'
        )


def _warn_of_stale_models(workspace: Workspace, last_year: int) -> None:
    for model, scenario, status in models.get_model_status(
        workspace, last_year
    ).collect():
        if status == "stale":
            logger.warning(
                "'%s' (%s) is stale. Run 'models' with --refit-stale.", model, scenario
            )


def _completion_marker(stage: str) -> str:
    return f"finished/{stage}"
