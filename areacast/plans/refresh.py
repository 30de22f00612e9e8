"""Propagate late-arriving totals files to the forecasts, refitting only stale models.

The forecasts table is written last, so an interrupted refresh is safe to rerun.
"""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from areacast.cleaning.datasets import Loader, processed_table
from areacast.columns import AREA_YEAR, TOTALS_FIELDS
from areacast.models.design import TrainingSet, build_model_rows
from areacast.models.evaluation import predictions
from areacast.models.linear import LinearModel, fit_area_intercepts
from areacast.models.saving import fingerprint, fit_or_load, row_digest
from areacast.operators.rows import union_all
from areacast.panel.master import PANEL_DATASETS, panel_table
from areacast.plans import data, features, totals_updates
from areacast.preparation.scenarios import SCENARIOS, Scenario, split_by_year
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace

MODEL = "area_intercepts"

# Holds each scenario's test rows with their forecasts and training rows with a ``digest``.
FORECASTS_TABLE = "forecasts/revised"

_KEY = ["scenario", *AREA_YEAR, "split"]


def start(
    loader: Loader, workspace: Workspace, scenarios: Sequence[Scenario] = SCENARIOS
) -> None:
    """Write the initial tables, panels, models and forecasts. Rerun when the raw tables change."""
    releases_df = loader.raw("business_totals")
    load_tasks = [
        partial(data.run_data, loader, workspace, PANEL_DATASETS),
        partial(totals_updates.start_table, releases_df, loader.regions, workspace),
    ]
    run_concurrently(workspace.spark, call, load_tasks)
    features.run_features(workspace)
    totals_fingerprint = fingerprint(workspace.read(processed_table("business_totals")))
    _publish(
        workspace,
        _build_forecasts(workspace, scenarios),
        totals_fingerprint,
        deliveries=[],
    )


def apply_delivery(
    delivery_id: int,
    files_df: DataFrame,
    regions: Regions,
    workspace: Workspace,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Merge totals files, refresh the panels, models and forecasts, and return the revisions.

    The result has a row for each forecast present before or after the merge. ``changed_rows``
    counts the scenario's training rows that were inserted, deleted or had a numeric value updated.
    Only ``stale`` models are refitted, and no other source is reprocessed. The operation is
    idempotent: repeating a delivery changes nothing and returns the same rows.
    """
    before_df = workspace.read(FORECASTS_TABLE)
    metadata = workspace.attributes(FORECASTS_TABLE)
    merged_df = totals_updates.merge_files(files_df, regions, workspace).select(
        AREA_YEAR + TOTALS_FIELDS
    )
    totals_fingerprint = fingerprint(merged_df)
    if totals_fingerprint != metadata["totals"]:
        workspace.write(processed_table("business_totals"), merged_df, bucket_by="zip")
        features.rebuild_master_panel(workspace)
        features.write_derived_panels(workspace)
    elif delivery_id in metadata["deliveries"]:
        return workspace.read(revisions_table(delivery_id))
    after_df = checkpoint(_build_forecasts(workspace, scenarios))
    revisions_df = workspace.write(
        revisions_table(delivery_id),
        _compute_revisions(delivery_id, before_df, after_df),
    )
    _publish(
        workspace, after_df, totals_fingerprint, [*metadata["deliveries"], delivery_id]
    )
    return revisions_df


def revisions_table(delivery_id: int) -> str:
    return f"forecasts/revisions/{delivery_id}"


def _build_forecasts(workspace: Workspace, scenarios: Sequence[Scenario]) -> DataFrame:
    input_df = build_model_rows(workspace.read(panel_table("lagged")))

    def forecast_scenario(scenario: Scenario) -> DataFrame:
        training_set = TrainingSet(input_df, scenario)
        model_args = (workspace, MODEL, scenario, LinearModel)
        fit = partial(fit_area_intercepts, training_set)
        model, _ = fit_or_load(
            *model_args, fit, fingerprint(training_set.rows), refit_stale=True
        )
        digests_df = training_set.rows.select(
            *AREA_YEAR, row_digest(input_df).alias("digest")
        )
        predictions_df = predictions(model, scenario.test(input_df), scenario)
        return union_all(
            [predictions_df, split_by_year(digests_df, [scenario]).drop("cutoff")]
        )

    return union_all(
        run_concurrently(workspace.spark, forecast_scenario, scenarios).values()
    )


def _publish(
    workspace: Workspace, forecasts: DataFrame, totals: str, deliveries: list
) -> None:
    workspace.write(
        FORECASTS_TABLE,
        forecasts,
        attributes={"totals": totals, "deliveries": deliveries},
    )


def _compute_revisions(
    delivery_id: int, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    previous_df = before_df.selectExpr(
        *_KEY, "est_pred AS previous_pred", "digest AS previous_digest"
    )
    joined_df = after_df.join(previous_df, _KEY, "full")
    change_count = expr(
        "count_if(digest IS DISTINCT FROM previous_digest) AS changed_rows"
    )
    change_counts_df = broadcast(joined_df.groupBy("scenario").agg(change_count))
    return (
        joined_df.where("split = 'test'")
        .join(change_counts_df, "scenario")
        .selectExpr(
            f"{delivery_id:d} AS delivery",
            "scenario",
            *AREA_YEAR,
            "changed_rows",
            "changed_rows > 0 AS stale",
            "est_true",
            "previous_pred",
            "est_pred",
            "est_pred - previous_pred AS revision",
        )
    )
