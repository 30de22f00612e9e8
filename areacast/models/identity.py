"""Measure the effect of area identity features on the forest and the LSTM.

Both models are trained with a one-hot indicator per training area. They then score every area,
including those excluded from the balanced panel, once with its indicator and once with all
indicators set to 0.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, replace

from areacast.columns import AREA_YEAR
from areacast.models import neural
from areacast.models.design import (
    INDICATOR_PREFIX,
    select_complete_rows,
    build_model_rows,
)
from areacast.models.forest import Forest, ForestSettings, fit_forest
from areacast.models.saving import fingerprint, fit_or_load
from areacast.operators.ordering import with_position
from areacast.operators.rows import create_small_df, union_all
from areacast.panel.master import lagged_panel
from areacast.preparation.scenarios import SCENARIOS, Scenario, split_by_year
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.workspace import Workspace

FOREST_WITH_AREAS = "rf_with_areas"

_SCHEMA = (
    "model string, scenario string, zip bigint, year int, split string, seen boolean, "
    "est_true bigint, est_pred double, est_anonymous double, importance double"
)


def compute_identity_effects(
    master_df: DataFrame,
    everyone: DataFrame,
    workspace: Workspace,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Load or train both models on ``master_df``, and score the unbalanced panel ``everyone``.

    A row is scored if it has a count and the area's previous row has no null numeric values.
    ``seen`` flags areas in the training set. ``importance`` is the forest's feature importance
    for the area's indicator. The full ranking is written to the ``ranking_table_name`` table.
    """
    rows = build_model_rows(lagged_panel(master_df))
    complete = neural.select_complete_areas(master_df)
    predict_fns = {
        "rf": partial(
            _predict_with_forest,
            rows,
            checkpoint(select_complete_rows(lagged_panel(everyone))),
        ),
        "lstm": partial(_predict_with_network, complete, everyone),
    }
    empty_df = create_small_df(workspace.spark, [], _SCHEMA)

    def score_model(job: tuple[str, Scenario]) -> DataFrame:
        model_name, scenario = job
        if (predictions_df := predict_fns[model_name](workspace, scenario)) is None:
            return empty_df
        return split_by_year(predictions_df, [scenario]).withColumn(
            "model", lit(model_name)
        )

    jobs = [
        (model_name, scenario) for model_name in predict_fns for scenario in scenarios
    ]
    prediction_dfs = run_concurrently(workspace.spark, score_model, jobs).values()
    return union_all([empty_df, *prediction_dfs]).select(empty_df.columns)


def ranking_table_name(scenario: Scenario) -> str:
    """Return the name of the table ranking forest features and area indicators by importance."""
    return f"evaluation/feature_ranking/{scenario.name}"


def _predict_with_forest(
    rows: DataFrame, scored: DataFrame, workspace: Workspace, scenario: Scenario
) -> DataFrame | None:
    train_df = scenario.train(rows)
    fit_fn = partial(fit_forest, train_df, ForestSettings(area_indicators=True))
    forest, _ = fit_or_load(
        workspace, FOREST_WITH_AREAS, scenario, Forest, fit_fn, fingerprint(train_df)
    )
    if forest is None:
        return None
    importances_df = forest.importances().withColumn("falling", -col("importance"))
    ranking_df = with_position(importances_df, [], ["falling", "feature"]).selectExpr(
        "position + 1 AS feature_rank", "feature", "importance", "spread"
    )
    indicators_df = (
        workspace.write(ranking_table_name(scenario), ranking_df)
        .where(col("feature").startswith(INDICATOR_PREFIX))
        .withColumn("zip", replace("feature", lit(INDICATOR_PREFIX)).try_cast("bigint"))
    )
    # Zeroing an indicator can only change the decision path of areas that some tree splits on.
    # Their number is bounded by tree count and depth, so they can be broadcast.
    split_areas_df = broadcast(indicators_df.where("importance > 0").select("zip"))
    anonymous_df = forest.predict(
        scored.join(split_areas_df, "zip", "semi"), anonymous=True
    )
    return (
        forest.predict(scored)
        .join(
            anonymous_df.selectExpr(*AREA_YEAR, "est_pred AS est_anonymous"),
            AREA_YEAR,
            "left",
        )
        .withColumn("est_anonymous", coalesce("est_anonymous", "est_pred"))
        .join(indicators_df.select("zip", "importance").hint("merge"), "zip", "left")
        .withColumn("seen", col("importance").isNotNull())
        .fillna(0.0, ["importance"])
    )


def _predict_with_network(
    complete: DataFrame, everyone: DataFrame, workspace: Workspace, scenario: Scenario
) -> DataFrame | None:
    network = neural.train_or_load(
        workspace, neural.LSTM_WITH_AREAS, complete, scenario
    )
    return network.predict_with_areas(everyone) if network and network.losses else None
