"""The models stage: train, save and compare six models on a one-year and a three-year holdout."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, format_string, lit, when

from areacast.columns import AREA_YEAR, TARGET
from areacast.models import neural, selection
from areacast.models.arima import ArimaModels
from areacast.models.design import TrainingSet, build_model_rows
from areacast.models.evaluation import Forecaster, predictions, rmse
from areacast.models.forest import Forest
from areacast.models.forest_search import fit_best_forest, score_grid
from areacast.models.lasso import fit_lasso
from areacast.models.linear import LinearModel
from areacast.models.persistence import NoChangeForecaster
from areacast.models.saving import (
    fingerprint,
    fit_or_load,
    is_stale,
    model_table_name,
    needs_fit,
)
from areacast.operators.rows import create_small_df, union_all
from areacast.panel.master import panel_table
from areacast.preparation.scenarios import LAST_YEAR, Scenario, build_holdout_scenarios
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.workspace import Workspace

EVALUATIONS_TABLE = "evaluation/model_evaluations"
YEARLY_TOTALS_TABLE = "evaluation/yearly_totals"

# How the last run obtained each saved model: "fitted", "loaded" or "stale" (loaded but outdated).
MODEL_ORIGINS_TABLE = "evaluation/model_origins"

SAVED_MODELS = {
    "lstm": neural.NetworkModel,
    "lr": LinearModel,
    "rf": Forest,
    "lasso": LinearModel,
    "arima": ArimaModels,
}
MODELS = ("baseline", *SAVED_MODELS)
ACTUAL = "actual"

# One-step-ahead models, scored with macro RMSE so that every area has equal weight.
# The cutoff year is their first test input, so it doesn't count as a training prediction.
STEP_MODELS = ("baseline", "lstm")


def run_models(
    workspace: Workspace,
    last_year: int = LAST_YEAR,
    names: Sequence[str] = MODELS,
    scenarios: Sequence[Scenario] | None = None,
    refit_stale: bool = False,
) -> DataFrame:
    """Load or fit each model, overwrite the evaluation tables, and return the RMSE table."""
    scenarios = scenarios or build_holdout_scenarios(last_year)
    trainer = Trainer(workspace, scenarios, last_year, refit_stale)
    predictions_df = union_all(
        run_concurrently(workspace.spark, trainer.predictions, names).values()
    )
    longest_holdout = min(scenarios, key=lambda scenario: scenario.cutoff)
    tables = {
        EVALUATIONS_TABLE: compare_models(predictions_df, names, scenarios),
        YEARLY_TOTALS_TABLE: compute_yearly_totals(
            predictions_df, trainer.master, longest_holdout, names
        ),
        MODEL_ORIGINS_TABLE: create_small_df(
            workspace.spark,
            sorted(trainer.origins),
            "model string, scenario string, origin string",
        ).coalesce(1),
    }
    written = run_concurrently(
        workspace.spark, lambda name: workspace.write(name, tables[name]), tables
    )
    return written[EVALUATIONS_TABLE]


def get_model_status(workspace: Workspace, last_year: int = LAST_YEAR) -> DataFrame:
    """Return each model's ``status`` against the stored panels: "current", "stale" or "missing".

    Only fingerprints are compared; no model is loaded or fitted.
    """
    trainer = Trainer(workspace, build_holdout_scenarios(last_year), last_year)
    model_keys = product((*SAVED_MODELS, neural.FEEDBACK.name), trainer.scenarios)
    statuses = run_concurrently(
        workspace.spark, lambda key: trainer.status(*key), model_keys
    )
    records = [
        (name, scenario.name, status) for (name, scenario), status in statuses.items()
    ]
    return create_small_df(
        workspace.spark, records, "model string, scenario string, status string"
    )


def compare_models(
    predictions_df: DataFrame, names: Sequence[str], scenarios: Sequence[Scenario]
) -> DataFrame:
    """Return one row per model with an RMSE per scenario and split, null for empty splits."""
    measure = format_string("%s_%s_rmse", "scenario", "split").alias("measure")
    errors_df = compute_model_errors(predictions_df).select("model", measure, "rmse")
    all_models_df = create_small_df(
        predictions_df.sparkSession, ([name] for name in names), "model string"
    )
    measures = [
        f"{s.name}_{split}_rmse" for s in scenarios for split in ("train", "test")
    ]
    return (
        union_all([errors_df, all_models_df])
        .groupBy("model")
        .pivot("measure", measures)
        .max("rmse")
    )


def compute_model_errors(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rmse`` per model, scenario and split: macro for ``STEP_MODELS``, else pooled."""
    is_step_model = col("model").isin(*STEP_MODELS)
    keys = [*group_cols, "model", "scenario", "split"]
    eval_df = predictions_df.where(~is_step_model | (col("year") != col("cutoff")))
    error = when(is_step_model, col("macro_rmse")).otherwise(col("pooled_rmse"))
    return rmse(eval_df, keys).select(*keys, error.alias("rmse"))


def compute_yearly_totals(
    predictions_df: DataFrame,
    master_df: DataFrame,
    scenario: Scenario,
    names: Sequence[str] = MODELS,
) -> DataFrame:
    """Return the observed yearly totals as model "actual", plus each model's test-year totals.

    Every forecast series is anchored at the actual total of the cutoff year. Models cover different
    areas, so ``areas`` and ``est_true`` describe the coverage of each ``est``. ``est_all_areas``
    makes totals comparable by carrying the cutoff year's count forward for areas a model omits.
    """
    actual_df = master_df.groupBy("year").agg(
        count("est").alias("areas"),
        expr("double(sum(est)) AS est"),
        F.sum("est").alias("est_true"),
        expr("double(sum(est)) AS est_all_areas"),
    )
    anchor_df = actual_df.where(col("year") == scenario.cutoff)
    anchor_total = lit(anchor_df.agg(F.max("est")).first()[0])
    cutoff_df = master_df.where(col("year") == scenario.cutoff).selectExpr(
        "zip", "est AS est_then"
    )
    test_df = predictions_df.where(
        (col("scenario") == scenario.name) & (col("split") == "test")
    )
    forecasts_df = (
        test_df.join(cutoff_df, "zip", "left")
        .groupBy("model", "year")
        .agg(
            count("est_pred").alias("areas"),
            F.sum("est_pred").alias("est"),
            F.sum("est_true").alias("est_true"),
            (anchor_total + expr("sum(est_pred - nvl(est_then, 0))")).alias(
                "est_all_areas"
            ),
        )
    )
    model_anchors_df = anchor_df.withColumn("model", explode(lit(list(names))))
    totals_df = union_all(
        [actual_df.withColumn("model", lit(ACTUAL)), model_anchors_df, forecasts_df]
    )
    is_anchor = expr(f"model != '{ACTUAL}' AND year = {scenario.cutoff} AS is_anchor")
    return totals_df.select("model", "year", is_anchor, *actual_df.drop("year").columns)


class Trainer:
    """Prepares model inputs from the stored panels and fits or loads each model."""

    def __init__(
        self,
        workspace: Workspace,
        scenarios: Sequence[Scenario],
        last_year: int,
        refit_stale: bool = False,
    ):
        self.workspace = workspace
        self.scenarios = scenarios
        self.last_year = last_year
        self.refit_stale = refit_stale
        self.origins: list[tuple[str, str, str]] = []
        self.master = workspace.read(panel_table("master"))
        self.rows = build_model_rows(workspace.read(panel_table("lagged")))
        self.train = {
            scenario: TrainingSet(self.rows, scenario) for scenario in scenarios
        }

    def predictions(self, name: str) -> DataFrame:
        """Return one model's predictions for all scenarios."""
        input_df = self._inputs(name)
        fit = self._fitter(name, input_df)

        def predict(scenario: Scenario) -> DataFrame:
            if name in SAVED_MODELS:
                model_args = self.workspace, name, scenario, SAVED_MODELS[name]
                train_fingerprint = fingerprint(scenario.train(input_df))
                model, origin = fit_or_load(
                    *model_args,
                    partial(fit, scenario),
                    train_fingerprint,
                    self.refit_stale,
                )
                self.origins.append((name, scenario.name, origin))
            else:
                model = fit(scenario)
            metadata_cols = {"model": lit(name), "cutoff": lit(scenario.cutoff)}
            return checkpoint(
                predictions(model, input_df, scenario).withColumns(metadata_cols)
            )

        return union_all(
            run_concurrently(self.workspace.spark, predict, self.scenarios).values()
        )

    def status(self, name: str, scenario: Scenario) -> str:
        """Return "missing", "stale" or "current", based on the saved training data fingerprint."""
        if not self.workspace.has(model_table_name(name, scenario)):
            return "missing"
        train_fingerprint = fingerprint(scenario.train(self._inputs(name)))
        return (
            "stale"
            if is_stale(self.workspace, name, scenario, train_fingerprint)
            else "current"
        )

    def _inputs(self, name: str) -> DataFrame:
        """Return the model's input rows for training and prediction."""
        match name:
            case "baseline":
                return self.master
            case "arima":
                return self.master.select(*AREA_YEAR, TARGET)
            case "lstm":
                return neural.select_complete_areas(self.master)
            case neural.FEEDBACK.name:
                return self.master.select("zip", *neural.FEEDBACK.features)
        return self.rows

    def _fitter(
        self, name: str, input_df: DataFrame
    ) -> Callable[[Scenario], Forecaster | None]:
        match name:
            case "baseline":
                return lambda _: NoChangeForecaster()
            case "arima":
                return partial(ArimaModels.fit, input_df, last_year=self.last_year)
            case "lstm":
                return partial(neural.NetworkModel.fit, neural.LSTM, input_df)
            case "lr":
                return lambda scenario: selection.fit_best_linear(self.train[scenario])
            case "lasso":
                return lambda scenario: fit_lasso(self.train[scenario])
            case "rf":
                return self._forest_fitter()
        raise ValueError(f"Unknown model '{name}'. Choose from {', '.join(MODELS)}.")

    def _forest_fitter(self) -> Callable[[Scenario], Forest | None]:
        """Run one grid search for all scenarios that need a new forest, since they share folds."""

        def should_fit(scenario: Scenario) -> bool:
            train_fingerprint = (
                fingerprint(scenario.train(self.rows)) if self.refit_stale else None
            )
            return needs_fit(
                self.workspace, "rf", scenario, train_fingerprint, self.refit_stale
            )

        grid_scores = score_grid(self.rows, list(filter(should_fit, self.scenarios)))
        return lambda scenario: fit_best_forest(
            scenario.train(self.rows), grid_scores[scenario]
        )
