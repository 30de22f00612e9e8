"""Jobs that select, fit and score models from a directory of raw tables.

Scenario "short" trains through 2020 and "long" through 2018. Models are saved in ``workspace``,
which defaults to a new scratch workspace.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from areacast.cleaning.datasets import Loader
from areacast.cleaning.totals import read_establishment_series
from areacast.models import (
    arima,
    autoregression,
    forest_search,
    linear,
    neural,
    selection,
)
from areacast.models.arima_orders import SMALL_ORDERS, search_orders
from areacast.models.design import TrainingSet, read_model_rows
from areacast.models.estimators import (
    BUILT_IN_SETS,
    Candidate,
    FeatureSelector,
    FeatureSetSearch,
    LeastSquares,
)
from areacast.models.evaluation import predictions, rmse
from areacast.models.forest import fit_forest
from areacast.models.identity import compute_identity_effects
from areacast.models.lasso import fit_lasso, search_lasso
from areacast.models.neural import NetworkModel
from areacast.models.persistence import no_change_by_split
from areacast.models.saving import (
    fingerprint,
    fit_or_load,
    fit_or_load_pipeline,
    save_model,
)
from areacast.operators.rows import (
    get_distinct_years,
    create_small_df,
    union_all,
    append_null_row,
)
from areacast.panel.master import (
    balance_panel,
    read_master_panel,
    build_unbalanced_panel,
)
from areacast.preparation.scenarios import (
    LAST_YEAR,
    LONG,
    SCENARIOS,
    Scenario,
    split_by_year,
)
from areacast.runtime import run_concurrently
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace

# Substrings that match the business, income and population count columns.
HEADLINE_FRAGMENTS = ("est", "emp", "income", "total_")
BACKTEST_ORIGINS = range(2013, LAST_YEAR)
BACKTEST_HORIZON = 3
ARIMA_TABLE = "models/arima/parameters"
TUNED_PIPELINE = "tuned_selector"

_TUNED_SCHEMA = (
    "scenario string, zip bigint, year int, split string, feature_set string, "
    "features array<string>, cv_rmse double, est_true bigint, est_pred double"
)


def correlation_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 lagged features or area indicators most correlated with establishments."""
    df = read_model_rows(spark, data_dir)
    return _build_report(
        spark,
        lambda scenario: _enumerate_records(
            selection.most_correlated(TrainingSet(df, scenario))
        ),
        "feature_rank int, feature string, correlation double",
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 30 features for linear regression by cross-validated forward selection."""
    df = read_model_rows(spark, data_dir)
    return _build_report(
        spark,
        lambda scenario: _enumerate_records(
            selection.select_forward(TrainingSet(df, scenario))
        ),
        "step int, feature string, cv_r2 double",
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long scenario's top 30 random forest feature importances and their spread."""
    forest = fit_forest(LONG.train(read_model_rows(spark, data_dir)))
    top_features = (
        forest.importances().limit(selection.FEATURE_COUNT).collect() if forest else []
    )
    schema = "feature_rank int, feature string, importance double, spread double"
    return create_small_df(spark, _enumerate_records(top_features), schema)


def feature_set_search(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score four linear regression feature sets on yearly folds and save the best model."""
    df, workspace = read_model_rows(spark, data_dir), workspace or Workspace.scratch(
        spark
    )

    def search(scenario: Scenario) -> list[tuple]:
        train = TrainingSet(df, scenario)
        candidates = selection.compare_feature_sets(train)
        best = selection.best_feature_set(candidates)
        model = selection.fit_feature_set(train, best)
        save_model(workspace, "lr", scenario, model, fingerprint(train.rows))
        return [(*candidate, candidate is best) for candidate in candidates]

    return _build_report(
        spark,
        search,
        "feature_set string, features array<string>, cv_rmse double, chosen boolean",
    )


def tuned_selector_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    candidates: Sequence[Candidate | str] = BUILT_IN_SETS,
) -> DataFrame:
    """Forecast with a feature selection and regression pipeline tuned over the feature sets.

    The tuned pipeline is saved. If one already exists, it is loaded without retuning.
    """
    df, workspace = read_model_rows(spark, data_dir), workspace or Workspace.scratch(
        spark
    )
    selector = FeatureSelector()
    fold_years = get_distinct_years(df)[1:]
    grid = ParamGridBuilder().addGrid(selector.featureSet, list(candidates)).build()
    search = FeatureSetSearch(Pipeline(stages=[selector, LeastSquares()]), grid)
    empty_df = create_small_df(spark, [], _TUNED_SCHEMA)

    def forecast(scenario: Scenario) -> DataFrame:
        if not any(year <= scenario.cutoff for year in fold_years):
            return empty_df
        train_df = scenario.train(df)
        fit = partial(search.fit, train_df)
        trained_on = fingerprint(train_df)
        model, _ = fit_or_load_pipeline(
            workspace, TUNED_PIPELINE, scenario, fit, trained_on
        )
        selector_model = model.stages[0]
        extra_columns = {
            "feature_set": lit(selector_model.getOrDefault("label")),
            "features": lit(selector_model.listed).cast("array<string>"),
            "cv_rmse": lit(selector_model.getOrDefault("cvRmse")),
            "est_true": col("est"),
        }
        scored_df = split_by_year(model.transform(df), [scenario]).withColumns(
            extra_columns
        )
        return scored_df.select(empty_df.columns)

    return _union_scenarios(spark, forecast)


def feature_subset_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized coefficients of a linear model fitted on the headline counts."""
    df = read_model_rows(spark, data_dir)
    features = linear.features_containing(HEADLINE_FRAGMENTS)

    def fit_coefficients(scenario: Scenario) -> list[tuple]:
        model = linear.fit_subset(TrainingSet(df, scenario), features)
        return (
            [(name, model.standardized_slope(name)) for name in features]
            if model
            else []
        )

    return _build_report(spark, fit_coefficients, "feature string, coefficient double")


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast establishments from the previous year's features, with per-area intercepts."""
    df = read_model_rows(spark, data_dir)
    return _union_scenarios(
        spark, lambda scenario: linear.area_intercept_forecast(df, scenario)
    )


def fit_or_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the long scenario's linear forecast twice: fit and save the model, then reload it."""
    df = read_model_rows(spark, data_dir)
    workspace_root = Workspace.scratch(spark).root
    trained_on = fingerprint(LONG.train(df))

    def run(run_number: int) -> DataFrame:
        model, status = fit_or_load(
            Workspace(spark, workspace_root),
            "area_intercepts",
            LONG,
            linear.LinearModel,
            lambda: linear.fit_area_intercepts(TrainingSet(df, LONG)),
            trained_on,
        )
        return predictions(model, LONG.test(df), LONG).select(
            lit(run_number).alias("run_no"),
            lit(status).alias("origin"),
            "zip",
            "year",
            "est_pred",
        )

    return union_all([run(1), run(2)])


def lasso_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validated MSE for each of 100 lasso penalties."""
    df = read_model_rows(spark, data_dir)

    def score_alphas(scenario: Scenario) -> list[tuple]:
        search = search_lasso(TrainingSet(df, scenario))
        steps = (
            enumerate(zip(search.alphas, search.cv_mse, strict=True)) if search else []
        )
        return [
            (step, alpha, mse, step == search.chosen) for step, (alpha, mse) in steps
        ]

    return _build_report(
        spark, score_alphas, "step int, alpha double, cv_mse double, chosen boolean"
    )


def lasso_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast establishments with a lasso model whose penalty is chosen by cross-validation."""
    df, workspace = read_model_rows(spark, data_dir), workspace or Workspace.scratch(
        spark
    )

    def forecast(scenario: Scenario) -> DataFrame:
        train = TrainingSet(df, scenario)
        model = save_model(
            workspace, "lasso", scenario, fit_lasso(train), fingerprint(train.rows)
        )
        alpha = lit(model.settings["alpha"] if model else None).cast("double")
        return predictions(model, df, scenario).withColumn("alpha", alpha)

    return _union_scenarios(spark, forecast)


def forest_grid_search(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score a 5x5 grid of tree counts and depths on yearly folds, then refit and save the best."""
    df, workspace = read_model_rows(spark, data_dir), workspace or Workspace.scratch(
        spark
    )
    grid_scores = forest_search.score_grid(df, SCENARIOS)

    def refit(scenario: Scenario) -> list[tuple]:
        scores = grid_scores[scenario]
        best = forest_search.best_score(grid_scores[scenario])
        forest = forest_search.fit_best_forest(scenario.train(df), scores)
        save_model(workspace, "rf", scenario, forest, fingerprint(scenario.train(df)))
        return [
            (s.settings.trees, s.settings.max_depth, s.folds, s.cv_rmse, s is best)
            for s in scores
        ]

    schema = "trees int, max_depth int, folds int, cv_rmse double, chosen boolean"
    return _build_report(spark, refit, schema)


def forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training, out-of-bag and test errors for each tree count and depth."""
    df = read_model_rows(spark, data_dir)
    grid = forest_search.build_grid()
    return _union_scenarios(
        spark, lambda scenario: forest_search.compute_oob_errors(df, scenario, grid)
    )


def forest_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast establishments with a random forest on the previous year's features."""
    df, workspace = read_model_rows(spark, data_dir), workspace or Workspace.scratch(
        spark
    )

    def forecast(scenario: Scenario) -> DataFrame:
        forest = save_model(
            workspace, "default_rf", scenario, fit_forest(scenario.train(df))
        )
        return predictions(forest, df, scenario)

    return _union_scenarios(spark, forecast)


def area_identity_effects(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compare forest and LSTM forecasts for all areas, with and without area identity as input."""
    unbalanced_panel = build_unbalanced_panel(Loader.from_tables(spark, data_dir))
    workspace = workspace or Workspace.scratch(spark)
    return compute_identity_effects(
        balance_panel(unbalanced_panel), unbalanced_panel.drop("years"), workspace
    )


def arima_fit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit, save and return ARIMA(1,1,1) parameters for each area with enough history."""
    series = read_establishment_series(spark, data_dir)
    return _fit_and_save_arima(series, workspace).drop("cutoff", "next_change")


def arima_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return per-area ARIMA forecasts and actuals for the holdout years."""
    forecast_df = _arima_with_actuals(
        read_establishment_series(spark, data_dir), workspace
    )
    return forecast_df.select(
        "scenario", "zip", "year", "phi", "theta", "est_pred", "est_true"
    )


def arima_backtest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compare the per-area ARIMA models with the no-change baseline for each holdout year."""
    series = read_establishment_series(spark, data_dir)
    return arima.score_by_year(_arima_with_actuals(series, workspace))


def arima_order_search(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[tuple[int, int, int]] = SMALL_ORDERS,
) -> DataFrame:
    """Return fits and holdout forecasts by area and order, with the best per differencing order."""
    return search_orders(
        read_establishment_series(spark, data_dir), SCENARIOS, LAST_YEAR, orders
    )


def lstm_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast next year's establishments with one LSTM trained on all areas' five-year windows."""
    return _network_forecast(spark, data_dir, workspace, neural.LSTM)


def dense_network_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast establishments with a feed-forward network trained on consecutive-year pairs."""
    return _network_forecast(spark, data_dir, workspace, neural.DENSE)


def linear_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curve of a single-layer network trained with early stopping."""
    panel = neural.select_complete_areas(read_master_panel(spark, data_dir))

    def compute_loss_curve(scenario: Scenario) -> list[tuple]:
        model = NetworkModel.fit(neural.LINEAR, panel, scenario)
        losses = model.losses if model else []
        return [
            (epoch, loss, epoch == len(losses))
            for epoch, loss in enumerate(losses, start=1)
        ]

    return _build_report(
        spark, compute_loss_curve, "epoch int, train_rmse double, is_last boolean"
    )


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead no-change forecasts within each scenario's train and test splits."""
    return no_change_by_split(read_establishment_series(spark, data_dir))


def persistence_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-change RMSE, both pooled over all rows and with areas weighted equally."""
    return rmse(persistence_forecast(spark, data_dir), ["scenario", "split"])


def pooled_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model of establishments pooled over all areas and report its errors."""
    pairs = autoregression.build_year_pairs(read_establishment_series(spark, data_dir))
    return autoregression.fit_ar_models(append_null_row(pairs)).drop("baseline_rmse")


def per_region_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model per region and evaluate it against the no-change baseline."""
    pairs = autoregression.build_year_pairs(read_establishment_series(spark, data_dir))
    region_pairs = autoregression.pairs_by_region(
        pairs, Regions.from_table(spark, data_dir)
    )
    models_df = autoregression.fit_ar_models(region_pairs, by=["region_id"])
    return models_df.where("slope IS NOT NULL").drop("train_rmse")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AR(1) and baseline errors one to three years ahead, refitting at each origin year."""
    series = read_establishment_series(spark, data_dir)
    return autoregression.rolling_backtest(series, BACKTEST_ORIGINS, BACKTEST_HORIZON)


def _network_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    spec: neural.NetworkSpec,
) -> DataFrame:
    panel = neural.select_complete_areas(read_master_panel(spark, data_dir))
    workspace = workspace or Workspace.scratch(spark)

    def forecast(scenario: Scenario) -> DataFrame:
        return predictions(
            neural.train_or_load(workspace, spec, panel, scenario), panel, scenario
        )

    return _union_scenarios(spark, forecast)


def _fit_and_save_arima(series: DataFrame, workspace: Workspace | None) -> DataFrame:
    parameters = arima.fit_parameters(series, SCENARIOS)
    return (workspace or Workspace.scratch(series.sparkSession)).write(
        ARIMA_TABLE, parameters
    )


def _arima_with_actuals(series: DataFrame, workspace: Workspace | None) -> DataFrame:
    return arima.join_actuals(
        arima.forecast(_fit_and_save_arima(series, workspace), LAST_YEAR), series
    )


def _union_scenarios(
    spark: SparkSession, build_df: Callable[[Scenario], DataFrame]
) -> DataFrame:
    return union_all(run_concurrently(spark, build_df, SCENARIOS).values())


def _build_report(
    spark: SparkSession,
    build_records: Callable[[Scenario], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Combine each scenario's scores or coefficients into one small DataFrame."""
    results = run_concurrently(spark, build_records, SCENARIOS)
    records = (
        (scenario.name, *record) for scenario in results for record in results[scenario]
    )
    return create_small_df(spark, records, f"scenario string, {schema}")


def _enumerate_records(records: Iterable[tuple]) -> list[tuple]:
    return [(position, *record) for position, record in enumerate(records, start=1)]
