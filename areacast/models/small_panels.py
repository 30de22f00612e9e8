"""Tune and fit models for many small panels in parallel, each within a single Spark task.

Separate Spark jobs per panel don't scale to thousands of panels. The search, fitting and split
logic match the distributed implementation and produce the same models.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from areacast.columns import AREA_YEAR, PREDICTORS
from areacast.models import forest_search, selection
from areacast.models.binning import BinScale, fit_local_scales, bin_local_features
from areacast.models.design import Areas, LocalTrainingSet
from areacast.models.forest import DEFAULT_FOREST, bootstrap_seed
from areacast.models.lasso import fit_lasso
from areacast.models.linear import LinearModel
from areacast.models.splits import subtree_splits
from areacast.models.trees import (
    SAMPLE,
    ForestSettings,
    bootstrap,
    group_by_tree,
    mean_votes,
)
from areacast.operators.summaries import ship_package
from areacast.preparation.scenarios import Scenario

logger = logging.getLogger(__name__)

TUNED_MODELS = ("lr", "lasso", "rf")

# Tuned hyperparameters. These and the serialized model are all null if no model could be fitted.
SETTINGS = {
    "features": pa.list_(pa.string()),
    "alpha": pa.float64(),
    "trees": pa.int32(),
    "max_depth": pa.int32(),
}

_KEY = {"region_id": pa.int64(), "scenario": pa.string(), "model": pa.string()}
_MODELS = pa.schema(
    _KEY | SETTINGS | {"parameters": pa.string(), "splits": pa.binary()}
)
_PREDICTIONS = pa.schema(
    _KEY
    | {
        "zip": pa.int64(),
        "year": pa.int32(),
        "est_true": pa.int64(),
        "est_pred": pa.float64(),
    }
)
_SAMPLE_BATCH_SIZE = 1 << 15
_FITS_PER_TASK = 12


def fit_small_panels(
    df: DataFrame, num_panels: int, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Fit models for about ``num_panels`` regions. Return a row per region, scenario and model."""
    ship_package(df.sparkSession)

    def fit_group(key: tuple, panel: pa.Table) -> pa.Table:
        region_id, model_name = (scalar.as_py() for scalar in key)
        models = _fit_scenarios(
            model_name,
            panel.sort_by([(column, "ascending") for column in AREA_YEAR]),
            scenarios,
        )
        records = [
            {"region_id": region_id, "scenario": scenario.name, "model": model_name}
            | model
            for scenario, model in zip(scenarios, models, strict=True)
        ]
        return pa.Table.from_pylist(records, _MODELS)

    # Panels are small but CPU-intensive, so size partitions by fit count rather than by bytes.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_panels * len(TUNED_MODELS) // _FITS_PER_TASK, 2 * parallelism
    )
    model_column = explode(lit(list(TUNED_MODELS))).alias("model")
    exploded_df = df.select("*", bootstrap_seed(DEFAULT_FOREST), model_column)
    groups = exploded_df.repartition(num_partitions, "region_id", "model").groupBy(
        "region_id", "model"
    )
    return groups.applyInArrow(fit_group, from_arrow_schema(_MODELS))


def predict_small_panels(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the predictions of each model from ``fit_small_panels`` for its region's rows."""
    ship_package(df.sparkSession)

    def predict_group(panel: pa.Table, saved_models: pa.Table) -> pa.Table:
        areas = Areas.of(panel)
        tables = [_PREDICTIONS.empty_table()]
        for model in saved_models.to_pylist():
            key_columns = ([model[name]] * len(panel) for name in _KEY)
            columns = [
                *key_columns,
                areas.zips,
                areas.years,
                panel["est"],
                _predict_from_saved(model, areas),
            ]
            tables.append(pa.table(columns, schema=_PREDICTIONS))
        return pa.concat_tables(tables)

    fitted_models = models_df.where("parameters IS NOT NULL").groupBy("region_id")
    cogrouped = df.groupBy("region_id").cogroup(fitted_models)
    return cogrouped.applyInArrow(predict_group, from_arrow_schema(_PREDICTIONS))


@dataclass(frozen=True)
class _Forest:
    scales: list[BinScale]
    splits: pa.Table

    @classmethod
    def fit(
        cls, train: Areas, seeds: np.ndarray, settings: ForestSettings
    ) -> "_Forest":
        target = train.values[:, 0]
        features = train.values[:, 1:]
        scales = fit_local_scales(target, features)
        samples = np.zeros(len(seeds), SAMPLE)
        samples["bins"], samples["est"] = bin_local_features(scales, features), target

        def iter_root_samples() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            for tree in range(settings.trees):
                samples["draws"] = bootstrap(seeds, tree)
                if samples["draws"].any():
                    yield (tree, 1), samples[samples["draws"] > 0]

        root_batches = map(
            dict, batched(iter_root_samples(), _SAMPLE_BATCH_SIZE // len(seeds) + 1)
        )
        split_batches = [
            splits
            for batch in root_batches
            for splits in subtree_splits(batch, settings)
        ]
        sort_keys = [("tree", "ascending"), ("node", "ascending")]
        return cls(scales, pa.Table.from_batches(split_batches).sort_by(sort_keys))

    def predict(self, areas: Areas, subforests: Sequence[ForestSettings]) -> np.ndarray:
        bins = bin_local_features(self.scales, areas.values[:, 1:])
        return mean_votes(group_by_tree(self.splits), bins, areas.zips, subforests)

    def most_important(self) -> list[selection.SelectedFeature]:
        trees = [
            tree for tree in group_by_tree(self.splits).values() if tree["gain"].any()
        ]
        gains = (
            np.bincount(tree["feature"], tree["gain"], len(PREDICTORS))
            for tree in trees
        )
        importances = sum(
            (gain / gain.sum() / len(trees) for gain in gains),
            np.zeros(len(PREDICTORS)),
        )
        feature_scores = map(
            selection.SelectedFeature,
            (scale.feature for scale in self.scales),
            importances.tolist(),
        )
        ranked = sorted(feature_scores, key=lambda item: (-item.score, item.feature))
        return ranked[: selection.FEATURE_COUNT]


def _fit_scenarios(
    model_name: str, panel: pa.Table, scenarios: Sequence[Scenario]
) -> Iterator[dict]:
    """Yield a serialized model per scenario, or an empty dict for any that can't be fitted."""
    areas = Areas.of(panel)
    seeds = panel["seed"].to_numpy()
    fold_errors = _fold_errors(areas, seeds, scenarios) if model_name == "rf" else {}
    for scenario in scenarios:
        train_mask = areas.years <= scenario.cutoff
        train = LocalTrainingSet(areas.where(train_mask))
        try:
            if model_name == "rf":
                scores = forest_search.average_fold_scores(
                    forest_search.build_grid(), fold_errors, scenario
                )
                yield _fit_best_forest(train.areas, seeds[train_mask], scores)
            elif model_name == "lr":
                yield _serialize_linear(_fit_best_linear(train, seeds[train_mask]))
            else:
                yield _serialize_linear(fit_lasso(train))
        except (ArithmeticError, np.linalg.LinAlgError) as error:
            logger.warning(
                "No '%s' for region %s: %s", model_name, panel["region_id"][0], error
            )
            yield {}


def _fit_best_linear(train: LocalTrainingSet, seeds: np.ndarray) -> LinearModel | None:
    if len(train.yearly) < 2:
        return None
    forest_features = _Forest.fit(train.areas, seeds, DEFAULT_FOREST).most_important()
    selections = (
        selection.most_correlated(train),
        selection.select_forward(train),
        forest_features,
    )
    best = selection.best_feature_set(selection.compare_selections(train, selections))
    return selection.fit_feature_set(train, best)


def _serialize_linear(model: LinearModel | None) -> dict:
    return model.settings | {"parameters": json.dumps(asdict(model))} if model else {}


def _fold_errors(
    areas: Areas, seeds: np.ndarray, scenarios: Sequence[Scenario]
) -> dict:
    grid = forest_search.build_grid()
    rmse_by_year = {}
    for year in np.unique(areas.years[areas.years <= max(s.cutoff for s in scenarios)])[
        1:
    ]:
        train_mask = areas.years < year
        test = areas.where(areas.years == year)
        predictions = _Forest.fit(
            areas.where(train_mask), seeds[train_mask], grid[-1]
        ).predict(test, grid)
        rmse_by_year[year] = np.sqrt(
            np.square(predictions - test.values[:, :1]).mean(axis=0)
        )
    return rmse_by_year


def _fit_best_forest(
    train: Areas, seeds: np.ndarray, scores: list[forest_search.GridScore]
) -> dict:
    if not scores:
        return {}
    settings = forest_search.best_score(scores).settings
    sink = pa.BufferOutputStream()
    forest = _Forest.fit(train, seeds, settings)
    with pa.ipc.new_stream(sink, forest.splits.schema) as writer:
        writer.write_table(forest.splits)
    serialized = {
        "parameters": json.dumps(forest.scales),
        "splits": sink.getvalue().to_pybytes(),
    }
    return serialized | {"trees": settings.trees, "max_depth": settings.max_depth}


def _predict_from_saved(saved_model: dict, areas: Areas) -> np.ndarray:
    parameters = json.loads(saved_model["parameters"])
    if saved_model["model"] == "rf":
        splits = pa.ipc.open_stream(saved_model["splits"]).read_all()
        forest = _Forest([BinScale(*scale) for scale in parameters], splits)
        return forest.predict(
            areas, [ForestSettings(saved_model["trees"], saved_model["max_depth"])]
        )[:, 0]
    model = LinearModel(**parameters)
    return model.shared_values(areas.values) + [
        model.effects.get(str(z), 0.0) for z in areas.zips
    ]
