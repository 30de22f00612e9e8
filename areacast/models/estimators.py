"""Spark ML pipeline stages for feature selection and linear regression, with feature set tuning.

    selector = FeatureSelector()
    grid = ParamGridBuilder().addGrid(selector.featureSet, ["forward", "all"]).build()
    model = FeatureSetSearch(Pipeline(stages=[selector, LeastSquares()]), grid).fit(train_df)
    model.save(path)
    PipelineModel.load(path).transform(lagged_df)

The stages accept the lagged panel as is, and train on rows with a non-null target and predictors.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from areacast.columns import AREA_YEAR, PREDICTORS, TARGET
from areacast.models import linear, selection
from areacast.models.design import (
    EFFECT_SCHEMA,
    INDICATOR_PREFIX,
    TrainingSet,
    get_indicator_areas,
    build_model_rows,
)
from areacast.runtime import run_concurrently

# Struct column of selected features. Its ``ALL_AREAS_FEATURE`` field represents all area indicators.
FEATURES = "features"
ALL_AREAS_FEATURE = "area"

BUILT_IN_SETS = (*selection.SELECTORS, selection.ALL_FEATURES)


class Candidate(NamedTuple):
    """A feature set: explicit ``names``, plus predictors matching any substring in ``fragments``.

    If both are empty, ``label`` must be one of the ``BUILT_IN_SETS``, whose features are selected
    from the training data.
    """

    label: str
    names: Sequence[str] = ()
    fragments: Sequence[str] = ()

    @classmethod
    def of(cls, value: str | Sequence) -> "Candidate":
        label, names, substrings = cls(value) if isinstance(value, str) else cls(*value)
        if unknown := {n for n in names if not n.startswith(INDICATOR_PREFIX)} - set(
            PREDICTORS
        ):
            raise ValueError(f"There are no features named {sorted(unknown)}.")
        if not (names or substrings or label in BUILT_IN_SETS):
            raise ValueError(
                f"Give '{label}' names or fragments, or choose from {BUILT_IN_SETS}."
            )
        return cls(label, tuple(names), tuple(substrings))


def _param(name: str, doc: str, converter: Callable | None = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class FeatureSelector(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Resolves ``featureSet`` to a list of features using the training data."""

    featureSet = _param(
        "featureSet", "a Candidate, or a built-in set's label", Candidate.of
    )

    def __init__(self, featureSet: Candidate | str = selection.ALL_FEATURES):
        super().__init__()
        self._set(featureSet=featureSet)

    def select_from(self, train: TrainingSet) -> "SelectedFeatures":
        """Fit on an existing training set, so that several selectors can share it."""
        label, names, substrings = self.getOrDefault(self.featureSet)
        if names or substrings:
            selected = {*names, *linear.features_containing(substrings)}
        elif label in selection.SELECTORS:
            selected = {result.feature for result in selection.SELECTORS[label](train)}
        else:
            selected = {*PREDICTORS, ALL_AREAS_FEATURE}
        return SelectedFeatures()._set(label=label, names=sorted(selected))

    def _fit(self, dataset: DataFrame) -> "SelectedFeatures":
        return self.select_from(TrainingSet(build_model_rows(dataset)))


class SelectedFeatures(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``FEATURES`` struct column with one field per selected feature."""

    label = _param("label", "the feature set's label", TypeConverters.toString)
    names = _param("names", "the selected features", TypeConverters.toListString)
    cvRmse = _param(
        "cvRmse", "the set's error in a search, if any", TypeConverters.toFloat
    )

    @property
    def listed(self) -> list[str] | None:
        """The selected feature names, or None if all predictors and area indicators are used."""
        return _explicit_features(self.getOrDefault(self.names))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            FEATURES, struct(*map(_feature_column, self.getOrDefault(self.names)))
        )


class LeastSquares(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Regresses ``est`` on ``FEATURES``, using minimum-norm standardized slopes if rank deficient."""

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        names = dataset.schema[FEATURES].dataType.names
        measures = (name for name in PREDICTORS if name not in AREA_YEAR)
        exprs = (
            f"{FEATURES}.{name}" if name in names else f"0 AS {name}"
            for name in measures
        )
        train = TrainingSet(
            build_model_rows(dataset.selectExpr(*AREA_YEAR, TARGET, *exprs))
        )
        if not train.size:
            raise ValueError("There are no complete rows to fit.")
        effects, parameters = selection.fit_features(
            train, _explicit_features(names)
        ).to_saved()
        return LeastSquaresModel(effects)._set(parameters=parameters)


class LeastSquaresModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``est_pred`` column. Area ``effects`` are held in a DataFrame and saved as Parquet."""

    parameters = _param(
        "parameters", "the slopes, the intercept and the train statistics"
    )

    def __init__(self, effects: DataFrame | None = None):
        super().__init__()
        self.effects = effects

    def write(self) -> DefaultParamsWriter:
        return _WriterWithEffects(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ReaderWithEffects(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = linear.LinearModel.from_saved(
            self.effects, self.getOrDefault(self.parameters)
        )
        prediction = model.shared_part(f"{FEATURES}.") + expr("nvl(_effect, 0D)")
        joined_df = dataset.join(self.effects.toDF("zip", "_effect"), "zip", "left")
        return joined_df.select(
            *dataset.drop("est_pred").columns, prediction.alias("est_pred")
        )


class _WriterWithEffects(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.effects.write.parquet(f"{path}/effects")
        super().saveImpl(path)


class _ReaderWithEffects(DefaultParamsReader):
    def load(self, path: str) -> LeastSquaresModel:
        model = super().load(path)
        model.effects = self.sparkSession.read.schema(EFFECT_SCHEMA).parquet(
            f"{path}/effects"
        )
        return model


class FeatureSetSearch(Estimator):
    """Tunes a ``FeatureSelector`` and ``LeastSquares`` pipeline, then refits the best feature set.

    Uses expanding-window cross-validation: each year after the first is a fold trained on all
    earlier years. ``CrossValidator`` does not support such folds and would scan the data twice per
    fold and feature set, whereas this scores them all in two passes. Ties go to the first grid entry.
    """

    estimator = _param("estimator", "the pipeline to tune")
    estimatorParamMaps = _param("estimatorParamMaps", "the settings to compare")

    def __init__(self, estimator: Pipeline, estimatorParamMaps: Sequence[dict]):
        super().__init__()
        self._set(estimator=estimator, estimatorParamMaps=estimatorParamMaps)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        selector, regression = self.getOrDefault(self.estimator).getStages()
        train = TrainingSet(build_model_rows(dataset))
        if len(train.yearly) < 2:
            raise ValueError("Tuning needs complete rows of at least two years.")
        selectors = map(selector.copy, self.getOrDefault(self.estimatorParamMaps))
        fitted = list(
            run_concurrently(
                train.spark, lambda s: s.select_from(train), selectors
            ).values()
        )
        scores = selection.backtest(train, [selected.listed for selected in fitted])
        best = fitted[scores.index(min(scores))]._set(cvRmse=min(scores))
        return Pipeline(stages=[best, regression]).fit(train.rows)


def _explicit_features(names: list[str]) -> list[str] | None:
    return None if ALL_AREAS_FEATURE in names else names


def _feature_column(name: str) -> Column:
    if areas := get_indicator_areas([name]):
        return (col("zip") == areas[0]).cast("double").alias(name)
    return col("zip" if name == ALL_AREAS_FEATURE else name).alias(name)
