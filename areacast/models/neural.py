"""Neural forecasting models: input preparation from the master panel, training and inference."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    expr,
    lag,
    posexplode,
    sort_array,
    struct,
)

from areacast.columns import (
    AREA_YEAR,
    BUSINESS_MEASURES,
    MEASURES,
    PANEL_NUMERIC_COLUMNS,
    RESIDENT_MEASURES,
    TARGET,
)
from areacast.models import training
from areacast.models.area_weights import decode_offsets
from areacast.models.networks import FeedForward, Network, Recurrent
from areacast.models.saving import fingerprint, fit_or_load
from areacast.operators.rows import create_small_df
from areacast.operators.series import (
    MULTI_STEP_WINDOW,
    SINGLE_STEP_WINDOW,
    WIDE_WINDOW,
    WindowShape,
    area_window_spec,
    build_sliding_windows,
)
from areacast.operators.summaries import Batches, ship_package
from areacast.preparation.scaling import Scaler
from areacast.preparation.scenarios import Scenario
from areacast.runtime import checkpoint
from areacast.sources.workspace import Workspace

LSTM_UNITS = 256

# In standard deviations. Constant features still need a nonzero scale to normalize their errors.
_MIN_CHANGE_SCALE = 1e-3

_LABEL_SCHEMA = "zip bigint, year int, est_true bigint"


@dataclass(frozen=True)
class NetworkSpec:
    """A network's architecture, window shape and features. The target is the first feature.

    With ``by_rates``, counts change in proportion to their size. Over decades, fixed absolute
    changes would push small areas below zero.
    """

    name: str
    network: Network
    shape: WindowShape
    features: tuple[str, ...]
    weight_decay: float = 0.0
    by_rates: bool = False
    area_indicators: bool = False

    @property
    def outputs(self) -> tuple[str, ...]:
        return self.features[: self.network.shapes[-1][1]]


def _target_first(features: Sequence[str]) -> tuple[str, ...]:
    return (TARGET, *(name for name in features if name != TARGET))


_INPUTS = _target_first(PANEL_NUMERIC_COLUMNS)

LINEAR = NetworkSpec(
    "linear_network", FeedForward((len(_INPUTS), 1)), SINGLE_STEP_WINDOW, _INPUTS
)
DENSE = NetworkSpec(
    "dense_network",
    FeedForward((len(_INPUTS), 256, 128, 1)),
    SINGLE_STEP_WINDOW,
    _INPUTS,
)
LSTM = NetworkSpec("lstm", Recurrent(len(_INPUTS), LSTM_UNITS), WIDE_WINDOW, _INPUTS)
LSTM_WITH_AREAS = replace(LSTM, name="lstm_with_areas", area_indicators=True)
# Without weight decay, the network overfits a three-year horizon and diverges over thirty years.
FEEDBACK = NetworkSpec(
    "feedback_lstm",
    Recurrent(len(_INPUTS), LSTM_UNITS, ahead=MULTI_STEP_WINDOW.label_width),
    MULTI_STEP_WINDOW,
    _INPUTS,
    weight_decay=0.03,
    by_rates=True,
)
NETWORK_SPECS = {
    spec.name: spec for spec in (LINEAR, DENSE, LSTM, LSTM_WITH_AREAS, FEEDBACK)
}


def select_complete_areas(master_df: DataFrame) -> DataFrame:
    """Select the numeric columns of areas that have no null measure in any year."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))
    flagged_df = master_df.withColumn(
        "keep", bool_and(is_complete).over(Window.partitionBy("zip"))
    )
    return checkpoint(flagged_df.where("keep").select("zip", *PANEL_NUMERIC_COLUMNS))


@dataclass(frozen=True)
class NetworkModel:
    """A trained network: its weights, input and output scaling, and per-epoch losses.

    ``area_weights`` has a row for each area whose indicator was trained.
    """

    spark: SparkSession
    recipe: NetworkSpec
    scaler: Scaler
    output_units: dict[str, list]
    weights: np.ndarray
    losses: list[float]
    area_weights: DataFrame | None = None

    @classmethod
    def fit(
        cls, spec: NetworkSpec, panel_df: DataFrame, scenario: Scenario
    ) -> "NetworkModel | None":
        """Train on all null-free windows in the training years. Return None without training rows."""
        train_df = scenario.train(panel_df)
        scaler = Scaler.fit(train_df, spec.features)
        if scaler.mean.get(TARGET) is None:
            return None
        labels = expr(
            f"transform(labels, vector -> slice(vector, 1, {len(spec.outputs)}))"
        )
        windows_df = (
            build_sliding_windows(train_df, _feature_vector(spec, scaler), [spec.shape])
            .where(
                "forall(flatten(concat(inputs, labels)), value -> value IS NOT NULL)"
            )
            .withColumn("labels", labels)
        )
        output_scaling = {"strides": _compute_change_scales(train_df, spec, scaler)}
        if spec.by_rates:
            output_scaling["sizing"] = [
                _rms_ratio_coefficients(name, scaler) for name in spec.outputs
            ]
        training_result = training.train(
            replace(spec.network, **output_scaling),
            windows_df,
            _make_inverse_transform(scaler),
            spec.weight_decay,
            spec.area_indicators,
        )
        return cls(
            panel_df.sparkSession, spec, scaler, output_scaling, *training_result
        )

    def predict(self, panel_df: DataFrame) -> DataFrame:
        """Return ``est_true`` and ``est_pred`` for labeled rows whose previous row has no nulls."""
        if self.area_weights is not None:
            return self.predict_with_areas(panel_df).drop("seen", "est_anonymous")
        predict_fn = self._runner()

        def predict_batches(batches: Batches) -> Batches:
            for batch in batches:
                est_pred = predict_fn(training.as_tensor(batch["inputs"]))[:, 0]
                yield batch.drop_columns("inputs").append_column(
                    "est_pred", pa.array(est_pred)
                )

        return self._pairs(panel_df).mapInArrow(
            predict_batches, f"{_LABEL_SCHEMA}, est_pred double"
        )

    def predict_with_areas(self, panel_df: DataFrame) -> DataFrame:
        """Predict, adding ``seen`` (area was in training) and ``est_anonymous`` (no area indicator)."""
        predict_fn = self._runner()
        network = self.recipe.network

        def predict_batches(batches: Batches) -> Batches:
            block_size = training.WINDOWS_PER_BLOCK
            for block in (
                batch.slice(start, block_size)
                for batch in batches
                for start in range(0, len(batch), block_size)
            ):
                inputs = training.as_tensor(block["inputs"])
                weights = block["weights"]
                predictions = {
                    "est_pred": predict_fn(
                        inputs, offsets=decode_offsets(weights, network)
                    )[:, 0],
                    "est_anonymous": predict_fn(inputs)[:, 0],
                    "seen": weights.is_valid(),
                }
                yield pa.record_batch(
                    {name: block[name] for name in (*AREA_YEAR, "est_true")}
                    | predictions
                )

        schema = f"{_LABEL_SCHEMA}, est_pred double, est_anonymous double, seen boolean"
        pairs_df = self._pairs(panel_df).join(
            self.area_weights.hint("merge"), "zip", "left"
        )
        return pairs_df.mapInArrow(predict_batches, schema)

    def roll_forward(
        self, panel_df: DataFrame, first_year: int, last_year: int
    ) -> DataFrame:
        """Return each area's actual ``counts`` for the input years and its subsequent ``forecasts``.

        Nulls are imputed in the network inputs only, using the area's mean over the input years and
        falling back to the training mean. An area is dropped only if it lacks a row in those years.
        """
        input_width = self.recipe.shape.input_width
        horizon = last_year - first_year + 1 - input_width
        if horizon < 1:
            raise ValueError(
                f"The forecast must end after {first_year + input_width - 1}."
            )
        predict_fn = self._runner()

        def forecast_batches(batches: Batches) -> Batches:
            for batch in batches:
                inputs = np.ma.masked_invalid(training.as_tensor(batch["inputs"]))
                fill_values = (
                    inputs.mean(axis=1, keepdims=True).filled(0.0).astype(inputs.dtype)
                )
                forecasts = pa.array(
                    list(
                        predict_fn(
                            np.where(inputs.mask, fill_values, inputs.data),
                            ahead=horizon,
                        )
                    )
                )
                yield batch.drop_columns("inputs").append_column("forecasts", forecasts)

        history_df = panel_df.where(
            col("year").between(first_year, first_year + input_width - 1)
        )
        input_df = history_df.withColumn("count", col(TARGET))
        year_struct = struct(
            "year", "count", _feature_vector(self.recipe, self.scaler).alias("vector")
        )
        # Each area is small but compute-heavy, so don't size partitions by bytes.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, panel_df.rdd.getNumPartitions()
        )
        return (
            input_df.select("zip", year_struct.alias("entry"))
            .repartition(num_partitions, "zip")
            .groupBy("zip")
            .agg(sort_array(collect_list("entry")).alias("years"))
            .where(f"size(years) = {input_width}")
            .selectExpr("zip", "years.count AS counts", "years.vector AS inputs")
            .mapInArrow(
                forecast_batches,
                "zip bigint, counts array<bigint>, forecasts array<double>",
            )
        )

    def to_saved(self) -> tuple[DataFrame, dict]:
        """Return the weights table and metadata. Shared weights are in the row with a null ``zip``."""
        shared_rows = [(None, self.weights.tobytes())]
        weights_df = create_small_df(
            self.spark, shared_rows, "zip bigint, weights binary"
        )
        weights_df = (
            weights_df
            if self.area_weights is None
            else weights_df.union(self.area_weights)
        )
        metadata = {
            "recipe": self.recipe.name,
            "scaler": asdict(self.scaler),
            "losses": self.losses,
        }
        return weights_df, metadata | self.output_units

    @classmethod
    def from_saved(cls, df: DataFrame, attributes: dict) -> "NetworkModel":
        weights = np.frombuffer(df.where("zip IS NULL").first().weights, np.float32)
        spec = NETWORK_SPECS[attributes["recipe"]]
        scaler = Scaler(**attributes["scaler"])
        output_scaling = {
            name: attributes[name]
            for name in ("strides", "sizing")
            if name in attributes
        }
        area_weights_df = df.where("zip IS NOT NULL") if spec.area_indicators else None
        return cls(
            df.sparkSession,
            spec,
            scaler,
            output_scaling,
            weights,
            attributes["losses"],
            area_weights_df,
        )

    def _pairs(self, panel_df: DataFrame) -> DataFrame:
        lagged_features = lag(array(_feature_vector(self.recipe, self.scaler))).over(
            area_window_spec()
        )
        pairs_df = panel_df.select(
            *AREA_YEAR, col(TARGET).alias("est_true"), lagged_features.alias("inputs")
        )
        return pairs_df.where(
            "est_true IS NOT NULL AND forall(inputs[0], value -> value IS NOT NULL)"
        )

    def _runner(self) -> Callable[..., np.ndarray]:
        """Build an executor-side function mapping windows and network overrides to yearly establishments."""
        ship_package(self.spark)
        network = replace(self.recipe.network, **self.output_units)
        broadcast_weights = self.spark.sparkContext.broadcast(self.weights)
        inverse_transform = _make_inverse_transform(self.scaler)

        def predict_fn(inputs: np.ndarray, **overrides) -> np.ndarray:
            return inverse_transform(
                training.predict(
                    replace(network, **overrides), broadcast_weights.value, inputs
                )
            )

        return predict_fn


def train_or_load(
    workspace: Workspace,
    spec: NetworkSpec,
    panel_df: DataFrame,
    scenario: Scenario,
    refit_stale: bool = False,
) -> NetworkModel | None:
    """Load the saved network if one exists; otherwise train and save it."""
    fit = partial(NetworkModel.fit, spec, panel_df, scenario)
    train_fingerprint = fingerprint(
        scenario.train(panel_df).select("zip", *spec.features)
    )
    return fit_or_load(
        workspace,
        spec.name,
        scenario,
        NetworkModel,
        fit,
        train_fingerprint,
        refit_stale,
    )[0]


def _rms_ratio_coefficients(feature: str, scaler: Scaler) -> tuple[float, float]:
    """Return the intercept and slope mapping a count's z-score to its ratio to the RMS."""
    mean = scaler.mean[feature]
    std = scaler.std[feature]
    if feature not in (*BUSINESS_MEASURES, *RESIDENT_MEASURES) or not std:
        return 1.0, 0.0
    return mean / math.hypot(mean, std), std / math.hypot(mean, std)


def _compute_change_scales(
    df: DataFrame, spec: NetworkSpec, scaler: Scaler
) -> list[float]:
    """Return the RMS of each output's first differences, in standard deviations."""
    deltas = (col(name) - lag(name).over(area_window_spec()) for name in spec.outputs)
    deltas_df = df.select(array(*deltas).alias("all")).select(posexplode("all"))
    rms_by_output = dict(
        deltas_df.groupBy("pos").agg(expr("nvl(sqrt(avg(pow(col, 2))), 0)")).collect()
    )
    scales = (
        rms_by_output[i] / (scaler.std[name] or 1.0)
        for i, name in enumerate(spec.outputs)
    )
    return [max(float(np.float32(scale)), _MIN_CHANGE_SCALE) for scale in scales]


def _feature_vector(spec: NetworkSpec, scaler: Scaler) -> Column:
    return scaler.vector(spec.features).cast("array<float>")


def _make_inverse_transform(scaler: Scaler) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that converts standardized targets back to establishment counts."""
    mean = scaler.mean[TARGET]
    std = scaler.std[TARGET] or 0.0
    return lambda z_scores: z_scores * std + mean
