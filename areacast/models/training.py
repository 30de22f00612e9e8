"""Data-parallel network training with L-BFGS, using one Spark job per pass.

Windows are grouped into small blocks by a hash of their keys. Tasks compute each block's gradient
at the shared weights, and Spark sums the results. Every step is therefore full-batch, runs faster
with more executors, and is independent of partitioning and batch sizes. Step sizes come from a
line search, so there is no learning rate to tune or decay.

With area indicators, each block holds complete areas and their per-area weights. These are updated
within their blocks every few epochs, after which training of the shared weights resumes.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from areacast.models.area_weights import decode_offsets, update_offsets
from areacast.models.networks import Network
from areacast.operators.summaries import Batches, summarize
from areacast.runtime import checkpoint

SEED = 42
MAX_EPOCHS = 50

# Stop once any four epochs have each changed the training RMSE by less than 0.1 establishments.
CONVERGENCE_TOLERANCE = 0.1
CONVERGENCE_EPOCHS = 4

WINDOWS_PER_BLOCK = 256
EPOCHS_PER_AREA_STEP = 4

_BLOCKS_PER_TASK = 256
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 8
_SUFFICIENT_DECREASE = 1e-4


class TrainingResult(NamedTuple):
    """Final weights, per-epoch training RMSE in establishments, and per-area weights."""

    weights: np.ndarray
    losses: list[float]
    area_weights: DataFrame | None = None


class _Iterate(NamedTuple):
    """Weights with their objective value, gradient, and target RMSE in establishments."""

    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    rmse: float


def train(
    network: Network,
    windows: DataFrame,
    to_establishments: Callable[[np.ndarray], np.ndarray],
    weight_decay: float = 0.0,
    area_indicators: bool = False,
    partitions: int | None = None,
) -> TrainingResult:
    """Train on the ``inputs`` and ``labels`` from ``build_sliding_windows`` until convergence.

    The objective is the mean squared error, plus ``weight_decay`` times the squared distance from
    the initial weights. The first output is the target, which ``to_establishments`` converts back
    to its original scale.
    """
    initial = network.initial_weights(np.random.default_rng(SEED))
    blocks = _group_into_blocks(windows, partitions, area_indicators)
    if blocks is None:
        return TrainingResult(initial, [])

    def evaluate(weights: np.ndarray, backward: bool = True) -> _Iterate:
        mse, gradient, rmse = _one_pass(
            blocks, network, weights, to_establishments, backward
        )
        delta = weights - initial
        penalty = weight_decay * _dot(delta, delta)
        return _Iterate(
            weights, mse + penalty, gradient + 2 * weight_decay * delta, rmse
        )

    def evaluate_epoch(weights: np.ndarray) -> _Iterate:
        """Evaluate weights, skipping the final epoch's unused gradient (two thirds of a pass)."""
        if is_finished(losses + losses[-1:]):
            result = evaluate(weights, backward=False)
            if is_finished([*losses, result.rmse]):
                return result
        return evaluate(weights)

    iterate = evaluate(initial.astype(float))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = []
    while not is_finished(losses):
        is_area_epoch = (
            area_indicators and (len(losses) + 1) % EPOCHS_PER_AREA_STEP == 0
        )
        iterate = _lbfgs_step(
            evaluate if is_area_epoch else evaluate_epoch, iterate, history
        )
        if is_area_epoch:
            blocks = _update_area_offsets(blocks, network, iterate.weights)
            iterate = evaluate_epoch(iterate.weights)
        losses.append(iterate.rmse)
    trained = TrainingResult(iterate.weights.astype(np.float32), losses)
    if not area_indicators:
        return trained
    area_weights = blocks.selectExpr(
        "inline(arrays_zip(array_distinct(zips), area_weights))"
    )
    return trained._replace(area_weights=area_weights.toDF("zip", "weights"))


def is_finished(losses: list[float]) -> bool:
    """Return whether training has converged or reached ``MAX_EPOCHS``."""
    plateau_epochs = np.count_nonzero(np.abs(np.diff(losses)) < CONVERGENCE_TOLERANCE)
    return len(losses) >= MAX_EPOCHS or plateau_epochs >= CONVERGENCE_EPOCHS


def as_tensor(windows: pa.Array) -> np.ndarray:
    """Convert a nested array column to a ``(window, year, feature)`` array, with NaN for null."""
    vectors = windows.flatten()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(windows), len(vectors) // len(windows), -1)


def predict(network: Network, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Predict the target for each window and year, in chunks that fit in the CPU cache."""
    chunks = np.array_split(inputs, math.ceil(len(inputs) / WINDOWS_PER_BLOCK))
    return np.vstack(
        [network.predict(weights, chunk)[:, :, 0] for chunk in chunks]
    ).astype(float)


def _group_into_blocks(
    windows: DataFrame, partitions: int | None, by_area: bool
) -> DataFrame | None:
    """Return one row per block with its windows sorted by key, or None if there are no windows."""
    windows = checkpoint(windows.select("zip", "start_year", "inputs", "labels"))
    num_blocks = math.ceil(windows.count() / WINDOWS_PER_BLOCK)
    if not num_blocks:
        return None
    # Blocks are small but CPU-intensive, so partitions are not sized by bytes.
    cores = windows.sparkSession.sparkContext.defaultParallelism
    partitions = partitions or max(
        num_blocks // _BLOCKS_PER_TASK, min(math.ceil(num_blocks / 4), cores)
    )
    hash_keys = ["zip", "start_year"]
    columns = ["windows.inputs", "windows.labels"]
    if by_area:
        null_weights = "transform(array_distinct(windows.zip), zip -> binary(NULL)) AS area_weights"
        hash_keys = ["zip"]
        columns = [*columns, "windows.zip AS zips", null_weights]
    return checkpoint(
        windows.withColumn("block", pmod(xxhash64(*hash_keys), lit(num_blocks)))
        .repartitionByRange(partitions, "block")
        .groupBy("block")
        .agg(sort_array(collect_list(struct(*windows.columns))).alias("windows"))
        .selectExpr(*columns)
    )


def _iter_blocks(batch: pa.RecordBatch, network: Network) -> Iterator[tuple]:
    """Yield each block's per-area offsets, per-window area indices, inputs and labels.

    The offsets and area indices are None without area indicators.
    """
    for block in batch.to_struct_array():
        offsets = area_idx = None
        if "zips" in batch.schema.names:
            offsets = decode_offsets(block["area_weights"].values, network)
            area_idx = np.unique(block["zips"].values, return_inverse=True)[1]
        yield offsets, area_idx, as_tensor(block["inputs"].values), as_tensor(
            block["labels"].values
        )


def _update_area_offsets(
    blocks: DataFrame, network: Network, weights: np.ndarray
) -> DataFrame:
    bc_weights = blocks.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def update_partition(batches: Batches) -> Batches:
        for batch in batches:
            updated = (
                update_offsets(network, bc_weights.value, *block)
                for block in _iter_blocks(batch, network)
            )
            packed = pa.array(
                [[area.tobytes() for area in offsets] for offsets in updated]
            )
            yield batch.drop_columns("area_weights").append_column(
                "area_weights", packed
            )

    return checkpoint(blocks.mapInArrow(update_partition, blocks.schema))


def _one_pass(
    blocks: DataFrame,
    network: Network,
    weights: np.ndarray,
    to_establishments: Callable[[np.ndarray], np.ndarray],
    backward: bool,
) -> tuple[float, np.ndarray, float]:
    """Compute the full-batch MSE, its gradient (0 unless ``backward``) and the target RMSE."""
    bc_weights = blocks.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def compute_partial_sums(
        batches: Batches,
    ) -> Iterator[tuple[str, np.ndarray | float]]:
        gradient_sum = np.zeros(len(bc_weights.value))
        for batch in batches:
            for offsets, area_idx, inputs, labels in _iter_blocks(batch, network):
                model = (
                    network
                    if offsets is None
                    else replace(network, offsets=offsets[area_idx])
                )
                if backward:
                    outputs, gradient = model.gradient(bc_weights.value, inputs, labels)
                    gradient_sum += gradient
                else:
                    outputs = model.predict(bc_weights.value, inputs)[
                        :, -labels.shape[1] :
                    ]
                y_pred, y_true = to_establishments(
                    np.array([outputs[..., 0], labels[..., 0]], float)
                )
                yield "error", network.squared_error(outputs, labels)
                yield "labels", labels.size
                yield "target_error", np.square(y_pred - y_true).sum()
                yield "targets", y_true.size
        yield "gradient", gradient_sum

    try:
        sums = summarize(blocks, compute_partial_sums, np.add)
    finally:
        bc_weights.destroy()
    rmse = math.sqrt(sums["target_error"] / sums["targets"])
    return sums["error"] / sums["labels"], sums["gradient"] / sums["labels"], rmse


def _lbfgs_step(
    evaluate: Callable[..., _Iterate], start: _Iterate, history: deque
) -> _Iterate:
    """Take one L-BFGS step and update ``history``. If the line search fails, clear it and retry."""
    iterate = _line_search(evaluate, start, _search_direction(start.gradient, history))
    if iterate is start and history:
        history.clear()
        iterate = _line_search(
            evaluate, start, _search_direction(start.gradient, history)
        )
    step = iterate.weights - start.weights
    grad_diff = iterate.gradient - start.gradient
    if (curvature := _dot(step, grad_diff)) > 0:
        history.append((step, grad_diff, curvature))
    return iterate


def _search_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the search direction with Nocedal's two-loop recursion.

    Without history, use steepest descent with the norm clipped to 1.
    """
    if not history:
        return -gradient / max(math.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / _dot(grad_diff, grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step
    return direction


def _line_search(
    evaluate: Callable[..., _Iterate], start: _Iterate, direction: np.ndarray
) -> _Iterate:
    """Backtrack to the first iterate that satisfies the Armijo condition, or return ``start``."""
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        expected = -_dot(start.gradient, direction)
        if expected <= np.finfo(np.float32).eps * start.objective:
            break
        trial = evaluate(start.weights + direction)
        decrease = start.objective - trial.objective
        if decrease >= _SUFFICIENT_DECREASE * expected:
            return trial
        direction = direction * min(
            max(0.01, expected / (2 * (expected - decrease))), 0.5
        )
    return start


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike ``@``, its summation order doesn't depend on thread count."""
    return float(np.einsum("i,i", left, right))
