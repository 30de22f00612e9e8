"""LSTM weights for area indicators, stored per area in a distributed table.

An indicator is 1 for one area only, so its weights act as offsets to that area's gates and their
gradient depends only on that area's windows. Each task updates the weights of the areas in its
partition. Indicator columns are never materialized, and the weights never reach the driver.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from areacast.models.networks import Recurrent

# Damp each step by this factor to avoid overfitting an area's few windows.
_TRIAL_STEP_FRACTION = 0.25


def decode_offsets(weights: pa.Array, network: Recurrent) -> np.ndarray:
    """Decode a binary column into one row of offsets per entry, with zeros for unseen (null) areas."""
    offsets = np.zeros((len(weights), 4 * network.units), np.float32)
    decoded = np.frombuffer(b"".join(weights.drop_null().to_pylist()), np.float32)
    offsets[np.asarray(weights.is_valid())] = decoded.reshape(-1, offsets.shape[1])
    return offsets


def update_offsets(
    network: Recurrent,
    weights: np.ndarray,
    offsets: np.ndarray,
    area_indices: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return each area's ``offsets`` after one gradient descent step.

    ``area_indices`` maps each window to its area and must be sorted. A quadratic line search sets
    the step size. An area keeps its current offsets if the step does not reduce its loss.
    """
    area_starts = np.flatnonzero(np.diff(area_indices, prepend=-1))

    def compute_area_losses(outputs: np.ndarray) -> np.ndarray:
        window_losses = np.square((outputs - labels) / np.array(network.strides)).sum(
            axis=(1, 2)
        )
        return np.add.reduceat(window_losses, area_starts)[:, None]

    def evaluate_offsets(trial: np.ndarray) -> np.ndarray:
        return compute_area_losses(
            replace(network, offsets=trial[area_indices]).predict(weights, inputs)
        )

    offset_network = replace(network, offsets=offsets[area_indices])
    outputs, window_gradients = offset_network.offset_gradients(weights, inputs, labels)
    loss = compute_area_losses(outputs)
    gradient = np.add.reduceat(window_gradients, area_starts)
    gradient_norm = np.maximum(
        np.linalg.norm(gradient, axis=1, keepdims=True), np.float32(1e-20)
    )
    descent_direction = -gradient / gradient_norm
    curvature = evaluate_offsets(offsets + descent_direction) - loss + gradient_norm
    step_size = (
        _TRIAL_STEP_FRACTION * gradient_norm / np.maximum(2 * curvature, gradient_norm)
    )
    updated_offsets = (offsets + step_size * descent_direction).astype(np.float32)
    return np.where(evaluate_offsets(updated_offsets) < loss, updated_offsets, offsets)
