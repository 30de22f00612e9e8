"""Forward and backward passes over one block of windows. See ``training`` for the Spark loop.

Inputs are ``(window, year, feature)`` arrays, and the outputs predict the leading features one year
ahead. All weights of a network are stored in one flat vector, so they can be broadcast and updated
together.

A network's linear output is a residual added to the current values, scaled by their typical yearly
change, ``strides``. Squared errors use the same scale. An untrained network therefore gives the
naive no-change forecast, and no feature needs its own scaling or learning rate.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

Layer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Network(ABC):
    """Base class defining layer shapes, prediction and the gradient of the squared error."""

    strides: tuple[float, ...] = field(default=(1.0,), kw_only=True)

    @property
    @abstractmethod
    def shapes(self) -> list[tuple[int, int]]:
        """The input and output size of each layer."""

    @abstractmethod
    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the predictions as a ``(window, year, output)`` array."""

    @abstractmethod
    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and the gradient of ``squared_error``, laid out like ``weights``."""

    def squared_error(self, outputs: np.ndarray, labels: np.ndarray) -> float:
        return float(np.square((outputs - labels) / np.array(self.strides)).sum())

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Initialize hidden layers with Glorot uniform, and biases and the output layer to zero."""
        weights = np.zeros(
            sum((fan_in + 1) * fan_out for fan_in, fan_out in self.shapes), np.float32
        )
        for matrix, _ in self._layers(weights)[:-1]:
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / sum(matrix.shape)
            )
        return weights

    def _layers(self, weights: np.ndarray) -> list[Layer]:
        """Return each layer's weight matrix and bias as views into the flat vector."""
        layers, start = [], 0
        for fan_in, fan_out in self.shapes:
            layer_params = weights[start : start + (fan_in + 1) * fan_out].reshape(
                -1, fan_out
            )
            layers.append((layer_params[:-1], layer_params[-1]))
            start += layer_params.size
        return layers


@dataclass(frozen=True)
class FeedForward(Network):
    """An MLP with ReLU hidden layers and a linear output, applied to each year independently.

    ``sizes`` lists the layer widths from input to output; two sizes give a linear model.
    """

    sizes: tuple[int, ...]

    @property
    def shapes(self) -> list[tuple[int, int]]:
        return list(pairwise(self.sizes))

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return self._activations(weights, inputs)[-1].reshape(
            *inputs.shape[:2], self.sizes[-1]
        )

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        *activations, outputs = self._activations(weights, inputs)
        d_output = (
            2 * (outputs - labels.reshape(outputs.shape)) / np.float32(self.strides)
        )
        grads = []
        for matrix, _ in reversed(self._layers(weights)):
            layer_input = activations.pop()
            grads[:0] = [(layer_input.T @ d_output).ravel(), d_output.sum(axis=0)]
            d_output = (d_output @ matrix.T) * (layer_input > 0)
        return outputs.reshape(labels.shape), np.concatenate(grads)

    def _activations(self, weights: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, (output_matrix, output_bias) = self._layers(weights)
        activations = [inputs.reshape(-1, self.sizes[0])]
        for matrix, bias in hidden_layers:
            activations.append(np.maximum(activations[-1] @ matrix + bias, 0))
        deltas = (activations[-1] @ output_matrix + output_bias) * np.float32(
            self.strides
        )
        return [*activations, activations[0][:, : self.sizes[-1]] + deltas]


class _LSTMStep(NamedTuple):
    """Activations of one LSTM time step (a year), cached for the backward pass."""

    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    output_unit: np.ndarray
    answer: np.ndarray


class _Tape(NamedTuple):
    """Ring buffer of LSTM activations in reverse time order. Extra steps overwrite older ones.

    ``joined`` concatenates a step's inputs, the previous hidden state and a 1 for the bias. ``gates``
    has a spare first slot: the backward pass writes a step's gradients to the slot before its gates.
    """

    joined: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    squashed_cells: np.ndarray
    hidden: np.ndarray

    @classmethod
    def blank(cls, years: int, inputs: np.ndarray, units: int) -> "_Tape":
        """Allocate one contiguous buffer, so memory is reused across blocks rather than remapped."""
        num_windows, _, num_features = inputs.shape
        shapes = [
            (years, num_windows, num_features + units + 1),
            (years + 1, num_windows, 4 * units),
        ]
        shapes += 3 * [(years, num_windows, units)]
        end_offsets = np.prod(shapes, axis=1).cumsum()
        tape = cls(
            *map(
                np.reshape,
                np.split(np.empty(end_offsets[-1], inputs.dtype), end_offsets[:-1]),
                shapes,
            )
        )
        tape.joined[-1], tape.joined[:, :, -1] = 0, 1
        return tape


@dataclass(frozen=True)
class Recurrent(Network):
    """An LSTM with a linear output.

    If ``ahead`` is 0, it predicts the target after every input year. Otherwise, it consumes the
    inputs and then predicts all features autoregressively for ``ahead`` years.

    Each output is scaled by its stride times ``base + slope * current``, using its ``sizing`` entry.
    If that scale is proportional to a count, changes are relative, so the count doesn't cross zero.
    ``offsets`` holds area indicator weights, one row per window, added to the gate pre-activations.
    """

    features: int
    units: int
    ahead: int = 0
    sizing: Sequence[Sequence[float]] = ((1.0, 0.0),)
    offsets: np.ndarray | float = field(default=0.0, compare=False)

    @property
    def shapes(self) -> list[tuple[int, int]]:
        num_outputs = self.features if self.ahead else 1
        return [(self.features + self.units, 4 * self.units), (self.units, num_outputs)]

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        steps = self._steps(weights, inputs, _Tape.blank(1, inputs, self.units))
        return np.stack([step.answer for step in steps][-self.ahead :], axis=1)

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not self._layers(weights)[1][0].any():
            return self._first_gradient(weights, inputs, labels)
        outputs, *step_terms = self._backward(weights, inputs, labels)
        d_gates, gate_inputs, hidden, d_output = (
            term.reshape(-1, term.shape[2]) for term in step_terms
        )
        grads = [
            gate_inputs.T @ d_gates,
            d_gates.sum(0),
            hidden.T @ d_output,
            d_output.sum(0),
        ]
        return outputs, np.concatenate([grad.ravel() for grad in grads])

    def offset_gradients(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and each window's error gradient with respect to its ``offsets``."""
        outputs, d_gates_by_step, *_ = self._backward(weights, inputs, labels)
        return outputs, d_gates_by_step.sum(axis=0)

    def _first_gradient(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fast path for the initial all-zero output matrix, where no gradient reaches the gates."""
        (steps, _), gradient = self._recorded(weights, inputs), np.zeros_like(weights)
        outputs = np.stack([step.answer for step in steps[-labels.shape[1] :]], axis=1)
        loss_grads = list(
            (2 * (outputs - labels) / np.square(np.float32(self.strides))).swapaxes(
                0, 1
            )
        )
        d_prediction, terms, (_, slopes) = 0.0, [], self._unit_terms
        for t, step in reversed(list(enumerate(steps))):
            d_prediction = (
                d_prediction + loss_grads.pop() if loss_grads else d_prediction
            )
            terms.append((step.hidden, d_prediction * step.output_unit))
            d_prediction = (
                d_prediction * (1 + step.output * slopes)
                if t >= inputs.shape[1]
                else 0.0
            )
        hidden, d_output = map(np.vstack, zip(*terms, strict=True))
        d_matrix, d_bias = self._layers(gradient)[1]
        d_matrix[:], d_bias[:] = hidden.T @ d_output, d_output.sum(0)
        return outputs, gradient

    def _backward(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the outputs and per-step gate gradients, both layers' inputs and output gradients."""
        (gate_matrix, _), (output_matrix, _) = self._layers(weights)
        (steps, tape), strides = self._recorded(weights, inputs), np.float32(
            self.strides
        )
        first_label_step, (_, slopes) = len(steps) - labels.shape[1], self._unit_terms
        d_prediction = np.zeros_like(steps[0].answer)
        d_hidden = 0.0
        d_cell = 0.0
        d_gates_by_step, d_outputs = tape.gates[:-1], []
        for d_gates, (t, step) in zip(
            d_gates_by_step, reversed(list(enumerate(steps))), strict=True
        ):
            if t >= first_label_step:
                error = step.answer - labels[:, t - first_label_step]
                d_prediction = d_prediction + 2 * error / np.square(strides)
            input_gate, forget_gate, output_gate, candidate = step.gates
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = np.hsplit(
                d_gates, 4
            )
            d_outputs.append(d_prediction * step.output_unit)
            # With a single output, ``@`` would fall back to a slow loop.
            d_hidden = np.dot(d_outputs[-1], output_matrix.T) + d_hidden
            d_output_gate[:] = _product(d_hidden, step.hidden, 1 - output_gate)
            d_cell += _product(
                d_hidden, output_gate, _tanh_derivative(step.squashed_cell)
            )
            d_input_gate[:] = _product(d_cell, candidate, input_gate, 1 - input_gate)
            d_candidate[:] = _product(d_cell, input_gate, _tanh_derivative(candidate))
            d_forget_gate[:] = (
                _product(d_cell, step.cell_before, forget_gate, 1 - forget_gate)
                if t
                else 0
            )
            d_cell *= forget_gate
            if t >= inputs.shape[1]:
                d_input, d_hidden = np.hsplit(d_gates @ gate_matrix.T, [self.features])
                d_prediction = d_prediction * (1 + step.output * slopes) + d_input
            elif t > 0:
                d_hidden = d_gates @ gate_matrix[self.features :].T
                d_prediction = np.zeros_like(d_prediction)
        outputs = np.stack([step.answer for step in steps[first_label_step:]], axis=1)
        return (
            outputs,
            d_gates_by_step,
            tape.joined[:, :, :-1],
            tape.hidden,
            np.stack(d_outputs),
        )

    def _recorded(
        self, weights: np.ndarray, inputs: np.ndarray
    ) -> tuple[list[_LSTMStep], _Tape]:
        tape = _Tape.blank(self._years(inputs), inputs, self.units)
        return list(self._steps(weights, inputs, tape)), tape

    def _steps(
        self, weights: np.ndarray, inputs: np.ndarray, tape: _Tape
    ) -> Iterator[_LSTMStep]:
        _, (output_matrix, output_bias) = self._layers(weights)
        (matrices, biases), (bases, slopes) = self._by_gate(weights), self._unit_terms
        prediction, hidden, cell = None, 0.0, 0.0
        for t in range(self._years(inputs)):
            slot, prev_cell = -1 - t % len(tape.hidden), cell
            step_input = inputs[:, t] if t < inputs.shape[1] else prediction
            gate_inputs = tape.joined[slot]
            gates = tape.gates[slot].reshape(4, -1, self.units)
            gate_inputs[:, : self.features], gate_inputs[:, self.features : -1] = (
                step_input,
                hidden,
            )
            # Skip the hidden state on the first step, where it is all zeros.
            active_columns = slice(None) if t else [*range(self.features), -1]
            _activate_gates(
                gate_inputs[:, active_columns],
                matrices[:, active_columns],
                biases,
                gates,
            )
            input_gate, forget_gate, output_gate, candidate = gates
            cell = np.multiply(forget_gate, prev_cell, out=tape.cells[slot])
            cell += np.multiply(input_gate, candidate, out=tape.squashed_cells[slot])
            tanh_cell = np.tanh(cell, out=tape.squashed_cells[slot])
            hidden = np.multiply(output_gate, tanh_cell, out=tape.hidden[slot])
            current_values = step_input[:, : len(output_bias)]
            output = hidden @ output_matrix + output_bias
            output_scale = bases + slopes * current_values
            prediction = current_values + output * output_scale
            yield _LSTMStep(
                gates, prev_cell, tanh_cell, hidden, output, output_scale, prediction
            )

    def _by_gate(self, weights: np.ndarray) -> tuple[np.ndarray, Sequence]:
        """Split the weights by gate. The bias is each matrix's last row, unless it is per window."""
        (matrix, bias), _ = self._layers(weights)
        matrices = _split_gate_weights(
            weights[: matrix.size + bias.size].reshape(-1, bias.size)
        )
        if np.ndim(self.offsets) == 0 and not self.offsets:
            return matrices, 4 * [None]
        matrices[:, -1] = 0
        return matrices, _split_gate_weights(np.atleast_2d(bias + self.offsets))

    def _years(self, inputs: np.ndarray) -> int:
        return inputs.shape[1] + max(self.ahead - 1, 0)

    @property
    def _unit_terms(self) -> np.ndarray:
        return np.float32(self.sizing).T * np.float32(self.strides)


def _split_gate_weights(weights: np.ndarray) -> np.ndarray:
    """Return contiguous per-gate weights, halved for sigmoid gates, which use ``tanh(x / 2)``."""
    gate_weights = weights.reshape(len(weights), 4, -1).swapaxes(0, 1).copy()
    gate_weights[:3] *= 0.5
    return gate_weights


def _activate_gates(
    gate_inputs: np.ndarray, matrices: np.ndarray, biases: Sequence, gates: np.ndarray
):
    """Compute three sigmoid gates and a tanh in place, one at a time for CPU cache locality."""
    for gate_idx, (matrix, bias, gate) in enumerate(
        zip(matrices, biases, gates, strict=True)
    ):
        np.matmul(gate_inputs, matrix, out=gate)
        if bias is not None:
            gate += bias
        np.tanh(gate, out=gate)
        if gate_idx < 3:
            gate *= 0.5
            gate += 0.5


def _tanh_derivative(values: np.ndarray) -> np.ndarray:
    """Compute the derivative of tanh from its outputs, overwriting ``values`` in place."""
    return np.subtract(1, np.square(values, out=values), out=values)


def _product(first: np.ndarray, second: np.ndarray, *others: np.ndarray) -> np.ndarray:
    product = first * second
    for factor in others:
        product *= factor
    return product
