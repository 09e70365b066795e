"""Bidirectional recurrent layers in NumPy, with backpropagation through time.

Both directions are computed together along an axis of length two. Gates use ``(1 + tanh(a)) / 2``,
which equals ``sigmoid(2a)``, because NumPy's ``tanh`` is faster than ``exp`` and cannot overflow.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

from stationlake.llm.tokens import enumerate_groups, lengths_to_offsets

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize variance-preserving (LeCun normal) weights with a fan-in of ``shape[-2]``."""
    return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)


def minimize_with_adam(
    weights: Weights, grad_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place using Adam, gradient clipping and learning rate decay to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        grads = grad_fn()
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        step_size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in grads.items():
            grad = grad / max(1.0, grad_norm)
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def gru_forward(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Run the GRU forward pass and return hidden states as ``(time, direction, sequence, unit)``.

    :param input_weights: Each symbol's contribution to the reset gate, update gate and candidate
        state, with shape ``(3, symbol, unit)``.
    :param recurrent_weights: The corresponding hidden-state weights, with shape
        ``(3, direction, unit, unit)``.
    :param symbols: Symbol ids with shape ``(time, direction, sequence)``, with each direction in
        its own processing order.
    :param tape: If given, collects the activations needed by :func:`gru_backward`.
    """
    states = np.empty((*symbols.shape, input_weights.shape[-1]), input_weights.dtype)
    state = np.zeros_like(states[0])
    for t, step_symbols in enumerate(symbols):
        input_proj = input_weights.take(step_symbols, axis=1)
        recurrent_proj = state @ recurrent_weights
        gates, candidate = input_proj[:2], input_proj[2]
        gates += recurrent_proj[:2]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[0] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append((state, gates, candidate, recurrent_proj[2]))
        state = np.subtract(state, candidate, out=states[t])
        state *= gates[1]
        state += candidate
    return states


def gru_backward(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    tape: list,
    state_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden-state gradients to the GRU's input and recurrent weights."""
    input_proj_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    recurrent_weight_grad = np.zeros_like(recurrent_weights)
    carry_grad = np.zeros_like(state_grads[0])
    for t in reversed(range(len(tape))):
        prev_state, (reset, update), candidate, recurrent_proj = tape[t]
        state_grad = state_grads[t] + carry_grad
        input_proj_grad = input_proj_grads[:, t]
        input_proj_grad[2] = state_grad * (1 - update) * (1 - candidate * candidate)
        input_proj_grad[1] = (
            state_grad * (prev_state - candidate) * 2 * update * (1 - update)
        )
        input_proj_grad[0] = (
            input_proj_grad[2] * recurrent_proj * 2 * reset * (1 - reset)
        )
        recurrent_proj_grad = input_proj_grad.copy()
        recurrent_proj_grad[2] *= reset
        recurrent_weight_grad += prev_state.swapaxes(-1, -2) @ recurrent_proj_grad
        carry_grad = state_grad * update + (
            recurrent_proj_grad @ recurrent_weights.swapaxes(-1, -2)
        ).sum(axis=0)
    units = input_weights.shape[-1]
    flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
    input_weight_grads = [
        np.bincount(flat_indices, gate_grad.ravel(), input_weights[0].size)
        for gate_grad in input_proj_grads
    ]
    return (
        np.reshape(input_weight_grads, input_weights.shape).astype(input_weights.dtype),
        recurrent_weight_grad,
    )


class PackedSequences:
    """A time-major index for batching variable-length sequences without padding.

    The elements of all sequences are the rows of one array. Each entry of ``steps`` is a slice of
    ``rows[direction]``, ordered longest sequence first, so active sequences always form a prefix.
    """

    def __init__(self, lengths: np.ndarray):
        sequence_ids, timesteps = enumerate_groups(lengths)
        order = np.lexsort((sequence_ids, -lengths[sequence_ids], timesteps))
        reversed_rows = lengths_to_offsets(lengths)[sequence_ids + 1] - 1 - timesteps
        self.count = len(lengths)
        self.rows = np.stack([order, reversed_rows[order]])
        self.steps = [
            slice(*bounds)
            for bounds in itertools.pairwise(lengths_to_offsets(np.bincount(timesteps)))
        ]

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Reorder ``(direction, packed position, unit)`` to ``(direction, row, unit)``."""
        result = np.empty_like(values)
        result[[[0], [1]], self.rows] = values
        return result


def lstm_forward(
    weights: np.ndarray,
    inputs: np.ndarray,
    sequences: PackedSequences,
    tape: list | None = None,
) -> np.ndarray:
    """Run the LSTM forward pass and return hidden states as ``(direction, row, unit)``.

    :param weights: The concatenated input weights, recurrent weights and bias for the input, forget
        and output gates and the candidate, with shape ``(4, direction, input + unit + 1, unit)``.
    """
    units = weights.shape[-1]
    states = np.empty((2, len(inputs), units), weights.dtype)
    state = cell = np.zeros((2, sequences.count, units), weights.dtype)
    ones = np.ones((2, sequences.count, 1), weights.dtype)
    for step in sequences.steps:
        num_active = step.stop - step.start
        prev_cell = cell[:, :num_active]
        gate_inputs = [
            inputs[sequences.rows[:, step]],
            state[:, :num_active],
            ones[:, :num_active],
        ]
        gate_inputs = np.concatenate(gate_inputs, axis=-1)
        gates = np.tanh(gate_inputs @ weights)
        gates[:3] = 0.5 + 0.5 * gates[:3]
        cell = gates[1] * prev_cell + gates[0] * gates[3]
        cell_tanh = np.tanh(cell)
        state = states[:, step] = gates[2] * cell_tanh
        if tape is not None:
            tape.append((gate_inputs, gates, prev_cell, cell_tanh))
    return sequences.by_row(states)


def lstm_backward(
    weights: np.ndarray, sequences: PackedSequences, tape: list, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden-state gradients to the LSTM's weights and inputs."""
    input_size = weights.shape[-2] - weights.shape[-1] - 1
    state_grads = state_grads[[[0], [1]], sequences.rows]
    weight_grad = np.zeros_like(weights)
    input_grads = np.empty((*sequences.rows.shape, input_size), weights.dtype)
    state_carry_grad, cell_carry_grad = np.zeros(
        (2, 2, sequences.count, weights.shape[-1]), weights.dtype
    )
    for step, (gate_inputs, gates, prev_cell, cell_tanh) in zip(
        sequences.steps[::-1], tape[::-1]
    ):
        num_active = step.stop - step.start
        state_grad = state_grads[:, step] + state_carry_grad[:, :num_active]
        cell_grad = (
            state_grad * gates[2] * (1 - cell_tanh * cell_tanh)
            + cell_carry_grad[:, :num_active]
        )
        gate_grads = np.stack(
            [
                cell_grad * gates[3],
                cell_grad * prev_cell,
                state_grad * cell_tanh,
                cell_grad * gates[0],
            ]
        )
        gate_grads[:3] *= 2 * gates[:3] * (1 - gates[:3])
        gate_grads[3] *= 1 - gates[3] * gates[3]
        weight_grad += gate_inputs.swapaxes(-1, -2) @ gate_grads
        gate_input_grads = (gate_grads @ weights.swapaxes(-1, -2)).sum(axis=0)
        input_grads[:, step] = gate_input_grads[..., :input_size]
        state_carry_grad[:, :num_active] = gate_input_grads[..., input_size:-1]
        cell_carry_grad[:, :num_active] = cell_grad * gates[1]
    return weight_grad, sequences.by_row(input_grads).sum(axis=0)
