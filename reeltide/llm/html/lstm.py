"""A bidirectional LSTM that predicts log odds for each item in a sequence, trained by backpropagation through time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reeltide.llm.batches import lengths_to_offsets
from reeltide.llm.logistic import sigmoid


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each time step, the forward and backward row indices of the sequences that are still active.

    Sequences are sorted by descending length, so the active ones always form a prefix and no padding is needed.
    """
    order = np.argsort(-lengths, kind="stable")
    first_rows = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    last_rows = first_rows + lengths - 1
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [
        np.stack([first_rows[:count] + step, last_rows[:count] - step])
        for step, count in enumerate(active_counts)
    ]


class BiLstm(NamedTuple):
    """Model weights. The first axis is the direction, and the four gates are concatenated along the last axis."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_units: int, rng: np.random.Generator) -> BiLstm:
        """Initialise with small random weights and a positive forget-gate bias, which favours retaining cell state."""
        shapes = [
            (n_inputs, 4 * n_units),
            (n_units, 4 * n_units),
            (1, 4 * n_units),
            (n_units, 1),
            (1, 1),
        ]
        network = cls(
            *(rng.normal(0, 0.05, (2, *shape)).astype(np.float32) for shape in shapes)
        )
        network.gate_bias[..., n_units : 2 * n_units] += 1
        return network

    def log_odds(
        self, inputs: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass on concatenated sequences. ``cache`` collects activations for the backward pass."""
        n_units = self.readout.shape[1]
        hidden = cell = np.zeros((2, len(lengths), n_units), inputs.dtype)
        outputs = np.zeros((2, len(inputs)), inputs.dtype)
        for rows in _timestep_indices(lengths):
            prev_hidden = hidden[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            gates = sigmoid(
                inputs[rows] @ self.from_input
                + prev_hidden @ self.from_state
                + self.gate_bias
            )
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, -1, 4, n_units
            ).transpose(2, 0, 1, 3)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            hidden = output_gate * np.tanh(cell)
            outputs[[[0], [1]], rows] = (hidden @ self.readout + self.readout_bias)[
                ..., 0
            ]
            if cache is not None:
                cache.append(
                    (rows, prev_hidden, prev_cell, gates, np.tanh(cell), hidden)
                )
        return outputs.sum(axis=0)

    def gradient(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean cross-entropy. Items labelled NaN provide context but add no loss."""
        cache: list = []
        errors = np.nan_to_num(
            sigmoid(self.log_odds(inputs, lengths, cache)) - labels
        ) / len(labels)
        n_units = self.readout.shape[1]
        grads = BiLstm(*map(np.zeros_like, self))
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), n_units), inputs.dtype
        )
        for rows, prev_hidden, prev_cell, gates, tanh_cell, hidden in reversed(cache):
            n_active = rows.shape[1]
            d_output = errors[rows][..., None]
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, -1, 4, n_units
            ).transpose(2, 0, 1, 3)
            d_hidden = d_hidden_next[:, :n_active] + d_output * self.readout.mT
            d_cell = d_cell_next[:, :n_active] + d_hidden * output_gate * (
                1 - tanh_cell**2
            )
            d_gates = [
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_hidden * tanh_cell,
                2 * d_cell * input_gate,
            ]
            d_preact = np.concatenate(d_gates, axis=-1) * gates * (1 - gates)
            d_hidden_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_preact @ self.from_state.mT,
                d_cell * forget_gate,
            )
            grads.from_input[:] += inputs[rows].mT @ d_preact
            grads.from_state[:] += prev_hidden.mT @ d_preact
            grads.gate_bias[:] += d_preact.sum(axis=1, keepdims=True)
            grads.readout[:] += hidden.mT @ d_output
            grads.readout_bias[:] += d_output.sum(axis=1, keepdims=True)
        return grads


def train_lstm(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    n_units: int = 16,
    n_steps: int = 400,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    max_length: int = 40,
) -> BiLstm:
    """Train with Adam and a learning rate that decays linearly to 0. Training is deterministic.

    Sequences longer than ``max_length`` are cropped to a new random window at each step.
    """
    rng = np.random.default_rng(0)
    network = BiLstm.random(sequences[0].shape[1], n_units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.choice(len(sequences), batch_size)
        lengths = np.array([len(labels[index]) for index in batch])
        windows = list(
            zip(
                batch,
                rng.integers(np.maximum(lengths - max_length, 0) + 1),
                strict=True,
            )
        )
        inputs, targets = (
            np.concatenate(
                [arrays[index][start : start + max_length] for index, start in windows],
                dtype=np.float32,
            )
            for arrays in (sequences, labels)
        )
        grads = network.gradient(inputs, np.minimum(lengths, max_length), targets)
        step_size = (
            learning_rate
            * (1 - step / (n_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
