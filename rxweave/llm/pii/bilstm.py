"""Forward and backward passes of a bidirectional LSTM that scores tags for each symbol.

Arrays are laid out as (position, direction, feature, window), so that each time step is vectorized
over a whole batch of windows in both directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Step(NamedTuple):
    """The activations of one time step, saved for backpropagation."""

    inputs: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BiLstm(NamedTuple):
    """The network's weights, or their gradients.

    ``cell`` holds one matrix per direction, mapping a symbol's embedding, the hidden state and a
    bias term to the input, forget and output gates and the candidate state.
    """

    embedding: np.ndarray
    cell: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        vocab_size: int,
        embed_dim: int,
        hidden_dim: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        """Initialize random weights, with the forget gates biased to be mostly open."""
        cell = rng.normal(
            0,
            0.5 / np.sqrt(embed_dim + hidden_dim),
            (2, 4 * hidden_dim, embed_dim + hidden_dim + 1),
        )
        cell[:, hidden_dim : 2 * hidden_dim, -1] = 0.5
        weights = (
            rng.normal(0, 0.5, (vocab_size, embed_dim)),
            cell,
            rng.normal(0, 0.3, (2, num_tags, hidden_dim)),
        )
        return cls(
            *(array.astype(np.float32) for array in (*weights, np.zeros(num_tags)))
        )

    def run(self, symbols: np.ndarray) -> Iterator[Step]:
        """Run the LSTM over (position, window) symbols in both directions at once."""
        embed_dim = self.embedding.shape[1]
        hidden_dim = self.output.shape[2]
        batch_size = symbols.shape[1]
        hidden = cell = np.zeros((2, hidden_dim, batch_size), self.cell.dtype)
        for step_symbols in _stack_bidirectional(symbols):
            inputs = np.empty(
                (2, embed_dim + hidden_dim + 1, batch_size), self.cell.dtype
            )
            inputs[:, :embed_dim] = self.embedding.take(step_symbols, axis=0).transpose(
                0, 2, 1
            )
            inputs[:, embed_dim:-1], inputs[:, -1] = hidden, 1
            gates = (self.cell @ inputs).reshape(2, 4, hidden_dim, batch_size)
            # A sigmoid is a rescaled tanh, so one call computes all four activations.
            np.tanh(gates, out=gates)
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates.transpose(
                1, 0, 2, 3
            )
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            yield Step(inputs, gates, prev_cell, tanh_cell, hidden)

    def emissions(self, steps: Iterable[Step], shape: tuple[int, int]) -> np.ndarray:
        """Compute (position, tag, window) emission scores for symbols of the given shape."""
        scores = np.tile(self.bias[:, None], (shape[0], 1, shape[1]))
        for position, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            scores[position] += forward
            scores[-1 - position] += backward
        return scores

    def gradients(
        self, symbols: np.ndarray, steps: list[Step], d_scores: np.ndarray
    ) -> BiLstm:
        """Backpropagate the gradient of the emissions through time."""
        grads = BiLstm(*map(np.zeros_like, self))
        grads.bias[:] = d_scores.sum(axis=(0, 2))
        embed_dim = self.embedding.shape[1]
        batch_size = symbols.shape[1]
        d_embedded = []
        d_hidden = d_cell = 0
        for step, d_score in zip(reversed(steps), _stack_bidirectional(d_scores)[::-1]):
            input_gate, forget_gate, output_gate, candidate = step.gates.transpose(
                1, 0, 2, 3
            )
            grads.output[:] += d_score @ step.hidden.mT
            d_hidden = d_hidden + self.output.mT @ d_score
            d_cell = d_cell + d_hidden * output_gate * (1 - step.squashed_cell**2)
            d_gates = np.stack(
                [
                    d_cell * candidate,
                    d_cell * step.old_cell,
                    d_hidden * step.squashed_cell,
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=1,
            )
            d_gates[:, :3] *= 2 * step.gates[:, :3] * (1 - step.gates[:, :3])
            d_gates = d_gates.reshape(2, -1, batch_size)
            grads.cell[:] += d_gates @ step.inputs.mT
            d_inputs = self.cell.mT @ d_gates
            d_embedded.append(d_inputs[:, :embed_dim])
            d_hidden = d_inputs[:, embed_dim:-1]
            d_cell = d_cell * forget_gate
        flat_symbols = _stack_bidirectional(symbols).ravel()
        for dim, weights in enumerate(np.moveaxis(np.stack(d_embedded[::-1]), 2, 0)):
            grads.embedding[:, dim] = np.bincount(
                flat_symbols, weights.ravel(), len(self.embedding)
            )
        return grads


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
