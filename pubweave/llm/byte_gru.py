"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are the columns of a ``(time, batch)`` matrix, so each step is a few dense operations.
The activation is softsign, ``x / (1 + |x|)``, which is much cheaper than tanh.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from pubweave.llm.descent import optimise_with_adam

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. The first axis is the direction; gates are ordered update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise small random weights, biasing the update gate towards the previous state."""
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, 0] += 0.5
        # Saturate the update gate so that padding leaves the state unchanged and gets no gradient.
        inputs[:, 0, PADDING] = 1e20
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        readout = rng.normal(0, 0.3, (2, n_labels, hidden_size))
        weights = inputs, recurrent, readout, np.zeros((n_labels, 1))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape ``(time, labels, batch)``, zeroed at padding."""
        return self._label(
            windows, [self._run(direction, windows) for direction in (0, 1)]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate mean per-byte cross-entropy through time, given one label per window."""
        runs = [list(self._run(direction, windows)) for direction in (0, 1)]
        valid_mask = windows != PADDING
        d_logits = self._label(windows, runs)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= max(int(valid_mask.sum()), 1)

        grads = ByteGru(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            steps = _StepCache(*map(np.stack, zip(*runs[direction])))
            grads.readout[direction] = (d_logits[order] @ steps.after).sum(axis=0)
            d_outputs = d_logits[order].transpose(0, 2, 1) @ self.readout[direction]
            d_inputs, d_hidden_proj = self._unroll(direction, steps, d_outputs)
            states = steps.before.transpose(0, 2, 1)[:, None]
            grads.recurrent[direction] = (states @ d_hidden_proj).sum(axis=0)
            hidden_size = d_inputs.shape[-1]
            flat_idx = (
                windows[order][..., None] * hidden_size + np.arange(hidden_size)
            ).ravel()
            for gate, grad in enumerate(grads.inputs[direction]):
                grad.flat = np.bincount(flat_idx, d_inputs[:, gate].ravel(), grad.size)
        return grads

    def train(
        self, sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train the weights in place on ``steps`` sampled batches of windows and labels."""
        optimise_with_adam(
            self, lambda: self.gradients(*sample_batch()), steps, rate=0.05
        )

    def _run(self, direction: int, windows: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for byte_ids in windows[_DIRECTIONS[direction]]:
            gates = inputs.take(byte_ids, axis=1)
            hidden_proj = state @ recurrent
            update_reset = gates[:2]
            update_reset += hidden_proj[:2]
            _softsign_in_place(update_reset)
            update_reset *= 0.5
            update_reset += 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[2]
            _softsign_in_place(candidate)
            next_state = state - candidate
            next_state *= update
            next_state += candidate
            yield _StepCache(state, gates, hidden_proj[2], next_state)
            state = next_state

    def _label(self, windows: np.ndarray, runs: list) -> np.ndarray:
        logits = np.empty(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        logits[:] = self.bias
        for readout, order, run in zip(self.readout, _DIRECTIONS, runs):
            for step_logits, step in zip(logits[order], run):
                step_logits += readout @ step.after.T
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= ((windows != PADDING) / logits.sum(axis=1))[:, None]
        return logits

    def _unroll(
        self, direction: int, steps: _StepCache, d_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradients for each gate's input and recurrent terms at every step."""
        update, reset, candidate = steps.gates.transpose(1, 0, 2, 3)
        d_candidate = (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = (steps.before - candidate) * 2 * np.minimum(update, 1 - update) ** 2
        d_reset = d_candidate * steps.recalled * 2 * np.minimum(reset, 1 - reset) ** 2
        d_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        recurrent_t = np.ascontiguousarray(self.recurrent[direction].transpose(0, 2, 1))
        d_next = np.zeros_like(d_outputs[0])
        for t in reversed(range(len(d_outputs))):
            d_state = d_next + d_outputs[t]
            d_inputs[t] *= d_state
            d_hidden_proj[t] *= d_state
            d_next = d_state * update[t] + (d_hidden_proj[t] @ recurrent_t).sum(axis=0)
        return d_inputs, d_hidden_proj


def _softsign_in_place(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator
