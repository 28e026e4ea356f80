"""A bidirectional GRU that classifies each byte of a window.

The gates use hard sigmoid and the candidate state uses softsign, which are much cheaper than
sigmoid and tanh. Both directions are computed together, stacked along an axis of length two.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.learning import softmax

# Pads the last window of a text. This byte never occurs in UTF-8.
PADDING = 255


class _TimeStep(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteNetwork(NamedTuple):
    """GRU weights. Axis 0 of ``inputs`` and ``recurrent`` is update gate, reset gate, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (class, position, window), with padding set to zero."""
        states = np.stack(
            [step.state for step in self._steps(_get_input_indices(windows))], axis=1
        )
        return self._label(states) * (windows.T != PADDING)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Backpropagate the mean per-byte cross-entropy through time, with one label per window."""
        input_ids = _get_input_indices(windows)
        mask = windows.T != PADDING
        steps = list(self._steps(input_ids))
        states = np.stack([step.state for step in steps], axis=1)
        d_logits = self._label(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= mask / mask.sum()
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(0, 2, 3, 1)
        d_state_from_output = d_logits @ self.output[:, None]

        d_inputs = np.empty((len(steps), 3, *steps[0].state.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t, (prev_state, gates, hidden_proj, candidate, _) in reversed(
            list(enumerate(steps))
        ):
            d_state = d_state + d_state_from_output[:, t]
            d_preact = d_inputs[t]
            d_candidate = d_state * gates[0]
            d_preact[2] = d_candidate * (1 - np.abs(candidate)) ** 2
            d_preact[1] = d_preact[2] * hidden_proj
            d_preact[0] = d_state * (candidate - prev_state)
            d_preact[:2] *= (gates > 0) & (gates < 1)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[2] *= gates[1]
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = (
                d_state - d_candidate + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)
            )

        unique_ids, inverse = np.unique(input_ids, return_inverse=True)
        d_embedding = np.zeros_like(self.inputs)
        units = states.shape[-1]
        one_hot = np.eye(len(unique_ids), dtype=states.dtype)[inverse.ravel()]
        d_embedding[:, unique_ids] = one_hot.T @ d_inputs.swapaxes(0, 1).reshape(
            3, -1, units
        )
        d_output = d_logits.reshape(2, -1, len(self.bias)).mT @ states.reshape(
            2, -1, units
        )
        return ByteNetwork(
            d_embedding, d_recurrent, d_output, d_logits[0].sum(axis=(0, 1))
        )

    def _steps(self, input_ids: np.ndarray) -> Iterator[_TimeStep]:
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            gates.clip(0, 1, out=gates)
            candidate += gates[1] * hidden_proj[2]
            candidate /= np.abs(candidate) + 1
            prev_state, state = state, candidate - state
            state *= gates[0]
            state += prev_state
            yield _TimeStep(prev_state, gates, hidden_proj[2], candidate, state)

    def _label(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch, units = states.shape
        fwd, bwd = (self.output @ states.reshape(2, -1, units).mT).reshape(
            2, -1, seq_len, batch
        )
        return softmax(fwd + bwd[:, ::-1] + self.bias[:, None, None], axis=0)


def init_network(num_classes: int, units: int, rng: np.random.Generator) -> ByteNetwork:
    """Initialise a network with random weights and partly open gates."""
    inputs = rng.normal(
        [[[0.3]], [[0.5]], [[0]]], [[[0.1]], [[0.1]], [[0.5]]], (3, 512, units)
    )
    recurrent = rng.normal(0, 0.3 / units**0.5, (3, 2, units, units))
    params = (
        inputs,
        recurrent,
        rng.normal(0, 0.3, (2, num_classes, units)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in params))


def _get_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding table indices, arranged by (time step, direction, window)."""
    forward = np.ascontiguousarray(windows.T).astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)
