"""A bidirectional GRU that classifies every byte in a window (Cho et al., 2014).

Windows are the columns of an integer array, padded with ``PADDING``. Both directions are computed
in the same vectorised operations: weights are indexed by gate (reset, update, candidate) and
direction, and the backward direction reads each window in reverse.
"""

from dataclasses import dataclass

import numpy as np

PADDING = 256

_N_SYMBOLS = 257


@dataclass(frozen=True)
class ByteGru:
    """A byte-level GRU. ``inputs`` holds each byte's input projection per gate, including biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @staticmethod
    def untrained(n_hidden: int, n_labels: int, rng: np.random.Generator) -> "ByteGru":
        def randn(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        inputs = randn(0.3, 3, 2 * _N_SYMBOLS, n_hidden)
        # Saturate the update gate on padding, so padding preserves the state and gets no gradient.
        inputs[1, [PADDING, _N_SYMBOLS + PADDING]] = 1e4
        recurrent = randn(n_hidden**-0.5, 3, 2, n_hidden, n_hidden)
        return ByteGru(
            inputs, recurrent, randn(0.1, 2, n_labels, n_hidden), randn(0, n_labels, 1)
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return probabilities indexed by (position, label, window), with zeros at padding.

        If given, ``cache`` collects the per-step activations that ``gradients`` needs.
        """
        length, n_windows = windows.shape
        state = np.zeros((2, n_windows, self.inputs.shape[-1]), self.inputs.dtype)
        direction_logits = np.empty((length, 2, len(self.bias), n_windows), state.dtype)
        for symbols, step_logits in zip(
            _bidirectional_indices(windows), direction_logits
        ):
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            _sigmoid_in_place(gates[:2])
            reset, update, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + update * (state - candidate)
            np.matmul(self.outputs, state.swapaxes(1, 2), out=step_logits)
            if cache is not None:
                cache.append((prev_state, gates, hidden_proj[2], state))
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean per-position log loss through time. Each window has one label."""
        cache, valid_mask = [], windows != PADDING
        grad_logits = self.label(windows, cache)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= valid_mask.sum()

        grad_recurrent = np.zeros_like(self.recurrent)
        grad_outputs = np.zeros_like(self.outputs)
        grad_gates, grad_state = [], 0
        for (prev_state, gates, hidden_proj, state), grad_step_logits in zip(
            reversed(cache), np.stack([grad_logits[::-1], grad_logits], axis=1)
        ):
            reset, update, candidate = gates
            grad_outputs += grad_step_logits @ state
            grad_state = grad_state + grad_step_logits.swapaxes(1, 2) @ self.outputs
            grad_tanh_out = grad_state * (1 - update)
            grad_candidate = grad_tanh_out * (1 - candidate**2)
            grad_update = grad_tanh_out * update * (prev_state - candidate)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_gates.append(np.stack([grad_reset, grad_update, grad_candidate]))
            grad_proj = np.stack([grad_reset, grad_update, grad_candidate * reset])
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_proj
            grad_state = grad_state * update + (
                grad_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        grad_tokens = np.stack(grad_gates[::-1], axis=1).reshape(
            3, -1, self.inputs.shape[-1]
        )
        symbols = _bidirectional_indices(windows).ravel()
        unique_ids = np.flatnonzero(np.bincount(symbols))
        grad_inputs = np.zeros_like(self.inputs)
        grad_inputs[:, unique_ids] = (symbols == unique_ids[:, None]).astype(
            grad_tokens.dtype
        ) @ grad_tokens
        return [
            grad_inputs,
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        batches: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run one Adam step per row of window indices in ``batches``, with learning rate decay to 0."""
        moments = [
            np.zeros((2, *param.shape), param.dtype) for param in self.parameters()
        ]
        for step, batch in enumerate(batches, 1):
            step_size = learning_rate * min(1, 2 - 2 * (step - 1) / len(batches))
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            gradients = self.gradients(windows[:, batch], labels[batch])
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                self.parameters(), gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs``, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid function in place using tanh, which is fast and cannot overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
