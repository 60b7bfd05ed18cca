"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window), so that one step of both directions for
a whole batch of windows is one matrix product and each gate is a contiguous slice.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def init_matrix(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": init_matrix(2, 3 * hidden_size, input_size),
        "recurrent": init_matrix(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_matrix(hidden_size, 2 * hidden_size),
        "query": init_matrix(1, hidden_size),
        "output": init_matrix(1, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over steps and windows."""
    return (left @ right.mT).sum(axis=0)


class ForwardPass:
    """The ``logits`` and cached activations for input of shape (step, feature, window)."""

    def __init__(self, weights: Weights, windows: np.ndarray, training: bool = False):
        self.weights = weights
        self.windows = windows
        self.gates = []
        num_steps, _, batch_size = windows.shape
        hidden_size = weights["recurrent"].shape[-1]
        self.states = np.zeros(
            (num_steps + 1, 2, hidden_size, batch_size), windows.dtype
        )
        for step, inputs in enumerate(_stack_directions(windows, windows)):
            state = self.states[step]
            input_proj = weights["input"] @ inputs + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            hidden_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * hidden_proj)
            self.states[step + 1] = candidate + update * (state - candidate)
            if training:
                self.gates.append((update, reset, hidden_proj, candidate))

        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        self.keys = np.tanh(weights["attention"] @ self.outputs)
        scores = weights["query"] @ self.keys
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = (self.attention * self.outputs).sum(axis=0)
        self.logits = (weights["output"] @ self.pooled)[0] + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the gradients of the weights and input windows."""
        weights = self.weights
        hidden_size = self.states.shape[2]
        grad_pooled = weights["output"].T * grad_logits
        grad_attention_centred = ((self.outputs - self.pooled) * grad_pooled).sum(
            axis=1, keepdims=True
        )
        grad_scores = self.attention * grad_attention_centred
        grad_keys = weights["query"].T * grad_scores * (1 - self.keys**2)
        grad_outputs = self.attention * grad_pooled + weights["attention"].T @ grad_keys
        grad_states = _stack_directions(
            grad_outputs[:, :hidden_size], grad_outputs[:, hidden_size:]
        )

        grad_input_proj = []
        grad_hidden_proj = []
        grad_next = 0
        for step in reversed(range(len(self.gates))):
            update, reset, hidden_proj, candidate = self.gates[step]
            grad_state = grad_states[step] + grad_next
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self.states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_next = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])
        grad_inputs = weights["input"].mT @ grad_input_proj
        grad_weights = {
            "input": _sum_outer_products(
                grad_input_proj, _stack_directions(self.windows, self.windows)
            ),
            "recurrent": _sum_outer_products(grad_hidden_proj, self.states[:-1]),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": _sum_outer_products(grad_keys, self.outputs),
            "query": _sum_outer_products(grad_scores, self.keys),
            "output": (self.pooled @ grad_logits)[None],
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-6)
            )
