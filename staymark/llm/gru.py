"""A bidirectional GRU network (Cho et al., 2014) with attention pooling.

Inputs have shape (time, batch, feature). Internally, both directions are computed together on
arrays of shape (time, direction, hidden, batch).
"""

from collections.abc import Callable

import numpy as np

from staymark.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, with the gate axis ordered as update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights["recurrent"] *= 0.3
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Run the forward pass and return one output per sequence and a backpropagation function."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)

    def compute_gates(step: int) -> tuple[np.ndarray, ...]:
        x_proj = (
            weights["input"] @ bidir_inputs[step].transpose(0, 2, 1) + weights["bias"]
        )
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        h_proj = h_proj[:, 2 * hidden_size :]
        return (
            update,
            reset,
            h_proj,
            np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_proj),
        )

    for step in range(seq_len):
        update, _, _, candidate = compute_gates(step)
        states[step + 1] = states[step] + update * (candidate - states[step])

    hidden = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = weights["attention"] @ hidden
    values = weights["output"] @ hidden
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_output: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_output
        d_scores = d_values * (values - pooled)
        d_hidden = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            [d_hidden[:, :hidden_size], d_hidden[::-1, hidden_size:]], axis=1
        )
        d_x_proj, d_h_proj = np.empty(
            (2, seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        d_state = 0
        for step in reversed(range(seq_len)):
            update, reset, h_proj, candidate = compute_gates(step)
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_state_via_gates = weights["recurrent"].transpose(0, 2, 1) @ d_h_proj[step]
            d_state = d_state * (1 - update) + d_state_via_gates
        d_bidir_inputs = d_x_proj.transpose(0, 1, 3, 2) @ weights["input"]
        gradients = {
            "input": (d_x_proj @ bidir_inputs).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].transpose(0, 1, 3, 2)).sum(axis=0),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tus,ts->u", hidden, d_scores),
            "output": np.einsum("tus,ts->u", hidden, d_values),
            "output_bias": d_output.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-4)
            )


class RowAdaGrad:
    """AdaGrad (Duchi et al., 2011) with a per-row learning rate. Updates ``table`` in place."""

    def __init__(self, table: np.ndarray, initial_accumulator: float):
        self._table = table
        self._squares = np.full((len(table), 1), initial_accumulator, table.dtype)

    def step(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a sparse update to the given row indices, which must be distinct."""
        self._squares[rows] += (gradients**2).sum(axis=1, keepdims=True)
        self._table[rows] -= learning_rate * gradients / np.sqrt(self._squares[rows])
