"""A NumPy implementation of a bidirectional GRU with attention pooling (Cho et al., 2014; Yang et al., 2016).

Inputs have shape (steps, features, windows), so each time step is one small matrix multiplication across all windows.
Both directions are computed together, stacked along an axis of length two.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardTrace(NamedTuple):
    """Forward pass output: one logit per window, plus the activations cached for the backward pass."""

    logits: np.ndarray
    pooled: np.ndarray
    attention: np.ndarray
    outputs: np.ndarray
    steps: list[tuple]


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. Gate matrix rows are ordered update, reset, candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    biases = {"bias": np.zeros((2, 3 * n_hidden, 1)), "offset": np.zeros(1)}
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> ForwardTrace:
    """Run the forward pass to score windows. ``attention_mask`` has shape (steps, windows) and is false for padding."""
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    steps = []
    outputs = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    for step in range(n_steps):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :]
            + gates[:, n_hidden:] * hidden_proj[:, 2 * n_hidden :]
        )
        if training:
            steps.append(
                (step_inputs, state, gates, candidate, hidden_proj[:, 2 * n_hidden :])
            )
        state = candidate + gates[:, :n_hidden] * (state - candidate)
        outputs[step, :n_hidden], outputs[-1 - step, n_hidden:] = state
    scores = np.where(attention_mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    return ForwardTrace(
        weights["output"] @ pooled + weights["offset"],
        pooled,
        attention,
        outputs,
        steps,
    )


def backward(
    weights: Weights, trace: ForwardTrace, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute weight and input gradients using backpropagation through time."""
    n_hidden = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = trace.attention * np.einsum(
        "sfw,fw->sw", trace.outputs - trace.pooled, d_pooled
    )
    d_outputs = (
        trace.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )

    d_state, d_input_proj, d_hidden_proj = 0, [], []
    for step, (_, prev_state, gates, candidate, candidate_hidden_proj) in reversed(
        list(enumerate(trace.steps))
    ):
        d_state = d_state + np.stack(
            [d_outputs[step, :n_hidden], d_outputs[-1 - step, n_hidden:]]
        )
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates = (
            np.concatenate(
                [
                    d_state * (prev_state - candidate),
                    d_candidate * candidate_hidden_proj,
                ],
                axis=1,
            )
            * gates
            * (1 - gates)
        )
        d_input_proj.append(np.concatenate([d_gates, d_candidate], axis=1))
        d_hidden_proj.append(np.concatenate([d_gates, d_candidate * reset], axis=1))
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[-1]

    d_input_proj = np.array(d_input_proj[::-1])
    d_hidden_proj = np.array(d_hidden_proj[::-1])
    step_inputs, prev_state = (
        np.array([step[index] for step in trace.steps]) for index in (0, 1)
    )
    gradients = {
        "input": (d_input_proj @ step_inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_state.mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,sfw->f", d_scores, trace.outputs),
        "output": trace.pooled @ d_logits,
        "offset": d_logits.sum(keepdims=True),
    }
    d_step_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_step_inputs[:, 0] + d_step_inputs[::-1, 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.n_steps = weights, 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
