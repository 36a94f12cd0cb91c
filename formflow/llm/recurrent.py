"""A bidirectional gated recurrent network with attention pooling, and its gradients.

It reads many windows of equal length at once. The window is the last axis of every array, and both directions share
each operation, so that numpy always works on long contiguous rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# From the loss's gradient at the logits to its gradients at the weights and at the inputs.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def initial_weights(inputs: int, hidden: int, chance: np.random.Generator) -> Weights:
    """Rows of the first three are the reset gate, the update gate and the candidate, in this order."""

    def drawn(*shape: int) -> np.ndarray:
        return chance.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "from_input": drawn(2, 3 * hidden, inputs),
        "from_state": drawn(2, 3 * hidden, hidden),
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": drawn(2 * hidden),
        "output": drawn(2 * hidden),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def read_windows(
    weights: Weights, inputs: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """A logit for each window. ``inputs`` is step by feature by window; only ``present`` steps get attention."""
    steps, _, windows = inputs.shape
    hidden = weights["from_state"].shape[-1]
    both_ways = [np.stack([inputs[step], inputs[-1 - step]]) for step in range(steps)]
    states = np.zeros((steps + 1, 2, hidden, windows), inputs.dtype)
    trail = []
    for step, read in enumerate(both_ways):
        new, recalled = (
            weights["from_input"] @ read + weights["gate_bias"],
            weights["from_state"] @ states[step],
        )
        reset, update = np.split(
            sigmoid(new[:, :-hidden] + recalled[:, :-hidden]), 2, axis=1
        )
        candidate = np.tanh(new[:, -hidden:] + reset * recalled[:, -hidden:])
        states[step + 1] = candidate + update * (states[step] - candidate)
        trail.append((reset, update, candidate, recalled[:, -hidden:]))

    context = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    energy = np.where(present, weights["attention"] @ context, -np.inf)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    votes = weights["output"] @ context
    logits = (attention * votes).sum(axis=0)

    def backward(at_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        at_votes = at_logits * attention
        at_heads = {"output": at_votes, "attention": at_votes * (votes - logits)}
        gradients = {
            name: np.einsum("sw,shw->h", at_head, context)
            for name, at_head in at_heads.items()
        }
        gradients |= {
            name: np.zeros_like(weights[name])
            for name in ("from_input", "from_state", "gate_bias")
        }
        at_context = sum(
            weights[name][:, None] * at_head[:, None]
            for name, at_head in at_heads.items()
        )
        at_inputs = np.zeros(inputs.shape, inputs.dtype)
        at_state = 0
        for step, (reset, update, candidate, recalled) in reversed(
            list(enumerate(trail))
        ):
            at_state = at_state + np.stack(
                [at_context[step, :hidden], at_context[-1 - step, hidden:]]
            )
            at_candidate = at_state * (1 - update) * (1 - candidate**2)
            at_reset = at_candidate * recalled * reset * (1 - reset)
            at_update = at_state * (states[step] - candidate) * update * (1 - update)
            at_new = np.concatenate([at_reset, at_update, at_candidate], axis=1)
            at_recalled = np.concatenate(
                [at_reset, at_update, at_candidate * reset], axis=1
            )
            gradients["from_input"] += at_new @ both_ways[step].mT
            gradients["from_state"] += at_recalled @ states[step].mT
            gradients["gate_bias"] += at_new.sum(axis=2, keepdims=True)
            forwards, backwards = weights["from_input"].mT @ at_new
            at_inputs[step] += forwards
            at_inputs[-1 - step] += backwards
            at_state = at_state * update + weights["from_state"].mT @ at_recalled
        return gradients, at_inputs

    return logits, backward


class Adam:
    """Changes the weights in place (Kingma and Ba, 2015)."""

    def __init__(
        self,
        weights: Weights,
        memory: tuple[float, float] = (0.9, 0.99),
        floor: float = 1e-4,
    ):
        self._weights = weights
        self._memory = memory
        self._floor = floor
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            for moment, kept, latest in zip(
                self._moments[name], self._memory, (gradient, gradient**2)
            ):
                moment += (1 - kept) / (1 - kept**self._steps) * (latest - moment)
            mean, square = self._moments[name]
            self._weights[name] -= rate * mean / (np.sqrt(square) + self._floor)
