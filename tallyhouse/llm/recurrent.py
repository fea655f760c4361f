"""Forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Inputs have shape (step, window, feature). Internal arrays have shape (step, direction, unit, window), so that both
directions advance in one operation and each gate is a contiguous block.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.training import Weights, random_weights, sigmoid


class ForwardCache(NamedTuple):
    """Activations cached by the forward pass for backpropagation."""

    inputs: np.ndarray
    present: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def initial_weights(rng: np.random.Generator, num_features: int, units: int) -> Weights:
    return {
        "input": random_weights(rng, 2, 3 * units, num_features),
        "recurrent": random_weights(rng, 2, 3 * units, units) / 2,
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "key": random_weights(rng, units, 2 * units),
        "query": random_weights(rng, units),
        "output": random_weights(rng, 2 * units),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the cached activations. ``mask`` (step, window) is false at padded positions."""
    units = weights["recurrent"].shape[-1]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, units, mask.shape[1]), inputs.dtype)
    states = np.empty((len(mask), 2 * units, mask.shape[1]), inputs.dtype)
    step_caches = []
    for step in range(len(mask)):
        input_proj = (
            weights["input"] @ inputs[step].swapaxes(1, 2) + weights["gate_bias"]
        )
        recurrent_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * units] + recurrent_proj[:, : 2 * units])
        update = gates[:, :units]
        reset = gates[:, units:]
        recurrent_candidate = recurrent_proj[:, 2 * units :]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * recurrent_candidate)
        step_caches.append((state, update, reset, recurrent_candidate, candidate))
        state = state + step_mask[step] * update * (candidate - state)
        states[step, :units], states[-1 - step, units:] = state

    keys = np.tanh(weights["key"] @ states)
    energy = np.where(mask, weights["query"] @ keys, -1e9)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tuw->uw", attention, states)
    return weights["output"] @ pooled + weights["bias"], ForwardCache(
        inputs, step_mask, step_caches, states, keys, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` through time and return the weight and input gradients."""
    units = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("uw,tuw->tw", d_pooled, cache.states)
    d_energy = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_keys = d_energy[:, None] * weights["query"][:, None] * (1 - cache.keys**2)
    d_states = cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys
    d_states = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

    d_input_proj = np.empty(
        (len(d_states), 2, 3 * units, len(d_logits)), d_states.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(len(d_states))):
        prev_state, update, reset, recurrent_candidate, candidate = cache.steps[step]
        d_state = d_state + d_states[step]
        d_state_gated = d_state * cache.present[step] * update
        d_candidate = d_state_gated * (1 - candidate**2)
        d_gates = [
            d_state_gated * (candidate - prev_state) * (1 - update),
            d_candidate * recurrent_candidate * reset * (1 - reset),
        ]
        d_input_proj[step] = np.concatenate([*d_gates, d_candidate], axis=1)
        d_recurrent_proj = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        d_recurrent += d_recurrent_proj @ prev_state.swapaxes(1, 2)
        d_state = (
            d_state
            - d_state_gated
            + weights["recurrent"].swapaxes(1, 2) @ d_recurrent_proj
        )

    gradients = {
        "input": (d_input_proj @ cache.inputs).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "key": (d_keys @ cache.states.swapaxes(1, 2)).sum(axis=0),
        "query": np.einsum("tw,tuw->u", d_energy, cache.keys),
        "output": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
