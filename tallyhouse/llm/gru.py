"""A bidirectional gated recurrent unit (GRU) network that labels each byte of a window.

Windows are matrices of shape (position, window), padded with `PAD`. Each weight tensor has one
slice per direction. Recurrent weights also have one slice per gate: update, reset and candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_WINDOWS_PER_STEP = 64
_LEARNING_RATE = 0.03


class Network(NamedTuple):
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray


class _StepCache(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def init_network(n_labels: int, hidden: int, rng: np.random.Generator) -> Network:
    input_weights = rng.normal(0, 0.05, (2, 3, PAD + 1, hidden))
    # Force the update gate to zero on padding, so it changes no state and gets no gradient.
    input_weights[:, 0, PAD] = -1e4
    recurrent_weights = rng.normal(0, 0.5 / np.sqrt(hidden), (2, 3, hidden, hidden))
    output_weights = rng.normal(0, 1 / np.sqrt(hidden), (2, n_labels, hidden))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (input_weights, recurrent_weights, output_weights)
        )
    )


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, position, window), with 0 at padded positions."""
    states = np.empty(
        (2, *windows.shape, network.recurrent.shape[-1]), network.inputs.dtype
    )
    for direction, order in enumerate(_DIRECTIONS):
        steps = _scan(network, direction, windows[order])
        for state_view, step in zip(states[direction, order], steps):
            state_view[:] = step.state
    return _softmax(network, states, windows)


def _scan(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_StepCache]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), input_weights.dtype
    )
    for symbols in windows:
        gates = input_weights.take(symbols, axis=1)
        hidden_proj = state @ recurrent_weights
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and cannot overflow.
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state + update * (candidate - state)
        yield _StepCache(state, gates, hidden_proj[2])


def _softmax(network: Network, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
    forward, backward = states.reshape(2, windows.size, -1)
    scores = network.outputs[0] @ forward.T + network.outputs[1] @ backward.T
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows.ravel() != PAD) / scores.sum(axis=0)
    return scores.reshape(-1, *windows.shape)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    caches = [
        list(_scan(network, direction, windows[order]))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.array(
        [[s.state for s in cache[order]] for cache, order in zip(caches, _DIRECTIONS)]
    )
    valid_mask = windows != PAD
    logit_grads = _softmax(network, states, windows)
    logit_grads[labels, :, np.arange(len(labels))] -= valid_mask.T
    logit_grads /= valid_mask.sum()
    direction_grads = (
        _backpropagate(
            network, direction, windows[order], caches[direction], logit_grads[:, order]
        )
        for direction, order in enumerate(_DIRECTIONS)
    )
    return Network(*map(np.stack, zip(*direction_grads)))


def _backpropagate(
    network: Network,
    direction: int,
    windows: np.ndarray,
    cache: list[_StepCache],
    logit_grads: np.ndarray,
) -> Network:
    states, gates, hidden_proj = map(np.array, zip(*cache))
    update, reset, candidate = gates.swapaxes(0, 1)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    # Derivatives of the state with respect to each gate's input and hidden-state projections.
    d_candidate = update * (1 - candidate**2)
    d_update = (candidate - prev_states) * 2 * update * (1 - update)
    d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
    d_input_proj = np.stack([d_update, d_reset, d_candidate])
    d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])

    state_grads = np.tensordot(logit_grads, network.outputs[direction], (0, 0))
    recurrent_transposed = network.recurrent[direction].swapaxes(1, 2).copy()
    for t in range(len(windows) - 1, 0, -1):
        grad = state_grads[t]
        state_grads[t - 1] += grad * (1 - update[t])
        state_grads[t - 1] += ((d_hidden_proj[:, t] * grad) @ recurrent_transposed).sum(
            axis=0
        )

    def flatten_positions(values: np.ndarray) -> np.ndarray:
        return values.reshape(*values.shape[:-3], windows.size, -1)

    one_hot = np.eye(PAD + 1, dtype=states.dtype)[windows.ravel()]
    return Network(
        inputs=one_hot.T @ flatten_positions(d_input_proj * state_grads),
        recurrent=flatten_positions(prev_states).T
        @ flatten_positions(d_hidden_proj * state_grads),
        outputs=logit_grads.reshape(len(logit_grads), -1) @ flatten_positions(states),
    )


def fit(
    windows: np.ndarray, labels: np.ndarray, *, hidden: int, steps: int, seed: int
) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
        grads = compute_gradients(
            network, windows[:, batch_indices], labels[batch_indices]
        )
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network
