"""A NumPy GRU language model over token ids, with a class-factored softmax output.

A token's probability is P(class) * P(token | class), so the cost per step is roughly the square root of the
vocabulary size. Texts are batched into parallel streams and processed one window of time steps at a time. The
hidden state carries over between windows and is reset after each `END`. Gradients are truncated at window boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clickmill.llm.batches import counts_to_offsets, group_bounds, split_by_weight

END = 0
TOKEN = np.uint16

_MOST_LANES = 512
_SCORED_AT_ONCE = 32_768
_LEAST_UPDATES = 256
_MOST_GRADIENT_NORM = 1.0
_LOGITS_AT_ONCE = 1 << 16


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gate matrices are stacked in the order update, reset, candidate."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    class_output: np.ndarray
    class_bias: np.ndarray
    token_output: np.ndarray
    token_bias: np.ndarray


class Network(NamedTuple):
    """Network architecture: the hidden size and the boundaries of the token id ranges that form each class."""

    hidden: int
    class_bounds: np.ndarray

    def shapes(self) -> list[tuple[int, ...]]:
        dim = self.hidden
        n_classes = len(self.class_bounds) - 1
        n_tokens = int(self.class_bounds[-1])
        gate_shape = (3, dim, dim)
        return [
            (n_tokens, dim),
            gate_shape,
            gate_shape,
            (n_classes, dim),
            (n_classes,),
            (n_tokens, dim),
            (n_tokens,),
        ]

    def views(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, np.cumsum([np.prod(shape) for shape in self.shapes()])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes()))
        )

    def log_likelihoods(
        self, params: np.ndarray, tokens: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each text's natural log-likelihood. Texts are concatenated, `counts` tokens each, ending in `END`."""
        weights = self.views(params)
        offsets = counts_to_offsets(counts)
        stream_offsets = offsets[
            [
                group.start
                for group in split_by_weight(counts, len(tokens) // _MOST_LANES + 1)
            ]
            + [len(counts)]
        ]
        state = np.zeros((len(stream_offsets) - 1, self.hidden), params.dtype)
        log_probs = np.zeros(len(tokens))
        for positions, mask in _bptt_windows(stream_offsets):
            states = _forward(
                weights, tokens[positions - 1], state[: positions.shape[1]]
            )
            log_probs[positions[mask]] = self._output(
                weights, states[mask], tokens[positions[mask]]
            )[0]
            state = states[-1]
        return np.add.reduceat(log_probs, offsets[:-1])

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's loss, summed where `mask` is true, and the final hidden state."""
        gradient, tape = np.zeros_like(params), []
        weights = self.views(params)
        grads = self.views(gradient)
        states = _forward(weights, inputs, state, tape)
        state_grads = np.zeros_like(states)
        state_grads[mask] = self._output(weights, states[mask], targets[mask], grads)[1]
        _backward(weights, inputs, tape, state_grads, grads)
        return gradient, states[-1]

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return target log probabilities. If `grads` is given, accumulate into it and also return state gradients."""
        order = np.argsort(targets, kind="stable")
        states, targets = states.take(order, axis=0), targets[order].astype(np.int64)
        log_probs = np.zeros(len(targets), states.dtype)
        state_grads = np.zeros_like(states)

        def apply_softmax(
            layer: str, units: slice, rows: range, labels: np.ndarray
        ) -> None:
            matrix = getattr(weights, f"{layer}_output")[units]
            bias = getattr(weights, f"{layer}_bias")[units]
            batch_size = _LOGITS_AT_ONCE // len(bias) + 1
            for start in rows[::batch_size]:
                batch = slice(start, min(start + batch_size, rows.stop))
                label_idx = (labels[batch] - units.start) * (
                    batch.stop - start
                ) + np.arange(batch.stop - start)
                logits = matrix @ states[batch].T
                logits += bias[:, None]
                logits -= logits.max(axis=0)
                probs = np.exp(logits)
                normalizer = probs.sum(axis=0)
                log_probs[batch] += logits.take(label_idx) - np.log(normalizer)
                if grads:
                    probs /= normalizer
                    probs.ravel()[label_idx] -= 1
                    getattr(grads, f"{layer}_output")[units] += probs @ states[batch]
                    getattr(grads, f"{layer}_bias")[units] += probs.sum(axis=1)
                    state_grads[batch] += probs.T @ matrix

        offsets = np.searchsorted(targets, self.class_bounds)
        apply_softmax(
            "class",
            slice(0, None),
            range(len(targets)),
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        )
        for (low, high), (start, stop) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(offsets.tolist())
        ):
            if high - low > 1 and start < stop:
                apply_softmax("token", slice(low, high), range(start, stop), targets)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            state_grads.take(inverse_order, axis=0) if grads else state_grads
        )


class Trainer:
    """Trains a copy of the weights using Adam and truncated backpropagation through time (BPTT)."""

    def __init__(self, network: Network, params: np.ndarray, window: int, rate: float):
        self.vector = params.copy()
        self._network = network
        self._window = window
        self._rate = rate
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over the concatenated texts, with linear learning rate decay."""
        n_streams = int(
            np.clip(len(tokens) // (self._window * _LEAST_UPDATES), 1, _MOST_LANES)
        )
        stream_offsets = np.arange(n_streams + 1) * len(tokens) // n_streams
        state = np.zeros((n_streams, self._network.hidden), self.vector.dtype)
        n_processed = 0
        for positions, mask in _bptt_windows(stream_offsets, self._window):
            state = state[: positions.shape[1]]
            gradient, state = self._network.gradient(
                self.vector, tokens[positions - 1], tokens[positions], mask, state
            )
            self._update(
                gradient,
                n_streams * self._window,
                self._rate * (1 - 0.9 * n_processed / len(tokens)),
            )
            n_processed += positions.size

    def _update(self, gradient: np.ndarray, n_tokens: int, rate: float) -> None:
        gradient /= max(n_tokens, float(np.linalg.norm(gradient)) / _MOST_GRADIENT_NORM)
        # Keep the moment estimates of absent tokens from decaying into subnormal floats, which are very slow.
        gradient += 1e-15
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        self.vector -= step_size * self._mean / (np.sqrt(self._square) + 0.1 / n_tokens)


def init_unigram_network(
    counts: np.ndarray, hidden: int, n_classes: int
) -> tuple[Network, np.ndarray]:
    """Create a network and initial weights that predict the unigram distribution of the positive token `counts`.

    Classes are balanced by the sum of square-rooted counts, which keeps the expected class size per token small.
    """
    sqrt_counts = np.sqrt(counts)
    network = Network(
        hidden,
        group_bounds(
            (np.cumsum(sqrt_counts) - sqrt_counts) * n_classes // sqrt_counts.sum()
        ),
    )
    params = np.zeros(sum(np.prod(shape) for shape in network.shapes()), np.float32)
    weights = network.views(params)
    rng = np.random.default_rng(0)
    weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
    for gates in (weights.input_gates, weights.state_gates):
        gates[:] = rng.normal(0, hidden**-0.5, gates.shape)
    weights.token_bias[:] = np.log(counts)
    weights.class_bias[:] = np.log(np.add.reduceat(counts, network.class_bounds[:-1]))
    return network, params


def _bptt_windows(
    stream_offsets: np.ndarray, n_steps: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's token positions and non-padding mask, both shaped (step, stream).

    Streams are sorted longest first, so finished streams are dropped from the end of the batch.
    """
    order = np.argsort(-np.diff(stream_offsets), kind="stable")
    starts = stream_offsets[order]
    lengths = np.diff(stream_offsets)[order]
    steps_done = 0
    while n_active := np.count_nonzero(lengths > steps_done):
        steps = np.arange(
            steps_done,
            min(steps_done + (n_steps or _SCORED_AT_ONCE // n_active), lengths[0]),
        )[:, None]
        mask = steps < lengths[:n_active]
        yield (starts[:n_active] + steps) * mask, mask
        steps_done += len(steps)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _forward(
    weights: Weights, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
) -> np.ndarray:
    states = np.empty((*inputs.shape, state.shape[1]), state.dtype)
    is_text_start = inputs == END
    with np.errstate(over="ignore"):
        for step, needs_reset in enumerate(is_text_start.any(axis=1).tolist()):
            if needs_reset:
                state = state.copy()
                state[is_text_start[step]] = 0
            embedded = weights.embedding.take(inputs[step], axis=0)
            input_proj, state_proj = (
                embedded @ weights.input_gates,
                state @ weights.state_gates,
            )
            gates = _sigmoid(input_proj[:2] + state_proj[:2])
            candidate = np.tanh(input_proj[2] + gates[1] * state_proj[2])
            if tape is not None:
                tape.append((embedded, state, gates, state_proj[2], candidate))
            state = np.add(candidate, gates[0] * (state - candidate), out=states[step])
    return states


def _backward(
    weights: Weights,
    inputs: np.ndarray,
    tape: list,
    state_grads: np.ndarray,
    grads: Weights,
) -> None:
    input_gates, state_gates = (
        np.swapaxes(gates, 1, 2).copy()
        for gates in (weights.input_gates, weights.state_gates)
    )
    embedded_grads = np.empty_like(state_grads)
    recurrent_grad = 0
    gate_grads = np.empty((3, *state_grads.shape[1:]), state_grads.dtype)
    for step, (embedded, state, gates, state_proj, candidate) in reversed(
        list(enumerate(tape))
    ):
        grad = state_grads[step] + recurrent_grad
        recurrent_grad = grad * gates[0]
        np.multiply(grad - recurrent_grad, 1 - candidate * candidate, out=gate_grads[2])
        np.multiply(grad, state - candidate, out=gate_grads[0])
        np.multiply(gate_grads[2], state_proj, out=gate_grads[1])
        gate_grads[:2] *= gates * (1 - gates)
        grads.input_gates[:] += embedded.T @ gate_grads
        embedded_grads[step] = (gate_grads @ input_gates).sum(axis=0)
        gate_grads[2] *= gates[1]
        grads.state_gates[:] += state.T @ gate_grads
        recurrent_grad += (gate_grads @ state_gates).sum(axis=0)
        recurrent_grad[inputs[step] == END] = 0
    order = np.argsort(inputs, axis=None, kind="stable")
    starts = group_bounds(inputs.take(order))[:-1]
    grads_by_token = embedded_grads.reshape(inputs.size, -1).take(order, axis=0)
    grads.embedding[inputs.take(order[starts])] = np.add.reduceat(
        grads_by_token, starts
    )
