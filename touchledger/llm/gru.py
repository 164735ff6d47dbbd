"""A small gated recurrent unit (GRU) network (Cho et al., 2014) for next-token prediction.

The output is factored as P(class) * P(token | class), so a prediction reads a few dozen weight
rows instead of the whole vocabulary (Goodman, 2001). Texts are batched into parallel sequences
(*lanes*), and training uses truncated backpropagation through time: the hidden state carries over
between windows, but gradients do not.

Token sequences are concatenated documents, each terminated by ``END_TOKEN_ID``, which resets the
hidden state.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from touchledger.llm.adam import Adam
from touchledger.llm.arrays import parent_indices, concat_ranges, segment_sums

END_TOKEN_ID = 0

_PAD_TOKEN_ID = -1
_MAX_LANES = 512
# Short sequences use fewer lanes, so that training still makes roughly this many updates.
_MIN_UPDATES = 48
_SCORE_BATCH_SIZE = 1 << 14
_MAX_GRADIENT_NORM = 1.0
_SAFE_EXPONENT = 70


class _Weights(NamedTuple):
    """Views into one flat parameter vector. Gate rows are ordered: update, reset, candidate.

    ``input``, ``classes`` and ``tokens`` store their biases in the last column.
    """

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations of one window, cached for backpropagation and indexed by step, feature, lane."""

    embedded: np.ndarray
    continues: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Gru:
    """A GRU architecture. Each output class holds the tokens between adjacent ``class_bounds``."""

    class_bounds: np.ndarray
    width: int

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return initial weights that approximate the unigram distribution given by ``counts``."""
        size = sum(map(math.prod, self._shapes()))
        params = np.random.default_rng(0).normal(size=size).astype(np.float32)
        weights = self._views(params)
        for matrix in (weights.input, weights.recurrent):
            matrix *= 0.5 / math.sqrt(self.width)
        for matrix in (weights.classes, weights.tokens):
            matrix *= 0.01
        # Spread the update gate biases for memory timescales from a few tokens to a few dozen.
        weights.input[:, -1] = 0
        weights.input[: self.width, -1] = np.linspace(-1, 3, self.width)
        class_counts = segment_sums(counts, self.class_bounds)
        weights.classes[:, -1] = np.log(class_counts / counts.sum())
        weights.tokens[:, -1] = np.log(
            counts / class_counts[parent_indices(self.class_bounds)]
        )
        return params

    def train(
        self, params: np.ndarray, tokens: np.ndarray, window: int, optimizer: Adam
    ) -> None:
        """Train for one pass over ``tokens``, updating ``params`` in place."""
        num_lanes = int(np.clip(len(tokens) // (window * _MIN_UPDATES), 1, _MAX_LANES))
        padding = -len(tokens) % num_lanes
        targets = np.pad(tokens, (0, padding), constant_values=_PAD_TOKEN_ID).reshape(
            num_lanes, -1
        )
        inputs = np.pad(
            tokens[:-1], (1, padding), constant_values=END_TOKEN_ID
        ).reshape(num_lanes, -1)
        state = np.zeros((self.width, num_lanes), params.dtype)
        for start in range(0, targets.shape[1], window):
            steps = slice(start, start + window)
            _, gradient, state = self.gradient(
                params, inputs[:, steps].T, targets[:, steps].T, state
            )
            gradient /= max(
                num_lanes * window, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM
            )
            optimizer.step(params, gradient)

    def log_likelihoods(
        self, params: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each document, without truncating its context."""
        weights = self._views(params)
        lengths = np.diff(bounds)
        lane, offset = _assign_lanes(lengths)
        shape = int(lane.max()) + 1, int((offset + lengths).max())
        flat_indices = concat_ranges(lane * shape[1] + offset, lengths)
        targets = np.full(shape, _PAD_TOKEN_ID, tokens.dtype)
        targets.ravel()[flat_indices] = tokens
        inputs = np.pad(
            np.maximum(targets[:, :-1], END_TOKEN_ID),
            ((0, 0), (1, 0)),
            constant_values=END_TOKEN_ID,
        )

        log_probs = np.zeros(shape, params.dtype)
        state = np.zeros((self.width, shape[0]), params.dtype)
        window = max(1, _SCORE_BATCH_SIZE // shape[0])
        for start in range(0, shape[1], window):
            steps = slice(start, start + window)
            states = self._forward(weights, inputs[:, steps].T, state).states
            log_probs[:, steps] = self._predict(weights, states, targets[:, steps].T)[
                0
            ].T
            state = states[-1]
        return segment_sums(log_probs.ravel()[flat_indices], bounds)

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final state for one (step, lane) window."""
        gradient = np.zeros_like(params)
        weights = self._views(params)
        grads = self._views(gradient)
        cache = self._forward(weights, inputs, state)
        log_probs, d_states = self._predict(weights, cache.states, targets, grads)
        self._backward(weights, cache, d_states, inputs, grads)
        return -float(log_probs.sum()), gradient, cache.states[-1]

    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = int(self.class_bounds[-1])
        num_classes = len(self.class_bounds) - 1
        width = self.width
        cell_shapes = [(vocab_size, width), (3 * width, width + 1), (3 * width, width)]
        return [*cell_shapes, (num_classes, width + 1), (vocab_size, width + 1)]

    def _views(self, flat: np.ndarray) -> _Weights:
        views, start = [], 0
        for rows, columns in self._shapes():
            views.append(flat[start : start + rows * columns].reshape(rows, columns))
            start += rows * columns
        return _Weights(*views)

    def _forward(
        self, weights: _Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        width = self.width
        embedding = np.insert(weights.embedding, width, 1, axis=1)
        embedded = embedding.take(inputs, axis=0).transpose(0, 2, 1)
        state_mask = np.ascontiguousarray(inputs != END_TOKEN_ID, state.dtype)
        # The update and reset gates are sigmoids, computed as (1 + tanh(x / 2)) / 2.
        scale = np.repeat(np.array([0.5, 0.5, 1], state.dtype), width)[:, None]
        gates = (weights.input * scale) @ embedded
        recurrent_weights = weights.recurrent * scale
        prev_states, gated_recurrent, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, step_gates in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            recurrent = recurrent_weights @ state
            sigmoid_gates = step_gates[: 2 * width]
            candidate = step_gates[2 * width :]
            sigmoid_gates += recurrent[: 2 * width]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(
                sigmoid_gates[width:], recurrent[2 * width :], out=gated_recurrent[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoid_gates[:width] * (state - candidate), out=states[step]
            )
        return _ForwardCache(
            embedded, state_mask, prev_states, gated_recurrent, gates, states
        )

    def _backward(
        self,
        weights: _Weights,
        cache: _ForwardCache,
        d_states: np.ndarray,
        inputs: np.ndarray,
        grads: _Weights,
    ) -> None:
        """Accumulate into ``grads``. ``d_x`` is the gradient of the loss with respect to ``x``."""
        width = self.width
        d_gates = np.empty_like(cache.gates[0])
        d_update, d_reset, d_candidate = d_gates.reshape(3, width, -1)
        d_embedded = np.empty((width, *inputs.shape), d_gates.dtype)
        d_carry = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, width, -1)
            d_state = d_states[step] + d_carry
            d_prev_direct = d_state * update
            d_candidate_out = d_state - d_prev_direct
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_candidate_out * update, cache.before[step] - candidate, out=d_update
            )
            d_recurrent = d_candidate * reset
            np.multiply(d_candidate - d_recurrent, cache.recalled[step], out=d_reset)
            grads.input[:] += d_gates @ cache.embedded[step].T
            d_embedded[:, step] = weights.input[:, :-1].T @ d_gates
            # The previous state affects the candidate only through the reset gate.
            d_candidate[:] = d_recurrent
            grads.recurrent[:] += d_gates @ cache.before[step].T
            d_carry = (d_prev_direct + weights.recurrent.T @ d_gates) * cache.continues[
                step
            ]

        tokens = inputs.astype(np.intp).ravel()
        for feature, d_feature in enumerate(d_embedded.reshape(width, -1)):
            grads.embedding[:, feature] = np.bincount(
                tokens, d_feature, len(grads.embedding)
            )

    def _predict(
        self,
        weights: _Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: _Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, if ``grads`` is given, hidden state gradients."""
        labels = targets.ravel()
        order = labels.argsort(kind="stable")[
            np.count_nonzero(labels == _PAD_TOKEN_ID) :
        ]
        labels = labels[order].astype(np.intp)
        hidden = np.ones((*targets.shape, self.width + 1), states.dtype)
        hidden[..., :-1] = states.transpose(0, 2, 1)
        hidden = hidden.reshape(targets.size, -1).take(order, axis=0)
        # States lie in [-1, 1], so the weights alone determine whether exp(logit) could overflow.
        layers = weights.classes, weights.tokens
        may_overflow = (
            max(np.abs(layer).sum(axis=1).max() for layer in layers) > _SAFE_EXPONENT
        )

        classes = parent_indices(self.class_bounds)[labels]
        log_probs, d_hidden = _softmax(
            weights.classes, hidden, classes, grads and grads.classes, may_overflow
        )
        row_bounds = labels.searchsorted(self.class_bounds).tolist()
        token_bounds = self.class_bounds.tolist()
        for class_id in range(len(token_bounds) - 1):
            class_rows = slice(*row_bounds[class_id : class_id + 2])
            class_tokens = slice(*token_bounds[class_id : class_id + 2])
            if (
                class_rows.stop > class_rows.start
                and class_tokens.stop > class_tokens.start + 1
            ):
                local_labels = labels[class_rows] - class_tokens.start
                token_grads = grads and grads.tokens[class_tokens]
                token_log_probs, d_class_rows = _softmax(
                    weights.tokens[class_tokens],
                    hidden[class_rows],
                    local_labels,
                    token_grads,
                    may_overflow,
                )
                log_probs[class_rows] += token_log_probs
                if grads is not None:
                    d_hidden[class_rows] += d_class_rows

        inverse_order = np.full(targets.size, len(order))
        inverse_order[order] = np.arange(len(order))
        log_probs = np.append(log_probs, log_probs.dtype.type(0))[
            inverse_order
        ].reshape(targets.shape)
        if grads is None:
            return log_probs, None
        d_states = np.concatenate(
            [d_hidden, np.zeros((1, self.width), d_hidden.dtype)]
        ).take(inverse_order, 0)
        return (
            log_probs,
            d_states.reshape(*targets.shape, self.width).transpose(0, 2, 1).copy(),
        )


def _softmax(
    weights: np.ndarray,
    hidden: np.ndarray,
    labels: np.ndarray,
    grads: np.ndarray | None,
    may_overflow: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return label log probabilities and, if ``grads`` is given, hidden state gradients."""
    scores = weights @ hidden.T
    if may_overflow:
        scores -= scores.max(axis=0)
    flat_scores = scores.ravel()
    label_indices = labels * len(hidden) + np.arange(len(hidden))
    label_logits = flat_scores[label_indices]
    sum_exp = np.add.reduce(np.exp(scores, out=scores))
    log_probs = label_logits - np.log(sum_exp)
    if grads is None:
        return log_probs, None
    scores *= 1 / sum_exp
    flat_scores[label_indices] -= 1
    np.matmul(scores, hidden, out=grads)
    return log_probs, scores.T @ weights[:, :-1]


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign each document a lane and an offset, keeping lane lengths roughly balanced."""
    num_lanes = int(np.clip(lengths.sum() // lengths.max(), 1, _MAX_LANES))
    lane_heap = [(0, lane) for lane in range(num_lanes)]
    lanes, offsets = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable").tolist():
        offsets[doc_index], lanes[doc_index] = offset, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (offset + int(lengths[doc_index]), lane))
    return lanes, offsets
