"""A GRU language model with a class-factored softmax that runs within a single task.

Token ids are frequency ranks, and each class is a contiguous range of ranks. A token's probability
is P(class) * P(token | class), which costs about the square root of a full softmax. A batch of
sequences is processed in parallel, in short windows of time steps. The batch dimension is the last
array axis.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np

from seqfeed.llm.adam import Adam

# End-of-document token. As an input, it resets the hidden state for the next document.
END = 0

# Logits up to this magnitude can be exponentiated in float32 without overflow or underflow.
_SAFE_LOGIT = 60


class Window(NamedTuple):
    """A window of time steps for a batch.

    ``places`` holds the positions of ``targets``, and ``inputs`` holds the preceding tokens.
    """

    places: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class Gru(NamedTuple):
    """The model's weights, or their gradients.

    Gate rows are ordered update, reset, candidate. Both output layers store their biases in the
    last column.
    """

    embeddings: np.ndarray
    input_weights: np.ndarray
    recurrent_weights: np.ndarray
    gate_biases: np.ndarray
    class_weights: np.ndarray
    token_weights: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, width: int, seed: int) -> "Gru":
        """Initialize a model to the unigram distribution of ``counts``, which must be positive."""
        rng = np.random.default_rng(seed)
        bounds = class_bounds(len(counts))
        class_counts = np.add.reduceat(counts, bounds[:-1])

        def init_output_layer(priors: np.ndarray) -> np.ndarray:
            return np.column_stack([np.zeros((len(priors), width)), np.log(priors)])

        weights = cls(
            embeddings=rng.normal(0, 0.1, (len(counts), width)),
            input_weights=rng.normal(0, width**-0.5, (3 * width, width)),
            recurrent_weights=rng.normal(0, width**-0.5, (3 * width, width)),
            # Bias the update gate so that it initially retains most of the hidden state.
            gate_biases=np.repeat([2.0, 0.0, 0.0], width)[:, None],
            class_weights=init_output_layer(class_counts / counts.sum()),
            token_weights=init_output_layer(
                counts / np.repeat(class_counts, np.diff(bounds))
            ),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self])

    def with_flat(self, values: np.ndarray) -> "Gru":
        """Return a model of the same shape whose weights are views of ``values``."""
        parts = np.split(values, np.cumsum([array.size for array in self])[:-1])
        return Gru(*(part.reshape(array.shape) for part, array in zip(parts, self)))

    def learn(
        self, ids: np.ndarray, optimizer: Adam, rate: float, batch_size: int, steps: int
    ) -> None:
        """Train for one epoch on concatenated document ``ids`` with truncated backpropagation.

        The hidden state carries over between windows, but gradients stop at window boundaries.
        """
        state = self._blank(batch_size)
        for window in windows(
            ids, len(ids) * np.arange(batch_size + 1) // batch_size, steps
        ):
            grads, state = self.gradients(window, state)
            optimizer.step(grads, rate)

    def log_probabilities(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        batch_size: int = 512,
        steps: int = 64,
    ) -> np.ndarray:
        """Return each token's natural log probability given all prior tokens in its document."""
        split_points = len(ids) * np.arange(batch_size + 1) // batch_size
        state = self._blank(batch_size)
        log_probs = np.zeros(len(ids) + 1)
        for window in windows(
            ids, bounds[np.searchsorted(bounds, split_points)], steps
        ):
            _, states, _ = self._forward(window.inputs, state)
            state = states[-1]
            log_probs[window.places.ravel()] = self._predict(states, window)[0]
        return log_probs[:-1]

    def gradients(self, window: Window, state: np.ndarray) -> tuple["Gru", np.ndarray]:
        """Return the gradients of the window's mean loss, and the final hidden state."""
        grads = Gru(*map(np.zeros_like, self))
        embedded, states, caches = self._forward(window.inputs, state)
        _, d_states = self._predict(states, window, grads)
        n_steps, width, batch_size = states.shape

        d_gates = np.empty((n_steps, 3 * width, batch_size), states.dtype)
        d_next = np.zeros_like(states[0])
        for step in reversed(range(n_steps)):
            prev_state, gates, recurrent_candidate, candidate = caches[step]
            d_state = d_states[step] + d_next
            d_prev_direct = d_state * gates[:width]
            d_candidate = (d_state - d_prev_direct) * (1 - candidate * candidate)
            d_step_gates = d_gates[step]
            d_step_gates[:width] = d_state * (prev_state - candidate)
            d_step_gates[width:-width] = d_candidate * recurrent_candidate
            d_step_gates[:-width] *= gates * (1 - gates)
            # The reset gate scales the candidate's recurrent term, but not its input term.
            d_step_gates[-width:] = d_candidate * gates[width:]
            grads.recurrent_weights[:] += d_step_gates @ prev_state.T
            d_next = (d_prev_direct + self.recurrent_weights.T @ d_step_gates) * (
                window.inputs[step] != END
            )
            d_step_gates[-width:] = d_candidate

        grads.gate_biases[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        grads.input_weights[:] = (d_gates @ embedded).sum(axis=0)
        d_embedded = self.input_weights.T @ d_gates
        inputs = window.inputs.ravel()
        for dim in range(width):
            grads.embeddings[:, dim] = np.bincount(
                inputs, d_embedded[:, dim].ravel(), len(self.embeddings)
            )
        return grads, states[-1]

    def _blank(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.embeddings.shape[1], batch_size), self.embeddings.dtype)

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[_ForwardCache]]:
        width = len(state)
        state = state[:, : inputs.shape[1]]
        embedded = self.embeddings.take(inputs, axis=0)
        state_mask = (inputs != END).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        caches = []
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            input_proj = self.input_weights @ embedded[step].T
            input_proj += self.gate_biases
            recurrent_proj = self.recurrent_weights @ prev_state
            gates = _sigmoid(input_proj[:-width] + recurrent_proj[:-width])
            candidate = np.tanh(
                input_proj[-width:] + gates[width:] * recurrent_proj[-width:]
            )
            state = np.add(
                candidate, gates[:width] * (prev_state - candidate), out=states[step]
            )
            caches.append(
                _ForwardCache(prev_state, gates, recurrent_proj[-width:], candidate)
            )
        return embedded, states, caches

    def _predict(
        self, states: np.ndarray, window: Window, grads: "Gru | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, if ``grads`` is given, the state gradients.

        Output layer gradients are written to ``grads`` in place.
        """
        n_steps, width, batch_size = states.shape
        bounds = class_bounds(len(self.token_weights))
        valid_idx = np.flatnonzero(window.places.ravel() >= 0)
        order = valid_idx[np.argsort(window.targets.ravel()[valid_idx], kind="stable")]
        targets = window.targets.ravel()[order].astype(np.int64)
        target_bounds = np.searchsorted(targets, bounds)
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(target_bounds))
        hidden = np.ones((n_steps, batch_size, width + 1), states.dtype)
        hidden[:, :, :width] = states.transpose(0, 2, 1)
        hidden = hidden.reshape(-1, width + 1).take(order, axis=0)
        # Hidden states are in [-1, 1], which bounds the logits. The bound is rarely large.
        ones = np.ones(width + 1, states.dtype)
        logit_bound = max(
            (np.abs(w) @ ones).max() for w in (self.class_weights, self.token_weights)
        )
        # All padding positions map to an extra row of zeros.
        log_probs = np.zeros(len(order) + 1, states.dtype)
        d_hidden = np.zeros((len(order) + 1, width), states.dtype)

        def apply_softmax(
            layer: str, rows: slice, samples: slice, labels: np.ndarray
        ) -> None:
            weights = getattr(self, layer)[rows]
            logits = weights @ hidden[samples].T
            if logit_bound > _SAFE_LOGIT:
                logits -= logits.max(axis=0)
            label_idx = labels * len(labels) + np.arange(len(labels))
            label_logits = logits.ravel()[label_idx]
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_probs[samples] += label_logits - np.log(sum_exp)
            if grads is not None:
                d_logits = np.multiply(logits, 1 / len(order) / sum_exp, out=logits)
                d_logits.ravel()[label_idx] -= 1 / len(order)
                getattr(grads, layer)[rows] = d_logits @ hidden[samples]
                d_hidden[samples] += d_logits.T @ weights[:, :width]

        apply_softmax("class_weights", slice(None), slice(len(order)), classes)
        for (low, high), (a, b) in zip(
            pairwise(bounds.tolist()), pairwise(target_bounds.tolist())
        ):
            if high - low > 1 and a < b:
                apply_softmax(
                    "token_weights", slice(low, high), slice(a, b), targets[a:b] - low
                )

        inverse_order = np.full(n_steps * batch_size, len(order))
        inverse_order[order] = np.arange(len(order))
        if grads is None:
            return log_probs[inverse_order], None
        d_states = d_hidden.take(inverse_order, axis=0).reshape(
            n_steps, batch_size, width
        )
        return log_probs[inverse_order], np.ascontiguousarray(
            d_states.transpose(0, 2, 1)
        )


def class_bounds(vocab_size: int) -> np.ndarray:
    """Split token ranks into classes of increasing size, with frequent tokens in small classes."""
    return np.unique(
        (vocab_size * np.linspace(0, 1, isqrt(vocab_size) // 2 + 2) ** 3).astype(
            np.int64
        )
    )


def windows(
    ids: np.ndarray, sequence_bounds: np.ndarray, steps: int
) -> Iterator[Window]:
    """Yield windows of ``steps`` time steps over all sequences, sorted by descending length.

    Finished sequences are dropped from the batch. Padding is marked with position -1.
    """
    lengths = np.diff(sequence_bounds)
    length_order = np.argsort(-lengths, kind="stable")
    starts = sequence_bounds[length_order]
    lengths = lengths[length_order]
    for step in range(0, lengths[0], steps):
        n_active = np.count_nonzero(lengths > step)
        offsets = np.arange(step, step + steps)[:, None]
        positions = np.where(
            offsets < lengths[:n_active], starts[:n_active] + offsets, -1
        )
        # The first token's input wraps around to the last token, which is END, the same input
        # that precedes every other document.
        yield Window(
            positions,
            ids.take(positions - 1, mode="wrap").astype(np.int64),
            ids[positions],
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using ``tanh`` to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
