"""A NumPy GRU language model over token IDs, with a class-factored softmax.

The input is a token stream of concatenated documents, each terminated by ``EOS_TOKEN_ID``. The
stream is split into a batch of contiguous sequences, processed one window of time steps at a time.
The hidden state carries across windows and resets after each EOS token. Gradients stop at window
boundaries (truncated backpropagation through time).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from flightmarts.llm.arrays import mark_run_starts, lengths_to_offsets
from flightmarts.llm.descent import Adam

EOS_TOKEN_ID = 0

TRAINING_BATCH_SIZE = 256
SCORING_BATCH_SIZE = 512

# Short streams use a smaller batch size so that they still yield about this many updates.
_MIN_UPDATES = 100


@dataclass(frozen=True)
class GruConfig:
    """Model dimensions. Class ``c`` holds token IDs ``[class_starts[c], class_starts[c + 1])``."""

    class_starts: tuple[int, ...]
    embedding: int
    hidden: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, num_classes: int, embedding_size: int, hidden_size: int
    ) -> Self:
        """Build classes of equal total square-root frequency, so common tokens get small ones."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        boundaries = (
            np.searchsorted(
                cumulative_mass,
                cumulative_mass[-1] * np.arange(1, num_classes) / num_classes,
            )
            + 1
        )
        return cls(
            tuple(sorted({0, *boundaries.tolist(), len(counts)})),
            embedding_size,
            hidden_size,
        )

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """The weight matrix shapes, in the order of ``Gru``'s attributes."""
        vocab_size = self.class_starts[-1]
        gate_size = 3 * self.hidden
        return [
            (vocab_size, self.embedding),
            (gate_size, self.embedding),
            (gate_size, 1),
            (gate_size, self.hidden),
            (len(self.class_starts) - 1, self.hidden + 1),
            (vocab_size, self.hidden + 1),
        ]


@dataclass(frozen=True)
class TokenWindow:
    """Input tokens, targets, target stream positions and validity mask, each (steps, batch)."""

    inputs: np.ndarray
    targets: np.ndarray
    places: np.ndarray
    in_lane: np.ndarray


def windows(
    stream: np.ndarray, offsets: np.ndarray, steps: int
) -> Iterator[TokenWindow]:
    """Yield windows over the sequences at ``offsets``, longest first, dropping finished ones."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    for window_start in range(0, lengths[0], steps):
        batch_size = np.count_nonzero(lengths > window_start)
        time_steps = np.arange(window_start, min(window_start + steps, lengths[0]))[
            :, None
        ]
        positions = np.minimum(starts[:batch_size] + time_steps, len(stream) - 1)
        # Index -1 wraps to the stream's final EOS, the correct input at the start of a document.
        yield TokenWindow(
            stream[positions - 1],
            stream[positions],
            positions,
            time_steps < lengths[:batch_size],
        )


class Gru:
    """GRU model. Its matrices are views of one flat array, used for parameter averaging."""

    def __init__(self, shape: GruConfig, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        parts = np.split(
            weights, np.cumsum([math.prod(dims) for dims in shape.matrices])[:-1]
        )
        (
            self.embeddings,
            self.input_weights,
            self.gate_bias,
            self.state_weights,
            self.class_weights,
            self.token_weights,
        ) = (
            part.reshape(dims) for part, dims in zip(parts, shape.matrices, strict=True)
        )
        class_sizes = np.diff(shape.class_starts)
        self._class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.shape, self.weights)

    @classmethod
    def untrained(cls, shape: GruConfig, counts: np.ndarray, seed: int) -> Self:
        """Initialise a model that predicts the unigram distribution of the (positive) counts."""
        rng = np.random.default_rng(seed)
        model = cls(shape, np.zeros(sum(map(math.prod, shape.matrices)), np.float32))
        for matrix in (model.embeddings, model.input_weights, model.state_weights):
            matrix[:] = rng.normal(0, 0.7 / math.sqrt(matrix.shape[1]), matrix.shape)
        # Initialise the update gate biases for memory timescales of 2 to about 50 steps.
        model.gate_bias[: shape.hidden, 0] = np.linspace(0, 4, shape.hidden)
        class_counts = np.add.reduceat(counts, shape.class_starts[:-1])
        model.class_weights[:, -1] = np.log(class_counts / counts.sum())
        model.token_weights[:, -1] = np.log(counts / class_counts[model._class_of])
        return model

    def log_likelihoods(self, stream: np.ndarray, steps: int) -> np.ndarray:
        """Return each token's natural log-probability given all earlier tokens in its document."""
        document_ends = np.flatnonzero(stream == EOS_TOKEN_ID) + 1
        even_splits = np.linspace(0, len(stream), SCORING_BATCH_SIZE + 1)[1:]
        offsets = np.append(
            0, np.unique(document_ends[np.searchsorted(document_ends, even_splits)])
        )
        state = self.blank_state(len(offsets) - 1)
        log_probs = np.empty(len(stream), np.float32)
        for window in windows(stream, offsets, steps):
            states, _ = self._unroll(window.inputs, state[:, : window.inputs.shape[1]])
            state = states[-1]
            targets = window.targets[window.in_lane]
            valid_states = states.transpose(0, 2, 1)[window.in_lane]
            log_probs[window.places[window.in_lane]], _ = self._predict(
                valid_states, targets
            )
        return log_probs

    def learn(
        self, stream: np.ndarray, steps: int, optimizer: Adam, learning_rate: float
    ) -> None:
        """Train for one pass over the stream, with one optimizer step per window."""
        batch_size = min(
            max(len(stream) // (steps * _MIN_UPDATES), 1), TRAINING_BATCH_SIZE
        )
        # Round up to whole windows so that no update is based on only a few leftover tokens.
        sequence_length = steps * math.ceil(len(stream) / (batch_size * steps))
        offsets = np.append(np.arange(0, len(stream), sequence_length), len(stream))
        state = self.blank_state(len(offsets) - 1)
        # Smaller batches give noisier gradients, so scale down the learning rate.
        learning_rate *= math.sqrt(batch_size / TRAINING_BATCH_SIZE)
        for window in windows(stream, offsets, steps):
            _, gradient, state = self.gradient(
                window, state[:, : window.inputs.shape[1]]
            )
            optimizer.step(gradient / window.in_lane.size, learning_rate)

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero hidden state used at the start of a document."""
        return np.zeros((self.shape.hidden, batch_size), self.weights.dtype)

    def gradient(
        self, window: TokenWindow, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's negative log-likelihood, its gradient, and the final hidden state."""
        hidden_size = self.shape.hidden
        grads = Gru(self.shape, np.zeros_like(self.weights))
        states, cache = self._unroll(window.inputs, state)
        valid_states = states.transpose(0, 2, 1)[window.in_lane]
        targets = window.targets[window.in_lane]
        grad_outputs = np.zeros((*window.inputs.shape, hidden_size), states.dtype)
        log_probs, grad_outputs[window.in_lane] = self._predict(
            valid_states, targets, grads
        )

        grad_gates = np.empty(
            (len(states), 3 * hidden_size, states.shape[2]), states.dtype
        )
        grad_state = np.zeros_like(state)
        for step in reversed(range(len(states))):
            state_mask, prev_state, update, reset, hidden_proj, candidate = cache[step]
            grad_state += grad_outputs[step].T
            grad_update, grad_reset, grad_candidate = grad_gates[step].reshape(
                3, hidden_size, -1
            )
            grad_candidate_output = grad_state * (1 - update)
            np.multiply(
                grad_candidate_output * update, prev_state - candidate, out=grad_update
            )
            np.multiply(
                grad_candidate_output, 1 - candidate * candidate, out=grad_candidate
            )
            grad_hidden_proj = grad_candidate * reset
            np.multiply(grad_hidden_proj * hidden_proj, 1 - reset, out=grad_reset)
            grad_recurrent = np.concatenate([grad_update, grad_reset, grad_hidden_proj])
            grads.state_weights += grad_recurrent @ prev_state.T
            grad_state = (
                grad_state * update + self.state_weights.T @ grad_recurrent
            ) * state_mask

        grads.input_weights += (
            grad_gates @ self.embeddings.take(window.inputs, axis=0)
        ).sum(axis=0)
        grads.gate_bias += grad_gates.sum(axis=0).sum(axis=1, keepdims=True)
        grad_inputs = grad_gates.transpose(0, 2, 1) @ self.input_weights
        token_order = np.argsort(window.inputs, axis=None, kind="stable")
        tokens = window.inputs.ravel()[token_order]
        run_starts = np.flatnonzero(mark_run_starts(tokens))
        sorted_grads = grad_inputs.reshape(len(tokens), -1).take(token_order, axis=0)
        grads.embeddings[tokens[run_starts]] = np.add.reduceat(sorted_grads, run_starts)
        return -float(log_probs.sum()), grads.weights, states[-1]

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass; return states (steps, hidden, batch) and the backprop cache."""
        hidden_size = self.shape.hidden
        input_projs = self.input_weights @ self.embeddings.take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        input_projs += self.gate_bias
        states = np.empty((len(inputs), *state.shape), state.dtype)
        cache = []
        state_masks = (inputs != EOS_TOKEN_ID).astype(state.dtype)
        for input_proj, state_mask, next_state in zip(
            input_projs, state_masks, states, strict=True
        ):
            prev_state = state * state_mask
            hidden_proj = self.state_weights @ prev_state
            gates = input_proj[: 2 * hidden_size]
            candidate = input_proj[2 * hidden_size :]
            gates += hidden_proj[: 2 * hidden_size]
            _sigmoid_in_place(gates)
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            hidden_proj = hidden_proj[2 * hidden_size :]
            candidate += reset * hidden_proj
            np.tanh(candidate, out=candidate)
            state = np.add(candidate, update * (prev_state - candidate), out=next_state)
            cache.append(
                (state_mask, prev_state, update, reset, hidden_proj, candidate)
            )
        return states, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Self | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute log P(class) + log P(token | class) for each target.

        If ``grads`` is given, write the output-layer gradients to it and also return the gradient
        of the loss with respect to ``states``.
        """
        classes = self._class_of[targets]
        class_order = np.argsort(classes, kind="stable")
        targets = targets[class_order]
        classes = classes[class_order]
        inputs = np.ones((len(targets), self.shape.hidden + 1), states.dtype)
        inputs[:, :-1] = states.take(class_order, axis=0)
        log_probs, grad_logits = _softmax(
            self.class_weights, inputs, classes, grads is not None
        )
        if grads is not None:
            grads.class_weights += grad_logits @ inputs
            grad_inputs = grad_logits.T @ self.class_weights
        row_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self.class_weights))
        ).tolist()
        for (token_start, token_end), (row_start, row_end) in zip(
            pairwise(self.shape.class_starts), pairwise(row_offsets)
        ):
            if token_end - token_start > 1 and row_end > row_start:
                token_weights = self.token_weights[token_start:token_end]
                class_inputs = inputs[row_start:row_end]
                token_log_probs, grad_logits = _softmax(
                    token_weights,
                    class_inputs,
                    targets[row_start:row_end] - token_start,
                    grads is not None,
                )
                log_probs[row_start:row_end] += token_log_probs
                if grads is not None:
                    grads.token_weights[token_start:token_end] = (
                        grad_logits @ class_inputs
                    )
                    grad_inputs[row_start:row_end] += grad_logits.T @ token_weights
        inverse_order = np.empty_like(class_order)
        inverse_order[class_order] = np.arange(len(class_order))
        return log_probs[inverse_order], (
            None if grads is None else grad_inputs.take(inverse_order, axis=0)[:, :-1]
        )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _softmax(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log-probabilities and, optionally, the loss gradient w.r.t. the logits."""
    logits = weights @ inputs.T
    target_indices = (targets, np.arange(len(targets)))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= sum_exp
        logits[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits if compute_grad else None
