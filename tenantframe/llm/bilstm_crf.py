"""A character-level bidirectional LSTM with a linear-chain CRF output layer, implemented in NumPy.

The model runs on every character of a corpus, so it is small, and its gates and cells use clipping instead of
sigmoid and tanh. Arrays have shape (position, direction, feature, window), so one time step for both
directions over a batch of windows is a single matrix multiplication. Tag 0 means outside any span.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tenantframe.llm.training import Adam

PADDING = 0
WINDOW = 256
MARGIN = 24

_HIDDEN, _EMBEDDED = 12, 8
_OTHER_LOWER = 128
_OTHER_UPPER = 129
_OTHER_SYMBOL = 130
_WINDOWS_PER_BATCH = 640
_TRAINING_WINDOW = 80
_TRAINING_BATCH = 48
_RATE = 0.02
# Let a small gradient through clipped units so that saturated units can recover.
_LEAKY_RELU_SLOPE = np.float32(0.02)


def _char_to_symbol(character: str) -> int:
    if character.isdigit():
        return ord("0")
    if character.isspace() or not character.isprintable():
        return ord(" ")
    if character.isascii():
        return ord(character)
    return (
        _OTHER_UPPER
        if character.isupper()
        else _OTHER_LOWER if character.isalpha() else _OTHER_SYMBOL
    )


_SYMBOL_TABLE = np.array(
    [
        *(_char_to_symbol(chr(code_point)) for code_point in range(0xFFFF)),
        _OTHER_SYMBOL,
    ],
    np.uint8,
)


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to a symbol id. Digits share one id, and non-ASCII characters are mapped by category."""
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


@dataclass(frozen=True)
class BiLstmCrf:
    embeddings: np.ndarray
    gates: np.ndarray
    """Per-direction weights from (hidden state, embedding, 1) to the input, forget and output gates and candidate."""
    outputs: np.ndarray
    """Per-direction weights from the hidden state to the emission scores."""
    tag_bias: np.ndarray
    transitions: np.ndarray
    """Transition scores from each tag (row) to the next tag (column)."""

    @classmethod
    def initial(cls, tag_count: int, rng: np.random.Generator) -> "BiLstmCrf":
        embeddings = rng.normal(0, 0.6, (_EMBEDDED, _OTHER_SYMBOL + 1))
        # Initialize same-case letters with similar embeddings so that rare letters behave like common ones.
        for letters, fallback_id in (
            (string.ascii_lowercase, _OTHER_LOWER),
            (string.ascii_uppercase, _OTHER_UPPER),
        ):
            symbol_ids = [*letters.encode(), fallback_id]
            embeddings[:, symbol_ids] = embeddings[:, symbol_ids] / 6 + rng.normal(
                0, 0.6, (_EMBEDDED, 1)
            )
        gates = rng.normal(0, 0.1, (2, 4 * _HIDDEN, _HIDDEN + _EMBEDDED + 1))
        gates[:, :, -1] = np.repeat([0.4, 0.8, 0.6, 0], _HIDDEN)
        outputs = rng.normal(0, 0.3, (2, tag_count, _HIDDEN))
        return cls(
            *map(
                np.float32,
                (
                    embeddings,
                    gates,
                    outputs,
                    np.zeros((tag_count, 1)),
                    4 * np.eye(tag_count) - 4,
                ),
            )
        )

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        tag_count: int,
        steps: int,
        seed: int = 0,
    ) -> "BiLstmCrf":
        """Train by maximum likelihood on random windows sampled from one long tagged sequence."""
        rng = np.random.default_rng(seed)
        model = cls.initial(tag_count, rng)
        symbols = np.pad(symbols, _TRAINING_WINDOW)
        tags = np.pad(tags, _TRAINING_WINDOW)
        gate_optimizer = Adam([model.gates], _RATE / 2, steps)
        main_optimizer = Adam(
            [model.embeddings, model.outputs, model.tag_bias, model.transitions],
            2 * _RATE,
            steps,
        )
        for _ in range(steps):
            starts = rng.integers(len(symbols) - _TRAINING_WINDOW, size=_TRAINING_BATCH)
            indices = starts + np.arange(_TRAINING_WINDOW)[:, None]
            grads = model.gradients(symbols[indices], tags[indices])
            norm = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
            d_embeddings, d_gates, *other_grads = (grad / norm for grad in grads)
            gate_optimizer.step([d_gates])
            main_optimizer.step([d_embeddings, *other_grads])
        return model

    def tag(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict a tag for every symbol in each text. Texts may have any length.

        Sliding windows overlap by ``2 * MARGIN`` and are decoded independently. Each symbol is tagged by the
        window with at least ``MARGIN`` positions of context on both sides, so the tags cover the whole text.
        """
        stride = WINDOW - 2 * MARGIN
        counts = np.array([-(-len(text) // stride) for text in texts], int)
        first_window = np.cumsum(counts) - counts
        # Pad each text with its own margins so that no window spans two texts.
        padded = np.full(
            counts.sum() * stride + len(texts) * 2 * MARGIN + WINDOW, PADDING, np.uint8
        )
        for i, text in enumerate(texts):
            start = first_window[i] * stride + (2 * i + 1) * MARGIN
            padded[start : start + len(text)] = text
        starts = (
            np.arange(counts.sum()) * stride
            + np.repeat(np.arange(len(texts)), counts) * 2 * MARGIN
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
        tags = np.zeros((len(starts), stride), np.uint8)
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            scores = self.scores(
                windows[starts[offset : offset + _WINDOWS_PER_BATCH]].T
            )
            tags[offset : offset + _WINDOWS_PER_BATCH] = self.decode(scores)[
                MARGIN:-MARGIN
            ].T
        return [
            tags[start:].ravel()[: len(text)]
            for start, text in zip(first_window, texts, strict=True)
        ]

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (position, tag, window) from symbols of shape (position, window)."""
        symbols = np.ascontiguousarray(symbols, np.intp)
        scores = np.zeros(
            (len(symbols), len(self.tag_bias), symbols.shape[1]), self.gates.dtype
        )
        self._add_scores(0, symbols, scores)
        self._add_scores(1, symbols[::-1], scores[::-1])
        scores += self.tag_bias
        return scores

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window using Viterbi decoding."""
        candidate_windows = np.flatnonzero(self._best_gain(scores) >= 0)
        tags = np.zeros(scores[:, 0].shape, np.uint8)
        if len(candidate_windows):
            trellis = np.ascontiguousarray(scores[:, :, candidate_windows])
            transitions = self.transitions[:, :, None]
            for t in range(1, len(trellis)):
                trellis[t] += (trellis[t - 1, :, None] + transitions).max(axis=0)
            path = [trellis[-1].argmax(axis=0)]
            for prev_scores in trellis[-2::-1]:
                path.append(
                    (prev_scores + self.transitions[:, path[-1]]).argmax(axis=0)
                )
            tags[:, candidate_windows] = path[::-1]
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray, leak: float = _LEAKY_RELU_SLOPE
    ) -> list[np.ndarray]:
        """Compute the gradient of the negative log-likelihood for each model parameter, in field order."""
        inputs, history = self._read(symbols)
        d_scores, d_transitions = self._crf_gradients(self._emit(inputs), tags)
        d_directional = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = (d_directional @ inputs[1:, :, :_HIDDEN].swapaxes(2, 3)).sum(axis=0)
        d_hidden = self.outputs.swapaxes(1, 2) @ d_directional

        activations, cells = map(np.array, zip(*history))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(activations, 2, 0)
        # Local derivatives of the cell state (hidden state for the output gate); scaled below by upstream gradients.
        d_activations = np.stack(
            [candidate, np.r_[0 * cells[:1], cells[:-1]], cells, input_gate], axis=2
        )
        d_activations *= np.maximum(
            (np.abs(activations) < 1) & (activations != 0), leak
        )
        cell_clip_grad = np.maximum(np.abs(cells) < 1, leak)
        d_flat = d_activations.reshape(len(symbols), 2, 4 * _HIDDEN, -1)
        d_inputs = np.zeros_like(inputs)
        d_cell = 0
        gates_transposed = self.gates.swapaxes(1, 2).copy()
        for t in reversed(range(len(symbols))):
            d_state = d_hidden[t] + d_inputs[t + 1, :, :_HIDDEN]
            d_cell = (d_cell + d_state * output_gate[t]) * cell_clip_grad[t]
            d_activations[t, :, :2] *= d_cell[:, None]
            d_activations[t, :, 2] *= d_state
            d_activations[t, :, 3] *= d_cell
            np.matmul(gates_transposed, d_flat[t], out=d_inputs[t])
            d_cell *= forget_gate[t]

        d_gates = (d_flat @ inputs[:-1].swapaxes(2, 3)).sum(axis=0)
        d_embedded = d_inputs[:-1, 0, _HIDDEN:-1] + d_inputs[-2::-1, 1, _HIDDEN:-1]
        d_embeddings = [
            np.bincount(symbols.ravel(), d.ravel(), _OTHER_SYMBOL + 1)
            for d in d_embedded.swapaxes(0, 1)
        ]
        return [
            np.array(d_embeddings),
            d_gates,
            d_outputs,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _best_gain(self, scores: np.ndarray) -> np.ndarray:
        """Return, per window, an upper bound on the score gain of any span over tagging its symbols as outside.

        The bound is negative for almost all windows. Their best path is all outside tags, so Viterbi can be skipped.
        """
        relative = self.transitions - self.transitions[0, 0]
        entry_score = relative[0, 1:].max()
        inside_score = relative[1:, 1:].max()
        exit_score = relative[1:, 0].max()
        gains = scores[:, 1:].max(axis=1) - scores[:, 0]
        for t in range(1, len(gains)):
            gains[t] += np.maximum(gains[t - 1] + inside_score, entry_score)
        gains[:-1] += exit_score
        return gains.max(axis=0)

    def _add_scores(
        self, direction: int, symbols: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add one direction's emissions to ``scores``. Unlike ``_read``, keeps no history, so it fits in CPU cache."""
        gates = self.gates[direction]
        outputs = self.outputs[direction]
        embeddings = self.embeddings.T.copy()
        activations, inputs, cell = (
            np.zeros((dim, symbols.shape[1]), gates.dtype)
            for dim in (*gates.shape, _HIDDEN)
        )
        input_gate, forget_gate, output_gate, candidate = np.split(activations, 4)
        # NumPy clips faster with array bounds than with scalar bounds.
        lower = np.zeros_like(activations)
        upper = np.ones_like(activations)
        lower[-_HIDDEN:], inputs[-1] = -1, 1
        for step_symbols, step_scores in zip(symbols, scores, strict=True):
            inputs[_HIDDEN:-1] = embeddings.take(step_symbols, axis=0).T
            np.matmul(gates, inputs, out=activations)
            np.minimum(
                np.maximum(activations, lower, out=activations), upper, out=activations
            )
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=candidate)
            np.minimum(
                np.maximum(cell, lower[-_HIDDEN:], out=cell), upper[-_HIDDEN:], out=cell
            )
            step_scores += outputs @ np.multiply(
                output_gate, cell, out=inputs[:_HIDDEN]
            )

    def _read(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Run the training forward pass. Return each step's input (previous hidden state first), gates and cells."""
        seq_len, num_windows = symbols.shape
        inputs = np.empty(
            (seq_len + 1, 2, _HIDDEN + _EMBEDDED + 1, num_windows), self.gates.dtype
        )
        inputs[0, :, :_HIDDEN], inputs[:, :, -1] = 0, 1
        symbols = np.ascontiguousarray(symbols, np.intp)
        for feature, values in enumerate(self.embeddings, _HIDDEN):
            inputs[:-1, 0, feature] = inputs[-2::-1, 1, feature] = values.take(symbols)
        cell = np.zeros((2, _HIDDEN, num_windows), inputs.dtype)
        history = []
        for t in range(seq_len):
            activations = (self.gates @ inputs[t]).reshape(2, 4, _HIDDEN, num_windows)
            input_gate, forget_gate, output_gate, candidate = activations.swapaxes(0, 1)
            activations[:, :3].clip(0, 1, out=activations[:, :3])
            candidate.clip(-1, 1, out=candidate)
            cell = forget_gate * cell
            cell += input_gate * candidate
            np.multiply(
                output_gate, cell.clip(-1, 1, out=cell), out=inputs[t + 1, :, :_HIDDEN]
            )
            history.append((activations, cell))
        return inputs, history

    def _emit(self, inputs: np.ndarray) -> np.ndarray:
        scores = self.outputs[0] @ inputs[1:, 0, :_HIDDEN]
        scores += self.outputs[1] @ inputs[:0:-1, 1, :_HIDDEN]
        scores += self.tag_bias
        return scores

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed tag and transition counts using the forward-backward algorithm."""
        exp_scores = np.exp(
            scores - scores.max(axis=1, keepdims=True), dtype=np.float64
        )
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        forward = exp_scores.copy()
        backward = exp_scores.copy()
        for t in range(1, len(exp_scores)):
            forward[t] *= exp_transitions.T @ forward[t - 1]
            forward[t] /= forward[t].sum(axis=0)
            backward[-1 - t] *= exp_transitions @ backward[-t]
            backward[-1 - t] /= backward[-1 - t].sum(axis=0)
        beta = np.r_[exp_transitions @ backward[1:], np.ones_like(backward[:1])]
        forward /= (forward * beta).sum(axis=1, keepdims=True)
        d_transitions = exp_transitions * (
            forward[:-1] @ backward[1:].swapaxes(1, 2)
        ).sum(axis=0)
        np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
        d_scores = forward * beta - (
            tags[:, None] == np.arange(len(exp_transitions))[:, None]
        )
        return d_scores.astype(scores.dtype), d_transitions
