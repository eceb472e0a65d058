"""A character-level BiLSTM-CRF tagger, small enough to run over a whole corpus.

The LSTM uses coupled input and forget gates and the softsign activation `x / (1 + |x|)`, which is
much cheaper than `tanh`. Arrays have shape (time, direction, unit, window), so one matrix product
advances both directions of all windows by one character. Tag 0 means outside any span.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from examlake.llm.batches import code_points, map_characters

HIDDEN_UNITS = 12
TRAINING_STEPS = 800

# ASCII characters use their code points; all other characters map to one of two extra symbols.
_OTHER_LETTER, _OTHER_SIGN = 128, 129
_VOCAB_SIZE = 130
_EMBEDDING_DIM = 7
_BATCH_WINDOWS = 32
_LEARNING_RATE = 0.08


def _encode_character(character: str) -> int:
    if character.isspace():
        return ord(" ")
    if character.isdecimal():
        return ord("0")
    if character.isascii():
        return ord(character.lower())
    return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


def encode(text: str) -> np.ndarray:
    """Encode each character as a symbol ID, normalizing case, digits and whitespace."""
    return map_characters(code_points(text), _encode_character, np.uint8)


class Tagger(NamedTuple):
    """The parameters of a tagger, or their gradients."""

    embedding: np.ndarray
    # Per-direction weights from (previous output, embedding, bias) to (forget, output, candidate).
    gates: np.ndarray
    readout: np.ndarray
    # CRF transition scores, indexed by [from_tag, to_tag].
    transitions: np.ndarray

    @classmethod
    def random(cls, n_tags: int, hidden_size: int, rng: np.random.Generator) -> Tagger:
        gates = rng.normal(
            0, 0.3, (2, 3 * hidden_size, hidden_size + _EMBEDDING_DIM + 1)
        )
        # Initialize the forget gate biases for timescales of about 1 to 20 characters.
        gates[:, :hidden_size, -1] = np.linspace(-1, 8, hidden_size)
        embedding = rng.normal(0, 1, (_VOCAB_SIZE, _EMBEDDING_DIM))
        readout = rng.normal(0, 0.3, (2, n_tags, hidden_size))
        return cls(
            *(np.float32(x) for x in (embedding, gates, readout, 4 * np.eye(n_tags)))
        )


class _BiLSTMCells:
    """Forward and backward LSTM state for a batch of windows, updated in place."""

    def __init__(self, tagger: Tagger, n_windows: int) -> None:
        self.tagger = tagger
        self.units = tagger.readout.shape[2]
        self.inputs = np.zeros(
            (2, tagger.gates.shape[2], n_windows), tagger.gates.dtype
        )
        self.inputs[:, -1] = 1
        self.output = self.inputs[:, : self.units]
        self.memory = np.zeros_like(self.output)
        self.gates = np.empty((2, 3 * self.units, n_windows), tagger.gates.dtype)
        self.divisor = np.empty_like(self.gates)

    def step(self, symbols: np.ndarray) -> None:
        """Advance one time step, consuming one symbol per direction and window."""
        units = self.units
        gates = self.gates
        divisor = self.divisor
        cell_state = self.memory
        self.inputs[:, units:-1] = self.tagger.embedding.take(symbols, axis=0).swapaxes(
            1, 2
        )
        np.matmul(self.tagger.gates, self.inputs, out=gates)
        np.abs(gates, out=divisor)
        divisor += 1
        gates /= divisor
        forget_output_gates = gates[:, : 2 * units]
        forget_output_gates *= 0.5
        forget_output_gates += 0.5
        candidate = gates[:, 2 * units :]
        cell_state -= candidate
        cell_state *= forget_output_gates[:, :units]
        cell_state += candidate
        np.multiply(cell_state, forget_output_gates[:, units:], out=self.output)


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def emission_scores(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """Compute emission scores of shape (time, tag, window) from symbols of shape (time, window)."""
    seq_len, n_windows = symbols.shape
    cells = _BiLSTMCells(tagger, n_windows)
    scores = np.zeros((seq_len, len(tagger.transitions), n_windows), tagger.gates.dtype)
    for t, step_symbols in enumerate(_stack_directions(symbols)):
        cells.step(step_symbols)
        forward_scores, backward_scores = tagger.readout @ cells.output
        scores[t] += forward_scores
        scores[seq_len - 1 - t] += backward_scores
    return scores


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tag sequence per window, with shape (time, window). Overwrites `scores`."""
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    # Backtrack only where another tag beats tag 0 as the final tag or as a predecessor of tag 0.
    # All other windows are tag 0 throughout.
    needs_backtrack = (scores[-1, 1:] > scores[-1, 0]).any(axis=0)
    for tag in range(1, len(transitions)):
        margin = (scores[:-1, tag] - scores[:-1, 0]).max(axis=0, initial=-np.inf)
        needs_backtrack |= margin > transitions[0, 0] - transitions[tag, 0]
    backtrack_scores = scores[:, :, needs_backtrack]
    path = [backtrack_scores[-1].argmax(axis=0)]
    for prev_scores in backtrack_scores[-2::-1]:
        path.append((prev_scores + transitions[:, path[-1]]).argmax(axis=0))
    tags = np.zeros((len(scores), len(needs_backtrack)), np.int16)
    tags[:, needs_backtrack] = path[::-1]
    return tags


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags` and its score and transition gradients."""
    scores = scores - scores.max(axis=1, keepdims=True)
    emit = np.exp(scores, dtype=float)
    trans = np.exp(transitions, dtype=float)
    forward = emit.copy()
    backward = np.ones_like(emit)
    normalizers = np.empty_like(emit[:, :1])
    for t in range(len(emit)):
        if t:
            forward[t] *= trans.T @ forward[t - 1]
        normalizers[t] = forward[t].sum(axis=0)
        forward[t] /= normalizers[t]
    emit /= normalizers
    for t in range(len(emit) - 1, 0, -1):
        backward[t - 1] = trans @ (emit[t] * backward[t])

    def sum_pairs(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.tensordot(source[:-1], target[1:], ([0, 2], [0, 2]))

    one_hot = np.eye(len(trans))[tags].swapaxes(1, 2)
    trans_counts = sum_pairs(one_hot, one_hot)
    loss = (
        np.log(normalizers).sum()
        - (one_hot * scores).sum()
        - (trans_counts * transitions).sum()
    )
    return (
        loss,
        forward * backward - one_hot,
        trans * sum_pairs(forward, emit * backward) - trans_counts,
    )


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the CRF loss and gradients on labelled windows by backpropagation through time."""
    stacked = _stack_directions(symbols)
    cells = _BiLSTMCells(tagger, symbols.shape[1])
    units, history = cells.units, []
    for step_symbols in stacked:
        cells.step(step_symbols)
        history.append(
            [x.copy() for x in (cells.inputs, cells.gates, cells.divisor, cells.memory)]
        )
    inputs, gates, divisors, cell_states = map(np.array, zip(*history))
    outputs = inputs[:, :, :units].copy()
    inputs[0, :, :units], inputs[1:, :, :units] = 0, outputs[:-1]
    emissions = tagger.readout @ outputs
    loss, d_scores, d_transitions = _crf_gradients(
        emissions[:, 0] + emissions[::-1, 1], tagger.transitions, tags
    )

    d_scores = _stack_directions(d_scores.astype(outputs.dtype))
    d_outputs = tagger.readout.swapaxes(1, 2) @ d_scores
    forget_gate, output_gate, candidate = np.split(gates, 3, axis=2)
    prev_states = np.concatenate([np.zeros_like(cell_states[:1]), cell_states[:-1]])
    d_gates = (
        np.concatenate(
            [(prev_states - candidate) / 2, cell_states / 2, 1 - forget_gate], 2
        )
        / divisors**2
    )
    d_inputs = np.zeros_like(inputs)
    d_cell_state = np.zeros_like(cell_states[0])
    transposed_weights = tagger.gates.swapaxes(1, 2).copy()
    for t in reversed(range(len(stacked))):
        d_cell_state += d_outputs[t] * output_gate[t]
        d_gates[t] *= np.concatenate([d_cell_state, d_outputs[t], d_cell_state], 1)
        d_cell_state *= forget_gate[t]
        np.matmul(transposed_weights, d_gates[t], out=d_inputs[t])
        if t:
            d_outputs[t - 1] += d_inputs[t, :, :units]

    d_embedding = np.column_stack(
        [
            np.bincount(
                stacked.ravel(), d_inputs[:, :, units + dim].ravel(), _VOCAB_SIZE
            )
            for dim in range(_EMBEDDING_DIM)
        ]
    )
    d_weights = (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0)
    d_readout = (d_scores @ outputs.swapaxes(2, 3)).sum(axis=0)
    return loss, Tagger(d_embedding, d_weights, d_readout, d_transitions)


def fit_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    hidden_size: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with Adam on equal-length labelled windows of shape (time, window)."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.random(n_tags, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=_BATCH_WINDOWS)
        _, gradients = loss_and_gradients(tagger, symbols[:, batch], tags[:, batch])
        norm = max(1.0, np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        lr = _LEARNING_RATE * min(1.0, 2 * (steps + 1 - step) / steps)
        for param, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return tagger
