"""A character-level BiLSTM-CRF tagger implemented in NumPy.

Tag 0 marks text outside any span, and every other tag is a span type. Arrays use a batch-last
layout and the two directions are stacked, so each time step is one matrix product across all windows
(the model follows Lample et al., "Neural architectures for named entity recognition", 2016).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Long texts are split into overlapping windows with a context margin on each side.
_WINDOW_SIZE = 320
_WINDOW_MARGIN = 32
_WINDOW_STRIDE = _WINDOW_SIZE - 2 * _WINDOW_MARGIN
_WINDOWS_PER_BATCH = 512

# Each ASCII character has its own symbol, except digits, which share one. All non-ASCII characters share another.
_SYMBOL_LOOKUP = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(129)], np.uint8
)
_PAD_SYMBOL = ord(" ")


class Span(NamedTuple):
    start: int
    end: int
    tag: int


class Tagger(NamedTuple):
    """Model weights. ``gates`` maps the previous hidden state, the embedding and a bias term to the four LSTM gates."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    n_tags: int,
    hidden_size: int = 12,
    steps: int = 300,
    batch_size: int = 32,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on short labelled texts by maximising the CRF likelihood with Adam."""
    seq_len = max(len(text) for text, _ in examples) + 1
    symbols = np.stack(
        [_encode_text(text.ljust(seq_len)) for text, _ in examples], axis=1
    )
    tags = np.zeros(symbols.shape, np.intp)
    for i, (_, spans) in enumerate(examples):
        for start, end, tag in spans:
            tags[start:end, i] = tag

    rng = np.random.default_rng(seed)
    tagger = init_tagger(n_tags, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        _, gradients = compute_loss_and_gradients(
            tagger, symbols[:, batch_indices], tags[:, batch_indices]
        )
        clip_scale = min(
            1.0,
            10
            / (
                np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)) + 1e-9
            ),
        )
        learning_rate = (
            0.04
            * min(1.0, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.98**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.02 * (np.square(clip_scale * gradient) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def init_tagger(
    n_tags: int, hidden_size: int, rng: np.random.Generator, embedding_dim: int = 7
) -> Tagger:
    """Initialise a tagger with random weights.

    Letters of the same case get similar embeddings, the forget gate has a positive bias, and
    transitions favour staying on the same tag.
    """
    embedding = rng.normal(0, 0.7, (len(_SYMBOL_LOOKUP), embedding_dim))
    for letters in (
        [*range(ord("a"), ord("z") + 1), 128],
        list(range(ord("A"), ord("Z") + 1)),
    ):
        embedding[letters] = embedding[letters[0]] + 0.1 * embedding[letters]
    gates = rng.normal(0, 0.2, (2, 4 * hidden_size, hidden_size + embedding_dim + 1))
    gates[:, hidden_size : 2 * hidden_size, -1] = 0.7
    output = rng.normal(0, 0.2, (2, n_tags, hidden_size))
    return Tagger(
        *(
            weights.astype(np.float32)
            for weights in (embedding, gates, output, 2 * np.eye(n_tags) - 2)
        )
    )


def tag_texts(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the spans in each text.

    Each character is scored by the one window in which it has a full margin on both sides.
    Decoding then runs over the whole text, so spans are not split at window boundaries.
    """
    windows = [_split_into_windows(text) for text in texts]
    all_windows = np.concatenate(windows)
    scores = np.empty(
        (len(tagger.transitions), len(all_windows), _WINDOW_STRIDE), np.float32
    )
    for start in range(0, len(all_windows), _WINDOWS_PER_BATCH):
        batch_scores = compute_emissions(
            tagger,
            all_windows[start : start + _WINDOWS_PER_BATCH].T,
            skipped=_WINDOW_MARGIN,
        )
        scores[:, start : start + _WINDOWS_PER_BATCH] = batch_scores.transpose(1, 2, 0)
    scores = scores.reshape(len(scores), -1)
    starts = _WINDOW_STRIDE * np.cumsum([0, *map(len, windows)])
    return [
        list(decode_spans(scores[:, start : start + len(text)], tagger.transitions))
        for text, start in zip(texts, starts)
    ]


def compute_emissions(
    tagger: Tagger, symbols: np.ndarray, skipped: int = 0, tape: list | None = None
) -> np.ndarray:
    """Return emission scores of shape (position, tag, window), omitting ``skipped`` positions at each end.

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    (seq_len, batch_size), hidden_size = symbols.shape, tagger.output.shape[-1]
    embedded = np.ascontiguousarray(
        tagger.embedding.take(symbols, axis=0).transpose(0, 2, 1)
    )
    inputs = np.zeros((2, tagger.gates.shape[-1], batch_size), embedded.dtype)
    inputs[:, -1] = 1
    gates = np.empty((2, 4 * hidden_size, batch_size), embedded.dtype)
    input_gate, forget_gate, output_gate, cell_gate = np.split(gates, 4, axis=1)
    sigmoid_gates = gates[:, : 3 * hidden_size]
    hidden_state = inputs[:, :hidden_size]
    cell_state = np.zeros_like(hidden_state)
    buffer = np.empty_like(hidden_state)
    scores = np.empty(
        (seq_len - skipped, 2, len(tagger.transitions), batch_size), embedded.dtype
    )
    for step in range(seq_len - skipped):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embedded[step],
            embedded[-1 - step],
        )
        np.tanh(np.matmul(tagger.gates, inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        if tape is not None:
            tape.append((inputs.copy(), gates.copy(), cell_state.copy()))
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, cell_gate, out=buffer)
        np.multiply(output_gate, np.tanh(cell_state, out=buffer), out=hidden_state)
        np.matmul(tagger.output, hidden_state, out=scores[step])
    return scores[skipped:, 0] + scores[skipped:, 1][::-1]


def decode_spans(scores: np.ndarray, transitions: np.ndarray) -> Iterator[Span]:
    """Yield the spans on the best path through (tag, position) scores, assuming tag 0 before and after the text.

    The path leaves tag 0 only where doing so can improve its score. An upper bound on that gain
    prunes most of the text in one pass, and Viterbi decoding runs on the remaining segments.
    """
    max_span_transition = transitions[1:, 1:].max()
    min_span_penalty = (
        transitions[0, 0]
        + max_span_transition
        - transitions[0, 1:].max()
        - transitions[1:, 0].max()
    )
    gains = np.zeros(scores.shape[1] + 1)
    gains[1:] = (
        scores[1:].max(axis=0) - scores[0] + (max_span_transition - transitions[0, 0])
    )
    if np.maximum(gains, 0).sum() <= min_span_penalty:
        return
    gains = np.cumsum(gains)
    best_gain = np.maximum.accumulate(gains[:0:-1])[::-1] - np.minimum.accumulate(
        gains[:-1]
    )
    for start, end in np.flatnonzero(
        np.diff(best_gain > min_span_penalty, prepend=False, append=False)
    ).reshape(-1, 2):
        path = viterbi(scores[:, start:end], transitions)
        boundaries = np.flatnonzero(np.diff(path, prepend=0, append=0))
        yield from (
            Span(int(start + a), int(start + b), path[a])
            for a, b in zip(boundaries, boundaries[1:])
            if path[a]
        )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the best tag sequence for (tag, position) scores, assuming tag 0 before and after the sequence."""
    best_scores = transitions[0] + scores[:, 0].astype(float)
    backpointers = []
    for emissions in scores.T[1:]:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + emissions
    path = [int((best_scores + transitions[:, 0]).argmax())]
    for prev_tags in reversed(backpointers):
        path.append(int(prev_tags[path[-1]]))
    return path[::-1]


def compute_loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean negative log-likelihood and its gradients, using backpropagation through time.

    ``tags`` has shape (position, example).
    """
    tape, hidden_size = [], tagger.output.shape[-1]
    loss, d_scores, d_transitions = _crf_loss(
        compute_emissions(tagger, symbols, tape=tape), tagger.transitions, tags
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(tagger.gates.dtype)
    inputs, gates, prev_cell = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, cell_gate = np.split(gates, 4, axis=2)
    tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * cell_gate)
    d_preactivations = np.concatenate(
        [cell_gate, prev_cell, tanh_cell, input_gate * (1 - cell_gate**2)], axis=2
    )
    d_preactivations[:, :, : 3 * hidden_size] *= (
        2 * gates[:, :, : 3 * hidden_size] * (1 - gates[:, :, : 3 * hidden_size])
    )
    dh_dc = output_gate * (1 - tanh_cell**2)

    d_states = tagger.output.transpose(0, 2, 1) @ d_scores
    d_inputs = np.empty_like(inputs)
    d_cell = 0
    d_next = 0
    for step in reversed(range(len(tape))):
        d_state = d_states[step] + d_next
        d_cell = d_cell + d_state * dh_dc[step]
        d_preactivations[step] *= np.concatenate(
            [d_cell, d_cell, d_state, d_cell], axis=1
        )
        d_inputs[step] = tagger.gates.transpose(0, 2, 1) @ d_preactivations[step]
        d_next = d_inputs[step, :, :hidden_size]
        d_cell = d_cell * forget_gate[step]

    d_embedded = d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
    d_embedding = [
        np.bincount(symbols.ravel(), grad.ravel(), len(_SYMBOL_LOOKUP))
        for grad in d_embedded.swapaxes(0, 1)
    ]
    d_gates = (d_preactivations @ inputs.swapaxes(2, 3)).sum(axis=0)
    d_output = (d_scores @ (output_gate * tanh_cell).swapaxes(2, 3)).sum(axis=0)
    return loss, Tagger(np.stack(d_embedding, axis=1), d_gates, d_output, d_transitions)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its score and transition gradients, using the scaled forward-backward algorithm."""
    exp_scores = np.exp(scores.astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale_factors = np.empty(tags.shape)
    for step in range(len(tags)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale_factors[step] = forward[step].sum(axis=0)
        forward[step] /= scale_factors[step]
    exp_scores /= scale_factors[:, None]
    for step in range(len(tags) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = np.eye(len(transitions))[tags].swapaxes(1, 2)
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scale_factors).sum()
        - (one_hot_tags * scores).sum()
        - (observed_counts * transitions).sum()
    )
    batch_size = tags.shape[1]
    return (
        loss / batch_size,
        (forward * backward - one_hot_tags) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _split_into_windows(text: str) -> np.ndarray:
    n_windows = -(-len(text) // _WINDOW_STRIDE)
    padded = np.full(n_windows * _WINDOW_STRIDE + _WINDOW_SIZE, _PAD_SYMBOL, np.uint8)
    padded[_WINDOW_MARGIN : _WINDOW_MARGIN + len(text)] = _encode_text(text)
    return np.ndarray(
        (n_windows, _WINDOW_SIZE), np.uint8, padded, strides=(_WINDOW_STRIDE, 1)
    )
