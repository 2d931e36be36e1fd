"""A bidirectional GRU with attention pooling, and its gradients.

The network processes short overlapping windows of words in parallel. Attention pools the words of
several consecutive windows (a passage) into one logit, and a text's logit is the maximum over its
passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rankmargin.kernels.arrays import find_runs
from rankmargin.llm.words import sliding_windows, expand_spans

Weights = dict[str, np.ndarray]

# Batch size for scoring, small enough that each time step's arrays stay in the CPU cache.
WINDOWS_PER_BATCH = 256

# Attention weight assigned to no word, so the logit of an empty text equals the bias.
NULL_ATTENTION_WEIGHT = 1.0
MAX_ATTENTION_LOGIT = 8.0


@dataclass(frozen=True)
class Architecture:
    """Embedding and hidden sizes, window size and stride in words, and passage size in windows."""

    inputs: int = 8
    states: int = 8
    window: int = 32
    stride: int = 24
    passage: int = 16

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        """Initialize the weights.

        The first two axes of each GRU weight are gate (update, reset, new) and direction.
        """
        bias = np.zeros((3, 2, 1, self.states))
        bias[0] = 1
        weights = {
            "input": rng.normal(0, self.inputs**-0.5, (3, 2, self.inputs, self.states)),
            "recurrent": rng.normal(
                0, self.states**-0.5 / 2, (3, 2, self.states, self.states)
            ),
            "gate_bias": bias,
            "heads": rng.normal(0, 0.1, (2, self.states, 2)),
            "bias": np.full(1, -2.0),
        }
        return {name: value.astype(np.float32) for name, value in weights.items()}


class Sequences(NamedTuple):
    """Texts as sequences of row indices into ``vectors``, whose last row is all-zero padding."""

    vectors: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class _TopPassages(NamedTuple):
    """The logit and windows of each text's highest-scoring passage."""

    logits: np.ndarray
    windows: np.ndarray
    counts: np.ndarray


def text_logits(weights: Weights, arch: Architecture, texts: Sequences) -> np.ndarray:
    return _find_top_passages(weights, arch, texts).logits


def loss_gradients(
    weights: Weights, arch: Architecture, texts: Sequences, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to weights and word vectors."""
    logits, windows, counts = _find_top_passages(weights, arch, texts)
    tape: list[tuple] = []
    attention, value, attn_tanh = _read(
        weights, _gate_inputs(weights, texts.vectors), windows, tape
    )
    text_idx = np.repeat(np.arange(len(counts)), counts)
    normalizer = np.bincount(text_idx, attention.sum(axis=0)) + NULL_ATTENTION_WEIGHT
    d_logit = (sigmoid(logits) - labels) / len(labels)
    d_value = attention * (d_logit / normalizer)[text_idx]
    d_attention = (
        d_value * (value - (logits - weights["bias"])[text_idx]) * (1 - attn_tanh**2)
    )
    d_heads = np.stack([d_attention, d_value], axis=-1).astype(texts.vectors.dtype)

    gradients = {name: np.zeros_like(weight) for name, weight in weights.items()}
    gradients["bias"] += d_logit.sum()
    d_words = np.zeros((*windows.T.shape, arch.inputs), texts.vectors.dtype)
    d_state = 0
    for step, (prev_state, update, reset, hidden_proj, new, state) in reversed(
        list(enumerate(tape))
    ):
        positions = [step, -1 - step]
        gradients["heads"] += state.mT @ d_heads[positions]
        d_state = d_state + d_heads[positions] @ weights["heads"].mT
        d_new = d_state * update * (1 - new**2)
        d_update = d_state * (new - prev_state) * update * (1 - update)
        d_gates = np.stack([d_update, d_new * hidden_proj * reset * (1 - reset), d_new])
        gradients["gate_bias"] += np.ones((1, len(windows)), d_gates.dtype) @ d_gates
        gradients["input"] += texts.vectors[windows.T[positions]].mT @ d_gates
        for position, d_word in zip(
            positions, (d_gates @ weights["input"].mT).sum(axis=0)
        ):
            d_words[position] += d_word
        d_gates[2] *= reset
        gradients["recurrent"] += prev_state.mT @ d_gates
        d_state = d_state * (1 - update) + (d_gates @ weights["recurrent"].mT).sum(
            axis=0
        )
    d_words = d_words.reshape(-1, arch.inputs)
    return gradients, scatter_add_rows(d_words, windows.T.ravel(), len(texts.vectors))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def scatter_add_rows(rows: np.ndarray, indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into a matrix with ``n_rows`` rows."""
    sums = [np.bincount(indices, column, n_rows) for column in rows.T]
    return np.column_stack(sums).astype(rows.dtype)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)):
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        for name, moments in self._moments.items():
            for power, beta in enumerate(self._decays, 1):
                moments[power - 1] += (1 - beta) * (
                    gradients[name] ** power - moments[power - 1]
                )
            m_hat, v_hat = (
                m / (1 - beta**self._steps) for m, beta in zip(moments, self._decays)
            )
            self._weights[name] -= (
                learning_rates[name] * m_hat / (np.sqrt(v_hat) + 1e-6)
            )


def _find_top_passages(
    weights: Weights, arch: Architecture, texts: Sequences
) -> _TopPassages:
    vectors, words, counts = texts
    text_idx, _, windows = sliding_windows(
        words, counts, arch.window, arch.stride, len(vectors) - 1
    )
    gate_inputs = _gate_inputs(weights, vectors)
    sums = np.zeros((2, len(windows) + 1))
    for offset in range(0, len(windows), WINDOWS_PER_BATCH):
        batch = slice(offset, offset + WINDOWS_PER_BATCH)
        attention, value, _ = _read(weights, gate_inputs, windows[batch])
        sums[:, 1:][:, batch] = attention.sum(axis=0), (attention * value).sum(axis=0)

    first_window, n_windows = find_runs(text_idx)
    passage_len = np.minimum(n_windows, arch.passage)
    starts = expand_spans(first_window, n_windows - passage_len + 1)
    sums = sums.cumsum(axis=1)
    attention_sum, weighted_sum = (
        sums[:, starts + passage_len[text_idx[starts]]] - sums[:, starts]
    )
    logits = weighted_sum / (attention_sum + NULL_ATTENTION_WEIGHT) + weights["bias"]
    top = np.lexsort((-logits, text_idx[starts]))[find_runs(text_idx[starts])[0]]
    return _TopPassages(
        logits[top], windows[expand_spans(starts[top], passage_len)], passage_len
    )


def _gate_inputs(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Precompute each distinct word's input projection per gate, forward then backward."""
    projections = vectors @ weights["input"] + weights["gate_bias"]
    return projections.reshape(3, 2 * len(vectors), -1)


def _read(
    weights: Weights,
    gate_inputs: np.ndarray,
    windows: np.ndarray,
    tape: list | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, recording activations in ``tape`` if one is given.

    Returns each word's attention weight, value and tanh-bounded attention logit, indexed by
    position and window.
    """
    vocab_size = gate_inputs.shape[1] // 2
    forward_ids = windows.T
    bidirectional_ids = np.stack([forward_ids, vocab_size + forward_ids[::-1]], axis=1)
    state = np.zeros((2, len(windows), gate_inputs.shape[2]), gate_inputs.dtype)
    heads = np.empty((*bidirectional_ids.shape, 2), gate_inputs.dtype)
    for step, word_ids in enumerate(bidirectional_ids):
        input_proj = gate_inputs.take(word_ids, axis=1)
        hidden_proj = state @ weights["recurrent"]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        new = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = state + update * (new - state)
        heads[step] = state @ weights["heads"]
        if tape is not None:
            tape.append((prev_state, update, reset, hidden_proj[2], new, state))
    outputs = heads[:, 0] + heads[::-1, 1]
    attn_tanh = np.tanh(outputs[..., 0] / MAX_ATTENTION_LOGIT)
    attention = np.exp(MAX_ATTENTION_LOGIT * attn_tanh) * (
        forward_ids != vocab_size - 1
    )
    return attention, outputs[..., 1], attn_tanh
