"""A small causal self-attention language model in NumPy, cheap enough to train on and score every token.

A single attention head with a learned relative position bias combines the embeddings of earlier tokens
in a window. The output is class-factored (Goodman, ICASSP 2001): a softmax predicts the next token's
class, and the token's probability within that class comes from corpus counts. This gives a normalized
distribution over the full vocabulary at the cost of a small softmax.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import gcd, log, prod
from typing import NamedTuple

import numpy as np

from matinee.llm.arrays import Ragged, concat_ranges

# Softmax is computed in base 2 with clipped exponents, which is cheaper than subtracting each row's maximum.
LOG2_E = 1 / log(2)
MAX_EXPONENT = 55.0

# The output layer is computed in blocks that fit in the L1 cache.
POSITIONS_PER_BLOCK = 256


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters.

    Scoring uses windows of ``context`` tokens, ``stride`` apart. Tokens outside the ``embedded_ids``
    most frequent share one embedding per class.
    """

    width: int = 8
    context: int = 16
    stride: int = 12
    classes: int = 32
    embedded_ids: int = 2048
    windows_per_step: int = 256
    learning_rate: float = 0.01

    def __post_init__(self):
        if not 1 <= self.stride <= self.context:
            raise ValueError("The stride must be from 1 to the context length.")


class Weights(NamedTuple):
    embeddings: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    # One row per class: weights for the input embedding, weights for the attention output, and a bias.
    output: np.ndarray


class WindowBatch(NamedTuple):
    """A batch of windows: each window's text index, and each position's embedding row, target class and loss mask."""

    owners: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


class AttentionModel:
    """A language model initialized to the unigram distribution of ``id_counts``.

    Classes are contiguous ranges of ``ids_by_spelling`` with roughly equal probability mass.
    """

    def __init__(
        self,
        id_counts: np.ndarray,
        ids_by_spelling: np.ndarray,
        settings: ModelSettings,
    ):
        self.settings = settings
        probs = (id_counts + 0.1) / (id_counts + 0.1).sum()
        mass_before = np.cumsum(probs[ids_by_spelling]) - probs[ids_by_spelling]
        self.class_of = np.empty(len(probs), np.int64)
        self.class_of[ids_by_spelling] = np.unique(
            (mass_before * settings.classes).astype(int), return_inverse=True
        )[1]
        class_probs = np.bincount(self.class_of, probs)
        self.log_share_of_class = np.log(probs / class_probs[self.class_of])

        frequent_ids = np.argsort(-id_counts, kind="stable")[: settings.embedded_ids]
        self.row_of = len(frequent_ids) + self.class_of
        self.row_of[frequent_ids] = np.arange(len(frequent_ids))

        width = settings.width
        n_classes = len(class_probs)
        self._shapes = Weights(
            (len(frequent_ids) + n_classes, width),
            (width, width),
            (settings.context,),
            (n_classes, 2 * width + 1),
        )
        self.parameters = np.zeros(sum(map(prod, self._shapes)), np.float32)
        weights = self.view(self.parameters)
        weights.embeddings[:] = np.random.default_rng(0).normal(
            0, 0.3, weights.embeddings.shape
        )
        weights.distance_bias[:] = (
            -np.log1p(np.abs(np.arange(settings.context) - 1)) * 2
        )
        weights.output[:, -1] = np.log(class_probs)

        distances = np.subtract.outer(
            np.arange(settings.context), np.arange(settings.context)
        )
        self._distances = np.abs(distances)
        self._is_visible = (distances >= 0).astype(np.float32)

    def view(self, flat: np.ndarray) -> Weights:
        """View a flat parameter or gradient vector as separate weight arrays."""
        parts = np.split(flat, np.cumsum([prod(shape) for shape in self._shapes[:-1]]))
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def windows(self, texts: Ragged, stride: int) -> Iterator[WindowBatch]:
        """Yield batches of sliding windows, masked so that each token is scored exactly once.

        The highest id is the end-of-text token, which is also used as the first input of each text.
        """
        context = self.settings.context
        lengths = texts.lengths()
        input_ids = np.roll(texts.values, 1)
        input_ids[texts.offsets[:-1]] = len(self.row_of) - 1
        embedding_rows, targets = (
            np.lib.stride_tricks.sliding_window_view(
                np.pad(column, (0, context)), context
            )
            for column in (
                self.row_of.take(input_ids),
                self.class_of.take(texts.values),
            )
        )
        n_windows = 1 + -(-np.maximum(lengths - context, 0) // stride)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = stride * concat_ranges(np.zeros_like(n_windows), n_windows)
        offsets = texts.offsets[text_idx] + starts
        n_remaining = lengths[text_idx] - starts
        overlaps = np.where(starts > 0, context - stride, 0)
        positions = np.arange(context)
        for batch_start in range(0, len(text_idx), self.settings.windows_per_step):
            batch = slice(batch_start, batch_start + self.settings.windows_per_step)
            loss_mask = (positions >= overlaps[batch, None]) & (
                positions < n_remaining[batch, None]
            )
            yield WindowBatch(
                text_idx[batch],
                embedding_rows[offsets[batch]],
                targets[offsets[batch]],
                loss_mask,
            )

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each text."""
        log_probs = np.add.reduceat(
            self.log_share_of_class.take(texts.values), texts.offsets[:-1]
        )
        weights = self.view(self.parameters)
        for batch in self.windows(texts, self.settings.stride):
            inputs, *_, attn_output = self._attend(weights, batch.rows)
            scored_idx = np.flatnonzero(batch.counts)
            padded_idx = np.resize(
                scored_idx, len(scored_idx) + -len(scored_idx) % POSITIONS_PER_BLOCK
            )
            features = (
                x.reshape(-1, self.settings.width).take(padded_idx, axis=0)
                for x in (inputs, attn_output)
            )
            _, odds = _compute_class_odds(weights, *features)
            probs = odds.take(
                _flat_class_indices(batch.classes.take(padded_idx), odds)
            ) / _sum_odds(odds)
            window_totals = np.bincount(
                scored_idx // self.settings.context,
                np.log(probs).ravel()[: len(scored_idx)],
            )
            np.add.at(log_probs, batch.owners, window_totals)
        return log_probs

    def gradient(self, weights: Weights, batch: WindowBatch) -> np.ndarray:
        """Return the gradient of the loss, laid out like ``parameters``.

        The loss is the negative log-likelihood of the target classes, summed over unmasked positions.
        """
        inputs, keys, queries, attn_weights, attn_output = self._attend(
            weights, batch.rows
        )
        width = self.settings.width
        features, d_logits = _compute_class_odds(
            weights, inputs.reshape(-1, width), attn_output.reshape(-1, width)
        )

        loss_mask = batch.counts.reshape(len(d_logits), 1, -1).astype(inputs.dtype)
        d_logits *= loss_mask / _sum_odds(d_logits)
        d_logits.ravel()[_flat_class_indices(batch.classes, d_logits)] -= loss_mask
        d_inputs, d_attn_output = (
            (d_logits.mT @ half.copy()).reshape(inputs.shape)
            for half in np.hsplit(weights.output[:, :-1], 2)
        )
        d_scores = d_attn_output @ keys
        d_scores -= _row_sums(d_attn_output * attn_output)[..., None]
        d_scores *= attn_weights
        d_queries = (d_scores @ inputs).reshape(-1, width)
        d_inputs += (d_queries @ weights.query_key.T.copy()).reshape(inputs.shape)
        d_inputs += attn_weights.mT @ d_attn_output
        d_inputs += d_scores.mT @ queries

        gradient = np.zeros(len(self.parameters), inputs.dtype)
        d_weights = self.view(gradient)
        for dim, d_column in enumerate(d_inputs.reshape(-1, width).T):
            d_weights.embeddings[:, dim] = np.bincount(
                batch.rows.ravel(), d_column, len(weights.embeddings)
            )
        d_weights.query_key[:] = inputs.reshape(-1, width).T @ d_queries
        d_weights.distance_bias[:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_weights.output[:] = (d_logits @ features.mT).sum(axis=0)
        return gradient

    def _attend(
        self, weights: Weights, embedding_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embeddings, keys, queries, causal attention weights and attention output for a batch."""
        width = self.settings.width
        inputs = weights.embeddings.take(embedding_rows, axis=0)
        queries = (inputs.reshape(-1, width) @ weights.query_key).reshape(inputs.shape)
        keys = np.ascontiguousarray(inputs.mT)
        attn_weights = _exp2_in_place(LOG2_E * queries @ keys)
        attn_weights *= (
            np.exp(weights.distance_bias)[self._distances] * self._is_visible
        )
        attn_weights *= 1 / _row_sums(attn_weights)[..., None]
        return inputs, keys, queries, attn_weights, attn_weights @ inputs

    def trained(self, text_batches: Iterator[Ragged]) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam on a copy of the parameters and return it with the number of tokens processed."""
        parameters = self.parameters.copy()
        weights = self.view(parameters)
        exp_avg = np.zeros_like(parameters)
        exp_avg_sq = np.zeros_like(parameters)
        n_tokens = n_steps = 0
        for texts in text_batches:
            n_tokens += len(texts.values)
            for batch in self.windows(texts, self.settings.context):
                # The epsilon keeps the moments of unused embedding rows from decaying into slow subnormal floats.
                gradient = self.gradient(weights, batch) + np.float32(1e-12)
                n_steps += 1
                exp_avg += (gradient - exp_avg) * (0.1 / (1 - 0.9**n_steps))
                exp_avg_sq += (gradient * gradient - exp_avg_sq) * (
                    0.01 / (1 - 0.99**n_steps)
                )
                parameters -= (
                    self.settings.learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-2)
                )
        return parameters, n_tokens


def _compute_class_odds(
    weights: Weights, inputs: np.ndarray, attn_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and unnormalized class probabilities, in blocks with one column per position."""
    n_cols = gcd(len(inputs), POSITIONS_PER_BLOCK)
    width = inputs.shape[1]
    features = np.empty((len(inputs) // n_cols, 2 * width + 1, n_cols), inputs.dtype)
    np.concatenate(
        [x.reshape(-1, n_cols, width).mT for x in (inputs, attn_output)],
        axis=1,
        out=features[:, :-1],
    )
    features[:, -1] = 1
    return features, _exp2_in_place(LOG2_E * weights.output @ features)


def _sum_odds(odds: np.ndarray) -> np.ndarray:
    return np.ones((1, odds.shape[1]), odds.dtype) @ odds


def _exp2_in_place(exponents: np.ndarray) -> np.ndarray:
    if max(exponents.max(), -exponents.min()) > MAX_EXPONENT:
        np.clip(exponents, -MAX_EXPONENT, MAX_EXPONENT, out=exponents)
    return np.exp2(exponents, out=exponents)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, which is much faster than ``sum`` for a short axis."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        values.shape[:-1]
    )


def _flat_class_indices(targets: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Return the index of each position's target class in the flattened ``odds``."""
    n_blocks, n_classes, n_cols = odds.shape
    rows = (
        targets.reshape(n_blocks, 1, n_cols)
        + n_classes * np.arange(n_blocks)[:, None, None]
    )
    return rows * n_cols + np.arange(n_cols)
