"""A classifier over averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each text is represented as a bag of its words' character n-grams, hashed into rows of an embedding
table. An out-of-vocabulary word, such as a misspelt insult, still shares most of its rows with a
word seen in training.
"""

from collections.abc import Sequence
from itertools import cycle, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seqfeed.llm import arrays
from seqfeed.llm.adam import Adam

_BUCKET_BITS = 20
_N_BUCKETS = 1 << _BUCKET_BITS
_SHORTEST, _LONGEST = 3, 6
_MULTIPLIER = np.uint32(0x9E3779B1)
_SIGNS = np.array([-1, 1], np.float32)

# Equivalent to six standard deviations, which very few buckets reach by chance.
_G_TEST_THRESHOLD = 36
# Embeddings with a smaller learning rate factor are frozen at zero.
_MIN_LR_FACTOR = 0.002


class SubwordBags:
    """Hashed character n-grams for a batch of texts, stored once per distinct word."""

    def __init__(self, texts: pa.Array):
        words, self._text_bounds = arrays.split_words(texts)
        vocabulary, self._word_ids = arrays.distinct(words)
        self._buckets, self._word_bounds = _hash_ngrams(vocabulary)
        ngrams_per_word = np.diff(self._word_bounds)[self._word_ids]
        self._sizes = np.maximum(arrays.row_sums(ngrams_per_word, self._text_bounds), 1)

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value over each text's n-grams, or 0 for a text with none."""
        word_sums = arrays.row_sums(
            bucket_values.take(self._buckets), self._word_bounds
        )
        text_sums = arrays.row_sums(
            word_sums.astype(float)[self._word_ids], self._text_bounds
        )
        return text_sums / self._sizes

    def share_out(self, text_values: np.ndarray) -> np.ndarray:
        """Distribute each text's value over its n-gram buckets (the transpose of ``average``)."""
        contributions = np.repeat(text_values / self._sizes, np.diff(self._text_bounds))
        ngram_values = np.repeat(
            np.bincount(self._word_ids, contributions), np.diff(self._word_bounds)
        )
        return np.bincount(self._buckets, ngram_values, _N_BUCKETS).astype(np.float32)

    def count_texts(self, labels: np.ndarray) -> np.ndarray:
        """Return the document frequency of each bucket, per label."""
        counts = np.zeros((2, _N_BUCKETS))
        n_ngrams = np.diff(self._word_bounds)
        for label, (start, stop) in zip(labels, pairwise(self._text_bounds)):
            word_ids = np.unique(self._word_ids[start:stop])
            ngram_indices = arrays.ranges(
                self._word_bounds[word_ids], n_ngrams[word_ids]
            )
            counts[label][self._buckets[ngram_indices]] += 1
        return counts


LabelledBags = tuple[SubwordBags, np.ndarray]


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets of each lowercased, space-padded word, and the per-word bounds."""
    padded_text = " " + arrays.join_words(words)[0].decode(errors="replace").lower()
    code_points = np.frombuffer(
        (padded_text + " " * _LONGEST).encode("utf-32le"), np.uint32
    )
    n = len(padded_text)
    hashes = np.zeros(n, np.uint32)
    in_word = np.ones(n, bool)
    buckets, valid_masks = [], []
    for offset in range(_LONGEST):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ code_points[offset : offset + n]
        ) * _MULTIPLIER
        if offset + 1 >= _SHORTEST:
            in_word = in_word & (code_points[offset - 1 : offset - 1 + n] != ord(" "))
            buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
            valid_masks.append(in_word)
    ngram_bounds = arrays.sizes_to_bounds(np.sum(valid_masks, axis=0))
    return (
        np.column_stack(buckets)[np.column_stack(valid_masks)],
        ngram_bounds[:-1][code_points[:n] == ord(" ")],
    )


class SubwordModel(NamedTuple):
    """Per-bucket embeddings and a linear layer mapping their mean to logits for labels 0 and 1.

    A softmax over two labels depends only on the difference of the logits. Averaging and the
    linear layer commute, so that difference is computed per bucket and then averaged.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[LabelledBags],
        embedding_dim: int = 8,
        steps: int = 200,
        rate: float = 0.7,
        seed: int = 42,
    ) -> "SubwordModel":
        """Train the embeddings and linear layer jointly, cycling through the batches.

        The cross-entropy loss is class-balanced. If either label is absent, the model predicts the
        smoothed frequency of label 1 for every text.
        """
        model = cls(
            np.zeros((embedding_dim, _N_BUCKETS), np.float32),
            np.random.default_rng(seed)
            .normal(0, 1, (2, embedding_dim))
            .astype(np.float32),
            np.zeros(2, np.float32),
        )
        label_counts = sum(
            (np.bincount(labels, minlength=2) for _, labels in batches), np.zeros(2)
        )
        if not label_counts.all():
            model.biases[:] = np.log(label_counts + 1)
            return model
        label_weights = len(batches) / (2 * label_counts)
        lr_factors = _compute_lr_factors(batches, label_counts)
        active_buckets = np.flatnonzero(lr_factors >= _MIN_LR_FACTOR)
        unscaled_embeddings = np.zeros((embedding_dim, len(active_buckets)), np.float32)
        optimizer = Adam([unscaled_embeddings, model.weights, model.biases])
        steps = max(steps, len(batches))
        for step, (bags, labels) in enumerate(islice(cycle(batches), steps)):
            errors = (model.probabilities(bags) - labels) * label_weights[labels]
            bucket_errors = bags.share_out(errors)[active_buckets]
            gradients = [
                np.outer(_SIGNS @ model.weights, bucket_errors),
                np.outer(
                    _SIGNS,
                    np.einsum(
                        "wb,b->w", model.embeddings[:, active_buckets], bucket_errors
                    ),
                ),
                _SIGNS * float(errors.sum()),
            ]
            optimizer.step(gradients, rate * (1 - step / steps))
            model.embeddings[:, active_buckets] = (
                unscaled_embeddings * lr_factors[active_buckets]
            )
        return model

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return each text's probability of label 1."""
        bucket_margins = np.einsum("w,wb->b", _SIGNS @ self.weights, self.embeddings)
        margins = bags.average(bucket_margins) + _SIGNS @ self.biases
        return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_lr_factors(
    batches: Sequence[LabelledBags], label_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's learning rate factor from the significance of its label association.

    A few words determine the label of a long text, but its thousands of rare n-grams could fit the
    label equally well. The G-test separates informative n-grams from noise to prevent overfitting.
    """
    doc_frequencies = sum(bags.count_texts(labels) for bags, labels in batches)
    observed = np.stack([doc_frequencies, label_counts[:, None] - doc_frequencies])
    expected = (
        observed.sum(axis=1, keepdims=True)
        * (label_counts / label_counts.sum())[:, None]
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    return (np.clip(g_statistic / _G_TEST_THRESHOLD, 0, 1) ** 3).astype(np.float32)
