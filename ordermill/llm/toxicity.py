"""Toxicity classifier using mean-pooled subword embeddings and a linear softmax layer.

Subwords are the hashed character n-grams of each word, so an unseen misspelling shares most of
its embeddings with the correctly spelled word. See Joulin et al., "Bag of tricks for efficient
text classification" (2017).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.labelled import TrainingExamples, logit, sigmoid
from ordermill.llm.texts import WHITE_SPACE, map_texts

# N-gram length range in characters, including the word boundary markers.
SHORTEST_GRAM, LONGEST_GRAM = 3, 8
BUCKET_BITS = 22

# Pad every bag with this many zero vectors, equivalent to about 50 neutral words. Otherwise one
# spurious match would dominate the average for a very short text.
PADDING_GRAMS = 1000

_SEPARATORS = (WHITE_SPACE + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_CHARACTERS = 65_536


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training and feature selection.

    A few words in hundreds can make a text toxic, and averaging over all subwords would lose that
    signal in the noise. A subword therefore gets an embedding only if it is at least `min_lift`
    times as frequent in toxic texts as in clean ones and its G-test statistic is at least
    `min_evidence`. Only the top `max_subwords` by that statistic are kept. All other subwords
    contribute zero vectors to the average.
    """

    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.03
    weight_decay: float = 2e-4
    min_lift: float = 8.0
    min_evidence: float = 14.0
    max_subwords: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A fitted model: `embeddings` for the selected hash `buckets`, plus the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self) -> Callable[[bytes], float]:
        """Return a function that computes the probability that a UTF-8 text is toxic."""
        # Averaging commutes with the linear layer, so project each embedding only once.
        log_odds = np.zeros(2**BUCKET_BITS, np.float32)
        log_odds[self.buckets] = np.diff(self.embeddings @ self.weights).ravel()
        prior = self.bias[1] - self.bias[0]

        def score(text: bytes) -> float:
            total, count = 0.0, 0
            for ngrams in subwords(text):
                total += float(log_odds.take(ngrams).sum())
                count += ngrams.size
            return float(sigmoid(prior + total / (count + PADDING_GRAMS)))

        return score

    def score(self, text: Column | str) -> Column:
        """Score each full text from 0 to 1. Nulls and texts with no words use only the bias."""
        return map_texts(text, self.scorer, "double")


def drop_toxic(docs: DataFrame, model: SubwordModel, threshold: float) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, leaving all columns unchanged."""
    return docs.where(model.score(F.col("text")) < threshold)


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, one window of text at a time."""
    padded = f" {_normalise_text(text)} "
    for start in range(0, len(padded), _WINDOW_CHARACTERS):
        window = padded[start : start + _WINDOW_CHARACTERS + LONGEST_GRAM - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        is_word_char = code_points != ord(" ")
        hashes = (
            code_points[:-1] * _GOLDEN_MULTIPLIER + code_points[1:]
        ) * _GOLDEN_MULTIPLIER
        in_word = np.arange(hashes.size) < _WINDOW_CHARACTERS
        ngrams = []
        for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _GOLDEN_MULTIPLIER
            in_word = in_word[:-1] & is_word_char[size - 2 : -1]
            ngrams.append(hashes[in_word])
        yield (np.concatenate(ngrams) >> (64 - BUCKET_BITS)).view(np.int64)


def fit_subword_model(
    examples: TrainingExamples, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly fit the embeddings and softmax. Predicts the label mean if a class is missing."""
    rng = np.random.RandomState(training.seed)
    weights = rng.normal(size=(training.dimensions, 2)) / np.sqrt(training.dimensions)
    bias = np.array([0.0, logit(examples.positive_share)])
    if not (examples.negatives and examples.positives):
        return SubwordModel(
            np.empty(0, int), np.empty((0, training.dimensions)), weights, bias
        )

    buckets = _select_informative_buckets(examples, training)
    bags = _Bags.of(examples.texts, buckets)
    targets = np.eye(2)[examples.labels]
    sample_weights = examples.weights[:, None]
    embeddings = np.zeros((buckets.size, training.dimensions))

    def compute_gradients() -> list[np.ndarray]:
        logits = bags.average(embeddings @ weights) + bias
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        logit_grads = (probs - targets) * sample_weights
        subword_grads = bags.spread(logit_grads)
        return [
            subword_grads @ weights.T + training.weight_decay * embeddings,
            embeddings.T @ subword_grads + training.weight_decay * weights,
            logit_grads.sum(axis=0),
        ]

    _optimise_with_adam([embeddings, weights, bias], compute_gradients, training)
    return SubwordModel(buckets, embeddings * _Bags.SCALE, weights, bias)


def _normalise_text(text: bytes) -> str:
    """Lowercase `text` and replace ASCII whitespace and punctuation with spaces."""
    return text.translate(_TO_SPACES).decode(errors="replace").lower()


def _select_informative_buckets(
    examples: TrainingExamples, training: TrainingConfig
) -> np.ndarray:
    """Select the buckets to embed by lift and G-test, counting each word once per text."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    for text, label in zip(examples.texts, examples.labels, strict=True):
        for ngrams in subwords(
            " ".join(set(_normalise_text(text).split(" "))).encode()
        ):
            np.add.at(counts[label], ngrams, np.int32(1))
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    buckets = np.flatnonzero(counts[1])
    observed = counts[:, buckets]
    expected = observed.sum(axis=0) * totals / totals.sum()
    g_stat = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    clean_rate, toxic_rate = observed / totals
    eligible = (g_stat >= training.min_evidence) & (
        toxic_rate >= training.min_lift * clean_rate
    )
    top_idx = np.argsort(-g_stat[eligible], kind="stable")[: training.max_subwords]
    return buckets[eligible][top_idx]


@dataclass(frozen=True)
class _Bags:
    """A sparse (COO) matrix of the relative frequency of each selected subword in each text."""

    # Frequencies are scaled by 1000 during training to keep the embeddings near unit magnitude.
    SCALE = 1000

    texts: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: list[bytes], buckets: np.ndarray) -> "_Bags":
        bucket_to_col = np.full(2**BUCKET_BITS, -1, np.int32)
        bucket_to_col[buckets] = np.arange(buckets.size)
        entries = []
        for row_idx, text in enumerate(texts):
            cols = np.concatenate(
                [bucket_to_col.take(ngrams) for ngrams in subwords(text)]
            )
            unique_cols, counts = np.unique(cols[cols >= 0], return_counts=True)
            frequencies = counts * cls.SCALE / (cols.size + PADDING_GRAMS)
            entries.append(
                (np.full(unique_cols.size, row_idx), unique_cols, frequencies)
            )
        return cls(
            *map(np.concatenate, zip(*entries, strict=True)), (len(texts), buckets.size)
        )

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        """Mean-pool the subword values for each text."""
        return self._product(self.texts, subword_values[self.subwords], self.shape[0])

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate per-text values to their subwords (the transpose of `average`)."""
        return self._product(self.subwords, text_values[self.texts], self.shape[1])

    def _product(
        self, indices: np.ndarray, values: np.ndarray, size: int
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(indices, self.shares * col, size) for col in values.T], 1
        )


def _optimise_with_adam(
    params: list[np.ndarray],
    grad_func: Callable[[], list[np.ndarray]],
    training: TrainingConfig,
) -> None:
    """Update `params` in place using full-batch Adam."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, training.steps + 1):
        step_size = training.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(
            params, grad_func(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-9)
