"""A quality classifier that compares a text's compressed size under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. The difference of the two compressed
sizes, normalised by their sum, is calibrated into a probability by logistic regression on
held-out texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column

from ordermill.llm.labelled import TrainingExamples, logit, sigmoid
from ordermill.llm.texts import map_texts

# Compress in windows, or back-references within a long text would outweigh the dictionary.
WINDOW_BYTES = 512
LEVEL = 3

_CALIBRATION_FOLDS = 5
_NEWTON_STEPS = 30
_RIDGE = 0.05


@dataclass(frozen=True)
class CompressionModel:
    """The two compression dictionaries and the logistic regression that calibrates them."""

    bad_dictionary: bytes
    good_dictionary: bytes
    slopes: np.ndarray
    intercept: float

    def scorer(self) -> Callable[[bytes], float]:
        """Return a function that predicts the probability that a UTF-8 text is good."""
        extract_features = _make_feature_extractor(
            self.bad_dictionary, self.good_dictionary
        )
        return lambda text: float(
            sigmoid(self.intercept + self.slopes @ extract_features(text))
        )

    def score(self, text: Column | str) -> Column:
        """Score whole texts from 0 to 1. A null or empty text has all-zero features."""
        return map_texts(text, self.scorer, "double")


def fit_compression_model(
    examples: TrainingExamples, dictionary_bytes: int = 256 * 1024
) -> CompressionModel:
    """Train and calibrate the dictionaries. If a class is missing, predict the mean label.

    Calibration uses out-of-fold features, from dictionaries trained without each text's fold.
    """
    if not (examples.negatives and examples.positives):
        return CompressionModel(b"", b"", np.zeros(3), logit(examples.positive_share))

    texts, labels = examples.texts, examples.labels
    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    features = np.zeros((len(texts), 3))
    for fold in range(_CALIBRATION_FOLDS):
        bad, good = (
            [texts[i] for i in np.flatnonzero((folds != fold) & (labels == label))]
            for label in (0, 1)
        )
        extract_features = _make_feature_extractor(
            *_train_dictionaries(bad, good, dictionary_bytes)
        )
        for i in np.flatnonzero(folds == fold):
            features[i] = extract_features(texts[i])
    return CompressionModel(
        *_train_dictionaries(examples.negatives, examples.positives, dictionary_bytes),
        *_fit_logistic_regression(features, labels, examples.weights * len(texts)),
    )


def _split_into_windows(text: bytes) -> list[bytes]:
    """Split a text into the fewest near-equal windows of at most `WINDOW_BYTES`."""
    count = -(-len(text) // WINDOW_BYTES)
    return [
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    ]


def _train_dictionaries(
    bad: Sequence[bytes], good: Sequence[bytes], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train two dictionaries of the same size, to avoid favouring the class with more text."""
    size = min(max_bytes, *(sum(map(len, texts)) // 2 for texts in (bad, good)))
    return _train_dictionary(bad, size), _train_dictionary(good, size)


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    samples = [window for text in texts for window in _split_into_windows(text)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw-content dictionary.
        return b"".join(samples)[: 2 * size]


def _make_feature_extractor(
    bad_dictionary: bytes, good_dictionary: bytes
) -> Callable[[bytes], tuple]:
    """Return a function that extracts a text's normalised size difference and two other features.

    The length-weighted difference reflects that longer texts give a more reliable signal. The
    compression ratio accounts for repetitive texts, which compress well without either dictionary.
    """
    compressors = [
        zstandard.ZstdCompressor(
            level=LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
            write_content_size=False,
        )
        for dictionary in (bad_dictionary, good_dictionary)
    ]

    def extract_features(text: bytes) -> tuple:
        if not text:
            return 0.0, 0.0, 0.0
        windows = _split_into_windows(text)
        bad_size, good_size = (
            sum(map(len, map(c.compress, windows))) for c in compressors
        )
        difference = (bad_size - good_size) / (bad_size + good_size)
        length_weight = len(text) / (len(text) + WINDOW_BYTES)
        return difference, difference * length_weight, min(good_size / len(text), 1.0)

    return extract_features


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit slopes and an intercept by Newton's method, with a small L2 penalty on z-scored inputs."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        gradient = design.T @ (weights * (probs - labels)) + _RIDGE * coefs
        coefs -= np.linalg.solve(hessian + _RIDGE * np.eye(coefs.size), gradient)
    slopes = coefs[:-1] / std
    return slopes, float(coefs[-1] - slopes @ mean)
