"""Bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.frames import union_all
from ordermill.llm.texts import to_utf8_bytes
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

CLASSES = (0, 1)


@dataclass(frozen=True)
class TrainingExamples:
    """Distinct UTF-8 texts of classes 0 and 1, and the positive rate before sampling."""

    negatives: list[bytes]
    positives: list[bytes]
    positive_share: float

    @property
    def texts(self) -> list[bytes]:
        return self.negatives + self.positives

    @property
    def labels(self) -> np.ndarray:
        return np.repeat(CLASSES, [len(self.negatives), len(self.positives)])

    @property
    def weights(self) -> np.ndarray:
        """Sample weights that sum to 1 and restore the class proportions from before sampling."""
        class_priors = np.array([1 - self.positive_share, self.positive_share])
        return class_priors[self.labels] / np.bincount(self.labels)[self.labels]


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign ids to folds by the CRC-32 of their string form. A null id gets a null fold."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_class: int = 3000,
    bytes_per_class: int = 16 * 1024**2,
    max_text_bytes: int = 1024**2,
) -> TrainingExamples:
    """Sample whole texts of `docs` (`doc_id`, `text`) found in `labels` (`doc_id`, `label_column`).

    Each class is capped at `rows_per_class` texts and `bytes_per_class` bytes, taken in id hash
    order so the sample is deterministic. Texts over `max_text_bytes` are skipped, as they would
    dominate the byte budget. Null ids and labels other than 0 and 1 are dropped, and an id with
    conflicting labels counts as 1. Null text is treated as empty. Texts are deduplicated per class.
    """
    doc_id = F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    labels_by_id = (
        labels.select(doc_id, F.col(label_column).cast("int").alias("label"))
        .where(F.col("label").isin(*CLASSES))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched = lookup_join(docs.select("doc_id"), labels_by_id, "doc_id").distinct()
    labelled = materialize(matched.withColumn("draw", F.xxhash64("doc_id")), "labelled")
    sampled_ids = union_all(
        labelled.where(F.col("label") == value).orderBy("draw").limit(rows_per_class)
        for value in CLASSES
    )
    running_window = Window.partitionBy("label").orderBy("draw", "text")
    sample = (
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .where(F.length("text") <= max_text_bytes)
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn("rows", F.count("*").over(running_window))
        .withColumn("bytes", F.sum(F.length("text")).over(running_window))
        .where((F.col("rows") <= rows_per_class) & (F.col("bytes") <= bytes_per_class))
        .collect()
    )
    sample.sort(key=lambda row: row.rows)
    negatives, positives = (
        [bytes(row.text) for row in sample if row.label == c] for c in CLASSES
    )
    return TrainingExamples(
        negatives, positives, labelled.agg(F.avg("label")).first()[0] or 0.0
    )


def logit(probability: float) -> float:
    """Return the log odds of a probability, clipped to stay finite at 0 and 1."""
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
