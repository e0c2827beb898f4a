"""Tests for the quality and toxicity classifiers. The insults and junk text are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.llm import queries
from ordermill.llm.compression_quality import fit_compression_model
from ordermill.llm.labelled import TrainingExamples, assign_fold, sample_examples
from ordermill.llm.toxicity import drop_toxic, fit_subword_model, subwords
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows, collect_sorted_rows

CLASSIFIERS = [
    pytest.param(queries.quality_scores, "quality", 5, 0, id="quality"),
    pytest.param(queries.toxicity_scores, "toxic", 4, 2, id="toxicity"),
]


@pytest.fixture(scope="module")
def insult_model():
    rng = random.Random(1)
    clean = [random_text(rng, 40).encode() for _ in range(150)]
    toxic = [
        f"{random_text(rng, 40)} {word}".encode()
        for word in ["blockhead", "pipsqueak"] * 25
    ]
    return fit_subword_model(TrainingExamples(clean, toxic, 0.25))


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_per_class_recall_and_precision_on_held_out_rows(
    spark, large_dir, query, label, folds, fold
):
    scored = query(spark, large_dir).toPandas()
    assert len(scored) == queries.read_table(spark, large_dir, "documents").count()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= 0.3)

    labels = queries.read_table(spark, large_dir, "labels").toPandas()
    held_out = scored[scored.held_out].merge(labels)
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.groupby(held_out[label]).mean().min() > 0.88
    assert is_correct.groupby(held_out.predicted).mean().min() > 0.92


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_scores_ignore_held_out_labels(
    spark, medium_dir, tmp_path, query, label, folds, fold
):
    labels, docs = (
        queries.read_table(spark, medium_dir, name) for name in ("labels", "documents")
    )
    flipped = F.when(assign_fold("doc_id", folds) == fold, 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        query(spark, str(tmp_path)), collect_sorted_rows(query(spark, medium_dir))
    )


def test_subword_model_generalizes_to_unseen_misspellings(insult_model):
    score = insult_model.scorer()
    text = random_text(random.Random(2), 20)
    assert score(text.encode()) < 0.1
    for misspelling in ("BLOCKHEAD!", "blokhead", "pipsqueeak", "p1psqueak"):
        assert score(f"{text} {misspelling}".encode()) > 0.5


def test_short_text_is_not_flagged_for_incidental_subword_overlap(insult_model):
    score = insult_model.scorer()
    assert max(score(word) for word in (b"bread", b"blue", b"pie", b"teak")) < 0.3
    assert min(score(word) for word in (b"blockhead", b"pipsqueak")) > 0.9


def test_long_text_subwords_match_per_word_subwords():
    text = random_text(random.Random(3), 12_000).encode()
    text_ngrams = np.concatenate(list(subwords(text)))
    per_word_ngrams = np.concatenate(
        [ngrams for word in text.split() for ngrams in subwords(word)]
    )
    assert np.array_equal(np.sort(text_ngrams), np.sort(per_word_ngrams))


def test_detects_toxicity_at_end_of_long_text(spark, insult_model):
    clean_text = random_text(random.Random(4), 100_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text + " blockhead" * 4_000),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    filtered = drop_toxic(docs, insult_model, 0.3)
    assert filtered.dtypes == docs.dtypes
    assert_rows(filtered.select("doc_id"), [(1,), (1,), (None,)])


def test_compression_model_separates_junk_from_clean_text():
    rng = random.Random(5)

    def make_junk(num_words):
        return random_text(rng, num_words).upper().replace(" ", "!! ").encode()

    clean = [random_text(rng, 80).encode() for _ in range(60)]
    score = fit_compression_model(
        TrainingExamples([make_junk(80) for _ in range(30)], clean, 0.7)
    ).scorer()
    assert score(random_text(rng, 50_000).encode()) > 0.9
    assert score(random_text(rng, 2_000).encode() + make_junk(50_000)) < 0.1


@pytest.mark.parametrize("fit", [fit_compression_model, fit_subword_model])
@pytest.mark.parametrize(
    ("examples", "lowest", "highest"),
    [
        (TrainingExamples([], [], 0.0), 0, 0.001),
        (TrainingExamples([], [b"yes"], 1.0), 0.999, 1),
        (TrainingExamples([b""], [b""], 0.5), 0, 1),
        (TrainingExamples([b"no"], [b"yes", b"yes indeed"], 0.5), 0, 1),
    ],
)
def test_scores_edge_case_texts_with_few_or_no_labels(
    spark, fit, examples, lowest, highest
):
    score = fit(examples).score("text")
    scores = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(score).collect()
    assert all(lowest <= value <= highest for (value,) in scores)
    assert scores[0] == scores[1]
    assert documents(spark, []).select(score).collect() == []


def test_sampling_skips_invalid_labels_and_deduplicates(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels = [(1, 0), (2, 0), (3, 0), (3, 1), (4, None), (4, 7), (None, 1), (9, 1)]
    examples = sample_examples(
        docs, create_local_dataframe(spark, labels, "doc_id long, bad int"), "bad"
    )
    assert examples == TrainingExamples([b"a"], [b""], pytest.approx(1 / 3))


def test_sampling_respects_row_and_byte_limits(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "lpad(id, if(id < 100, 100, 4)) AS text"
    )
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id < 100) AS long")
    examples = sample_examples(
        docs, labels, "long", rows_per_class=20, bytes_per_class=550
    )
    assert (len(examples.negatives), len(examples.positives)) == (20, 5)
    assert examples.weights @ examples.labels == pytest.approx(0.25)
    assert sample_examples(docs, labels, "long", max_text_bytes=99).positives == []
