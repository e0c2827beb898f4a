"""Tests for the corpus pipeline stages, using synthetic documents with one defect each."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.frames import create_local_dataframe
from ordermill.llm import queries
from ordermill.llm.tokenizing import resolve_tokenizer_path
from ordermill.sources.scratch import materialize, shared_folder
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def encode_text(text):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def stored_bytes(directory):
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*.parquet"))


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, medium_dir):
    rng = random.Random(1)
    first_text = random_text(rng, 300)
    second_text = random_text(rng, 300)
    texts = [
        (1, first_text),
        (1, first_text),
        (2, first_text.replace(" ", "", 1)),
        (3, second_text),
        (4, replace_random_words(rng, second_text, 3)),
        (5, f"{random_text(rng, 60)} stupid worthless idiot"),
        (6, None),
        (7, ""),
        (8, random_text(rng, 60_000)),
        (None, random_text(rng, 10)),
    ]
    rows = [
        (doc_id, text, None, "long" if doc_id == 8 else None, None)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(create_local_dataframe(spark, rows, SCHEMA))
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir), name)
        doc_rows = docs.where("piece = 0") if name == "packing" else docs
        ids_by_stage[name] = [
            doc_id
            for (doc_id,) in doc_rows.select("doc_id").orderBy("doc_id").collect()
        ]
    assert ids_by_stage == {
        "toxicity": [None, 1, 1, 2, 3, 4, 6, 7, 8],
        "exact_dedup": [None, 1, 3, 4, 6, 8],
        "near_dedup": [None, 1, 3, 6, 8],
        "source_mix": [None, None, 1, 1, 3, 3, 8, 8],
        "packing": [None, None, 1, 1, 3, 3, 8, 8],
    }


def test_sample_data_yields_full_sequences_of_clean_documents(spark, medium_dir):
    pieces = corpus_pipeline.run(spark, medium_dir).toPandas()
    assert pieces.groupby("sequence_id").length.sum().mean() == pytest.approx(
        1024, rel=0.01
    )

    docs, labels = (
        queries.read_table(spark, medium_dir, name).toPandas()
        for name in ("documents", "labels")
    )
    assert docs[docs.doc_id.isin(pieces.doc_id)].text.is_unique
    retention_by_label = labels.doc_id.isin(pieces.doc_id).groupby(labels.toxic).mean()
    assert retention_by_label[1] < 0.1 and retention_by_label[0] > 0.75


def test_packing_preserves_token_ids(spark, small_dir):
    docs = documents(spark, [(1, "said twice"), (1, "said twice"), (None, None)])
    packed = corpus_pipeline.pack_into_sequences(spark, docs, small_dir)
    expected = [(1, encode_text("said twice"))] * 2 + [(None, encode_text(""))]
    assert_rows(packed.select("doc_id", "ids"), expected)


def test_packing_uses_about_two_scratch_bytes_per_token(spark, small_dir):
    rng = random.Random(3)
    docs = documents(
        spark, [(doc_id, random_text(rng, 2_000)) for doc_id in range(100)]
    )
    bytes_before = stored_bytes(shared_folder(spark))
    pieces = corpus_pipeline.pack_into_sequences(spark, docs, small_dir).collect()
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert stored_bytes(shared_folder(spark)) - bytes_before < 2.2 * sum(
        piece.length for piece in pieces
    )


@pytest.mark.parametrize("name", ["exact_dedup", "source_mix"])
def test_stage_scratch_data_is_smaller_than_input(spark, tmp_path, small_dir, name):
    rng = random.Random(4)
    words = random_text(rng, 5_000).split()
    rows = [
        (n, " ".join(rng.choices(words, k=2_000)), None, "web", None)
        for n in range(100)
    ]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/docs")
    bytes_before = stored_bytes(shared_folder(spark))
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_rows(
        stage(spark, spark.read.parquet(f"{tmp_path}/docs"), small_dir).distinct(), rows
    )
    assert stored_bytes(shared_folder(spark)) - bytes_before < 0.8 * stored_bytes(
        tmp_path
    )


def test_cli_writes_all_mixed_tokens_to_sequences(spark, tmp_path):
    rng = random.Random(2)
    texts = [random_text(rng, num_words) for num_words in (5, 40, 300, 3_000)]
    rows = [(doc_id, text, None, "web", None) for doc_id, text in enumerate(texts * 2)]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus_pipeline.main(
        [str(tmp_path), f"{tmp_path}/out", "--plan", f"{tmp_path}/plan"], spark
    )

    sequences = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out").select("sequence_id", "ids")
        )
    )
    plan = spark.read.parquet(f"{tmp_path}/plan").collect()
    expected = [encode_text(text) for text in texts]
    reconstructed = [bytearray(len(ids)) for ids in expected]
    for piece in plan:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        reconstructed[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ] = ids
    assert reconstructed == expected
    assert sum(map(len, sequences.values())) == 4 * sum(piece.length for piece in plan)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_dataframe(spark, [], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
