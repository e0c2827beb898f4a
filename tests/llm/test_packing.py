"""Tests for tokenizing documents into chunks and packing the chunks into sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from ordermill.frames import create_local_dataframe
from ordermill.llm import queries, tokenizing
from ordermill.llm.packing import (
    assemble_sequences,
    pack_lengths,
    pack_pieces,
    place_by_squares,
)
from ordermill.llm.tokenizing import (
    tokenize_into_pieces,
    resolve_tokenizer_path,
    widen_token_ids,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "it",
    "'s",
    "'",
    "7",
    "é",
    "…",
    "<",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [".", ",", "!", "a\n"]
TEXT_FRAGMENTS += [
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c",
    "\x85",
]


def reference_chunks(rows, tokenizer_name, chunk_size):
    """Yield the expected chunks by tokenizing each full text and splitting it from the end."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -chunk_size)[::-1]):
            start = max(end - chunk_size, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def check_sequence_fills(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the token counts."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return list(token_counts.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1_000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(6_000)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, random_text(rng, 30_000), "x" * 50_000])
    ]
    rows += [(None, "twice")] * 2
    chunks_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        2,
        7,
    )
    assert_rows(chunks_df, reference_chunks(rows, name, 7))


@pytest.mark.parametrize(
    ("end_id", "width"),
    [(0, 1), (255, 1), (256, 2), (65_535, 2), (65_536, 3), (2**24, 4), (2**32 - 1, 4)],
)
def test_narrow_token_ids_round_trip_at_every_byte_width(spark, end_id, width):
    docs_df = documents(
        spark, enumerate([None, *EDGE_CASE_TEXTS, random_text(random.Random(5), 100)])
    )
    args = resolve_tokenizer_path("byte_bpe_50k.json"), end_id, 7
    narrow_df = tokenize_into_pieces(docs_df, *args, narrow=True)
    assert narrow_df.where("doc_id = 0").first().ids == end_id.to_bytes(width, "little")
    assert_rows(
        narrow_df.withColumn("ids", widen_token_ids("ids", "length")),
        collect_sorted_rows(tokenize_into_pieces(docs_df, *args)),
    )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(loads):
        return sum(count**2 for load, count in Counter(loads).items() if 0 < load < 12)

    lengths, loads = np.random.default_rng(2).integers(1, 13, 400), [0]
    for length, sequence_id, offset in zip(
        lengths, *place_by_squares(lengths, 12), strict=True
    ):
        candidate_costs = [
            sum_of_squares([*loads[:i], load + length, *loads[i + 1 :]])
            for i, load in enumerate(loads)
            if load + length <= 12
        ]
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
        assert sum_of_squares(loads) == min(candidate_costs)
        loads += [0] * bool(loads[-1])


def test_repacking_underfilled_sequences_is_near_optimal():
    lengths = np.sort(
        np.random.default_rng(3).lognormal(6, 1, 4_000).astype(int) % 1024 + 1
    )[::-1]
    single_pass_count, repacked_count = (
        len(set(pack(lengths, 1024)[0])) for pack in (place_by_squares, pack_lengths)
    )
    assert (
        repacked_count < single_pass_count
        and repacked_count < 1.01 * lengths.sum() / 1024
    )


def test_assembled_sequences_preserve_document_chunks(spark):
    rng = random.Random(4)
    rows = [(doc_id, random_text(rng, rng.randrange(25))) for doc_id in range(200)]
    chunks_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json"), 2, 32
    )
    packed_df = pack_pieces(chunks_df, 32, shard_pieces=100)
    assert_rows(
        pack_pieces(chunks_df.repartition(5), 32, shard_pieces=100),
        collect_sorted_rows(packed_df),
    )

    unpacked_chunks = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], 32], strict=True
        )
    ]
    assert_rows(chunks_df.select("doc_id", "ids"), unpacked_chunks)


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(None, 0, 3)] * 400 + [(doc_id, 0, 1 + doc_id % 8) for doc_id in range(400)]
    chunks_df = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id long, piece int, length long")
    )
    packed_df = pack_pieces(chunks_df, 8, shard_pieces=100)
    assert sum(check_sequence_fills(packed_df, 8)) == sum(length for *_, length in rows)
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_df.collect()).values())
        < 150
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    chunks_df = create_local_dataframe(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(PySparkException, match="must be 1 to 8"):
        pack_pieces(chunks_df, 8)


def test_empty_input_produces_no_sequences(spark):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_tokenize_and_pack_matches_plan_checksums_and_placements(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(6), 3_000)]),
        *[(None, "twice")] * 2,
    ]
    packed_df = queries.tokenize_and_pack(documents(spark, rows))
    assert_rows(
        packed_df.select(packed_df.columns[:5]),
        reference_chunks(rows, "byte_bpe_50k.json", 1024),
    )
    assert_rows(
        packed_df.drop("ids"),
        collect_sorted_rows(queries.build_packing_plan(documents(spark, rows))),
    )


def test_query_packs_all_tokens_with_high_utilization(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_df = queries.packed_sequences(spark, medium_dir)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [
            (*span, zlib.crc32(ids))
            for *span, ids in reference_chunks(rows, "byte_bpe_50k.json", 1024)
        ],
    )
    assert np.mean(check_sequence_fills(packed_df, 1024)) > 0.99 * 1024
