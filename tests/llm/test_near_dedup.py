"""Tests for HyperMinHash sketches, and for near deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import near_dedup, queries
from ordermill.llm.hyperminhash import (
    LshBanding,
    SketchTable,
    compute_registers,
    sorted_hashes,
)
from ordermill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from ordermill.llm.overlaps import OverlapTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_near_duplicates,
    random_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows


def make_sketch_pair(rng, num_shared, unique_counts, precision=8):
    common = {rng.randbytes(8) for _ in range(num_shared)}
    sets = [
        common | {rng.randbytes(8) for _ in range(count)} for count in unique_counts
    ]
    registers = np.stack(
        [compute_registers(sorted_hashes(elements), precision) for elements in sets]
    )
    return registers, SketchTable(
        registers, np.array([len(elements) for elements in sets])
    )


@pytest.mark.parametrize(
    ("shared", "own"), [(4, (1, 0)), (40, (5, 5)), (1200, (150, 150))]
)
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(shared, own):
    rng = random.Random(1)
    banding = LshBanding(8, 6)
    estimates = []
    for _ in range(500):
        registers, table = make_sketch_pair(rng, shared, own)
        assert (banding.keys(registers[0]) == banding.keys(registers[1])).any()
        assert table.plausible(0, np.array([1]), 0.8).tolist() == [1]
        estimates.append(table.jaccard(0, np.array([1]))[0])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_jaccard_estimate_corrects_for_collisions_between_disjoint_sets():
    rng = random.Random(2)
    collision_rates = []
    estimates = []
    for _ in range(400):
        registers, table = make_sketch_pair(rng, 0, (4000, 4000), precision=11)
        collision_rates.append(
            np.mean((registers[0] == registers[1]) & (registers[0] > 0))
        )
        estimates.append(table.jaccard(0, np.array([1]))[0])
        assert not table.plausible(0, np.array([1]), 0.8).size
    assert abs(np.mean(estimates)) < np.mean(collision_rates) / 3


@pytest.mark.parametrize("universe", [0, 1, 63, 64, 65, 700])
def test_bitset_overlap_counts_match_set_intersections(universe):
    rng = random.Random(8)
    elements = [b"%d" % number for number in range(universe)]
    sets = [elements, elements, [], [b"alone"]]
    sets += [rng.sample(elements, rng.randint(0, universe)) for _ in range(12)]
    table = OverlapTable([pa.array(values, pa.binary()) for values in sets])
    for index, members in enumerate(sets):
        other_indices = np.delete(np.arange(len(sets)), index)
        assert table.shared(index, other_indices).tolist() == [
            len({*members} & {*sets[n]}) for n in other_indices
        ]


def test_matches_are_exact_at_threshold_and_cluster_transitively(spark):
    words = random_text(random.Random(3), 130).split()
    lengths = {9: 81, 5: 101, 7: 126, 1: 64}
    rows = [(doc_id, " ".join(words[:length])) for doc_id, length in lengths.items()]
    assert_rows(
        mark_near_duplicates(documents(spark, rows), SimilarityConfig(shingle_words=2)),
        [(9, 80, 5, False), (5, 100, 5, True), (7, 125, 5, False), (1, 63, 1, True)],
    )


def test_handles_edge_case_short_and_long_texts(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 150_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "école",
        "École",
        long_text,
        replace_random_words(rng, long_text, 900),
    ]
    rows = list(enumerate(texts))
    assert_rows(
        mark_near_duplicates(documents(spark, rows)),
        brute_force_near_duplicates(rows, 5),
    )


@pytest.mark.parametrize("block_texts", [4, 256])
def test_finds_all_matches_among_many_near_threshold_candidates(spark, block_texts):
    rng = random.Random(5)
    original = random_text(rng, 200)
    outliers = [replace_random_words(rng, original, 13) for _ in range(30)]
    close_variants = [
        replace_random_words(rng, original, rng.randrange(8)) for _ in range(50)
    ]
    texts = (
        close_variants
        + outliers
        + [replace_random_words(rng, text, rng.randint(9, 12)) for text in outliers]
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    config = SimilarityConfig(shingle_words=2, block_texts=block_texts)
    assert_rows(
        mark_near_duplicates(documents(spark, rows), config),
        brute_force_near_duplicates(rows, 2),
    )


def test_finds_duplicates_that_share_only_an_oversized_bucket(spark):
    """With one LSH band and most texts in one bucket, matching relies on block-pair comparison."""
    rng = random.Random(6)
    config = SimilarityConfig(
        shingle_words=1, percent=98, precision=1, band_width=2, block_texts=3
    )
    banding = LshBanding(1, 2)
    passage = random_text(rng, 400)

    def compute_band_key(text):
        return banding.keys(
            compute_registers(sorted_hashes(config.shingles(text.encode())), 1)
        )[0]

    originals = [f"{passage} {random_text(rng, 12)}" for _ in range(25)]
    pairs = [
        (text, f"{text} too")
        for text in originals
        if compute_band_key(f"{text} too") == compute_band_key(passage)
    ]
    rows = list(enumerate(text for pair in pairs for text in pair))
    marked = mark_near_duplicates(documents(spark, rows), config)
    assert len(rows) > 30
    assert_rows(
        marked.select("doc_id", "component_id"), [(n, n - n % 2) for n, _ in rows]
    )


def test_templated_pages_are_pruned_before_block_comparison(spark, monkeypatch):
    rng = random.Random(7)
    original_block_pairs = near_dedup._block_pairs
    node_counts = []
    template = random_text(rng, 200)
    texts = [f"{template} {random_text(rng, 30)}" for _ in range(150)]
    rows = list(enumerate([*texts, f"{texts[0]} too"]))

    def spy_block_pairs(oversized_buckets, components):
        node_counts.append(oversized_buckets.select("node").distinct().count())
        return original_block_pairs(oversized_buckets, components)

    monkeypatch.setattr(near_dedup, "_block_pairs", spy_block_pairs)
    marked = mark_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=8)
    )
    assert_rows(marked, brute_force_near_duplicates(rows, 5))
    assert node_counts == [2]


def test_handles_duplicate_ids_null_ids_and_clashing_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (2, "b"), (None, "b"), (None, "c"), (3, None)]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [*rows[:2], (2, "b"), (None, "c"), (3, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_reference(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    marked = queries.near_duplicates(spark, small_dir)
    assert [dtype for _, dtype in marked.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_rows(marked, brute_force_near_duplicates(rows, 2))
