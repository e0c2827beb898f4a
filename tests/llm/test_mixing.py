"""Tests for source mixing: token targets, token usage and schedule balance."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from ordermill.frames import create_local_dataframe
from ordermill.llm import queries
from ordermill.llm.mixing import mix_sources, named_weights
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns, split_words
from tests.support.comparison import assert_rows, collect_sorted_rows


def make_sized_docs(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, source string, size long")


def reference_capped_targets(sizes):
    """Compute per-source targets by iteratively capping sources and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        budget_per_weight = remaining_budget / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        ]
        for source in over_cap or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 2 * sizes[source]
            )
    return targets


def assert_valid_mix(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    targets = reference_capped_targets(sizes)
    usage = queries.source_mix(spark, data_dir)
    assert_rows(
        usage.select("doc_id", "size", "source_size", "target"),
        [
            (
                doc.doc_id,
                len(split_words(doc.text)),
                sizes[doc.source],
                float(targets[doc.source]),
            )
            for doc in docs
        ],
    )
    assert usage.where("taken < 0 OR taken > 2 * size").isEmpty()
    for source, tokens_taken in usage.groupBy("source").sum("taken").collect():
        assert abs(tokens_taken - targets[source]) <= 1


def test_query_meets_targets_on_sample_data(spark, medium_dir):
    assert_valid_mix(spark, medium_dir)


def test_handles_edge_case_texts_sources_and_ids(spark, tmp_path):
    sources = cycle(
        ["b", None, "", "\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}", "B"]
    )
    rows = [*zip(range(60), sources, cycle(EDGE_CASE_TEXTS)), (70, "wordless", None)]
    rows += [(None, "b", "a long one " * 100_000), *[(71, "twice", "same row")] * 2]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_valid_mix(spark, str(tmp_path))


@pytest.fixture
def skewed(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    sources = rng.choices(["web", "books", None, "unwanted"], [6, 2, 1, 1], k=1_500)
    return make_sized_docs(
        spark, [(n, source, rng.randrange(120)) for n, source in enumerate(sources)]
    )


def run_mix(docs, seed=0):
    weights = named_weights({"web": 5, "books": 3, None: 2})
    return mix_sources(docs, "size", weights, max_epochs=4, block_tokens=50, seed=seed)


def test_every_schedule_window_matches_source_weights(skewed):
    slots = defaultdict(list)
    for span in run_mix(skewed).schedule().orderBy("slot", "offset").collect():
        assert span.offset == sum(previous.length for previous in slots[span.slot])
        slots[span.slot].append(span)
    assert all(len({span.source for span in spans}) == 1 for spans in slots.values())
    assert (
        sum(spans[-1].offset + spans[-1].length != 50 for spans in slots.values()) <= 3
    )

    for source, share in {"web": 0.5, "books": 0.3, None: 0.2, "unwanted": 0}.items():
        cumulative_deviation = np.cumsum(
            [(spans[0].source == source) - share for spans in slots.values()]
        )
        assert np.ptp(cumulative_deviation) < math.log2(len(slots))


def test_schedule_depends_on_seed_but_not_on_partitioning(skewed):
    schedule = collect_sorted_rows(run_mix(skewed).schedule())
    assert_rows(run_mix(skewed.repartition(5)).schedule(), schedule)
    assert collect_sorted_rows(run_mix(skewed, seed=1).schedule()) != schedule


def test_upsampling_preserves_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", -1),
        (4, "b", 90),
    ]
    docs = with_clashing_columns(make_sized_docs(spark, rows))
    mix = mix_sources(docs, "size", named_weights({"a": 1}), max_epochs=2)
    assert mix.documents().dtypes == docs.dtypes
    assert_rows(mix.documents(), docs.where("size = 5").collect() * 2)
    assert_rows(
        mix.usage().select("doc_id", "target", "taken"),
        [
            (1, 30.0, 10),
            (1, 30.0, 10),
            (None, 30.0, 10),
            (2, 30.0, 0),
            (3, 30.0, 0),
            (4, 0.0, 0),
        ],
    )


def test_documents_match_schedule_starts_without_a_shuffle(spark, skewed, capsys):
    mix = run_mix(
        skewed.union(make_sized_docs(spark, [(7, "books", 9), (None, None, 30)] * 400))
    )
    mixed_docs = mix.documents()
    first_spans = mix.schedule().where("start = 0").select("doc_id", "source")
    assert_rows(mixed_docs.select("doc_id", "source"), collect_sorted_rows(first_spans))
    mixed_docs.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_partial_epoch_can_end_within_duplicate_rows(spark):
    docs = make_sized_docs(spark, [(1, "a", 10)] * 8)
    mix = mix_sources(
        docs, "size", named_weights({"a": 1}), budget_share=1.3, max_epochs=2
    )
    assert mix.documents().count() == 11


def test_empty_input_returns_empty_mix(spark):
    mix = queries.plan_training_mix(make_sized_docs(spark, []), "size")
    assert mix.usage().collect() == mix.documents().collect() == []
