"""Tests for exact deduplication and the salted join it uses."""

from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from ordermill.llm.salting import ROWS_PER_SALT, add_salt
from ordermill.llm.texts import without_white_space
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows


def test_keeps_smallest_id_and_treats_null_text_as_empty(spark):
    docs = documents(
        spark, [(3, "a"), (2, "a"), (None, "a"), (4, "a "), (6, None), (5, "")]
    )
    assert_rows(
        mark_exact_duplicates(docs, with_text=False),
        [(3, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
        + [(4, 4, 1, True), (6, 5, 2, False), (5, 5, 2, True)],
    )


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(
        spark, [(1, "ab"), (3, "a\vb"), (2, "ab\n"), (4, "a\N{NO-BREAK SPACE}b")]
    )
    deduplicated = drop_exact_duplicates(
        docs, normalise=without_white_space, prefer_longest=True
    )
    assert_rows(deduplicated.select("doc_id"), [(2,), (4,)])


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "c")])
    marked = mark_exact_duplicates(docs, with_text=False, content_hash=F.length)
    assert_rows(
        marked, [(1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False), (4, 4, 1, True)]
    )


def test_deduplicates_identical_rows_and_preserves_columns(spark):
    long_text = "very long " * 500_000
    distinct_rows = [(1, "a"), (None, "b"), (2, long_text), (3, long_text + ".")]
    docs = with_clashing_columns(documents(spark, distinct_rows * 2))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated, docs.distinct().collect())
    assert mark_exact_duplicates(docs).where("kept AND group_size = 2").count() == 4


def test_handles_skew_when_a_third_of_rows_share_one_text(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 1, -1, id)) AS text"
    )
    grouped = mark_exact_duplicates(docs).groupBy("group_size", "kept")
    assert_rows(
        grouped.agg(F.count("*"), F.max("keep_id")),
        [(1, True, 6_000, 8_999), (3_000, True, 1, 1), (3_000, False, 2_999, 1)],
    )


def test_salts_only_hot_keys_and_distributes_them_evenly(spark):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 1, -1, id) AS key")
    key_counts = df.groupBy("key").agg(F.count("*").alias("members"))
    buckets = (
        add_salt(df, key_counts, "key", "id").groupBy("key", "salt").count().collect()
    )
    assert max(bucket["count"] for bucket in buckets) < 1.3 * ROWS_PER_SALT
    assert {bucket.salt for bucket in buckets if bucket.key != -1} == {0}


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS * 2), (3, "one"), (None, "o n e")]
    documents(spark, edge_case_rows).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (medium_dir, str(tmp_path)):
        result = queries.exact_duplicates(spark, data_dir)
        assert_matches_statement(result, "exact_duplicates", data_dir, "documents")
