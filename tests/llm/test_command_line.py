"""Tests for running a corpus query from the command line."""

from ordermill.llm import queries
from ordermill.llm.__main__ import main
from tests.support.comparison import assert_rows, collect_sorted_rows


def test_cli_writes_full_query_result(spark, small_dir, tmp_path):
    output_path = f"{tmp_path}/counts"
    main(["token_counts", small_dir, output_path], spark)
    assert_rows(
        spark.read.parquet(output_path),
        collect_sorted_rows(queries.token_counts(spark, small_dir)),
    )
