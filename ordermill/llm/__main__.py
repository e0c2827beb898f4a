"""Run a corpus query on a directory of Parquet tables and write the full result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermill.llm import queries
from ordermill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.embedding_neighbours,
        queries.token_counts,
        queries.source_mix,
        queries.packed_sequences,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="ordermill.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("tables", help="folder of <table>.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
