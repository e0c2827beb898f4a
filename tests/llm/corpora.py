"""Small synthetic test corpora and reference implementations for computing expected results."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ordermill.frames import create_local_dataframe
from ordermill.sql_definitions import sql_definitions
from tests.support.comparison import assert_rows
from tests.support.graphs import merge_overlapping_sets

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  two  words \n",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} wide\x1c \x85next",
    "ÉCOLE İstanbul \N{GRINNING FACE}\N{GRINNING FACE} 梦 \U0010fffd\0",
    "it's <|endoftext|> they'll\n <|endoftext|>\n\n 12345 <s>",
    "ends in a space ",
]

# Column names that the operators use for their own columns.
CLASHING_COLUMNS = """row key hash salt members content claim serial origin tokens node score kept keep_id
    group_size component_id size target taken length offset piece sequence_id digest""".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that rarely repeat."""
    lengths = (rng.randint(3, 8) for _ in range(num_words))
    return " ".join("".join(rng.choices("aeioulmnrst", k=length)) for length in lengths)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with new random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CLASHING_COLUMNS` that is missing from `df`."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CLASHING_COLUMNS if name not in df.columns),
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_near_duplicates(
    rows: Sequence[tuple], shingle_size: int
) -> list[tuple]:
    """Mark near duplicates by computing the exact Jaccard similarity of every pair."""
    shingles = {}
    for doc_id, text in rows:
        words = [
            re.sub("[A-Z]", lambda match: match[0].lower(), word)
            for word in split_words(text)
        ]
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = {
        doc_id: min(group)
        for group in merge_overlapping_sets(edges)
        for doc_id in group
    }
    return [
        (n, len(shingles[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in shingles
    ]


def assert_matches_statement(
    result: DataFrame, query_name: str, data_dir: str, table_name: str
) -> None:
    """Assert that the columns and rows match the named SQL query, run in DuckDB on one table."""
    arrow_table = result.sparkSession.read.parquet(
        f"{data_dir}/{table_name}.parquet"
    ).toArrow()
    with duckdb.connect() as connection:
        connection.register(table_name, arrow_table)
        expected = connection.sql(sql_definitions()[query_name])
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
