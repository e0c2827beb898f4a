"""Check that each warehouse query with an SQL definition matches DuckDB's result for that SQL."""

import pytest

from ordermill.catalog import QUERIES
from ordermill.sql_definitions import sql_definitions
from tests.support.ahead import submit_checks
from tests.support.comparison import assert_matches_sql

DEFINITIONS = {name: sql for name, sql in sql_definitions().items() if name in QUERIES}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def check_query(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), DEFINITIONS[name], data_dir)

    yield from submit_checks(request, check_query)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
