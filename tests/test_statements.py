"""Tests that queries match the columns, types and rows of their DuckDB reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyard.queries.catalog import all_queries
from tallyard.queries.statements import statement_files
from tests.support.compare import assert_matches_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently since one leaves most cores idle."""

    def run_comparison(name, data_dir):
        assert_matches_statement(QUERIES[name](spark, data_dir), name, data_dir)

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dir_fixture): pool.submit(
            run_comparison, name, request.getfixturevalue(dir_fixture)
        )
        for name, dir_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_file_has_a_query_in_the_matching_module():
    for name, path in statement_files().items():
        if path.parent.name != "fragments":
            assert QUERIES[name].__module__.endswith(path.parent.name)
