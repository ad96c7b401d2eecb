"""Compare each built-in query with its reference SQL on sample data, edge cases and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest

from tests.comparison import assert_matches_sql
from tradeloom.queries.catalog import get_all_queries, get_query_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each uses only one core on data this small."""
    # Concurrent runs of the same query would conflict on its table name in the catalog.
    query_locks = {name: Lock() for name in QUERIES_WITH_SQL}

    def compare(name: str, data_dir: str) -> None:
        with query_locks[name]:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
            )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
