"""Test every query against its reference SQL on shop data, edge-case rows and empty tables.

Queries without reference SQL are only smoke-tested here; their package's tests check the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyhouse.catalog import get_all_queries
from tallyhouse.plain_sql import has_plain_sql
from tests.support import assert_matches_sql, collect_sorted_rows

QUERIES = get_all_queries()


def check(name: str, session: SparkSession, data_dir: str) -> None:
    result = QUERIES[name](session, data_dir)
    if has_plain_sql(name):
        assert_matches_sql(result, name, data_dir)
    else:
        collect_sorted_rows(result)


@pytest.fixture(scope="module", params=["shop", "awkward", "empty"])
def checks(
    request, spark, at_scale, shop_dirs, awkward_dir, empty_dir
) -> Iterator[dict]:
    """Run the selected query checks concurrently, since each mostly waits on small Spark jobs."""
    inputs = {
        "shop": (spark, str(shop_dirs / "sf0.01")),
        "awkward": (at_scale, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]
    tests = (item for item in request.session.items if "checks" in item.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name, *inputs) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
