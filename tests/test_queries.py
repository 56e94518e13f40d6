"""Test each query against its reference SQL, where one exists."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, spark_settings
from viewtrail.queries import catalogue

QUERIES = catalogue()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
SETTINGS = {"sample_folder": {}, "odd_folder": LARGE_SCALE_CONF, "empty_folder": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since small Spark jobs spend most time waiting."""
    folder = request.getfixturevalue(request.param)
    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    names = [
        params["name"] for params in selected if params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, folder), SQL[name], folder)

    with spark_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
