"""Compare every query that has a SQL equivalent with DuckDB, on both the standard and edge-case test data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql


def _discover_queries_with_sql():
    for package in (
        "operators",
        "sources",
        "plans",
        "quality",
        "analytics",
        "streaming",
    ):
        queries_module = import_module(f"ordermill.{package}.queries")
        for constant_name, sql in vars(
            import_module(f"ordermill.{package}.queries_sql")
        ).items():
            query_name = constant_name.removesuffix("_SQL").lower()
            if constant_name.endswith("_SQL") and hasattr(queries_module, query_name):
                yield pytest.param(
                    getattr(queries_module, query_name), sql, id=query_name
                )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""

    def compare(query, sql, dataset):
        input_dir = {"given": data_dir, "odd": odd_dir}[dataset]
        assert_matches_sql(query(spark, input_dir), sql, input_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["query"], params["sql"], params["tables"]) for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(comparisons, query, sql, tables):
    comparisons[query, sql, tables].result()
