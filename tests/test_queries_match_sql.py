"""Check that every query with an exact result matches its reference SQL."""

import importlib

import pytest

from barwright.queries import all_queries
from tests.compare import assert_same_rows, run_sql

# These queries and the fitted models return approximate results and are tested separately.
APPROXIMATE_QUERIES = {
    "active_ticker_counts",
    "feed_delay_quantiles",
    "return_quantiles",
    "similar_price_shapes",
}


def queries_with_sql():
    for name, query in all_queries().items():
        if name not in APPROXIMATE_QUERIES and not query.__module__.endswith(".models"):
            sql_module = importlib.import_module(f"{query.__module__}_sql")
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
