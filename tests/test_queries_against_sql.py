"""Check that queries exactly match their reference SQL, if any, and that all handle edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from etalage.queries import named_queries
from etalage.session import overriding
from tests.helpers import assert_same_rows, run_sql, disable_partition_coalescing

QUERIES = named_queries()

# These queries emit run log entries or totals even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "run_log_append": 1,
    "collect_command": 2,
    "approx_vehicle_kpis": 1,
}


def statement_of(name):
    module = f"{QUERIES[name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


def run_selected_queries(request, test, spark, input_dir):
    """Run the queries selected for ``test`` and return their futures by name. Tiny tables allow concurrent runs."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def assert_matches_sql(futures, input_dir, name):
    result = futures[name].result()
    if statement_of(name):
        expected = run_sql(input_dir, statement_of(name))
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    return run_selected_queries(request, test_sample_tables, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with disable_partition_coalescing(spark), overriding(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        return run_selected_queries(request, test_awkward_tables, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, test_empty_tables, spark, empty_dir)


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_sample_tables(on_sample_tables, data_dir, name):
    assert_matches_sql(on_sample_tables, data_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_awkward_tables(on_awkward_tables, awkward_dir, name):
    assert_matches_sql(on_awkward_tables, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, empty_dir, name):
    assert_matches_sql(on_empty_tables, empty_dir, name)
    if not statement_of(name):
        assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )


def test_coerced_prices_are_mostly_non_null(spark, small_dir):
    prices = QUERIES["coerce_numeric"](spark, small_dir).toArrow()["prix"]
    assert prices.null_count < len(prices) / 5
