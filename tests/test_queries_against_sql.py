"""Run named queries on sample and empty tables, comparing results with DuckDB wherever reference SQL exists."""

import importlib
import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stormledger.queries.catalog import named_queries
from tests.building import write_tables
from tests.comparing import assert_matches_sql

QUERIES = named_queries()

# Queries that modify a copy of the stored tables.
UPDATING_QUERIES = (
    *("daily_refresh", "resume_stopped_refresh", "stream_incremental_refresh"),
)


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def start_selected_queries(request, test_func, spark, input_dir):
    """Run a test's selected queries concurrently, since a single query on tables this small leaves cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(QUERIES[name], spark, input_dir) for name in query_names
        }


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return start_selected_queries(request, test_on_the_sample_tables, spark, data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return start_selected_queries(request, test_on_empty_tables, spark, empty_dir)


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_on_the_sample_tables(sample_results, data_dir, name):
    assert_matches_sql(sample_results[name].result(), get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", list(QUERIES))
def test_on_empty_tables(empty_results, empty_dir, name):
    result_df = empty_results[name].result()
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), empty_dir)
    else:
        assert result_df.isEmpty()
