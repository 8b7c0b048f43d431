"""Compare each built-in query with its DuckDB reference SQL on sample, edge-case and empty data."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

import stratokeep.queries
from tests.awkward_lake import generate_edge_case_tables
from tests.support import rows, run_sql, write_tables

# Checked in test_event_log and test_activity against plain Python, error bounds or component steps.
QUERIES_WITHOUT_SQL = {
    "approx_changed_objects",
    "approx_delivery_delay",
    "approx_hot_objects",
    "bucket_activity_anomalies",
    "distinct_ingest_objects",
    "ingest_existing_objects",
    "load_and_recover",
    "suggest_recovery_time",
}


def _discover_queries() -> dict[str, tuple[Callable, str | None]]:
    """Map each query name to its function and its SQL from the sibling `_sql` module, if any."""
    package = stratokeep.queries
    modules = {
        module_info.name: importlib.import_module(
            f"{package.__name__}.{module_info.name}"
        )
        for module_info in pkgutil.iter_modules(package.__path__)
    }
    return {
        name: (function, getattr(modules.get(f"{module_name}_sql"), name.upper(), None))
        for module_name, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


QUERIES = _discover_queries()


@pytest.fixture(scope="module")
def lakes(spark, sample_root, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(edge_case_dir, generate_edge_case_tables(seed=1))
    write_tables(empty_dir, {})
    return {
        "sample": str(sample_root / "sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, lakes):
    """Yield a future per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(name: str, lake: str):
        df = QUERIES[name][0](spark, lakes[lake])
        return df.columns, rows(df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["lake"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("lake", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_sql(results, lakes, name, lake):
    expected_columns, expected_rows = run_sql(QUERIES[name][1], lakes[lake])
    actual_columns, actual_rows = results[name, lake].result()
    assert actual_columns == expected_columns
    assert actual_rows == expected_rows
    assert (
        actual_rows or lake == "empty"
    ), "the data must give the query something to find"


def test_only_known_queries_lack_reference_sql():
    assert {
        name for name, (_, sql) in QUERIES.items() if sql is None
    } == QUERIES_WITHOUT_SQL
