"""Test every named query against its reference SQL, and on real, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_dataset
from tests.builders import LARGE_SCALE_CONF, write_data_folder
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tocsin.plans.catalog import discover_queries, load_reference_sql

QUERIES = discover_queries()

# Expected row counts for the queries that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_audit": 1,
    "setup_incident_store": 23,
    "dataset_overview": 1,
    "place_rollup": 1,
    "attack_target_crosstab": 1,
    "raw_column_profile": 20,
    "mapping_violations": 10,
    "approx_distinct_counts": 1,
}


def run(spark, name, folder, settings):
    """Run a query in a new session and return its rows and physical plan."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result = QUERIES[name](session, folder)
    return result.toArrow(), get_physical_plan(result)


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "real": data_dir,
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases in a thread pool, since a single query leaves most cores idle.

    The edge-case dataset uses LARGE_SCALE_CONF to exercise the code paths for large tables.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, dataset): pool.submit(
            run,
            spark,
            name,
            folders[dataset],
            LARGE_SCALE_CONF if dataset == "awkward" else {},
        )
        for name, dataset in map(itemgetter("name", "data"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["real", "awkward"])
def test_query_matches_reference_sql(runs, folders, data, name):
    rows, plan = runs[name, data].result()
    assert rows.num_rows > 0
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if sql := load_reference_sql(QUERIES[name]):
        assert_same_rows(rows, run_sql(sql, folders[data]))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["real", "empty"])
def test_query_returns_documented_columns(runs, data, name):
    rows, _ = runs[name, data].result()
    lines = (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()
    [line] = [line for line in lines if line.startswith(f"| `{name}` ")]
    assert line.endswith(f"| {', '.join(rows.column_names)} |")


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_input(runs, data, name):
    rows, _ = runs[name, data].result()
    assert rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
