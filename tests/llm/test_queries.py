"""Tests for SQL-expressible corpus queries against their reference SQL."""

import pytest

from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tocsin.llm import queries
from tocsin.plans.catalog import load_reference_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.boilerplate_free_texts,
        queries.embedding_neighbours,
    ],
)
def test_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_same_rows(result.toArrow(), run_sql(load_reference_sql(query), data_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result)
