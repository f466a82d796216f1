"""Tests that skew-handling operators match their standard equivalents and distribute hot keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from tests.builders import collect_sorted_tuples
from tests.comparison import get_physical_plan
from tocsin.operators import sequences, skew
from tocsin.operators.graph import connected_components
from tocsin.operators.ranking import latest_by_key
from tocsin.session import BROADCAST_BYTES, setting


@pytest.fixture
def lopsided(spark):
    """Return 3,000 skewed rows in runs of equal states. Key 0 has half; other keys have a few to a dozen."""
    return spark.range(3000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 300 THEN -id div 8 ELSE id % 101 END AS key",
        "id * id AS seq",
        "nullif(pmod(hash(if(id < 1500, id div 400, id div 3)), 3), 0) AS state",
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, as_if_huge, how):
    right_df = spark.range(100).selectExpr("id % 50 AS key", "id AS detail")
    salted_df = skew.lookup_join(lopsided, right_df, ["key"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        lopsided.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided, as_if_huge):
    right_df = spark.range(101).toDF("key")
    assert max_partition_fraction(lopsided.join(right_df, "key")) > 0.5
    assert max_partition_fraction(skew.lookup_join(lopsided, right_df, ["key"])) < 0.25


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    with setting(spark, BROADCAST_BYTES, 10_000):
        assert skew.fits_broadcast(spark.range(100))
        assert not skew.fits_broadcast(spark.range(10_000))
        for template in ("{}", "struct({} AS inner)", "array({})"):
            wide_expr = template.format("repeat('x', 20000)")
            assert not skew.fits_broadcast(
                spark.range(1).selectExpr(f"{wide_expr} AS wide")
            )


def test_fits_broadcast_accounts_for_array_elements(spark):
    arrays_df = spark.range(10).selectExpr(
        "array_repeat(struct(id, 'abcd' AS text), 100) AS items"
    )
    for threshold, should_fit in ((20_000, False), (60_000, True)):
        with setting(spark, BROADCAST_BYTES, threshold):
            assert skew.fits_broadcast(arrays_df) == should_fit


def test_group_totals_match_window_aggregate(lopsided):
    result_df = skew.with_group_totals(
        lopsided, ["key"], "seq", {"total": (F.sum, "seq")}
    )
    expected_df = lopsided.withColumn(
        "total", F.sum("seq").over(Window.partitionBy("key"))
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


def test_latest_by_key_partially_deduplicates_before_shuffle(lopsided):
    assert "Partial" in get_physical_plan(latest_by_key(lopsided, ["key"], ["seq"]))


def test_slices_are_balanced_for_non_uniform_sort_key(lopsided, as_if_huge):
    slice_sizes_df = sequences.with_slices(lopsided, "seq").groupBy("slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200


def test_with_previous_matches_lag_across_slice_boundaries(lopsided, as_if_huge):
    result_df = sequences.with_previous(lopsided, "key", "seq", "state")
    previous_state = lag("state").over(Window.partitionBy("key").orderBy("seq"))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        lopsided.withColumn("previous", previous_state)
    )


def test_collapse_runs_merges_across_slice_boundaries(lopsided, as_if_huge):
    expected = []
    for key, rows in groupby(collect_sorted_tuples(lopsided), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        end_seqs = [run[0][1] for run in runs[1:]] + [None]
        for run_no, (run, end_seq) in enumerate(zip(runs, end_seqs), start=1):
            expected.append((key, run_no, run[0][2], len(run), run[0][1], end_seq))
    result_df = sequences.collapse_runs(
        lopsided, "key", "seq", state=["state"], marks=["seq"]
    )
    columns = ("key", "run_no", "state.state", "rows", "opened.seq", "closed.seq")
    assert collect_sorted_tuples(result_df, *columns) == expected


def test_connected_components_handles_long_chains_and_star_graph(spark, as_if_huge):
    node_ids = random.Random(3).sample(range(10_000), 3000)
    components = [node_ids[:1500], node_ids[1500:2000], node_ids[2000:]]
    edges = [pair for chain in components[:2] for pair in zip(chain, chain[1:])]
    edges += [(components[2][0], node) for node in components[2]]
    # Single-row Arrow batches limit how many nodes a task can merge locally.
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        actual = collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "node int, other int"))
        )
    assert actual == sorted(
        (node, min(component)) for component in components for node in component
    )
