"""Connected components.

Each task first computes components within its own partition. These local components are then
merged using the algorithm from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
Components in MapReduce and Beyond" (2014): alternating large-star and small-star steps turn every
component into a star rooted at its minimum node ID, in few iterations even for very long chains.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, when

from tocsin.operators.skew import lookup_join, with_group_totals
from tocsin.scratch import materialize
from tocsin.session import HOT_KEY_ROWS, get_limit

# Arrow batches a task processes at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def _connect_locally(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its component within each chunk of a partition.

    The minimum node gets a self-loop.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.chunked_array(table["node"].chunks + table["other"].chunks)
            nodes = endpoints.unique().sort()
            edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[edge_index[0]] != root[edge_index[1]]).any():
                np.minimum.at(
                    root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "other": nodes.take(root)})

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(union_find, f"node {node_type}, other {node_type}")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], "other", {"least": (F.min, "other")})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "least").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_smaller_neighbour = col("other") < col("node")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((bool_or(is_smaller_neighbour) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each component to a star.

    Edges are coalesced because larger partitions converge in fewer iterations.
    """
    edges_per_partition = get_limit(edges.sparkSession, HOT_KEY_ROWS)
    while True:
        edges = materialize(edges, "edges")
        coalesced = edges.coalesce(edges.count() // edges_per_partition + 1)
        stars = materialize(_drop_self_loops(_connect_locally(coalesced)), "stars")
        if _is_star_forest(stars):
            return stars
        edges = _small_star(_large_star(stars))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges (``node``, ``other``).

    A component is identified by its minimum node ID. Edges are range-partitioned, so this is
    fastest when neighbouring nodes have IDs that sort close together. ``edges`` is read twice.
    """
    partitioned_edges = edges.select("node", "other").repartitionByRange(
        "node", "other"
    )
    local_components = materialize(_connect_locally(partitioned_edges), "pieces")
    # A node that appears in multiple partitions connects their local components.
    component_edges = _with_min_neighbour(local_components).select(
        col("other").alias("node"), col("least").alias("other")
    )
    local_to_global = _contract_to_stars(
        _drop_self_loops(component_edges).distinct()
    ).toDF("piece", "component")
    nodes = local_components.groupBy("node").agg(F.min("other").alias("piece"))
    return lookup_join(nodes, local_to_global, ["piece"], "left").select(
        "node", coalesce("component", "piece").alias("component")
    )
