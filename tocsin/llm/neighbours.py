"""Exact top-k inner product search, using one KD-tree per vector shard.

Queries are processed in blocks. Each block first searches one shard to get a k-th best score per
query. That score is a lower bound on all other shards, where it prunes branches and filters out
low-scoring hits before the shuffle. Bounding boxes prune less as intrinsic dimensionality grows;
the search then approaches a blocked matrix multiplication, but remains exact.

Each shard is shuffled and indexed once per block, so both are as large as memory allows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from tocsin.llm.kd_tree import (
    NO_SCORE,
    TopKResults,
    Node,
    build_tree,
    select_exact_dtype,
    iter_candidate_leaves,
)
from tocsin.operators.skew import salt
from tocsin.scratch import materialize

_COMPONENT_BYTES = 8
_QUERY_BATCH_SIZE = 2048
_HIT_SCHEMA = pa.schema(dict.fromkeys(["row", "query_id", "id", "score"], pa.int64()))


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to the longest vector in any table."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [list_array.value_lengths().to_numpy() for list_array in vectors]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(list_array), width), np.int64) for list_array in vectors]
    for matrix, list_array, row_lengths in zip(matrices, vectors, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = (
            list_array.flatten().to_numpy()
        )
    dtype = select_exact_dtype(*matrices)
    return [matrix.astype(dtype) for matrix in matrices]


def _search_tree(
    tree: Node,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_table: pa.Table,
    k: int,
) -> pa.Table:
    """Search a shard's tree for a batch of queries. ``query_table`` holds their source rows."""
    query_ids = query_table["id"].to_numpy()
    top_k = TopKResults(query_table["floor"].to_numpy(), k)
    for point_indices, active in iter_candidate_leaves(tree, queries, top_k.floors):
        scores = (queries[active] @ points[point_indices].T).astype(np.int64)
        scores[query_ids[active, None] == ids[point_indices]] = NO_SCORE
        top_k.offer(active, ids[point_indices], scores)
    is_hit = (top_k.scores > NO_SCORE) & (top_k.scores >= top_k.floors[:, None])
    query_keys = query_table.select(["row", "id"]).take(is_hit.nonzero()[0])
    return pa.table(
        [*query_keys.columns, top_k.ids[is_hit], top_k.scores[is_hit]],
        schema=_HIT_SCHEMA,
    )


def _search_shards(
    shards: DataFrame, blocks: DataFrame, k: int, leaf_rows: int
) -> DataFrame:
    """Return each query's top ``k`` hits scoring at least ``floor``, per (``shard``, ``block``)."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _HIT_SCHEMA.empty_table()
        points, queries = _to_padded_matrices(shard, block)
        tree = build_tree(points, np.arange(len(points)), leaf_rows)
        ids = shard["id"].to_numpy()
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            _search_tree(tree, points, ids, queries[batch], block[batch], k)
            for batch in batches
        )

    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search, "row long, query_id long, id long, score long"
    )


def _materialize_with_row_ids(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Materialize valid rows with a unique ``row`` id that distinguishes duplicates."""
    typed_df = df.select(
        monotonically_increasing_id().alias("row"),
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    is_valid = isnotnull("id") & forall("vector", lambda x: x.isNotNull())
    return materialize(typed_df.filter(is_valid), "vectors")


def _compute_partition_counts(
    dfs: list[DataFrame], row_limits: list[int], max_bytes: int
) -> list[int]:
    """Compute each DataFrame's partition count, assuming all vectors are padded to the longest."""
    shapes = [df.agg(count("*"), F.max(size("vector"))).first() for df in dfs]
    width = max(max_length or 1 for _, max_length in shapes)
    row_capacity = max(max_bytes // (width * _COMPONENT_BYTES), 1)
    return [
        max(math.ceil(n / min(limit, row_capacity)), 1)
        for (n, _), limit in zip(shapes, row_limits)
    ]


def _explode_range(limit: int) -> Column:
    return explode(sequence(lit(0), lit(limit - 1)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 262_144,
    block_rows: int = 262_144,
    matrix_bytes: int = 32 << 20,
    leaf_rows: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, id and ``score``.

    Both inputs hold integer ids and integer vectors (see ``quantize``); other columns are ignored.
    Rows with the query's own id are excluded, and fewer than ``k`` results are returned if too few
    candidates remain. Ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Duplicate rows count as separate candidates and queries, and shorter vectors are
    zero-padded. The result is empty if either input is. The job fails if a score could overflow.

    Each task holds one shard and one block, each limited to about ``matrix_bytes`` regardless of
    vector length. The size parameters do not affect the result.
    """
    points_df, queries_df = (
        _materialize_with_row_ids(df, id_column, vector_column)
        for df in (vectors, queries)
    )
    n_shards, n_blocks = _compute_partition_counts(
        [points_df, queries_df], [shard_rows, block_rows], matrix_bytes
    )
    n_shards = max(n_shards, vectors.sparkSession.sparkContext.defaultParallelism)
    shards = points_df.withColumn("shard", salt(["row"], lit(n_shards)))
    shards = shards.withColumn("block", _explode_range(n_blocks))
    blocks = queries_df.withColumn("block", salt(["row"], lit(n_blocks)))
    initial_shard = col("block") % n_shards
    is_initial_shard = col("shard") == initial_shard

    initial_blocks = blocks.withColumns(
        {"shard": initial_shard, "floor": lit(NO_SCORE)}
    )
    initial_hits = materialize(
        _search_shards(shards.filter(is_initial_shard), initial_blocks, k, leaf_rows),
        "first-hits",
    )
    lower_bounds = initial_hits.groupBy("row").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_blocks = (
        blocks.join(lower_bounds, "row", "left")
        .withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        .withColumn("shard", _explode_range(n_shards))
    )
    remaining_hits = _search_shards(
        shards.filter(~is_initial_shard),
        bounded_blocks.filter(~is_initial_shard),
        k,
        leaf_rows,
    )

    rank_window = Window.partitionBy("row").orderBy(desc("score"), "id")
    return (
        initial_hits.union(remaining_hits)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id_column), "score")
    )
