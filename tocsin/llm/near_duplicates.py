"""Near-duplicate clustering using locality-sensitive hashing (LSH) on DartMinHash signatures.

Texts whose signatures match in a band share a bucket. Two texts in a bucket are linked if their
exact weighted Jaccard similarity meets the threshold, and each connected component is a cluster.
The result matches an all-pairs comparison within each bucket, which these steps avoid:

1. Deduplicate identical texts.
2. Compare each text with the pivot (the most central member) of each of its buckets. This resolves
   a group of near duplicates of any size in linear time.
3. In buckets that still span several clusters, prune texts that overlap too little with other
   clusters to be linked. This resolves large groups that only share a passage.
4. Compare the remaining texts outside each bucket's largest cluster, in tiles, with all texts in
   the bucket whose weight is close enough for a link.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tocsin.llm.arrays import to_list_array
from tocsin.llm.batches import Batches, batch_udf, map_batches
from tocsin.llm.darts import compute_band_keys, build_shingle_set
from tocsin.llm.similarity import link_similar
from tocsin.llm.texts import digest, join_first_copy_text, join_lookup, text_or_empty
from tocsin.operators.graph import connected_components
from tocsin.operators.skew import lookup_join
from tocsin.scratch import materialize

_SKETCH_BATCH_SIZE = 256
# Weight bins are slightly wider than needed so that rounding cannot separate a matching pair.
_WEIGHT_BIN_MARGIN = 1.01


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s**band_size)**n_bands. With the
    defaults, this false negative rate is 3 in a million at 0.8, and 4 in ten trillion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with ``node``, ``first_id``, ``copies`` and ``buckets``."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        band_keys, counts = [], []
        for batch in batched(texts.to_pylist(), _SKETCH_BATCH_SIZE):
            shingle_sets = [
                build_shingle_set(text, config.shingle_words) for text in batch
            ]
            non_empty = [
                shingles for shingles in shingle_sets if len(shingles.elements)
            ]
            band_keys.append(
                compute_band_keys(non_empty, config.n_bands, config.band_size).ravel()
            )
            counts += [
                config.n_bands if len(shingles.elements) else 0
                for shingles in shingle_sets
            ]
        return to_list_array(np.concatenate(band_keys), counts)

    sketches = (
        docs.withColumn(
            "buckets", batch_udf(docs.sparkSession, sketch_texts, "array<long>")("text")
        )
        .groupBy("digest", octet_length("text").alias("size"), "buckets")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    return materialize(sketches, "sketches")


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members and ``pivot`` of each ``bucket`` with at least two texts.

    The pivot is the member whose buckets have the largest combined size. Among edited copies it is
    the closest to the original, so the others are more similar to it than to each other.
    """
    all_members = sketches.select(explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = materialize(
        all_members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        lookup_join(all_members, shared_buckets, ["bucket"]).withColumn(
            "company", centrality
        ),
        "members",
    )
    most_central = max_by("node", struct("company", -col("node"))).alias("pivot")
    pivots = materialize(members.groupBy("bucket").agg(most_central), "pivots")
    return lookup_join(members.select("bucket", "node", "size"), pivots, ["bucket"])


def _fetch_member_texts(
    docs: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    member_keys = sketches.join(members, "node", "left_semi").select(
        "digest", "node", "first_id"
    )
    member_texts = join_first_copy_text(docs, materialize(member_keys, "wanted"))
    return materialize(member_texts.select("node", "text"), "member-texts")


def _build_pivot_candidates(members: DataFrame) -> DataFrame:
    """Build candidate groups that compare each pivot with the members of all its buckets."""
    is_pivot = col("node") == col("pivot")
    candidates = members.select(
        col("pivot").alias("group"), is_pivot.alias("is_left"), "node", "size"
    )
    return candidates.distinct()


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's ``largest`` component.

    Buckets are rekeyed by a hash of their members to deduplicate those with identical membership.
    """
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("n"), bit_xor(xxhash64("node")).alias("name"))
        .groupBy("bucket")
        .agg(
            max_by("component", struct("n", "component")).alias("largest"),
            bit_xor("name").alias("name"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    joined_df = lookup_join(members, materialize(mixed_buckets, "mixed"), ["bucket"])
    rekeyed_df = joined_df.withColumn("bucket", col("name")).select(
        *members.columns, "largest"
    )
    return materialize(rekeyed_df.distinct(), "unsettled")


def _compute_cross_component_weights(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each node's ``total`` weight and its overlap with other components, ``contested``."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = [
                build_shingle_set(text, config.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            elements, weights = map(np.concatenate, zip(*shingle_sets))
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), [len(s.elements) for s in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_indices),
                    "component": batch["component"].take(row_indices),
                    "total": np.bincount(row_indices, weights)[row_indices],
                    "shingle": elements.view(np.int64),
                    "weight": weights,
                }
            )

    member_texts = texts.join(members.select("node", "component").distinct(), "node")
    schema = "node long, component long, total double, shingle long, weight long"
    shingles = map_batches(
        materialize(member_texts, "unsettled-texts"), explode_shingles, schema
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("is_contested"))
        .filter("is_contested")
        .select("shingle")
    )
    return (
        lookup_join(
            shingles,
            materialize(shared_shingles, "contested"),
            ["shingle"],
            "left_semi",
        )
        .groupBy("node", "total")
        .agg(F.sum("weight").alias("contested"))
    )


def _filter_linkable_members(
    members: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Keep members that could meet the similarity threshold with a text in another component.

    The intersection of two such texts is bounded by the ``contested`` weight of either. The other
    text adds at least its unshared weight to the union, and at least its excess over that bound.
    """
    total_weight = col("total")
    shared_weight = col("contested")
    eligible_weights = weights.filter(shared_weight / total_weight >= threshold)
    candidates = materialize(members.join(eligible_weights, "node"), "hopeful")
    min_weights = candidates.groupBy("bucket").agg(
        F.min(total_weight).alias("least_total"),
        F.min(total_weight - shared_weight).alias("least_own"),
    )
    min_added_weight = greatest("least_own", col("least_total") - shared_weight)
    return (
        lookup_join(candidates, materialize(min_weights, "least-weights"), ["bucket"])
        .filter(shared_weight / (total_weight + min_added_weight) >= threshold)
        .select("bucket", "node", "size", "component", "total")
    )


def _build_cross_component_candidates(
    members: DataFrame, threshold: float
) -> DataFrame:
    """Group members outside each bucket's largest component with bucket members of similar weight.

    The threshold bounds the weight ratio of linked texts, so they are at most one weight bin apart.
    """
    weight_bin = floor(log(_WEIGHT_BIN_MARGIN / threshold, "total"))
    side_offsets = [(False, 0), (True, -1), (True, 0), (True, 1)]
    assignments = [
        struct(
            xxhash64("bucket", weight_bin + offset).alias("group"),
            lit(is_left).alias("is_left"),
        )
        for is_left, offset in side_offsets
    ]
    is_outside_largest = col("component") != col("largest")
    groups = when(is_outside_largest, array(*assignments)).otherwise(
        array(assignments[0])
    )
    return members.select(inline(groups), "node", "size")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _find_components(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` with at least one edge."""
    members = _find_bucket_members(sketches)
    texts = _fetch_member_texts(docs, sketches, members)
    edges = link_similar(
        _build_pivot_candidates(members), texts, config.shingle_words, config.threshold
    )
    components = materialize(connected_components(edges), "components")

    non_pivots = members.filter(col("node") != col("pivot")).drop("pivot")
    unresolved_df = _find_unresolved_members(
        materialize(_with_component(non_pivots, components), "followers")
    )
    if not unresolved_df.isEmpty():
        weights = _compute_cross_component_weights(unresolved_df, texts, config)
        unresolved_df = _find_unresolved_members(
            _filter_linkable_members(unresolved_df, weights, config.threshold)
        )
    if unresolved_df.isEmpty():
        return components
    candidates = _build_cross_component_candidates(unresolved_df, config.threshold)
    edges = link_similar(candidates, texts, config.shingle_words, config.threshold)
    return connected_components(edges.union(components))


def _find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Map each duplicated text's ``digest`` to its ``class_id`` and canonical flag, ``leads``."""
    input_df = docs.filter(isnotnull(text_column)).select(
        col(id_column).alias("id"),
        digest(text_column).alias("digest"),
        text_or_empty(text_column).alias("text"),
    )
    sketches = _compute_sketches(input_df, config)
    duplicates = materialize(
        sketches.drop("buckets")
        .join(_find_components(input_df, sketches, config), "node", "left")
        .filter(isnotnull("component") | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node")),
        "duplicated",
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    canonical_df = duplicates.groupBy("component").agg(F.min(sort_key).alias("leader"))
    clusters = lookup_join(
        duplicates, materialize(canonical_df, "leaders"), ["component"]
    ).select(
        "digest",
        col("leader.first_id").alias("class_id"),
        (col("digest") == col("leader.digest")).alias("leads"),
        "component",
    )
    return materialize(clusters, "classes")


def classify_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the lowest id in a document's near-duplicate cluster, and ``is_duplicate``.

    Matching ignores case and punctuation, and shingles are weighted by frequency. A text shorter
    than one shingle, including an empty one, is clustered only with its exact duplicates. Each null
    text forms its own cluster. All input rows are returned. Null ids sort last, and rows with the
    same id and text as a cluster's canonical document are not flagged as duplicates.

    Texts are never truncated, and empty input returns an empty DataFrame. Existing columns are
    preserved unless an output column of the same name overwrites them.
    """
    clusters = _find_duplicate_clusters(docs, config, id_column, text_column)
    joined_df, match_column = join_lookup(docs, digest(text_column), clusters)
    cluster = col(match_column)
    doc_id = col(id_column)
    is_canonical = cluster.isNull() | (
        cluster["leads"] & doc_id.eqNullSafe(cluster["class_id"])
    )
    new_columns = {
        "class_id": coalesce(cluster["class_id"], doc_id),
        "is_duplicate": ~is_canonical,
    }
    return joined_df.withColumns(new_columns).drop(match_column)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the lowest id, from each ``classify_near_duplicates`` cluster."""
    clusters = _find_duplicate_clusters(docs, config, id_column, text_column)
    joined_df, match_column = join_lookup(docs, digest(text_column), clusters)
    cluster = col(match_column)
    canonical_df = joined_df.filter(
        cluster["leads"] & col(id_column).eqNullSafe(cluster["class_id"])
    )
    return (
        joined_df.filter(cluster.isNull())
        .union(canonical_df.dropDuplicates([match_column]))
        .drop(match_column)
    )
