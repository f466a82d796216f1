"""Cluster summaries into topics with spherical k-means over hashed, IDF-weighted terms.

Topics are added one at a time, each initialized from the summaries containing a *seed* term. Seeds
alternate between the term with the largest total squared residual, which splits a common topic,
and the most frequent term among outliers (summaries similar to no topic), which finds a rare one.

Every pass scans all summaries, nothing is sampled, and all sums use integers. The topics are
therefore deterministic, regardless of file layout or row order.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

from tocsin.functions.text import distinct_terms
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import lookup_join
from tocsin.scratch import materialize

_NUM_HASH_BUCKETS = 1 << 17
_REFINEMENT_PASSES = 3
_NUM_TOP_TERMS = 8
# Weights are summed as fixed-point integers with this scale factor.
_FIXED_POINT_SCALE = 1 << 16
# Summaries below this cosine similarity are outliers; this many sharing a term can seed a topic.
_OUTLIER_COSINE_THRESHOLD = 0.01
_MIN_OUTLIERS = 5
_NO_SEED = -1


class _TopicModel(NamedTuple):
    """The IDF per bucket (``rarity``), a unit vector per topic, and the next topic's seed bucket."""

    rarity: np.ndarray
    centres: np.ndarray
    seed: int = _NO_SEED


class _TopicAssignment(NamedTuple):
    """Per row: its topic (``theme``). Per term: row, bucket, weight, squared residual, outlier flag."""

    theme: np.ndarray
    row: np.ndarray
    bucket: np.ndarray
    weight: np.ndarray
    unexplained: np.ndarray
    is_strange: np.ndarray


def _assign_topics(model: _TopicModel, summaries: pa.ListArray) -> _TopicAssignment:
    row = summaries.value_parent_indices().to_numpy()
    bucket = summaries.flatten().to_numpy()
    idf = model.rarity[bucket].astype(float)
    weight = idf / np.sqrt(np.bincount(row, idf**2))[row]
    cosines = [
        np.bincount(row, weight * centre[bucket], len(summaries))
        for centre in model.centres
    ]
    nearest = np.argmax(cosines, axis=0)
    cosine = np.max(cosines, axis=0)[row]
    has_seed = np.bincount(row, bucket == model.seed, len(summaries)) > 0
    residual = weight - cosine * model.centres[nearest[row], bucket]
    topic = np.where(has_seed, len(model.centres), nearest)
    lacks_seed = ~has_seed[row]
    return _TopicAssignment(
        topic,
        row,
        bucket,
        weight,
        lacks_seed * residual**2,
        lacks_seed & (cosine < _OUTLIER_COSINE_THRESHOLD),
    )


def _collect_dense_sums(cells: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``cell`` and collect the result as a dense array of length ``size``."""
    sums = cells.groupBy("cell").agg(F.sum("amount")).toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _aggregate_topic_stats(summaries: DataFrame, model: _TopicModel) -> np.ndarray:
    """Sum the squared residuals, outlier counts and each topic's weights by bucket, in one pass."""
    size = (2 + len(model.centres) + (model.seed != _NO_SEED)) * _NUM_HASH_BUCKETS

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            assigned = _assign_topics(model, batch["buckets"])
            stats = (
                (0, assigned.unexplained),
                (1, assigned.is_strange),
                (2 + assigned.theme[assigned.row], assigned.weight),
            )
            for stat_index, amount in stats:
                np.add.at(
                    sums,
                    stat_index * _NUM_HASH_BUCKETS + assigned.bucket,
                    (amount * _FIXED_POINT_SCALE).astype(np.int64),
                )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "amount": sums[cells]})

    cells = summaries.select("buckets").mapInArrow(
        aggregate_partition, "cell bigint, amount bigint"
    )
    return (
        _collect_dense_sums(cells, size).reshape(-1, _NUM_HASH_BUCKETS)
        / _FIXED_POINT_SCALE
    )


def _normalize_rows(vectors: Sequence[np.ndarray]) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)).astype(
        np.float32
    )


def _fit_topic_model(summaries: DataFrame, k: int) -> _TopicModel:
    occurrences = summaries.select(
        explode("buckets").alias("cell"), lit(1).alias("amount")
    )
    doc_freq = _collect_dense_sums(occurrences, _NUM_HASH_BUCKETS)
    idf = np.log((summaries.count() + 2) / (doc_freq + 1)).astype(np.float32)
    model = _TopicModel(idf, _normalize_rows([doc_freq * idf]))
    for step in range(k - 1 + _REFINEMENT_PASSES):
        squared_residuals, outlier_counts, *topic_weights = _aggregate_topic_stats(
            summaries, model
        )
        seed_from_outliers = step % 2 and outlier_counts.max() >= _MIN_OUTLIERS
        seed_scores = outlier_counts if seed_from_outliers else squared_residuals
        seed = seed_scores.argmax() if step < k - 1 and seed_scores.any() else _NO_SEED
        model = _TopicModel(idf, _normalize_rows(topic_weights), seed)
    return model


def _top_terms_by_topic(assigned: DataFrame) -> DataFrame:
    """Return each topic's ``top_terms``: those both frequent in it and rare outside it."""
    grouped = assigned.select("topic_no", explode("terms").alias("term")).groupBy(
        "topic_no", "term"
    )
    count_in_topic = col("count")
    score = (
        count_in_topic
        * (count_in_topic / F.sum(count_in_topic).over(Window.partitionBy("term"))) ** 2
    )
    scored = grouped.count().withColumn("score", score)
    top_terms = top_per_group(
        scored, ["topic_no"], [desc("score"), "term"], _NUM_TOP_TERMS
    )
    sorted_terms = sort_array(collect_list(struct("position", "term")))["term"]
    return top_terms.groupBy("topic_no").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )


def summary_topics(
    documents: DataFrame, stop_words: Sequence[str], k: int = 10
) -> DataFrame:
    """Fit up to ``k`` topics and report them by year and region, including unknown ones.

    ``top_terms`` labels the topic. ``summaries`` is the total for the year and region, ``led`` the
    number assigned to the topic, and ``share`` that number as a fraction of the total. Summaries
    with no terms get their own row with a null topic, so the shares sum to 1.
    """
    term_buckets = transform(
        "terms", lambda term: pmod(F.hash(term), lit(_NUM_HASH_BUCKETS))
    )
    summaries = materialize(
        documents.filter(col("summary").isNotNull())
        .select(
            "iyear", "region_txt", distinct_terms("summary", stop_words).alias("terms")
        )
        .withColumn("buckets", array_distinct(term_buckets)),
        "summary-terms",
    )
    model = _fit_topic_model(summaries, k)

    @arrow_udf("int")
    def predict_topic(buckets: pa.Array) -> pa.Array:
        has_no_terms = buckets.value_lengths().to_numpy() == 0
        return pa.array(
            _assign_topics(model, buckets).theme, pa.int32(), mask=has_no_terms
        )

    assigned = summaries.withColumn("topic_no", predict_topic("buckets"))
    counts = (
        assigned.groupBy("topic_no", "iyear", "region_txt")
        .agg(count("*").alias("led"))
        .withColumn(
            "summaries", F.sum("led").over(Window.partitionBy("iyear", "region_txt"))
        )
    )
    topic_labels = materialize(_top_terms_by_topic(assigned), "theme-names")
    return lookup_join(counts, topic_labels, ["topic_no"], "left").select(
        *("topic_no", "top_terms", "iyear", "region_txt", "summaries", "led"),
        (col("led") / col("summaries")).alias("share"),
    )
