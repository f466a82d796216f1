"""Text analysis and the inverted index over summaries."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from tocsin.functions.text import distinct_terms, is_term, terms, tokens
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import lookup_join
from tocsin.schemas import FIELDS_WITH_ALL_WORDS, FIELDS_WITH_STOP_WORDS
from tocsin.scratch import materialize
from tocsin.session import INDEX_PART_BYTES, get_limit, setting

TEXT_FIELDS = (*FIELDS_WITH_STOP_WORDS, *FIELDS_WITH_ALL_WORDS)

_POSTING_SCHEMA = (
    "eventid string, iyear int, length int, term string, positions array<int>"
)
_FIELD_POSTING_SCHEMA = (
    "field string, term string, eventid string, freq bigint, positions array<int>"
)
_POSTINGS_PER_BATCH = 1 << 16
# When disabled, Spark skips the shuffle for inputs co-partitioned on a subset of the join keys.
_REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

# Sentinel for "any term" in term counts. It cannot collide because tokens are never empty.
_ANY_TERM = ""


class TermIndex(NamedTuple):
    """Inverted index of the summaries: the outputs of ``summary_postings`` and ``index_size``."""

    postings: DataFrame
    size: DataFrame


def analyze_text(
    documents: DataFrame,
    stop_words: Sequence[str],
    key: str = "eventid",
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Tokenize each ``field`` into one row per occurrence of a ``term``.

    ``pos`` is the zero-based token position before stop words are removed.
    """
    keeps_stop_words = ~col("field").isin(*FIELDS_WITH_STOP_WORDS)
    text_by_field = map_from_arrays(lit(list(fields)), array(*fields))
    return (
        documents.select(key, explode(text_by_field).alias("field", "text"))
        .select(key, "field", posexplode(tokens("text")).alias("pos", "term"))
        .filter(keeps_stop_words | is_term(col("term"), stop_words))
    )


def field_terms(field: Column, all_tokens: Column, stop_words: Sequence[str]) -> Column:
    """Return the terms in ``all_tokens``, removing stop words only if ``field`` filters them."""
    removes_stop_words = field.isin(*FIELDS_WITH_STOP_WORDS)
    return when(removes_stop_words, terms(all_tokens, stop_words)).otherwise(all_tokens)


def estimate_index_partitions(
    documents: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> int:
    """Estimate the partition count needed to limit the amount of text each task indexes.

    Input file size is a poor proxy: postings are tens of times larger than the compressed text.
    """
    spark = documents.sparkSession
    field_bytes = documents.agg(
        *[F.sum(octet_length(field)) for field in fields]
    ).first()
    num_partitions = math.ceil(
        sum(size or 0 for size in field_bytes) / get_limit(spark, INDEX_PART_BYTES)
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _dense_ranks(values: pa.Array) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return np.argsort(pc.sort_indices(encoded.dictionary).to_numpy())[
        encoded.indices.to_numpy()
    ]


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert one partition of ``analyze_text`` output into postings sorted by term."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    occurrences = pa.concat_batches(non_empty_batches)
    ranks = [_dense_ranks(occurrences[name]) for name in ("term", "field", "eventid")]
    posting_keys = np.ravel_multi_index(ranks, [rank.max() + 1 for rank in ranks])
    sort_indices = np.argsort(posting_keys)
    offsets = np.flatnonzero(np.diff(posting_keys[sort_indices], prepend=-1, append=-1))
    freq = np.diff(offsets)
    # Pack the posting offset (high 32 bits) and position (low 32 bits) to sort all lists at once.
    pos = np.sort(
        np.repeat(offsets[:-1] << 32, freq)
        | occurrences["pos"].to_numpy()[sort_indices]
    )
    postings = (
        occurrences.select(["field", "term", "eventid"])
        .take(sort_indices[offsets[:-1]])
        .append_column("freq", pa.array(freq))
        .append_column(
            "positions", pa.ListArray.from_arrays(offsets, pos.astype("int32"))
        )
    )
    yield from pa.table(postings).to_batches(_POSTINGS_PER_BATCH)


def field_postings(
    documents: DataFrame, stop_words: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Build one posting per ``field``, ``term`` and document, with ``freq`` and ``positions``.

    Documents are repartitioned by id into ``num_partitions``, which defaults to the result of
    ``estimate_index_partitions``. This shuffles whole texts instead of individual tokens, and each
    task groups only its own partition's tokens. Each output partition is sorted by term.
    """
    repartitioned = documents.repartition(
        num_partitions or estimate_index_partitions(documents), "eventid"
    )
    return analyze_text(repartitioned, stop_words).mapInArrow(
        _build_postings, _FIELD_POSTING_SCHEMA
    )


def posting_changes(
    before: DataFrame, after: DataFrame, written: DataFrame | None = None
) -> DataFrame:
    """Compare two index snapshots, counting total, gained and lost documents per field and term.

    Both snapshots are counted in full. ``written`` is a subset of ``after`` that must include every
    posting written between the snapshots, and defaults to all of ``after``. Only those postings can
    be new, so only they are joined to ``before``; losses are derived from the counts.
    """
    join_keys = ["field", "term", "eventid"]
    written = after if written is None else written.hint("shuffle_hash")
    joined = before.join(
        written.select(*join_keys, lit(True).alias("again")), join_keys, "left"
    )
    row_count = count("*")
    agg_specs = [
        (joined, [row_count.alias("docs_before"), count("again").alias("again")]),
        (after, [row_count.alias("docs_after"), F.sum("freq").alias("total_freq")]),
        (written, [row_count.alias("written")]),
    ]
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            postings.groupBy("field", "term").agg(*agg_exprs)
            for postings, agg_exprs in agg_specs
        ],
    )
    totals = {
        name: zeroifnull(F.sum(name))
        for name in counts.columns
        if name not in join_keys
    }
    docs_gained = totals["written"] - totals["again"]
    changes = counts.groupBy("field", "term").agg(
        totals["docs_before"].alias("docs_before"),
        totals["docs_after"].alias("docs_after"),
        docs_gained.alias("docs_gained"),
        (totals["docs_before"] + docs_gained - totals["docs_after"]).alias("docs_lost"),
        totals["total_freq"].alias("total_freq"),
    )
    with setting(before.sparkSession, _REQUIRE_ALL_CLUSTER_KEYS, False):
        return materialize(changes, "posting-changes")


def summary_postings(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Build one posting per summary ``term`` and document, with ``positions`` and ``freq``.

    Each posting also includes the document's year and ``length`` in terms, which ranking needs.
    A summary's tokens are already in a single row, so they are grouped locally within each Arrow
    batch. ``groupBy`` would shuffle every token and takes over twice as long.
    """
    stop_word_array = pa.array(stop_words, pa.string())

    def build_summary_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_tokens = batch["tokens"].flatten()
            doc_idx = batch["tokens"].value_parent_indices().to_numpy()
            pos = np.arange(len(flat_tokens)) - np.searchsorted(doc_idx, doc_idx)
            vocabulary = flat_tokens.unique()
            vocabulary = vocabulary.filter(
                pc.invert(pc.is_in(vocabulary, stop_word_array))
            ).sort()
            term_idx = pc.index_in(flat_tokens, vocabulary).fill_null(-1).to_numpy()
            order = np.argsort(term_idx, kind="stable")[
                np.count_nonzero(term_idx < 0) :
            ]
            term_idx = term_idx[order]
            doc_idx = doc_idx[order]
            pos = pos[order].astype("int32")
            starts = np.flatnonzero(
                np.diff(term_idx, prepend=-1) | np.diff(doc_idx, prepend=-1)
            )
            offsets = np.append(starts, len(pos))
            yield (
                batch.drop_columns("tokens")
                .take(doc_idx[starts])
                .append_column(
                    "length",
                    pa.array(np.bincount(doc_idx)[doc_idx[starts]], pa.int32()),
                )
                .append_column("term", vocabulary.take(term_idx[starts]))
                .append_column("positions", pa.ListArray.from_arrays(offsets, pos))
            )

    return (
        documents.filter(col("summary").isNotNull())
        .select("eventid", "iyear", tokens("summary").alias("tokens"))
        .mapInArrow(build_summary_postings, _POSTING_SCHEMA)
        .withColumn("freq", F.size("positions").cast("bigint"))
    )


def index_size(postings: DataFrame) -> DataFrame:
    """Return a single row with the total number of ``documents`` and ``terms`` in an index.

    For each summary length, term occurrences divided by that length gives the number of documents,
    which avoids a distinct count of ids.
    """
    terms_by_length = postings.groupBy("length").agg(F.sum("freq").alias("terms"))
    return terms_by_length.agg(
        F.sum(expr("terms div length")).alias("documents"),
        F.sum("terms").alias("terms"),
    )


def term_dictionary(postings: DataFrame) -> DataFrame:
    """Return each term's document frequency, total and maximum frequency, and lowest event id."""
    return postings.groupBy("term").agg(
        count("*").alias("doc_freq"),
        F.sum("freq").alias("total_freq"),
        F.max("freq").alias("max_freq"),
        F.min("eventid").alias("first_eventid"),
    )


def significant_terms(
    documents: DataFrame, stop_words: Sequence[str], k: int = 10, min_doc_count: int = 3
) -> DataFrame:
    """Return the ``k`` most over-represented summary terms in each region.

    The score is (f - b) * f / b, where f and b are the fractions of the region's summaries and of
    all summaries that contain the term. It rewards both the absolute and the relative increase.
    """
    term = col("term")
    terms_with_sentinel = when(F.size("terms") > 0, array_append("terms", _ANY_TERM))
    counts = materialize(
        documents.filter(col("region_txt").isNotNull())
        .select("region_txt", distinct_terms("summary", stop_words).alias("terms"))
        .select("region_txt", explode(terms_with_sentinel).alias("term"))
        .groupBy("region_txt", "term")
        .agg(count("*").alias("region_docs"))
        .withColumn("all_docs", F.sum("region_docs").over(Window.partitionBy("term"))),
        "term-counts",
    )
    doc_totals = counts.filter(term == _ANY_TERM).select(
        "region_txt",
        col("region_docs").alias("region_size"),
        col("all_docs").alias("size"),
    )
    region_rate = col("region_docs") / col("region_size")
    overall_rate = col("all_docs") / col("size")
    frequent_terms = counts.filter(
        (term != _ANY_TERM) & (col("region_docs") >= min_doc_count)
    )
    scored = (
        lookup_join(frequent_terms, doc_totals, ["region_txt"])
        .filter(region_rate > overall_rate)
        .withColumn("score", (region_rate - overall_rate) * region_rate / overall_rate)
    )
    top_terms = top_per_group(
        scored, ["region_txt"], [F.round("score", 9).desc(), "term"], k
    )
    return top_terms.select(
        "region_txt", "position", "term", "region_docs", "all_docs", "score"
    )
