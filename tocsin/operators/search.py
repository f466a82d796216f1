"""Batch full-text search over summaries and labels.

``searches`` has ``search_id``, ``query_text`` and the inclusive bounds ``year_from`` and
``year_to``. All searches run as one batch: the summaries are tokenised once, and their
terms are joined to the query terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log1p,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
)

from tocsin.functions.casualties import report_casualties
from tocsin.functions.text import distinct_terms, is_term, terms, tokens
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import lookup_join, with_group_totals
from tocsin.operators.text_index import (
    TermIndex,
    field_terms,
    index_size,
    summary_postings,
)
from tocsin.schemas import FIELDS_WITH_ALL_WORDS, FIELDS_WITH_STOP_WORDS, LABEL_FIELDS
from tocsin.scratch import materialize

# BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

FACETS = ("region_txt", "attacktype1_txt", "iyear")
SEARCHABLE_LABEL_FIELDS = [
    f for f in (*FIELDS_WITH_STOP_WORDS, *FIELDS_WITH_ALL_WORDS) if f in LABEL_FIELDS
]

_SEARCH_KEYS = ("search_id", "year_from", "year_to")
_MAX_INLINE_TERMS = 1000


def _in_year_range() -> Column:
    """Check the year bounds. A null bound is unbounded; a null year fails any non-null bound."""
    year = col("iyear")
    lower = col("year_from")
    upper = col("year_to")
    return (lower.isNull() | (year >= lower)) & (upper.isNull() | (year <= upper))


def _query_terms(searches: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per search and distinct ``term``; ``wanted`` is its distinct term count."""
    parsed = searches.select(
        *_SEARCH_KEYS, distinct_terms("query_text", stop_words).alias("terms")
    )
    term_count = size("terms").alias("wanted")
    return parsed.select(*_SEARCH_KEYS, term_count, explode("terms").alias("term"))


def _idf(doc_count: Column, doc_freq: Column) -> Column:
    return log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def _bm25_tf(term_freq: Column, doc_length: Column, avg_doc_length: Column) -> Column:
    return term_freq / (
        term_freq + BM25_K1 * (1 - BM25_B + BM25_B * doc_length / avg_doc_length)
    )


def _rank_by_bm25(index: TermIndex, query_terms: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` documents per search. ``index`` needs all the query terms' postings."""
    postings, corpus_stats = index
    doc_count, total_terms = (lit(stat).cast("double") for stat in corpus_stats.first())
    term_idf = (
        postings.groupBy("term")
        .agg(count("*").alias("doc_freq"))
        .select("term", _idf(doc_count, col("doc_freq")).alias("idf"))
    )
    weighted_terms = materialize(query_terms.join(term_idf, "term"), "query-terms")
    tf_weight = _bm25_tf(col("freq"), col("length"), total_terms / doc_count)
    scores = (
        lookup_join(postings, weighted_terms, ["term"])
        .filter(_in_year_range())
        .groupBy("search_id", "eventid")
        .agg(F.sum(col("idf") * tf_weight).alias("score"))
    )
    top_k = top_per_group(
        scores, ["search_id"], [F.round("score", 6).desc(), "eventid"], k
    )
    return top_k.select("search_id", "position", "eventid", "score")


def _collect_inline_terms(query_terms: DataFrame) -> list[str] | None:
    """Collect the distinct query terms, or return None if too many to inline as literals."""
    rows = query_terms.select("term").distinct().limit(_MAX_INLINE_TERMS + 1).collect()
    return [row.term for row in rows] if len(rows) <= _MAX_INLINE_TERMS else None


def _build_index_for_terms(
    documents: DataFrame, stop_words: Sequence[str], inline_terms: list[str]
) -> TermIndex:
    """Build an index with corpus-wide size statistics but postings for ``inline_terms`` only."""
    analysed = documents.withColumn("terms", terms(tokens("summary"), stop_words))
    hits = F.filter("terms", lambda term: term.isin(inline_terms))
    summaries = materialize(
        analysed.select(
            "eventid", "iyear", size("terms").alias("length"), hits.alias("hits")
        ),
        "search-hits",
    ).filter(col("length") > 0)
    postings = (
        summaries.withColumn("term", explode(array_distinct("hits")))
        .withColumn("freq", size("hits") - size(array_remove("hits", col("term"))))
        .drop("hits")
    )
    return TermIndex(postings, summaries.agg(count("*"), F.sum("length")))


def search_relevance(
    documents: DataFrame, searches: DataFrame, stop_words: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the top ``k`` incidents per search by BM25 score, matching on any query term."""
    query_terms = _query_terms(searches, stop_words)
    inline_terms = _collect_inline_terms(query_terms)
    if inline_terms is not None:
        return _rank_by_bm25(
            _build_index_for_terms(documents, stop_words, inline_terms), query_terms, k
        )
    postings = materialize(
        summary_postings(documents, stop_words).drop("positions"), "postings"
    )
    return _rank_by_bm25(TermIndex(postings, index_size(postings)), query_terms, k)


def search_index(
    index: TermIndex, searches: DataFrame, stop_words: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the results of ``search_relevance`` from a stored index, without reading summaries."""
    query_terms = _query_terms(searches, stop_words)
    postings = index.postings.drop("positions")
    inline_terms = _collect_inline_terms(query_terms)
    if inline_terms is not None:
        # Predicate pushdown lets the scan skip the postings of other terms.
        postings = postings.filter(col("term").isin(inline_terms))
    return _rank_by_bm25(TermIndex(postings, index.size), query_terms, k)


def _score_labels(
    labels: DataFrame, searches: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Compute the BM25 ``score`` for each search and distinct matching ``label``."""
    label_counts = labels.groupBy("field", "label").agg(count("*").alias("n"))
    analysed = label_counts.withColumn(
        "terms", field_terms(col("field"), tokens("label"), stop_words)
    )
    label_terms = materialize(analysed, "labels").filter(size("terms") > 0)
    field_stats = label_terms.groupBy("field").agg(
        F.sum("n").alias("documents"),
        (F.sum(col("n") * size("terms")) / F.sum("n")).alias("mean_length"),
    )
    postings = label_terms.withColumn("term", explode(array_distinct("terms")))
    doc_freqs = with_group_totals(
        postings, ["field", "term"], "label", {"doc_freq": (F.sum, "n")}
    )
    matches = lookup_join(doc_freqs, _query_terms(searches, stop_words=()), ["term"])
    term_freq = size("terms") - size(array_remove("terms", col("term")))
    tf_weight = _bm25_tf(term_freq, size("terms"), col("mean_length"))
    return (
        lookup_join(matches, materialize(field_stats, "label-sizes"), ["field"])
        .groupBy(*_SEARCH_KEYS, "field", "label")
        .agg(F.sum(_idf(col("documents"), col("doc_freq")) * tf_weight).alias("score"))
    )


def search_labels(
    documents: DataFrame, searches: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Return incidents with a query term in a label, with matched fields and the best BM25 score.

    Labels repeat, so each distinct label is analysed and scored only once.
    """
    exploded_labels = posexplode(array(*SEARCHABLE_LABEL_FIELDS)).alias("nth", "label")
    labels = (
        documents.select("eventid", "iyear", exploded_labels)
        .dropna(subset="label")
        .withColumn("field", get(lit(SEARCHABLE_LABEL_FIELDS), "nth"))
    )
    scores = materialize(_score_labels(labels, searches, stop_words), "label-scores")
    fields = sort_array(collect_list(struct("nth", "field")))["field"]
    return (
        lookup_join(labels, scores, ["field", "label"])
        .filter(_in_year_range())
        .groupBy("search_id", "eventid")
        .agg(
            array_join(fields, ",").alias("matched_fields"),
            F.max("score").alias("score"),
        )
    )


def search_phrases(
    documents: DataFrame, searches: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Find phrase matches in incident summaries, with the occurrence count and first position.

    A stop word inside a phrase is a single-token wildcard. Matching tokens are grouped by the
    start position they imply; a position where all the phrase's terms match is an occurrence.
    """
    phrase_terms = (
        searches.select(*_SEARCH_KEYS, tokens("query_text").alias("tokens"))
        .withColumn("terms", terms(col("tokens"), stop_words))
        .withColumn("lead", array_position("tokens", get("terms", 0)) - 1)
        .select("*", posexplode("tokens").alias("index", "term"))
        .filter(is_term(col("term"), stop_words))
        .select(
            *_SEARCH_KEYS,
            "term",
            size("terms").alias("wanted"),
            (col("index") - col("lead")).cast("int").alias("offset"),
        )
    )
    summary_tokens = documents.select(
        "eventid", "iyear", posexplode(tokens("summary")).alias("pos", "term")
    )
    return (
        lookup_join(summary_tokens, phrase_terms, ["term"])
        .filter(_in_year_range())
        .groupBy(
            "search_id",
            "eventid",
            "wanted",
            (col("pos") - col("offset")).alias("start"),
        )
        .count()
        .filter(col("count") == col("wanted"))
        .groupBy("search_id", "eventid")
        .agg(count("*").alias("occurrences"), F.min("start").alias("first_pos"))
    )


def search_facets(
    documents: DataFrame,
    searches: DataFrame,
    stop_words: Sequence[str],
    facets: Sequence[str] = FACETS,
) -> DataFrame:
    """Total the hits and casualties per search and facet value. Hits must match all query terms."""
    summary_tokens = documents.select(
        "eventid",
        "iyear",
        array(*[col(facet).cast("string") for facet in facets]).alias("buckets"),
        report_casualties().alias("toll"),
        explode(array_distinct(tokens("summary"))).alias("term"),
    )
    hits = (
        lookup_join(summary_tokens, _query_terms(searches, stop_words), ["term"])
        .filter(_in_year_range())
        .groupBy("search_id", "eventid", "wanted", "buckets", "toll")
        .count()
        .filter(col("count") == col("wanted"))
    )
    facet_values = map_from_arrays(lit(list(facets)), "buckets")
    return (
        hits.select(
            "search_id", "toll", explode(facet_values).alias("facet", "bucket_key")
        )
        .dropna(subset="bucket_key")
        .groupBy("search_id", "facet", "bucket_key")
        .agg(count("*").alias("hits"), F.sum("toll").alias("casualties"))
    )
