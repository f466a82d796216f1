"""Named queries for text analysis and full-text search over incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tocsin.jobs.index import build_index
from tocsin.operators import search, text_index
from tocsin.plans.archives import split_into_batches
from tocsin.scratch import create_scratch_folder
from tocsin.sources.live_index import LiveIndex
from tocsin.sources.tables import load_documents, load_stop_words, load_table


def _load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    searches = load_table(spark, data_dir, "saved_searches")
    return load_documents(spark, data_dir), searches, load_stop_words(spark, data_dir)


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the nine text fields into terms with their positions."""
    stop_words = load_stop_words(spark, data_dir)
    return text_index.analyze_text(load_documents(spark, data_dir), stop_words)


def build_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a positional index of the summaries, and return its term dictionary."""
    stop_words = load_stop_words(spark, data_dir)
    index = build_index(
        load_documents(spark, data_dir),
        stop_words,
        create_scratch_folder(spark, "index"),
    )
    return text_index.term_dictionary(index.postings)


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of the summaries, and rank saved search results using only that index."""
    documents, searches, stop_words = _load_search_inputs(spark, data_dir)
    index = build_index(documents, stop_words, create_scratch_folder(spark, "index"))
    return search.search_index(index, searches, stop_words)


def maintain_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all text fields, apply pending writes in batches, and return the changes per term."""
    index = LiveIndex(
        spark, create_scratch_folder(spark, "index"), load_stop_words(spark, data_dir)
    )
    index.build(load_documents(spark, data_dir))
    initial_postings = index.postings()
    requests = load_table(spark, data_dir, "index_requests")
    for batch in split_into_batches(requests, col("request_seq"), 1 / 3, 2 / 3):
        index.apply(batch)
    return text_index.posting_changes(
        initial_postings, index.postings(), index.written_postings()
    )


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's ten most over-represented summary terms relative to the whole store."""
    stop_words = load_stop_words(spark, data_dir)
    return text_index.significant_terms(load_documents(spark, data_dir), stop_words)


def search_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant incidents for each saved search."""
    return search.search_relevance(*_load_search_inputs(spark, data_dir))


def search_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score incidents whose group, location or type labels match a saved search term."""
    return search.search_labels(*_load_search_inputs(spark, data_dir))


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose summary matches a saved search as a phrase."""
    return search.search_phrases(*_load_search_inputs(spark, data_dir))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the region, attack type and year facets for each saved search."""
    return search.search_facets(*_load_search_inputs(spark, data_dir))
