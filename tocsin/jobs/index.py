"""Job that builds and writes the term index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators.text_index import (
    TermIndex,
    index_size,
    summary_postings,
    estimate_index_partitions,
)
from tocsin.sources.tables import save_table


def build_index(
    documents_df: DataFrame, stop_words: Sequence[str], location: str
) -> TermIndex:
    """Write a new inverted index of the summaries and return it, read back from storage.

    Postings are partitioned by document to avoid skew from very common terms. Each file is sorted
    by term, so lookups can skip most of it using Parquet statistics. The amount of text per
    partition is bounded, so the memory needed for each sort does not grow with the store.
    """
    partitioned_df = documents_df.repartition(
        estimate_index_partitions(documents_df, ["summary"]), "eventid"
    )
    sorted_df = summary_postings(partitioned_df, stop_words).sortWithinPartitions(
        "term"
    )
    postings_df = save_table(sorted_df, f"{location}/postings")
    return TermIndex(
        postings_df, save_table(index_size(postings_df), f"{location}/size")
    )


def open_index(spark: SparkSession, location: str) -> TermIndex:
    return TermIndex(
        *[spark.read.parquet(f"{location}/{table}") for table in TermIndex._fields]
    )
