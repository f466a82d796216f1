"""Tests for text analysis, the inverted index and search."""

import pyarrow.parquet as pq
import pytest

from tests.builders import documents, make_df, collect_sorted_tuples
from tests.comparison import get_physical_plan
from tocsin.jobs.index import build_index, open_index
from tocsin.operators import search, text_index
from tocsin.session import INDEX_PART_BYTES, setting
from tocsin.sources.live_index import LiveIndex

STOP_WORDS = ["the", "of"]


def summaries(spark, *texts):
    return documents(spark, *[{"summary": text} for text in texts])


def searches(spark, *texts):
    rows = [
        {"search_id": search_id, "query_text": text}
        for search_id, text in enumerate(texts)
    ]
    return make_df(spark, "saved_searches", rows)


def test_stop_word_removal_is_field_specific(spark):
    docs_df = documents(
        spark, {"summary": "The Port of Alba", "city": "The Port", "gname": "?"}
    )
    assert collect_sorted_tuples(
        text_index.analyze_text(docs_df, STOP_WORDS), "field", "pos", "term"
    ) == [
        ("city", 0, "the"),
        ("city", 1, "port"),
        ("summary", 1, "port"),
        ("summary", 3, "alba"),
    ]


def test_tokenizer_splits_on_non_alphanumeric_characters(spark):
    tokens_df = text_index.analyze_text(
        summaries(spark, "Re-opened ÉTAGE_48 e\u0301tage 霧谷"), []
    )
    terms = [term for _, term in collect_sorted_tuples(tokens_df, "pos", "term")]
    assert terms == ["re", "opened", "étage", "48", "e", "tage", "霧谷"]


def test_postings_preserve_original_token_positions(spark):
    docs_df = summaries(
        spark, "the port, of port", "", None, "The", "of " * 50_000 + "end port"
    )
    postings = text_index.summary_postings(docs_df, STOP_WORDS)
    assert collect_sorted_tuples(
        postings, "eventid", "term", "freq", "positions", "length"
    ) == [
        ("e000", "port", 2, [1, 3], 2),
        ("e004", "end", 1, [50_000], 2),
        ("e004", "port", 1, [50_001], 2),
    ]
    assert collect_sorted_tuples(text_index.index_size(postings)) == [(2, 4)]


def test_texts_without_terms_produce_no_postings(spark):
    assert (
        text_index.summary_postings(summaries(spark, "", "the"), STOP_WORDS).count()
        == 0
    )


def test_phrase_search_counts_overlaps_and_treats_inner_stop_words_as_wildcards(spark):
    docs_df = summaries(spark, "go go go, to Port near Alba")
    queries_df = searches(
        spark, "go go", "the port of alba of", "port alba", "of the", None
    )
    assert collect_sorted_tuples(
        search.search_phrases(docs_df, queries_df, STOP_WORDS)
    ) == [
        (0, "e000", 2, 0),
        (1, "e000", 1, 4),
    ]


@pytest.mark.parametrize("padding", [0, 2000])
def test_stored_index_ranking_matches_direct_search(spark, tmp_path, padding):
    docs_df = summaries(
        spark, "port", "port port fire", "the fire of a long night", "calm"
    )
    queries_df = searches(
        spark, "port FIRE port", " ".join(f"absent{n}" for n in range(padding))
    )
    build_index(docs_df, STOP_WORDS, str(tmp_path))
    result_df = search.search_index(
        open_index(spark, str(tmp_path)), queries_df, STOP_WORDS
    )
    assert collect_sorted_tuples(result_df, "position", "eventid") == [
        (1, "e001"),
        (2, "e000"),
        (3, "e002"),
    ]
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        search.search_relevance(docs_df, queries_df, STOP_WORDS)
    )
    assert ("In(term" in get_physical_plan(result_df)) == (padding == 0)


def test_live_index_handles_out_of_order_and_duplicate_batches(spark, tmp_path):
    index = LiveIndex(spark, str(tmp_path), ["the"])
    index.build(documents(spark, {"summary": "port"}, {"gname": "The Port"}))
    for seq, summary in (
        (2, "the fire, the fire"),
        (1, "port"),
        (2, "the fire, the fire"),
    ):
        request = {"request_seq": seq, "eventid": "e000", "summary": summary}
        index.apply(make_df(spark, "index_requests", [request]))
    assert collect_sorted_tuples(
        index.postings(), "field", "term", "eventid", "freq", "positions"
    ) == [
        ("gname", "port", "e001", 1, [1]),
        ("gname", "the", "e001", 1, [0]),
        ("summary", "fire", "e000", 2, [1, 3]),
    ]


def assert_small_sorted_files(directory, postings, at_most):
    terms_per_file = [
        pq.read_table(path)["term"].to_pylist() for path in directory.rglob("*.parquet")
    ]
    assert sum(map(len, terms_per_file)) == postings
    assert max(map(len, terms_per_file)) <= at_most
    assert all(terms == sorted(terms) for terms in terms_per_file)


def test_live_index_writes_sorted_files_of_bounded_size(spark, tmp_path):
    docs_df = summaries(spark, *[f"port w{n:04d}" for n in range(2000)]).coalesce(1)
    with setting(spark, INDEX_PART_BYTES, 1000):
        LiveIndex(spark, str(tmp_path), STOP_WORDS).build(docs_df)
    assert_small_sorted_files(tmp_path / "segments", postings=4000, at_most=300)


@pytest.mark.usefixtures("as_if_huge")
def test_live_index_reads_base_without_shuffle(spark, tmp_path):
    index = LiveIndex(spark, str(tmp_path), STOP_WORDS)
    index.build(summaries(spark, "port", "fire"))
    request = {"request_seq": 1, "eventid": "e001", "summary": "port"}
    index.apply(make_df(spark, "index_requests", [request]))
    result_df = index.postings().filter("term = 'port'")
    plan_nodes = get_physical_plan(result_df).split("\n\n")
    scans = [node for node in plan_nodes if "EqualTo(term,port)" in node]
    assert sorted("Bucketed: true" in scan for scan in scans) == [False, True]
    assert sum(") Exchange" in node and "term#" in node for node in plan_nodes) == 1
    assert collect_sorted_tuples(result_df, "eventid") == [("e000",), ("e001",)]


@pytest.mark.parametrize("outgrown", [False, True])
def test_posting_changes_from_written_postings_match_full_diff(
    spark, tmp_path, outgrown
):
    index = LiveIndex(spark, str(tmp_path), STOP_WORDS)
    index.build(summaries(spark, "port fire", "port", "calm"))
    before_df = index.postings()
    updates = {"e000": "port port night", "e002": None, "new": "fire"}
    requests = [
        {"request_seq": 1, "eventid": key, "summary": updates[key]} for key in updates
    ]
    index.apply(make_df(spark, "index_requests", requests))
    with setting(spark, INDEX_PART_BYTES, 300 if outgrown else 1 << 20):
        after_df = index.postings()
        written_df = index.written_postings()
    assert collect_sorted_tuples(written_df, "term") == [
        ("fire",),
        ("night",),
        ("port",),
    ]
    for candidates_df in (written_df, None):
        assert collect_sorted_tuples(
            text_index.posting_changes(before_df, after_df, candidates_df)
        ) == [
            ("summary", "calm", 1, 0, 0, 1, 0),
            ("summary", "fire", 1, 1, 1, 1, 1),
            ("summary", "night", 0, 1, 1, 0, 1),
            ("summary", "port", 2, 2, 0, 0, 3),
        ]


def test_postings_are_merged_for_duplicate_document_ids(spark):
    rows = [("a", "the port fire port"), ("a", "port"), (None, "fire"), (None, "fire")]
    docs_df = documents(
        spark, *[{"eventid": key, "summary": text} for key, text in rows]
    )
    assert collect_sorted_tuples(
        text_index.field_postings(docs_df, STOP_WORDS).drop("field")
    ) == [
        ("fire", None, 2, [0, 0]),
        ("fire", "a", 1, [2]),
        ("port", "a", 3, [0, 1, 3]),
    ]


def test_stored_index_writes_sorted_files_of_bounded_size(spark, tmp_path):
    docs_df = summaries(spark, *[f"port w{n:04d}" for n in range(2000)]).coalesce(1)
    with setting(spark, INDEX_PART_BYTES, 1000):
        build_index(docs_df, STOP_WORDS, str(tmp_path))
    assert_small_sorted_files(tmp_path / "postings", postings=4000, at_most=300)
