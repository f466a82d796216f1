"""Tests for each corpus pipeline stage. The languages, documents and question are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    collect_column_by_id,
    generate_text,
    table,
    with_clashing_columns,
)
from tocsin.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from tocsin.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "abcdefgh", "zz": "stuvwxyz"}


def text(seed, lang="aa", count=80):
    return generate_text(seed, count, ALPHABETS[lang])


FOOTER = text("footer", count=8)
QUESTION = text("question", count=20)
UNNUMBERED = text("none")
CLEAN_ROWS = [
    (n, text(n, lang), lang, "plain") for n, lang in enumerate(["aa", "zz"] * 10)
]
ROWS = [
    *CLEAN_ROWS,
    *[(20 + n, f"{text(20 + n)}\n{FOOTER}", "aa", "footed") for n in range(5)],
    (25, text("long", count=150_000), None, None),
    *[(None, UNNUMBERED, "aa", "plain")] * 6,
    *[
        (30 + n, invalid_text, "aa", "plain")
        for n, invalid_text in enumerate([None, "", "1 + 2"])
    ],
    (33, "未知的文字", None, "plain"),
    (40, FOOTER, "aa", "footed"),
    (50, text(0), "aa", "plain"),
    (51, f"{text(2)} added\n{FOOTER}", "aa", "footed"),
    (60, f"{text(60)} {QUESTION}", "aa", "plain"),
]
# The ids of the rows that each stage removes.
REMOVED_IDS_BY_STAGE = [[30, 31, 32, 33], [40], [None] * 5 + [50, 51], [60], []]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = table(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_exactly_the_expected_rows(spark, folder):
    docs = table(spark, DOCUMENT_SCHEMA, ROWS)
    remaining_ids = collect_column_by_id(docs, "doc_id")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, REMOVED_IDS_BY_STAGE, strict=True
    ):
        assert docs.schema == table(spark, DOCUMENT_SCHEMA, []).schema
        texts = dict(collect_sorted_tuples(docs, "doc_id", "text"))
        docs = materialize(stage(spark, with_clashing_columns(docs), folder), name)
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert collect_column_by_id(docs, "doc_id") == remaining_ids, name
    assert texts[20] == text(20)
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL_FILE)
    )
    assert collect_sorted_tuples(docs, "doc_id", "ids", "round_trips") == [
        (doc_id, reference_tokenizer.encode(texts[doc_id]), True)
        for doc_id in remaining_ids
    ]
    assert collect_sorted_tuples(docs.filter("doc_id = 25"), "lang") == [("aa",)]


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, folder
):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "word"), (2, "12"), (3, None)])
    assert collect_column_by_id(
        corpus_pipeline.keep_known_languages(spark, docs, folder), "doc_id"
    ) == [1]


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_rerun_resumes_from_failed_stage(spark, folder, monkeypatch):
    table(spark, DOCUMENT_SCHEMA, CLEAN_ROWS).write.parquet(
        f"{folder}/documents.parquet"
    )
    started_filters = []

    def run_filters(*conditions):
        def make_filter_stage(condition):
            def stage(spark, docs, sf_dir):
                started_filters.append(condition)
                return docs.filter(condition)

            return stage

        stages = [
            (f"stage{n}", make_filter_stage(condition))
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_pipeline(spark, folder, f"{folder}/stages")

    failing_condition = "assert_true(doc_id != 3, 'cut short') IS NULL"
    with pytest.raises(Exception, match="cut short"):
        run_filters("doc_id < 5", failing_condition)
    assert collect_column_by_id(run_filters("doc_id < 5", "doc_id > 1"), "doc_id") == [
        2,
        3,
        4,
    ]
    assert started_filters == ["doc_id < 5", failing_condition, "doc_id > 1"]
