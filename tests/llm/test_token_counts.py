"""Tests for token counts against the tokenizers library."""

import random

import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    read_document_texts,
    table,
    with_clashing_columns,
)
from tocsin.llm.queries import (
    BYTE_TOKENIZER_FILE,
    document_token_counts,
    tokenizer_path,
)
from tocsin.llm.token_counts import count_tokens, load_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_path(BYTE_TOKENIZER_FILE))


def reference_token_counts(tokenizer, texts):
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in enumerate(text or "" for text in texts)
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("broadcast_bytes", [0, 500, 1 << 24])
def test_counts_match_library_regardless_of_broadcast_size(
    spark, tokenizer, broadcast_bytes
):
    rng = random.Random(0)
    characters = "".join(EDGE_CASE_TEXTS[1:-1])
    random_texts = ["".join(rng.choices(characters, k=40)) for _ in range(500)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 3000) * 100]
    result = count_tokens(
        corpus(spark, texts), tokenizer, broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted_tuples(result) == reference_token_counts(tokenizer, texts)


def test_rows_with_null_or_duplicate_ids_are_counted_separately(spark, tokenizer):
    rows = [
        (None, "one"),
        (None, "one two"),
        (1, "one two three"),
        (1, "one"),
        (1, "one"),
    ]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    assert collect_sorted_tuples(
        count_tokens(docs, tokenizer, broadcast_bytes=0), "doc_id", "n_tokens"
    ) == [
        (None, 1),
        (None, 2),
        *[(1, 1)] * 2,
        (1, 3),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, tokenizer, texts):
    expected = [(doc_id, 0, 0) for doc_id in range(len(texts))]
    assert (
        collect_sorted_tuples(count_tokens(corpus(spark, texts), tokenizer)) == expected
    )


def test_stored_corpus_counts_match_library(spark, data_dir, tokenizer):
    expected = reference_token_counts(tokenizer, read_document_texts(data_dir))
    actual = collect_sorted_tuples(document_token_counts(spark, data_dir))
    assert actual == [(*row, row[-1] > 1024) for row in expected]


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_tokenizer(tokenizer_path("word_bpe_49k.json"))
