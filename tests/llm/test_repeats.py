"""Tests for repeated passage removal against brute-force window counts. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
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
from tocsin.llm import repeats
from tocsin.llm.queries import repeated_passages
from tocsin.llm.repeats import remove_repeats
from tocsin.llm.suffix_sort import sort_suffixes


def brute_force_remove_repeats(texts, window_size):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (
            hash(data[offset : offset + window_size])
            for offset in range(len(data) - window_size + 1)
        )

    counts = Counter(
        window_hash for data in encoded for window_hash in hash_windows(data)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed_mask[offset : offset + window_size] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", removed_mask.tobytes())
        ]
        yield spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


def assert_matches_brute_force(spark, texts, **options):
    actual = collect_sorted_tuples(
        remove_repeats(corpus(spark, texts), **options), "doc_id", "removed", "kept"
    )
    expected = brute_force_remove_repeats(texts, options.get("min_bytes", 400))
    assert [
        (list(map(tuple, spans)), kept_bytes) for _, spans, kept_bytes in actual
    ] == list(expected)


def brute_force_word_spans(texts, window_size):
    """Yield the word spans covered by repeated n-grams for each text."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]

    def iter_ngrams(words):
        return (
            words[offset : offset + window_size]
            for offset in range(len(words) - window_size + 1)
        )

    counts = Counter(ngram for words in tokenized for ngram in iter_ngrams(words))
    for words in tokenized:
        repeated_mask = np.zeros(len(words), bool)
        for offset, ngram in enumerate(iter_ngrams(words)):
            if counts[ngram] > 1:
                repeated_mask[offset : offset + window_size] = True
        yield [match.span() for match in re.finditer(b"\x01+", repeated_mask.tobytes())]


def assert_word_spans_match_brute_force(spark, texts, window_size, **options):
    result = remove_repeats(corpus(spark, texts), report_words=window_size, **options)
    actual = collect_sorted_tuples(result, "doc_id", "repeated_words", "kept")
    expected = zip(
        brute_force_word_spans(texts, window_size),
        brute_force_remove_repeats(texts, 400),
    )
    assert [
        (list(map(tuple, spans)), kept_bytes) for _, spans, kept_bytes in actual
    ] == [(spans, kept_bytes) for spans, (_, kept_bytes) in expected]


@pytest.mark.parametrize("depth", [8, 13, 40])
def test_radix_sort_orders_suffixes_up_to_depth(depth):
    data = b"".join(random.Random(depth).choices([b"a" * 9, b"ab", b"\xff\x00"], k=600))
    starts = np.arange(len(data) - depth + 1)
    order, group_starts = sort_suffixes(data, starts, np.zeros_like(starts), depth)
    windows = [data[offset : offset + depth] for offset in starts]
    assert order.tolist() == sorted(starts, key=windows.__getitem__)
    assert [windows[offset] for offset in order[group_starts]] == sorted(set(windows))


def test_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    at_threshold, too_short, passage = (
        generate_text(seed, 100)[:size] for seed, size in enumerate([400, 399, 500])
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short}6",
        f"7{too_short}8",
    ]
    texts += [passage[:250], passage[250:], passage, "x" * 400, "y" * 401]
    result = remove_repeats(corpus(spark, texts).orderBy("doc_id").coalesce(1))
    assert [
        kept_bytes.decode()
        for _, kept_bytes in collect_sorted_tuples(result, "doc_id", "kept")
    ] == [
        *("12", "34"),
        *texts[2:8],
        "",
    ]


@pytest.mark.parametrize("min_bytes", [8, 21])
def test_small_alphabet_matches_brute_force_with_small_shards_and_blocks(
    spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(repeats, "_BLOCK_WINDOWS", 64)
    rng = random.Random(min_bytes)
    parts = ["a", "b", "é", "c", "abab", "aaaaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, min_bytes=min_bytes, shard_rows=16)


@pytest.mark.usefixtures("as_if_huge")
def test_finds_rare_repeats_in_skewed_bucket(spark):
    short_passage = generate_text("short", 40)
    long_passage = generate_text("long", 90)
    texts = [
        f"{generate_text((n, 0), 40)} {passage} {generate_text((n, 1), 40)}"
        for n, passage in enumerate([short_passage, long_passage] * 90)
    ]
    excerpts = [text[100 + n : 520 + n] for n, text in enumerate(texts[:40])]
    assert_matches_brute_force(spark, texts + excerpts, shard_rows=8)


def test_handles_edge_case_periodic_and_long_texts(spark):
    long_text = generate_text(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {long_text[1000:2000]}",
        long_text[262_000:263_000],
        "ha " * 100_000 + "end",
    ]
    assert_matches_brute_force(spark, texts)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    duplicate_text, first_text, second_text = (
        generate_text(seed, 100) for seed in range(3)
    )
    rows = [
        (None, duplicate_text),
        (None, duplicate_text),
        (1, first_text),
        (1, second_text),
        (2, "short"),
        (2, "short"),
    ]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    result = remove_repeats(docs)
    assert result.columns == [*docs.columns, "removed", "kept"]
    assert Counter(collect_sorted_tuples(result, "doc_id", "kept")) == Counter(
        (doc_id, b"" if text == duplicate_text else text.encode())
        for doc_id, text in rows
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()


def test_reports_repeats_over_50_words_even_if_too_short_to_remove(spark, tmp_path):
    at_threshold, too_short = (
        " ".join(f"{size}-{n}" for n in range(size)) for size in (51, 50)
    )
    rewrapped = at_threshold.replace(" ", "\n\t", 5)
    texts = [
        f"a {at_threshold} b",
        f"c {at_threshold}",
        rewrapped,
        f"d {too_short} e",
        too_short,
        too_short,
        None,
    ]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = repeated_passages(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result, "doc_id", "n_removed", "has_repeated_passage", "n_repeated_words"
    ) == [
        *((doc_id, 0, True, 51) for doc_id in range(3)),
        *((doc_id, 0, False, 0) for doc_id in range(3, 7)),
    ]


@pytest.mark.parametrize("depth", [4, 21])
def test_small_vocabulary_matches_brute_force_with_small_shards(spark, depth):
    rng = random.Random(depth)
    parts = ["a", "b\n", "é", "ab", "a b a b", "a a a a a a"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(150)]
    assert_word_spans_match_brute_force(spark, texts, depth, shard_rows=16)


@pytest.mark.usefixtures("as_if_huge")
def test_reports_repeated_words_in_edge_case_duplicate_and_long_texts(spark):
    long_text = generate_text(1, 270_000)
    excerpt = " ".join(long_text.split()[262_100:262_250])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        excerpt,
        "ha " * 1000 + "end",
        *[generate_text(2, 51)] * 2,
    ]
    assert_word_spans_match_brute_force(spark, texts, 51)


def test_stored_corpus_repeats_match_brute_force(spark, data_dir):
    texts = read_document_texts(data_dir)
    sizes = map(len, map(str.encode, texts))
    repeated_word_counts = (
        sum(end - start for start, end in spans)
        for spans in brute_force_word_spans(texts, 51)
    )
    assert [
        row[1:] for row in collect_sorted_tuples(repeated_passages(spark, data_dir))
    ] == [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_words > 0,
            n_words,
        )
        for size, (spans, kept_bytes), n_words in zip(
            sizes, brute_force_remove_repeats(texts, 400), repeated_word_counts
        )
    ]
