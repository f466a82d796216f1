"""Tests for DartMinHash signatures and near-duplicate clustering. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    collect_column_by_id,
    corpus,
    generate_text,
    read_document_texts,
    table,
    with_clashing_columns,
    words,
)
from tocsin.llm import near_duplicates, similarity
from tocsin.llm.darts import WeightedSet, build_shingle_set, compute_signatures
from tocsin.llm.near_duplicates import (
    SimilarityConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from tocsin.llm.queries import near_duplicate_clusters


def brute_force_clusters(texts):
    """Return the minimum index in each text's cluster, comparing all pairs that share a shingle."""
    shingle_counts, inverted_index, cluster_ids = (
        [],
        defaultdict(list),
        [texts.index(text) for text in texts],
    )
    for index, text in enumerate(texts):
        tokens = re.findall(r"[^\W_]+", text.lower())
        shingle_counts.append(Counter(zip(*(tokens[offset:] for offset in range(5)))))
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(index)
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        overlap = (shingle_counts[a] & shingle_counts[b]).total()
        if (
            overlap / (shingle_counts[a].total() + shingle_counts[b].total() - overlap)
            >= 0.8
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def edited(original, positions, seed):
    return [
        f"{seed}x{i}" if i in positions else word for i, word in enumerate(original)
    ]


@pytest.mark.parametrize(
    "first, second",
    [
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([1, 2, 3, 50, 700], [3, 2, 0, 80, 300]),
        ([1], [4]),
        ([0.25, 0.5], [0.5, 0.25]),
        ([1] * 60_000, [1] * 30_000 + [0] * 30_000),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    weights = np.array([first, second])
    sets = [
        WeightedSet(np.flatnonzero(row).astype(np.uint64), row[row > 0])
        for row in weights
    ]
    first_signature, second_signature = compute_signatures(sets, 4096)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first_signature == second_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    sets = [build_shingle_set(generate_text(n, 5 + 7 * n), 5) for n in range(30)]
    unbatched = np.vstack(
        [compute_signatures([shingle_set], 160) for shingle_set in sets]
    )
    assert (compute_signatures(sets, 160) == unbatched).all()


def test_stored_corpus_clusters_match_brute_force(spark, data_dir):
    actual = collect_column_by_id(near_duplicate_clusters(spark, data_dir), "class_id")
    assert actual == brute_force_clusters(read_document_texts(data_dir))


@pytest.mark.usefixtures("as_if_huge")
def test_large_buckets_and_transitive_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_BLOCK_TEXTS", 8)
    rng = random.Random(1)
    article = words(1, 120)
    passage = generate_text(2, 100)
    long_article = words(3, 400)
    variants = [
        edited(article, rng.sample(range(120), 1 + n % 5), n) for n in range(60)
    ]
    sliding_windows = [long_article[start : start + 100] for start in range(0, 300, 8)]
    shared_prefix_texts = [
        f"{passage} {generate_text((4, n), 8 + n)}" for n in range(60)
    ]
    texts = [*map(" ".join, variants + sliding_windows), *shared_prefix_texts]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected)) < 120
    assert (
        collect_column_by_id(classify_near_duplicates(corpus(spark, texts)), "class_id")
        == expected
    )


def test_finds_similar_pairs_that_do_not_include_a_pivot(spark):
    shared_prefix = generate_text(1, 300)
    texts = [
        f"{shared_prefix} {generate_text((2, n // 2), 60)} {generate_text((3, n), 3)}"
        for n in range(12)
    ]
    keys = compute_signatures([build_shingle_set(text, 5) for text in texts], 1).ravel()
    assert Counter(keys).most_common(1)[0][1] >= 6
    result = classify_near_duplicates(
        corpus(spark, texts), SimilarityConfig(n_bands=1, band_size=1)
    )
    expected = [n - 1 if n % 2 and keys[n] == keys[n - 1] else n for n in range(12)]
    assert collect_column_by_id(result, "class_id") == expected


def test_texts_sharing_only_a_passage_are_compared_only_with_pivots(spark, monkeypatch):
    calls = []

    def spy_link_similar(*args):
        calls.append(args)
        return similarity.link_similar(*args)

    monkeypatch.setattr(near_duplicates, "link_similar", spy_link_similar)
    docs = corpus(
        spark,
        [f"{generate_text('shared', 140)} {generate_text(n, 60)}" for n in range(400)],
    )
    assert collect_column_by_id(classify_near_duplicates(docs), "class_id") == list(
        range(400)
    )
    assert len(calls) == 1


def test_handles_threshold_boundary_shingle_weights_and_long_texts(spark):
    base = words(1, 104)
    other = words(2, 104)
    phrase = words(3, 10)
    long_article = words(4, 300_000)
    texts = [
        base,
        base[:84],
        other,
        other[:83],
        phrase * 3,
        phrase * 9,
        long_article,
        long_article[1000:],
    ]
    result = classify_near_duplicates(corpus(spark, map(" ".join, texts)))
    assert collect_column_by_id(result, "class_id") == [0, 0, 2, 3, 4, 5, 6, 6]


@pytest.fixture
def odd_docs(spark):
    article = generate_text(1, 50)
    null_id_text = generate_text(2, 50)
    rows = [(5, article), (5, article), (None, article), (8, f"“{article.upper()}!”")]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
    ]
    rows += [
        (6, "too short"),
        (7, "too short"),
        (9, "Too short"),
        (9, generate_text(3, 50)),
    ]
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def test_classifies_nulls_short_texts_and_duplicate_rows(odd_docs):
    result = classify_near_duplicates(odd_docs)
    assert result.columns == [*odd_docs.columns, "class_id", "is_duplicate"]
    assert collect_sorted_tuples(
        result.filter("is_duplicate"), "doc_id", "class_id"
    ) == [
        (None, 5),
        (4, 3),
        (7, 6),
        (8, 5),
    ]
    canonical_ids = [None, None, 1, 2, 3, 5, 5, 6, 9, 9]
    assert collect_sorted_tuples(
        result.filter("NOT is_duplicate"), "doc_id", "class_id"
    ) == list(zip(canonical_ids, canonical_ids))


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_column_by_id(deduplicated_df, "doc_id") == [
        None,
        1,
        2,
        3,
        5,
        6,
        9,
        9,
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert classify_near_duplicates(corpus(spark, [])).isEmpty()
