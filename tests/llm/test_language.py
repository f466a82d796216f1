"""Tests for language identification. The languages and their texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    collect_column_by_id,
    corpus,
    generate_text,
    table,
    with_clashing_columns,
)
from tocsin.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_language,
)
from tocsin.llm.queries import document_languages
from tocsin.sources.tables import load_table

# Twelve synthetic languages, each using a random half of a shared alphabet.
ALPHABETS = {
    f"l{n:02d}": "".join(random.Random(n).sample("abcdefghijklmnopqrstuvéñ", 12))
    for n in range(12)
}


def labelled(spark, seeds, languages=tuple(ALPHABETS)):
    rows = [
        (lang, generate_text((lang, seed), 30, ALPHABETS[lang]))
        for lang in languages
        for seed in seeds
    ]
    return table(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, range(200)), texts_per_language=150)


@pytest.mark.parametrize(
    "n_languages, distance", [(2, 1), (4, 4), (6, 16), (12, 12), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    n_languages, distance
):
    codewords = build_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_classifies_held_out_texts(spark, model):
    predictions_df = identify_language(labelled(spark, range(200, 220)), model)
    assert (
        predictions_df.filter("lang_pred = lang AND NOT ambiguous").count()
        >= 0.98 * 240
    )


def test_decoding_corrects_bit_errors(model):
    margins = 5.0 * model.code[7]
    margins[:4] *= -1
    assert model.decode(margins)[0] == "l07"


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([1.0, -2.0])
    for weights, expected_lang in (([0.5, 0.5], "b"), ([0.95, 0.05], "a")):
        bit_weights = np.array([weights, [0.5, 0.5]])
        model = LanguageModel(
            ["a", "b"], codewords, np.empty(0), np.empty(0), bit_weights
        )
        assert model.decode(margins)[0] == expected_lang


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    mostly_l02 = f"{generate_text(1, 20_000, ALPHABETS['l01'])} {generate_text(2, 300_000, ALPHABETS['l02'])}"
    texts = [None, "", "12 + 3 = 15 🙂", "未知的文字", mostly_l02, mostly_l02]
    predictions_df = identify_language(
        with_clashing_columns(corpus(spark, texts)), model
    )
    rows = [
        row[1:]
        for row in collect_sorted_tuples(
            predictions_df, "doc_id", "lang_pred", "score", "ambiguous"
        )
    ]
    assert rows[:3] == [("und", 0.0, True)] * 3
    assert rows[3][0] in ALPHABETS and 0 < rows[3][1] < 0.7 and rows[3][2]
    assert rows[4] == rows[5] == ("l02", pytest.approx(1, abs=0.01), False)


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark):
    docs = labelled(spark, range(20), ["l00", "l01", "l02"])
    invalid_df = table(
        spark, "lang string, text string", [(None, "a"), ("x", None), ("y", "12")]
    )
    noisy_df = with_clashing_columns(
        docs.union(docs.limit(9)).union(invalid_df).repartition(5)
    )
    clean_model = fit_language_model(docs)
    noisy_model = fit_language_model(noisy_df)
    assert clean_model.languages == noisy_model.languages
    assert (clean_model.votes == noisy_model.votes).all() and (
        clean_model.bit_weights == noisy_model.bit_weights
    ).all()


@pytest.mark.parametrize("languages, expected", [([], "und"), (["l03"], "l03")])
def test_handles_fewer_than_two_languages(spark, languages, expected):
    model = fit_language_model(labelled(spark, range(3), languages))
    assert collect_column_by_id(
        identify_language(corpus(spark, ["word"]), model), "lang_pred"
    ) == [expected]
    assert identify_language(corpus(spark, []), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = load_table(spark, data_dir, "documents")
    predictions_df = document_languages(spark, data_dir)
    joined_df = docs.join(predictions_df, "doc_id")
    accuracy = avg((col("lang") == col("lang_pred")).cast("int"))
    assert joined_df.filter("held_out").agg(accuracy).first()[0] >= 0.98
    mislabelled_df = joined_df.withColumn("lang", expr("if(held_out, 'xx', lang)"))
    mislabelled_df.select(docs.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions_df)
