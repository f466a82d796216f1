"""Tests for benchmark contamination detection. All questions and documents are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    collect_column_by_id,
    corpus,
    generate_text,
    read_document_texts,
    table,
    with_clashing_columns,
)
from tocsin.llm.decontamination import flag_contamination
from tocsin.llm.queries import benchmark_contamination

QUESTION_TEMPLATE = "{} cycles {} {} to visit {} and then {} cycles {} {} back home. How far does {} cycle?"
QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "km", "Mia", "Tom", 12, "km", "Tom")
SERIES_QUESTION = "Continue 1 2 4 8 16 32 64 128 256 512 1024"
SHORT_QUESTION = "What is the boiling point of quicksilver?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SERIES_QUESTION),
    (3, SHORT_QUESTION),
    (4, "Why is that?"),
    (5, generate_text("item", 30)),
]

CLEAN = (False, False)
COPY = (True, False)
CHANGED = (True, True)
CASES = {
    "word for word": (QUESTION, COPY),
    "lower case": (QUESTION.lower(), COPY),
    "upper case": (QUESTION.upper(), COPY),
    "title case": (QUESTION.title(), COPY),
    "a short item with a stray capital": (
        SHORT_QUESTION.replace("quick", "Quick"),
        COPY,
    ),
    "ten words that now open a sentence": (
        generate_text("item", 10).capitalize(),
        COPY,
    ),
    "nine words in title case": (generate_text("item", 9).title(), CLEAN),
    "other punctuation": (QUESTION.replace(" ", " -\n"), COPY),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Élise", 7.5, "miles", "Omar", "Élise", 7.5, "miles", "Élise"
        ),
        CHANGED,
    ),
    "number words": (
        QUESTION_TEMPLATE.format("Mia", "two", "m", "Tom", "Mia", "two", "m", "Mia"),
        CHANGED,
    ),
    "one name became two": (
        QUESTION_TEMPLATE.format("Ann", 5, "km", "Bob", "Cy", 5, "km", "Di"),
        CLEAN,
    ),
    "two names became one": (
        QUESTION_TEMPLATE.format("Ann", 5, "km", "Ann", "Ann", 5, "km", "Ann"),
        CLEAN,
    ),
    "one number became two": (
        QUESTION_TEMPLATE.format("Ann", 5, "km", "Bob", "Ann", 6, "km", "Ann"),
        CLEAN,
    ),
    "slots of another type": (
        QUESTION_TEMPLATE.format(3, "Ann", "km", 4, 3, "Ann", "km", 3),
        CLEAN,
    ),
    "the same figures": (SERIES_QUESTION, COPY),
    "other figures": ("Continue 3 1 4 1 5 9 2 6 5 3 5", CLEAN),
    "a short item": (SHORT_QUESTION, COPY),
    "an unspecific item": ("Why is that?", CLEAN),
    "ten words of an item": (generate_text("item", 10), COPY),
    "nine words of an item": (generate_text("item", 9), CLEAN),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", items)


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [
        f"{generate_text(name, 15)} {text} {generate_text(text, 15)}"
        for name, (text, _) in CASES.items()
    ]
    flagged_df = flag_contamination(corpus(spark, texts), benchmark(spark))
    rows = collect_sorted_tuples(
        flagged_df, "doc_id", "contaminated", "reparameterised"
    )
    return {name: row[1:] for name, row in zip(CASES, rows, strict=True)}


@pytest.mark.parametrize("name", CASES)
def test_classifies_passage_embedded_in_document(verdicts, name):
    assert verdicts[name] == CASES[name][1]


def test_detects_benchmark_items_quoted_in_stored_corpus(spark, data_dir):
    items = (
        pq.read_table(f"{data_dir}/benchmark.parquet").sort_by("item_id").to_pylist()
    )
    expected_ids = [
        [item["item_id"] for item in items if item["text"] in text]
        for text in read_document_texts(data_dir)
    ]
    assert any(expected_ids)
    assert (
        collect_column_by_id(benchmark_contamination(spark, data_dir), "item_ids")
        == expected_ids
    )


@pytest.mark.usefixtures("as_if_huge")
def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    null_id_text = generate_text("unnumbered", 12)
    items = [
        *BENCHMARK_ITEMS,
        *BENCHMARK_ITEMS,
        (6, None),
        (7, ""),
        (8, SHORT_QUESTION),
        (None, null_id_text),
    ]
    rows = [*[(None, SHORT_QUESTION)] * 8, (1, None), (1, ""), (2, null_id_text)]
    rows += [(3, f"{generate_text(0, 150_000)} {QUESTION}")]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    flagged_df = flag_contamination(
        docs, with_clashing_columns(benchmark(spark, items))
    )
    assert flagged_df.columns[: len(docs.columns)] == docs.columns
    assert collect_sorted_tuples(
        flagged_df, "doc_id", "contaminated", "item_ids", "n_windows"
    ) == [
        *[(None, True, [3, 8], 1)] * 8,
        *[(1, False, [], 0)] * 2,
        (2, True, [], 3),
        (3, True, [1], 11),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contamination(corpus(spark, []), benchmark(spark)).isEmpty()
    result_df = flag_contamination(corpus(spark, [QUESTION]), benchmark(spark, []))
    assert collect_column_by_id(result_df, "contaminated") == [False]
