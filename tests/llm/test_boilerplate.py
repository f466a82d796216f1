"""Tests for per-host boilerplate line removal. All pages are synthetic."""

import pytest

from tests.builders import collect_sorted_tuples
from tests.comparison import get_physical_plan
from tests.llm.corpora import collect_column_by_id, table, with_clashing_columns
from tocsin.llm.boilerplate import remove_boilerplate


def pages(spark, hosts_and_texts):
    rows = [(doc_id, *page) for doc_id, page in enumerate(hosts_and_texts)]
    return table(spark, "doc_id long, source string, text string", rows)


def run_boilerplate_removal(spark, hosts_and_texts, **options):
    options = {"max_share": 0.5, "min_pages": 2} | options
    return collect_column_by_id(
        remove_boilerplate(pages(spark, hosts_and_texts), **options), "text"
    )


def test_computes_line_frequency_per_host(spark):
    small_host = [("small", f"menu\ns{n}") for n in range(2)]
    large_host = [("large", f"menu\nl{n}" if n < 3 else f"l{n}") for n in range(6)]
    assert run_boilerplate_removal(spark, small_host + large_host) == [
        "s0",
        "s1",
        *(text for _, text in large_host),
    ]
    assert run_boilerplate_removal(spark, large_host[:5]) == [f"l{n}" for n in range(5)]


def test_counts_lines_once_per_page_and_requires_min_pages(spark):
    texts = [("a", "echo\necho\necho"), ("a", "other"), ("alone", "only page")]
    assert run_boilerplate_removal(spark, texts) == [text for _, text in texts]


def test_matches_trimmed_lines_and_preserves_remaining_text(spark):
    texts = [
        ("a", "menu\r\n\r\n one\r\n one\r\n"),
        ("a", "\n \tmenu \ntwo\nmenu"),
        ("a", "Menu\n"),
    ]
    assert run_boilerplate_removal(spark, texts) == [
        "\r\n one\r\n one\r\n",
        "\ntwo",
        "Menu\n",
    ]


def test_counts_duplicate_pages_once_when_count_copies_is_false(spark):
    texts = [*[("a", "menu\narticle")] * 5, ("a", "menu\nother")]
    assert run_boilerplate_removal(spark, texts) == [""] * 5 + ["other"]
    assert run_boilerplate_removal(spark, texts, count_copies=False) == [
        "article"
    ] * 5 + ["other"]


@pytest.mark.usefixtures("as_if_huge")
def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        *[(None, None, "menu\nsame")] * 6,
        (1, None, "menu\nown"),
        (1, None, None),
        (2, None, ""),
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id long, source string, text string", rows)
    )
    result_df = remove_boilerplate(
        docs.selectExpr("*", "'old' AS n_lines"), max_share=0.7
    )
    assert result_df.columns == [*docs.columns, "n_lines", "n_lines_removed"]
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_lines", "n_lines_removed"
    ) == [
        *[(None, "same", 2, 1)] * 6,
        (1, None, 0, 0),
        (1, "own", 2, 1),
        (2, "", 1, 0),
    ]


def test_handles_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(60_000))
    assert run_boilerplate_removal(
        spark, [("a", f"{boilerplate}\nend {n}") for n in range(2)]
    ) == ["end 0", "end 1"]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = remove_boilerplate(pages(spark, []))
    assert result_df.isEmpty()
    assert "Python" not in get_physical_plan(result_df)
