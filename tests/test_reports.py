"""Test report edge cases and physical plans."""

import re

import pytest

from tests.builders import documents, collect_sorted_tuples
from tests.comparison import get_physical_plan
from tocsin.operators import reports, trends
from tocsin.operators.exploration import exploration_report
from tocsin.sources.tables import load_documents


def make_documents_with_values(spark, field, values):
    return documents(spark, *[{field: value} for value in values])


def collect_tuples(df):
    return list(map(tuple, df.collect()))


def test_overview_metrics(spark):
    docs = documents(
        spark, {"iyear": 0, "country_txt": ""}, {"iyear": 1999, "country_txt": "A"}, {}
    )
    assert collect_sorted_tuples(reports.incident_count(docs)) == [(3,)]
    assert collect_sorted_tuples(reports.year_range(docs)) == [(0, 1999)]
    assert collect_sorted_tuples(reports.distinct_counts(docs)) == [(2, 0, 0)]


def test_top_k_ties_are_broken_by_code_point(spark):
    docs = make_documents_with_values(
        spark, "country_txt", ["\U0001f6a7", "Ａ", "b", "", None, None, "c", "c"]
    )
    assert collect_tuples(reports.top_countries(docs, k=4)) == [
        ("c", 2),
        ("", 1),
        ("b", 1),
        ("Ａ", 1),
    ]


def test_year_ties_are_broken_numerically(spark):
    buckets = reports.terms_buckets(
        make_documents_with_values(spark, "iyear", [1999, 98, None]), {"iyear": 1}
    )
    assert collect_sorted_tuples(buckets) == [("iyear", "98", 1, 1, 1, 3)]


def test_month_numbers_map_to_names(spark):
    months = reports.incidents_by_month(
        make_documents_with_values(spark, "imonth", [13, 2, 0, None])
    )
    assert collect_tuples(months) == [
        (0, "Unknown", 1),
        (2, "Feb", 1),
        (13, "Unknown", 1),
    ]


def test_attack_type_share_uses_top_k_total_and_rounds_half_up(spark):
    docs = make_documents_with_values(spark, "attacktype1_txt", ["a"] * 15 + ["b", "c"])
    assert collect_tuples(reports.attack_type_share(docs, k=2)) == [
        ("a", 15, 93.8),
        ("b", 1, 6.3),
    ]


def test_exploration_report_returns_overview_for_null_fields(spark):
    report = exploration_report(documents(spark, {}))
    assert [row.value for row in report.collect()] == [1, None, None, 0, 0, 0]


def test_ninety_day_gap_does_not_split_campaign(spark):
    dates = [(1, 1), (4, 1), (7, 1), (6, 31)]
    rows = [
        {"gname": "G", "iyear": 2021, "imonth": month, "iday": day}
        for month, day in dates
    ]
    docs = documents(spark, *rows)
    assert collect_sorted_tuples(
        trends.group_campaigns(docs), "campaign_no", "incidents"
    ) == [(1, 2), (2, 1)]


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.incidents_by_year, "iyear:int"),
        (reports.top_countries, "country_txt:string"),
        (reports.casualties_by_region, "region_txt:string,nkill:int,nwound:int"),
    ],
)
def test_reports_use_column_pruning_and_predicate_pushdown(
    spark, data_dir, report, columns
):
    plan = get_physical_plan(report(load_documents(spark, data_dir)))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize(
    "report", [reports.top_countries, reports.deadliest_attack_types]
)
def test_top_k_reports_avoid_global_sort(spark, data_dir, report):
    plan = get_physical_plan(report(load_documents(spark, data_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
