"""Exploration report: an overview and six grouped sections, computed in one scan of the store."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tocsin.functions.aggregates import sum_if
from tocsin.functions.casualties import report_casualties
from tocsin.operators.ranking import top_per_group
from tocsin.operators.reports import percent
from tocsin.schemas import struct_of
from tocsin.scratch import materialize


class RankingSpec(NamedTuple):
    """A section ranking ``field`` values by ``measure``, keeping the top ``size`` (all if None)."""

    section: str
    field: str
    measure: str
    size: int | None


SERIES = {"by_year": "iyear", "by_month": "imonth"}
RANKINGS = (
    RankingSpec("top_countries", "country_txt", "n", 10),
    RankingSpec("attack_share", "attacktype1_txt", "n", 8),
    RankingSpec("region_casualties", "region_txt", "casualties", None),
    RankingSpec("deadliest_types", "attacktype1_txt", "casualties", 5),
)
SECTIONS = ("overview", *SERIES, *(ranking.section for ranking in RANKINGS))
REPORT_SCHEMA = struct_of(
    section=StringType(),
    label=StringType(),
    position=IntegerType(),
    value=LongType(),
    pct=DoubleType(),
)

_NUMERIC_FIELDS = tuple(SERIES.values())
_LABEL_FIELDS = ("country_txt", "region_txt", "attacktype1_txt")


def _aggregate_totals(documents: DataFrame) -> DataFrame:
    """Count documents and sum casualties per value of each grouping field, including null."""
    fields = (*_NUMERIC_FIELDS, *_LABEL_FIELDS)
    grouped_field = coalesce(*[when(grouping(field) == 0, field) for field in fields])
    return (
        documents.select(*fields, report_casualties().alias("casualties"))
        .groupingSets([[field] for field in fields], *fields)
        .agg(
            grouped_field.alias("field"),
            count("*").alias("n"),
            F.sum("casualties").alias("casualties"),
        )
        .withColumn("number", coalesce(*_NUMERIC_FIELDS).cast("bigint"))
        .withColumn("label", coalesce(col("number").cast("string"), *_LABEL_FIELDS))
        .drop(*fields)
    )


def _build_overview(totals: DataFrame) -> DataFrame:
    def count_distinct(field: str) -> Column:
        return count(when(col("field") == field, col("label")))

    is_year = col("field") == "iyear"
    metrics = {
        "records": sum_if(is_year, col("n")),
        "min_year": F.min(when(is_year, col("number"))),
        "max_year": F.max(when(is_year, col("number"))),
        "countries": count_distinct("country_txt"),
        "regions": count_distinct("region_txt"),
        "attack_types": count_distinct("attacktype1_txt"),
    }
    return (
        totals.agg(*[metric.alias(label) for label, metric in metrics.items()])
        .filter(col("records") > 0)
        .unpivot([], list(metrics), "label", "value")
        .withColumn("section", lit("overview"))
        .withColumn(
            "position", array_position(lit(list(metrics)), col("label")).cast("int")
        )
    )


def _section_entry(
    section: str, field: str, value: Column, sort_key: Column, size: int | None
) -> Column:
    return struct(
        lit(section).alias("section"),
        (col("field") == field).alias("belongs"),
        value.alias("value"),
        sort_key.alias("order"),
        lit(size).cast("int").alias("size"),
    )


def _build_grouped_sections(totals: DataFrame) -> DataFrame:
    entries = [
        _section_entry(name, key, col("n"), col("number"), None)
        for name, key in SERIES.items()
    ]
    entries += [
        _section_entry(section, field, col(measure), -col(measure), size)
        for section, field, measure, size in RANKINGS
    ]
    section_rows = totals.dropna(subset="label").select(
        "label", inline(array(*entries))
    )
    section_rows = section_rows.filter("belongs")
    order_by = ("order", "label")
    max_size = max(ranking.size for ranking in RANKINGS if ranking.size)
    top_n_sections = top_per_group(
        section_rows.dropna(subset="size"), ["section"], order_by, max_size
    )
    full_sections = section_rows.filter(col("size").isNull()).withColumn(
        "position", row_number().over(Window.partitionBy("section").orderBy(*order_by))
    )
    share = percent(col("value"), F.sum("value").over(Window.partitionBy("section")))
    return (
        top_n_sections.filter(col("position") <= col("size"))
        .withColumn("pct", when(col("section") == "attack_share", share))
        .unionByName(full_sections, allowMissingColumns=True)
    )


def exploration_report(documents: DataFrame) -> DataFrame:
    """Return one row per section and label, ordered by ``position`` within each section.

    Documents are read once, so all sections share one snapshot. An empty store yields no rows.
    """
    totals = materialize(_aggregate_totals(documents), "report-totals")
    report = _build_overview(totals).unionByName(
        _build_grouped_sections(totals), allowMissingColumns=True
    )
    return report.select(*REPORT_SCHEMA.names).orderBy(
        array_position(lit(list(SECTIONS)), col("section")), "position"
    )
