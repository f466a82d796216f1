"""Counts, totals and rankings over the store's documents.

Null group keys are dropped, while '' and 0 are valid group keys. Labels are compared
exactly, and ties are broken by label in ascending code point order.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tocsin.frames import create_single_row_df
from tocsin.functions.aggregates import weighted_mode
from tocsin.functions.casualties import (
    SEVERITY_LEVELS,
    casualties,
    report_casualties,
    severity_rank,
)
from tocsin.functions.coercion import or_zero
from tocsin.functions.dates import known_year, month_name
from tocsin.functions.labels import is_known_label
from tocsin.operators.ranking import top_per_group, top_rows
from tocsin.schemas import FLAG_FIELDS
from tocsin.scratch import materialize

PLACE_LEVELS = ("region_txt", "country_txt", "provstate", "city")


def _count_by(documents: DataFrame, key: str) -> DataFrame:
    return (
        documents.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("n"))
    )


def _sum_casualties_by(documents: DataFrame, key: str) -> DataFrame:
    grouped = documents.filter(col(key).isNotNull()).groupBy(key)
    return grouped.agg(F.sum(report_casualties()).alias("casualties"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, with exact half-up rounding to one decimal."""
    return F.round(part.cast("decimal(20,0)") * 100 / total, 1).cast("double")


def dataset_overview(documents: DataFrame) -> DataFrame:
    """Return one row with the record count, year range and distinct label counts."""
    label_columns = {
        "countries": "country_txt",
        "regions": "region_txt",
        "attack_types": "attacktype1_txt",
    }
    # Pre-aggregate to a few groups, as three distinct counts would expand each row three times.
    combinations = documents.groupBy(*label_columns.values()).agg(
        count("*").alias("n"),
        F.min("iyear").alias("min_year"),
        F.max("iyear").alias("max_year"),
    )
    return combinations.agg(
        or_zero(F.sum("n")).alias("n"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        *[count_distinct(column).alias(name) for name, column in label_columns.items()],
    )


def incident_count(documents: DataFrame) -> DataFrame:
    return documents.agg(count("*").alias("n"))


def year_range(documents: DataFrame) -> DataFrame:
    """Return the minimum and maximum year, including placeholders such as 0."""
    return documents.agg(
        F.min("iyear").alias("min_year"), F.max("iyear").alias("max_year")
    )


def distinct_counts(documents: DataFrame) -> DataFrame:
    return dataset_overview(documents).select("countries", "regions", "attack_types")


def incidents_by_year(documents: DataFrame) -> DataFrame:
    return _count_by(documents, "iyear").orderBy("iyear")


def incidents_by_month(documents: DataFrame) -> DataFrame:
    """Count incidents per month across all years. Months outside 1 to 12 are named Unknown."""
    counts = _count_by(documents, "imonth")
    labeled = counts.select(
        "imonth", month_name(col("imonth")).alias("month_name"), "n"
    )
    return labeled.orderBy("imonth")


def casualties_by_region(documents: DataFrame) -> DataFrame:
    return _sum_casualties_by(documents, "region_txt").orderBy(
        desc("casualties"), "region_txt"
    )


def region_summary(documents: DataFrame) -> DataFrame:
    """Total the incidents, casualties and Critical incidents per region.

    Requires enriched documents, as it reads the stored ``severity_level``.
    """
    return (
        documents.filter(col("region_txt").isNotNull())
        .groupBy("region_txt")
        .agg(
            count("*").alias("incidents"),
            F.sum(report_casualties()).alias("casualties"),
            count_if(col("severity_level") == SEVERITY_LEVELS[-1]).alias("critical"),
        )
        .orderBy(desc("casualties"), "region_txt")
    )


def top_countries(documents: DataFrame, k: int = 10) -> DataFrame:
    return (
        _count_by(documents, "country_txt").orderBy(desc("n"), "country_txt").limit(k)
    )


def attack_type_share(documents: DataFrame, k: int = 8) -> DataFrame:
    """Return the ``k`` most frequent attack types, each with its percentage of the top-k total."""
    order_by = (desc("n"), "attacktype1_txt")
    top_k = _count_by(documents, "attacktype1_txt").orderBy(*order_by).limit(k)
    top_k_total = F.sum("n").over(Window.partitionBy())
    return top_k.withColumn("pct", percent(col("n"), top_k_total)).orderBy(*order_by)


def deadliest_attack_types(documents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` attack types by total killed and wounded."""
    totals = _sum_casualties_by(documents, "attacktype1_txt")
    return totals.orderBy(desc("casualties"), "attacktype1_txt").limit(k)


def terms_buckets(documents: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Return the ``sizes[field]`` most frequent values of each field in ``sizes``.

    ``other_docs`` counts the documents with any other value, and ``total_docs`` all documents.
    """
    grouped = documents.groupingSets([[field] for field in sizes], *sizes)
    counts = materialize(grouped.agg(count("*").alias("n")), "buckets")
    # Every document is counted once per field, under its value or under null.
    non_null_counts = [F.sum(when(isnotnull(field), col("n"))) for field in sizes]
    totals = counts.agg(
        array(expr(f"sum(n) div {len(sizes)}"), *non_null_counts)
    ).scalar()

    def build_buckets(index: int, field: str) -> DataFrame:
        top_values = top_rows(
            counts.filter(isnotnull(field)), [desc("n"), field], sizes[field]
        )
        return top_values.select(
            lit(field).alias("field"),
            col(field).cast("string").alias("bucket_key"),
            "position",
            col("n").alias("doc_count"),
            (totals[index] - F.sum("n").over(Window.partitionBy())).alias("other_docs"),
            totals[0].alias("total_docs"),
        )

    field_buckets = [
        build_buckets(index, field) for index, field in enumerate(sizes, start=1)
    ]
    return reduce(DataFrame.unionByName, field_buckets)


def severity_by_region_year(documents: DataFrame) -> DataFrame:
    """Count incidents per severity level for each region and year.

    ``unknown_counts`` is the number classified as Critical only due to missing casualty counts.
    """
    filtered = documents.filter(
        col("region_txt").isNotNull() & col("iyear").isNotNull()
    )
    return (
        filtered.withColumn("band", severity_rank(casualties()))
        .groupBy("region_txt", "iyear")
        .agg(
            count("*").alias("incidents"),
            *[
                count_if(col("band") == rank).alias(level.lower())
                for rank, level in enumerate(SEVERITY_LEVELS)
            ],
            count_if(casualties().isNull()).alias("unknown_counts"),
        )
    )


def _with_zero_row(totals: DataFrame, measures: list[str]) -> DataFrame:
    """Append a row of zeros with null keys, so that empty input still yields a grand total."""
    zero_row = create_single_row_df(totals.sparkSession, **dict.fromkeys(measures, 0))
    return totals.unionByName(zero_row, allowMissingColumns=True)


def _grouping_depth(keys: Sequence[str]) -> Column:
    """Return the number of ``keys`` that a rollup or cube row is grouped by."""
    return (len(keys) - bit_count(grouping_id())).alias("depth")


def _has_no_null_key(keys: Sequence[str]) -> Column:
    """Check that every null key in a rollup or cube row marks a subtotal, not a missing value."""
    return sum(col(key).isNotNull().cast("int") for key in keys) == col("depth")


def place_rollup(documents: DataFrame) -> DataFrame:
    """Compute totals globally (``depth`` 0) and per region, country, province and city (4).

    A document contributes only to the levels above its first null place name.
    """
    measures = ["incidents", "killed", "wounded"]
    city_totals = documents.groupBy(*PLACE_LEVELS).agg(
        count("*").alias("incidents"),
        F.sum(or_zero("nkill")).alias("killed"),
        F.sum(or_zero("nwound")).alias("wounded"),
    )
    return (
        _with_zero_row(city_totals, measures)
        .rollup(*PLACE_LEVELS)
        .agg(
            _grouping_depth(PLACE_LEVELS),
            *[F.sum(name).alias(name) for name in measures],
        )
        .filter(_has_no_null_key(PLACE_LEVELS))
        .select("depth", *PLACE_LEVELS, *measures)
    )


def attack_target_crosstab(documents: DataFrame) -> DataFrame:
    """Cross-tabulate attack and target types. A null type marks a subtotal or the grand total."""
    keys = ("attacktype1_txt", "targtype1_txt")
    cells = (
        documents.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("incidents"),
            F.sum(report_casualties()).alias("casualties"),
            *[count_if(flag).alias(f"{flag}_true") for flag in FLAG_FIELDS],
            *[count(flag).alias(f"{flag}_known") for flag in FLAG_FIELDS],
        )
    )
    rates = [
        try_divide(F.sum(f"{flag}_true"), F.sum(f"{flag}_known")).alias(f"{flag}_rate")
        for flag in FLAG_FIELDS
    ]
    measures = ["incidents", "casualties"]
    return (
        _with_zero_row(cells, measures)
        .cube(*keys)
        .agg(
            _grouping_depth(keys),
            *[F.sum(name).alias(name) for name in measures],
            *rates,
        )
        .filter(_has_no_null_key(keys))
        .drop("depth")
    )


def worst_incidents_per_country(documents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` incidents by casualties for each country."""
    detail_columns = (
        "eventid",
        "casualties",
        "iyear",
        "city",
        "attacktype1_txt",
        "summary",
    )
    incidents = documents.filter(col("country_txt").isNotNull()).withColumn(
        "casualties", report_casualties()
    )
    top_k = top_per_group(
        incidents, ["country_txt"], [desc("casualties"), "eventid"], k
    )
    return top_k.select("country_txt", "position", *detail_columns)


def group_profiles(documents: DataFrame) -> DataFrame:
    """Summarise each named group's activity.

    Includes incidents, casualties, active years, country count, main attack type and success rate.
    """
    partial_totals = (
        documents.filter(is_known_label("gname"))
        .groupBy("gname", "attacktype1_txt", "country_txt")
        .agg(
            count("*").alias("incidents"),
            F.sum(report_casualties()).alias("casualties"),
            F.min(known_year()).alias("first_year"),
            F.max(known_year()).alias("last_year"),
            count_if("success").alias("successes"),
            count("success").alias("outcomes"),
        )
    )
    incidents_per_type = F.sum("incidents").over(
        Window.partitionBy("gname", "attacktype1_txt")
    )
    return (
        partial_totals.withColumn("of_type", incidents_per_type)
        .groupBy("gname")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("casualties").alias("casualties"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            count_distinct("country_txt").alias("countries"),
            weighted_mode(col("attacktype1_txt"), col("of_type")).alias(
                "main_attack_type"
            ),
            try_divide(F.sum("successes"), F.sum("outcomes")).alias("success_rate"),
        )
    )
