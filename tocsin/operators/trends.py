"""Time series and trends of incidents.

Every series is aggregated by day, month or year first. A window partition therefore holds at most
two centuries of periods, regardless of how many incidents a country or group has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    rank,
    row_number,
    sequence,
    when,
)

from tocsin.functions import dates
from tocsin.functions.casualties import report_casualties
from tocsin.functions.coercion import or_zero
from tocsin.functions.labels import is_known_label

MONTHS_PER_YEAR = 12


def incident_dates(documents: DataFrame) -> DataFrame:
    """Return each incident's date range at the finest known precision: day, month, year or none."""
    date_parts = documents.select(
        "eventid",
        make_date(dates.known_year(), lit(1), lit(1)).alias("year"),
        dates.month_start(dates.month_index()).alias("month"),
        dates.incident_date().alias("day"),
    )
    precision_order = ("day", "month", "year")
    precisions = [when(col(name).isNotNull(), name) for name in precision_order]
    year_end = last_day(add_months("year", MONTHS_PER_YEAR - 1))
    return date_parts.select(
        "eventid",
        coalesce(*precisions, lit("none")).alias("date_precision"),
        coalesce(*precision_order).alias("period_start"),
        coalesce("day", last_day("month"), year_end).alias("period_end"),
    )


def monthly_counts(documents: DataFrame, key: str) -> DataFrame:
    """Count ``incidents`` by ``key`` and ``month``, omitting months with no incidents."""
    dated = documents.filter(col(key).isNotNull() & dates.has_month())
    return dated.groupBy(key, dates.month_index().alias("month")).agg(
        count("*").alias("incidents")
    )


def country_year_trend(documents: DataFrame) -> DataFrame:
    """Build a yearly series per country, with year-over-year change, running total and rank.

    Each series runs from the country's first year with incidents to its last.
    """
    country_window = Window.partitionBy("country_txt")
    active_years = (
        documents.filter(col("country_txt").isNotNull() & dates.has_year())
        .groupBy("country_txt", col("iyear").alias("active_year"))
        .agg(
            count("*").alias("incidents"),
            F.sum(report_casualties()).alias("casualties"),
        )
    )
    # Fill gaps by exploding each active year into itself and the empty years that follow it.
    fill_until = lead("active_year").over(country_window.orderBy("active_year")) - 1
    is_active = col("iyear") == col("active_year")
    filled_years = (
        active_years.withColumn("until", coalesce(fill_until, "active_year"))
        .withColumn("iyear", explode(sequence("active_year", "until")))
        .select(
            "country_txt",
            "iyear",
            *[
                or_zero(when(is_active, col(c))).alias(c)
                for c in ("incidents", "casualties")
            ],
        )
    )
    time_window = country_window.orderBy("iyear")
    rank_window = Window.partitionBy("iyear").orderBy(desc("incidents"))
    return filled_years.withColumns(
        {
            "yearly_change": col("incidents") - lag("incidents").over(time_window),
            "running_total": F.sum("incidents").over(time_window),
        }
    ).withColumn("year_rank", rank().over(rank_window))


def monthly_histogram(documents: DataFrame) -> DataFrame:
    """Count incidents per region and month, with a twelve-month moving average.

    Each series is zero-filled to cover the store's full range of months.
    """
    active_months = monthly_counts(documents, "region_txt").withColumnRenamed(
        "month", "active_month"
    )
    month_range = active_months.agg(
        array(F.min("active_month"), F.max("active_month"))
    ).scalar()
    region_window = Window.partitionBy("region_txt")
    active_window = region_window.orderBy("active_month")
    # Fill the gap after each active month. The first one also fills back to the start of the range.
    is_first = row_number().over(active_window) == 1
    is_active = col("month") == col("active_month")
    filled_months = (
        active_months.withColumns(
            {
                "since": when(is_first, month_range[0]).otherwise(col("active_month")),
                "until": coalesce(
                    lead("active_month").over(active_window) - 1, month_range[1]
                ),
            }
        )
        .withColumn("month", explode(sequence("since", "until")))
        .withColumn("incidents", or_zero(when(is_active, col("incidents"))))
    )
    time_window = region_window.orderBy("month")
    rolling_window = time_window.rowsBetween(1 - MONTHS_PER_YEAR, Window.currentRow)
    is_full_year = count("*").over(rolling_window) == MONTHS_PER_YEAR
    return filled_months.select(
        "region_txt",
        dates.month_start(col("month")).alias("month_start"),
        "incidents",
        when(is_full_year, avg("incidents").over(rolling_window)).alias("moving_avg"),
        lag("incidents", MONTHS_PER_YEAR).over(time_window).alias("year_before"),
    )


def country_month_spikes(
    documents: DataFrame, min_incidents: int = 5, factor: int = 3
) -> DataFrame:
    """Find the months in which a country's incident count spikes.

    A spike reaches both ``min_incidents`` and ``factor`` times the prior twelve months' mean.
    """
    prior_year_window = (
        Window.partitionBy("country_txt")
        .orderBy("month")
        .rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    incidents = col("incidents")
    prior_total = col("prior_total")
    return (
        monthly_counts(documents, "country_txt")
        .select(
            "country_txt",
            dates.month_start(col("month")).alias("month_start"),
            "incidents",
            or_zero(F.sum("incidents").over(prior_year_window)).alias("prior_total"),
        )
        .filter(
            (incidents >= min_incidents)
            & (MONTHS_PER_YEAR * incidents >= factor * prior_total)
        )
    )


def group_campaigns(documents: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Sessionize each named group's incidents into campaigns at gaps over ``max_gap_days``."""
    daily_totals = (
        documents.filter(is_known_label("gname"))
        .select(
            "gname",
            dates.incident_date().alias("day"),
            report_casualties().alias("toll"),
        )
        .dropna(subset="day")
        .groupBy("gname", "day")
        .agg(count("*").alias("incidents"), F.sum("toll").alias("casualties"))
    )
    time_window = Window.partitionBy("gname").orderBy("day")
    gap_days = datediff("day", lag("day").over(time_window))
    return (
        daily_totals.withColumn(
            "starts", when(gap_days <= max_gap_days, 0).otherwise(1)
        )
        .withColumn("campaign_no", F.sum("starts").over(time_window).cast("int"))
        .groupBy("gname", "campaign_no")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("incidents").alias("incidents"),
            F.sum("casualties").alias("casualties"),
        )
    )
