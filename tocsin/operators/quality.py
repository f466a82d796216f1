"""Data quality checks for raw exports, pending writes and stored labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    length,
    lit,
    regexp_extract,
    trim,
    when,
)

from tocsin.frames import create_df_from_values
from tocsin.functions.aggregates import weighted_mode, sum_if
from tocsin.functions.coercion import (
    DIGITS_PATTERN,
    is_missing,
    is_present,
    is_full_match,
    or_zero,
)
from tocsin.functions.dates import incident_date, known_year
from tocsin.functions.geo import is_valid_coordinate
from tocsin.functions.labels import normalize_nfc, normalize_label, is_known_label
from tocsin.functions.timestamps import STORE_FORMATS, to_instant
from tocsin.operators.serving import FIELD_PARSERS, deduplicate_requests
from tocsin.schemas import COUNT_FIELDS, FLAG_FIELDS, LABEL_FIELDS, RAW_FIELDS

# Matches integer counts that ingest coerces to 0 due to whitespace, a plus sign or a trailing ".0".
_RECOVERABLE_COUNT = r"\A\s*\+?([0-9]{1,9})(?:\.0+)?\s*\z"


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) of each ``value`` per ``field`` in one pass, including nulls."""
    unpivoted = df.unpivot([], list(fields), "field", "value")
    return unpivoted.groupBy("field", "value").agg(count("*").alias("n"))


def _pad_missing_fields(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a zero-count row per field so that every field is reported even for empty input."""
    zeros = create_df_from_values(counts.sparkSession, "field", fields).withColumn(
        "n", lit(0)
    )
    return counts.unionByName(zeros, allowMissingColumns=True)


def raw_column_profile(raw: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Profile each string column: null, empty, padded and distinct counts, max length and mode."""
    value, n = col("value"), col("n")
    return (
        _pad_missing_fields(value_counts(raw, fields), fields)
        .groupBy("field")
        .agg(
            sum_if(value.isNull(), n).alias("null_count"),
            sum_if(value == "", n).alias("empty_count"),
            sum_if(value.startswith(" ") | value.endswith(" "), n).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            weighted_mode(when(is_present(value), value), n).alias("top_value"),
            or_zero(F.max(when(is_present(value), n))).alias("top_count"),
        )
    )


def count_coercion_loss(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """Report casualties lost by coercing non-digit values to 0, per export and count field."""
    value, lost = col("value"), col("lost")
    is_digits = is_full_match(value, DIGITS_PATTERN)
    recovered = regexp_extract(value, _RECOVERABLE_COUNT, 1).try_cast("bigint")
    return (
        raw.unpivot(by, list(COUNT_FIELDS), "field", "value")
        .withColumn("is_digits", is_digits)
        .withColumn("lost", when(~col("is_digits"), recovered))
        .groupBy(by, "field")
        .agg(
            count_if(is_missing(value)).alias("missing"),
            count_if("is_digits").alias("digits"),
            count(lost).alias("recoverable"),
            count_if(is_present(value) & ~col("is_digits") & lost.isNull()).alias(
                "unreadable"
            ),
            or_zero(F.sum(lost)).alias("lost_total"),
        )
    )


def mapping_violations(requests: DataFrame) -> DataFrame:
    """Count the pending values a strict store would accept and reject for each typed field.

    A strict store only accepts its declared timestamp formats, so it rejects the producer's ISO
    strings. Each distinct value is validated once.
    """
    parsers = FIELD_PARSERS | {"timestamp": partial(to_instant, formats=STORE_FORMATS)}
    value, n = col("value"), col("n")
    type_checks = [
        when(col("field") == field, parse(value).isNotNull())
        for field, parse in parsers.items()
    ]
    is_rejected = value.isNotNull() & ~col("fits")
    counts = value_counts(
        deduplicate_requests(requests.select("request_seq", *parsers)), parsers
    )
    return (
        _pad_missing_fields(counts, parsers)
        .withColumn("fits", coalesce(*type_checks))
        .groupBy("field")
        .agg(
            sum_if(value.isNull(), n).alias("missing"),
            sum_if(col("fits"), n).alias("accepted"),
            sum_if(is_rejected, n).alias("refused"),
            weighted_mode(when(is_rejected, value), n).alias("top_refused"),
        )
    )


def field_completeness(documents: DataFrame) -> DataFrame:
    """Compute the fraction of documents with a usable value, per year and field.

    Placeholders such as ``Unknown``, invalid dates, negative counts and out-of-range or (0, 0)
    coordinates are unusable. Documents without a usable year are grouped under a null year.
    """
    lat = col("location.lat")
    lon = col("location.lon")
    checks = {
        "date": incident_date().isNotNull(),
        **{field: is_known_label(field) for field in LABEL_FIELDS},
        **{field: col(field) >= 0 for field in COUNT_FIELDS},
        "location": is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0)),
        "summary": trim("summary") != "",
        **{field: col(field).isNotNull() for field in FLAG_FIELDS},
    }
    return (
        documents.groupBy(known_year().alias("iyear"))
        .agg(
            count("*").alias("documents"),
            *[count_if(check).alias(name) for name, check in checks.items()]
        )
        .unpivot(["iyear", "documents"], list(checks), "field", "usable")
        .select("iyear", "field", "documents", "usable")
        .withColumn("share", col("usable") / col("documents"))
    )


def label_variants(
    documents: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Map labels differing only in case, padding or Unicode form to their most frequent variant."""
    variant_window = Window.partitionBy("field", "family")
    return (
        value_counts(documents, fields)
        .dropna(subset="value")
        .withColumn("family", normalize_nfc(normalize_label("value")))
        .select(
            "field",
            col("value").alias("label"),
            "n",
            first("value")
            .over(variant_window.orderBy(desc("n"), "value"))
            .alias("usual_label"),
            F.sum("n").over(variant_window).alias("family_n"),
        )
        .filter(col("family_n") > col("n"))
    )
