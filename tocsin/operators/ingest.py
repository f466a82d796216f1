"""Validate raw, string-typed export rows and convert them to clean incident records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from tocsin.frames import create_single_row_df
from tocsin.functions.coercion import (
    parse_export_count,
    parse_export_date_part,
    is_missing,
    null_to_empty,
)
from tocsin.schemas import (
    COUNT_FIELDS,
    DATE_FIELDS,
    INGEST_FIELDS,
    LABEL_FIELDS,
    RAW_FIELDS,
)

_TEXT_FIELDS = ("eventid", *LABEL_FIELDS, "summary")


def _raw_field(raw: DataFrame, name: str) -> Column:
    return col(name) if name in raw.columns else lit(None).cast("string")


def select_incident_fields(
    raw: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = INGEST_FIELDS
) -> DataFrame:
    """Select ``keep`` and ``fields``. Missing text fields become ''; values are not trimmed."""

    def select_field(name: str) -> Column:
        text = _raw_field(raw, name)
        return (null_to_empty(text) if name in _TEXT_FIELDS else text).alias(name)

    return raw.select(*keep, *map(select_field, fields))


def coerce_date_parts(raw: DataFrame) -> DataFrame:
    """Parse date parts as integers: 0 if missing, null if unparseable. No calendar validation."""
    return raw.withColumns(
        {name: parse_export_date_part(_raw_field(raw, name)) for name in DATE_FIELDS}
    )


def coerce_counts(raw: DataFrame) -> DataFrame:
    """Parse killed and wounded counts as integers. Anything but a digits-only string becomes 0."""
    return raw.withColumns(
        {name: parse_export_count(_raw_field(raw, name)) for name in COUNT_FIELDS}
    )


def _first_invalid_field(raw: DataFrame, need_id: bool = False) -> Column:
    """Return the source's ``defect``, else the first invalid field name, or null for valid rows."""
    is_invalid_by_field = (
        {"eventid": is_missing(_raw_field(raw, "eventid"))} if need_id else {}
    )
    is_invalid_by_field |= {
        name: parse_export_date_part(_raw_field(raw, name)).isNull()
        for name in DATE_FIELDS
    }
    invalid_fields = [
        when(is_invalid, name) for name, is_invalid in is_invalid_by_field.items()
    ]
    return coalesce(_raw_field(raw, "defect"), *invalid_fields)


def clean_incident_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid rows with the ``keep`` columns and the nine typed ingest fields."""
    accepted = raw.filter(_first_invalid_field(raw).isNull())
    return coerce_counts(coerce_date_parts(select_incident_fields(accepted, keep)))


def rejected_rows(raw: DataFrame, need_id: bool = False) -> DataFrame:
    """Return invalid rows with their original columns plus ``bad_field`` and ``bad_value``.

    A row is rejected for a source defect, an unparseable date part or, with ``need_id``, a
    missing ID.
    """
    rejected = raw.withColumn("bad_field", _first_invalid_field(raw, need_id)).dropna(
        subset="bad_field"
    )
    bad_values = [
        when(col("bad_field") == name, _raw_field(raw, name))
        for name in ("eventid", *DATE_FIELDS)
    ]
    return rejected.withColumn("bad_value", coalesce(*bad_values))


def split_rejects(
    raw: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split the input into clean and rejected rows. Each row appears in exactly one output."""
    return clean_incident_rows(raw, keep), rejected_rows(raw)


def clean_full_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid rows that have an ID, including fields outside the message schema.

    The flags and ``location`` remain strings so the store can apply its own parsing rules.
    """
    accepted = raw.filter(_first_invalid_field(raw, need_id=True).isNull())
    records = coerce_counts(
        coerce_date_parts(select_incident_fields(accepted, keep, RAW_FIELDS))
    )
    location = concat("latitude", lit(","), "longitude")
    return records.withColumn("location", location).drop("latitude", "longitude")


def outcome_counts(raw: DataFrame) -> list[Column]:
    """Return aggregate expressions counting accepted (``sent``) and rejected (``errors``) rows."""
    errors = count(_first_invalid_field(raw))
    return [(count("*") - errors).alias("sent"), errors.alias("errors")]


def count_outcomes(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    return raw.groupBy(*by).agg(*outcome_counts(raw))


def ingest_audit(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """Count rows read, sent and rejected per export, plus a grand total where ``by`` is null."""
    per_export = count_outcomes(raw, [by])
    rollup_rows = per_export.withColumn(by, explode(array(by, lit(None))))
    zero_total = create_single_row_df(raw.sparkSession, sent=0, errors=0)
    return (
        rollup_rows.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(by)
        .agg(
            F.sum(col("sent") + col("errors")).alias("rows_read"),
            F.sum("sent").alias("sent"),
            F.sum("errors").alias("errors"),
        )
    )
