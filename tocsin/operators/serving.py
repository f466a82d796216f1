"""Convert loosely typed write requests into the store's documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_distinct,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField

from tocsin.functions.coercion import is_present, to_flag, to_geo_point, to_integer
from tocsin.functions.timestamps import detect_time_format, to_instant
from tocsin.operators.enrich import with_casualties
from tocsin.operators.ranking import latest_by_key
from tocsin.schemas import DOCUMENT_SCHEMA, FLAG_FIELDS, INT_FIELDS, LABEL_FIELDS

# Parsers that convert string input for each non-string schema field.
FIELD_PARSERS = {
    **dict.fromkeys(INT_FIELDS, to_integer),
    "timestamp": to_instant,
    "location": to_geo_point,
    **dict.fromkeys(FLAG_FIELDS, to_flag),
}


def conform_to_serving_schema(
    records: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and all schema fields, casting each field to its declared type.

    Values that cannot be converted and fields missing from ``records`` become null.
    ``casualties`` is always recomputed from the typed counts.
    """
    input_types = {field.name: field.dataType for field in records.schema}

    def conform_field(field: StructField) -> Column:
        if field.name not in input_types:
            return lit(None).cast(field.dataType)
        if input_types[field.name] == StringType() and field.name in FIELD_PARSERS:
            return FIELD_PARSERS[field.name](col(field.name))
        return col(field.name).try_cast(field.dataType)

    columns = [conform_field(field).alias(field.name) for field in DOCUMENT_SCHEMA]
    return with_casualties(records.select(*keep, *columns))


def parse_timestamps(records: DataFrame, column: str) -> DataFrame:
    """Add ``parsed`` and ``format_name`` for a string column; both are null if parsing fails."""
    text = col(column)
    return records.withColumn("parsed", to_instant(text)).withColumn(
        "format_name", when(col("parsed").isNotNull(), detect_time_format(text))
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate on ``request_seq``. Retries are exact duplicates, so any copy can be kept."""
    return requests.dropDuplicates(["request_seq"])


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request for each ``eventid``, dropping requests without one."""
    return latest_by_key(
        requests.filter(is_present(col("eventid"))), ["eventid"], ["request_seq"]
    )


def compact_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request row per id, with the id's distinct request count in ``writes``."""
    counts = requests.groupBy("eventid").agg(
        count_distinct("request_seq").alias("writes")
    )
    return get_latest_requests(requests).join(counts, "eventid")


def change_feed(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per stored incident and field that its latest pending request would change."""
    fields = (*INT_FIELDS, *LABEL_FIELDS)

    def to_string_array(alias: str) -> Column:
        return array(*[col(field).cast("string") for field in fields]).alias(alias)

    pending = conform_to_serving_schema(
        get_latest_requests(requests), keep=["request_seq"]
    )
    joined = documents.select("eventid", to_string_array("old_value")).join(
        pending.select("eventid", "request_seq", to_string_array("new_value")),
        "eventid",
    )
    field_values = arrays_zip(
        lit(list(fields)).alias("field"), "old_value", "new_value"
    )
    return joined.select("eventid", inline(field_values), "request_seq").filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )
