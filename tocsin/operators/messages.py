"""The message format: one incident record as a UTF-8 JSON object."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    is_variant_null,
    lit,
    make_valid_utf8,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, IntegerType, StringType, VariantType

from tocsin.functions import json_text
from tocsin.functions.coercion import is_missing, is_present, is_full_match
from tocsin.functions.timestamps import format_job_time
from tocsin.schemas import INT_FIELDS, MESSAGE_DATA_FIELDS, MESSAGE_FIELDS, struct_of

# What can be wrong with a message.
EMPTY = "empty"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"
BAD_TYPE = "bad_type"

_PARSER_OPTIONS = json_text.STRICT_JSON_OPTIONS | {
    "columnNameOfCorruptRecord": "defect"
}


def with_ingest_timestamp(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Stamp every record with the job's clock, as text."""
    return records.withColumn("timestamp", lit(format_job_time(now)))


def encode_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One message per record: ``key`` is its id and ``value`` its ten fields, nulls included."""
    text = to_json(struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return records.select(
        *keep,
        col("eventid").cast("binary").alias("key"),
        text.cast("binary").alias("value")
    )


def payload_text() -> Column:
    """A message's bytes as text, with U+FFFD for what is no UTF-8."""
    return make_valid_utf8(col("value").cast("string"))


def _parse(text: Column, fields: Sequence[str], int_type: DataType) -> Column:
    types = {name: int_type if name in INT_FIELDS else StringType() for name in fields}
    return from_json(text, struct_of(**types, defect=StringType()), _PARSER_OPTIONS)


def _is_fast_path_eligible(
    text: Column, typed: Column, text_fields: Sequence[str]
) -> Column:
    """Whether the typed parse tells the whole story: no fault, no tail, no respelled number."""
    routine = typed["defect"].isNull() & json_text.ends_at_first_brace(text)
    for name in text_fields:
        routine &= ~json_text.may_be_reformatted_number(typed[name]).eqNullSafe(True)
    return routine.eqNullSafe(True)


def _validate_fields(
    text: Column, untyped: Column, quoted: Column, fields: Sequence[str]
) -> Column:
    """The fields and defect of a message whose int fields were parsed as whatever they hold.

    ``quoted`` is a parse with the numbers in quotes. It keeps their spelling, but would alter an
    object or array, so it serves for scalars only.
    """
    values = {}
    has_misfit = untyped["defect"].isNotNull()
    for name in fields:
        held = untyped[name]
        if name in INT_FIELDS:
            is_integer = schema_of_variant(held) == "BIGINT"
            values[name] = when(is_integer, try_variant_get(held, "$", "int"))
            has_misfit |= (
                held.isNotNull() & ~is_variant_null(held) & values[name].isNull()
            )
        else:
            values[name] = when(held.substr(1, 1).isin("{", "["), held).otherwise(
                quoted[name]
            )
    defect = (
        when(text.isNull() | is_full_match(text, r"\s*"), EMPTY)
        .when(untyped.isNull(), NOT_OBJECT)
        .when(has_misfit, BAD_TYPE)
    )
    return struct(
        *[value.alias(name) for name, value in values.items()], defect.alias("defect")
    )


def decode_events(
    messages: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add the message ``fields`` and ``defect`` to rows with a binary ``value``.

    No row is lost. ``defect`` is ``empty`` or ``not_object`` if there is no JSON object, and all
    fields are then null. It is ``bad_type`` if one of the int fields holds anything but null or a
    32-bit integer; only that field is then null. Of repeated keys the last one counts.

    Nearly all messages are settled by one typed parse. Only the others are looked at again.
    """
    text = col("_text")
    typed = col("_typed")
    routine = col("_routine")
    text_fields = [name for name in fields if name not in INT_FIELDS]
    untyped = _parse(text, fields, VariantType())
    quoted = _parse(
        json_text.quote_numbers(text, text_fields), text_fields, StringType()
    )
    checked = _validate_fields(text, col("_untyped"), col("_quoted"), fields)
    decoded = when(routine, typed).otherwise(checked)
    return (
        messages.withColumn("_text", payload_text())
        .withColumn("_typed", _parse(text, fields, IntegerType()))
        .withColumn("_routine", _is_fast_path_eligible(text, typed, text_fields))
        .withColumn(
            "_untyped", when(~routine & json_text.is_json_object(text), untyped)
        )
        .withColumn("_quoted", when(col("_untyped").isNotNull(), quoted))
        # A later filter would be pushed below a plain projection and parse once more.
        .select(*messages.columns, inline(array(decoded)))
    )


def decode_events_with_id(
    messages: DataFrame, fields: Sequence[str] = MESSAGE_DATA_FIELDS
) -> DataFrame:
    """The messages that name an incident, with their ``eventid`` and ``fields``."""
    return decode_events(messages, ("eventid", *fields)).filter(
        is_present(col("eventid"))
    )


def is_corrupt() -> Column:
    """Whether a decoded message had content that could not be read. Never null."""
    return col("defect").isin(NOT_OBJECT, BAD_TYPE).eqNullSafe(True)


def dead_letter_reason() -> Column:
    """The first reason why a decoded message is unusable; null for a good one."""
    defect = col("defect")
    return (
        when(defect.isin(EMPTY, NOT_OBJECT), defect)
        .when(is_missing(col("eventid")), MISSING_ID)
        .otherwise(defect)
    )
