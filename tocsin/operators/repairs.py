"""Proposed fixes for audit findings, for an analyst to apply. No stored data is modified."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, regexp_extract, when
from pyspark.sql.types import StringType

from tocsin.functions.coercion import INTEGER_PATTERN
from tocsin.functions.geo import is_valid_coordinate
from tocsin.functions.json_text import quote_numbers
from tocsin.operators.geo import PLACE_FIELDS, usual_points
from tocsin.operators.messages import (
    BAD_TYPE,
    decode_events,
    decode_events_with_id,
    payload_text,
)
from tocsin.operators.quality import label_variants
from tocsin.operators.skew import lookup_join, salted_join
from tocsin.schemas import INT_FIELDS, LABEL_FIELDS, MESSAGE_FIELDS, struct_of
from tocsin.scratch import materialize

# Matches an integer, allowing surrounding spaces and an all-zero fractional part.
_WHOLE_NUMBER = rf"\A *({INTEGER_PATTERN})(?:\.0+)? *\z"


def label_corrections(
    documents: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Return one row per incident and field whose label differs from its most frequent variant."""
    variants = label_variants(documents, fields).filter(
        col("label") != col("usual_label")
    )
    corrections = materialize(
        variants.select("field", "label", "usual_label"), "respellings"
    )
    labels = documents.unpivot("eventid", list(fields), "field", "label")
    return lookup_join(labels, corrections, ["field", "label"]).select(
        "eventid", "field", "label", "usual_label"
    )


def missing_location_fills(documents: DataFrame) -> DataFrame:
    """Propose the city's most frequent point, if any, for incidents without a valid location.

    ``support`` is the fraction of the city's geocoded incidents at that point.
    """
    has_valid_location = is_valid_coordinate(
        col("location.lat"), col("location.lon")
    ).eqNullSafe(True)
    missing_locations = documents.filter(~has_valid_location).select(
        "eventid", *PLACE_FIELDS
    )
    city_points = materialize(usual_points(documents), "usual-points")
    return lookup_join(missing_locations, city_points, PLACE_FIELDS).select(
        "eventid", "city", "usual_lat", "usual_lon", "support"
    )


def repaired_dead_letters(log: DataFrame) -> DataFrame:
    """Repair messages whose only errors are integers encoded like ``"3"`` or ``3.0``.

    ``superseded`` is true if the incident has a later message, which republishing the repaired
    message would overwrite.
    """
    messages = materialize(
        decode_events_with_id(log, INT_FIELDS).select(
            "msg_seq",
            "eventid",
            when(col("defect") == BAD_TYPE, col("value")).alias("value"),
        ),
        "message-ids",
    )
    latest_seqs = messages.groupBy("eventid").agg(F.max("msg_seq").alias("latest_seq"))
    ints_as_strings = from_json(
        quote_numbers(payload_text(), INT_FIELDS),
        struct_of(**dict.fromkeys(INT_FIELDS, StringType())),
    )
    raw_values = col("written")
    parsed_ints = {
        name: regexp_extract(raw_values[name], _WHOLE_NUMBER, 1).try_cast("int")
        for name in INT_FIELDS
    }
    all_parsed = reduce(
        and_,
        [raw_values[name].isNull() | col(name).isNotNull() for name in parsed_ints],
    )
    repaired = (
        decode_events(messages.dropna(subset="value").drop("eventid"))
        .withColumn("written", ints_as_strings)
        .withColumns(parsed_ints)
        .filter(all_parsed)
        .select("msg_seq", *MESSAGE_FIELDS)
    )
    return salted_join(repaired, latest_seqs, ["eventid"]).select(
        *repaired.columns, (col("latest_seq") > col("msg_seq")).alias("superseded")
    )
