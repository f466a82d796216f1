"""Type coercion for string columns. Invalid input yields null and never fails the job.

Exports and the store have different rules: ingest fills missing values with 0, while the store
keeps them null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, substring_index, when

from tocsin.functions.geo import is_valid_coordinate

DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"

TRUE_STRINGS = ("true", "1")
FALSE_STRINGS = ("false", "0")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def is_present(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def or_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def parse_export_date_part(text: Column) -> Column:
    """Parse an exported year, month or day: 0 if missing, null if not a 32-bit integer."""
    is_integer = is_full_match(text, rf"\s*{INTEGER_PATTERN}\s*")
    return when(is_missing(text), 0).when(is_integer, text.try_cast("int"))


def parse_export_count(text: Column) -> Column:
    """Parse an exported count: 0 unless it is all digits, null on 32-bit overflow."""
    return when(is_full_match(text, DIGITS_PATTERN), text.try_cast("int")).otherwise(0)


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    return when(is_full_match(text, f" *{INTEGER_PATTERN} *"), text.try_cast("int"))


def to_flag(text: Column) -> Column:
    return when(text.isin(*TRUE_STRINGS), True).when(text.isin(*FALSE_STRINGS), False)


def to_geo_point(text: Column) -> Column:
    """Parse ``lat,lon`` in plain decimal degrees; return null if malformed or out of range."""
    lat = substring_index(text, ",", 1).try_cast("double")
    lon = substring_index(text, ",", -1).try_cast("double")
    is_valid = is_full_match(
        text, f" *{DECIMAL_PATTERN} *, *{DECIMAL_PATTERN} *"
    ) & is_valid_coordinate(lat, lon)
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))
