"""Strict validation and inspection of JSON strings using Spark's JSON parser."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from tocsin.functions.coercion import is_full_match

# Disable Spark's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_TAG = "s"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null.

    The parser stops after the first value and ignores trailing content. Trailing content cannot
    be valid inside both an array and an object, so the text is wrapped and parsed both ways.
    """
    parsed_array = from_json(
        concat(lit("["), text, lit("]")), "array<struct<>>", STRICT_JSON_OPTIONS
    )
    parsed_object = from_json(
        concat(lit('{"":'), text, lit("}")), "map<string,struct<>>", STRICT_JSON_OPTIONS
    )
    is_valid = (
        text.rlike(r"\A\s*\{") & parsed_array.isNotNull() & parsed_object.isNotNull()
    )
    return coalesce(is_valid, lit(False))


def ends_at_first_brace(text: Column) -> Column:
    """Check whether the only closing brace is the last character, ruling out trailing content."""
    return octet_length(substring_index(text, "}", 1)) + 1 == octet_length(text)


def may_be_reformatted_number(parsed: Column) -> Column:
    """Check whether a value may be a number the parser reformatted, such as 1.50, -0 or 1e400."""
    is_decimal = parsed.contains(".") & parsed.rlike(r"\A-?[0-9]+\.")
    return is_decimal | parsed.isin("0", '"Infinity"', '"-Infinity"')


def quote_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of ``keys``, at any depth, to preserve their original formatting."""
    return regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse an object's top-level members into a string-to-string map, keeping duplicate keys.

    Every string, including keys, is prefixed with a tag to distinguish ``"3"`` from ``3``.
    Read the entries with ``member_key`` and ``member_type``.
    """
    tagged_json = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1"')
    return from_json(tagged_json, "map<string,string>", STRICT_JSON_OPTIONS)


def member_key(tagged_key: Column) -> Column:
    return substr(tagged_key, lit(len(_STRING_TAG) + 1))


def member_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from ``parse_tagged_members``."""
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(is_full_match(tagged_value, "-?[0-9]+"), "integer")
        .otherwise("float")
    )
