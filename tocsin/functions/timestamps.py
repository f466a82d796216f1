"""Ingest timestamp parsing and formatting, always in UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tocsin.functions.coercion import is_full_match

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Accepted timestamp formats. The store declares the first three; producers write the last.
TIME_FORMATS = {
    "date": _DATE_PATTERN,
    "datetime": f"{_DATE_PATTERN} {_TIME_PATTERN}",
    "epoch_millis": "[0-9]{1,15}",
    "iso": rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?",
}
STORE_FORMATS = ("date", "datetime", "epoch_millis")
PRODUCER_FORMATS = ("iso",)


def _parse_with_format(text: Column, format_name: str) -> Column:
    if format_name == "epoch_millis":
        return timestamp_millis(text.try_cast("bigint"))
    utc_text = concat(text, lit("T00:00:00Z" if format_name == "date" else "Z"))
    return utc_text.try_cast("timestamp_ltz")


def _when_format_matches(text: Column, format_name: str, value: Column | str) -> Column:
    return when(is_full_match(text, TIME_FORMATS[format_name]), value)


def to_instant(text: Column, formats: Iterable[str] = tuple(TIME_FORMATS)) -> Column:
    """Parse ``text`` as a timestamp in one of ``formats``, returning null if it is invalid."""
    return coalesce(
        *[
            _parse_with_format(_when_format_matches(text, name, text), name)
            for name in formats
        ]
    )


def detect_time_format(text: Column) -> Column:
    """Return the name of the format that ``text`` matches, even if the timestamp is invalid."""
    return coalesce(*[_when_format_matches(text, name, name) for name in TIME_FORMATS])


def format_job_time(now: datetime | None = None) -> str:
    """Return the job time in the producer format. Naive datetimes are treated as UTC."""
    now = now or datetime.now(UTC)
    if now.tzinfo:
        now = now.astimezone(UTC).replace(tzinfo=None)
    return now.isoformat(timespec="microseconds")


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its time bucket, aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(width)))
    )
