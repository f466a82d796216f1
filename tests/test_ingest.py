"""Test the rules for parsing raw text into clean records and typed documents."""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql.functions import unix_millis, unix_seconds

from tests.builders import documents, make_df, collect_sorted_tuples
from tocsin.functions.timestamps import format_job_time
from tocsin.operators import enrich, ingest, quality, serving
from tocsin.schemas import DOCUMENT_SCHEMA

# (input text, expected date part or None if the row is rejected, expected count)
NUMBER_CASES = [
    ("7", 7, 7),
    ("007", 7, 7),
    ("0" * 30 + "7", 7, 7),
    ("", 0, 0),
    (None, 0, 0),
    (" 7 ", 7, 0),
    ("\x0b7\r\n", 7, 0),
    ("7\n", 7, 0),
    ("+7", 7, 0),
    ("-7", -7, 0),
    ("2147483647", 2147483647, 2147483647),
    ("-2147483648", -2147483648, 0),
    ("2147483648", None, None),
    ("7.0", None, 0),
    ("1_0", None, 0),
    ("٧", None, 0),
    ("\N{NO-BREAK SPACE}7", None, 0),
    (" ", None, 0),
    ("unknown", None, 0),
]

# (input text, expected epoch seconds, expected format name)
TIMESTAMP_CASES = [
    ("2024-01-01", 1704067200, "date"),
    ("2024-01-01 10:30:00", 1704105000, "datetime"),
    ("1704067200500", 1704067200.5, "epoch_millis"),
    ("999999999999000", 999999999999, "epoch_millis"),
    ("2024-01-01T00:00:07", 1704067207, "iso"),
    ("2024-01-01T00:00:07.25", 1704067207.25, "iso"),
    ("2024-01-01T00:00:07.1234567", None, None),
    ("2024-01-01T00:00:07Z", None, None),
    ("2024-01-01 24:00:00", None, None),
    ("2024-01-01 23:59:60", None, None),
    ("2024-02-30", None, None),
    ("2024-1-1", None, None),
    ("2024-01-01\n", None, None),
    ("9223372036854775807", None, None),
    ("", None, None),
]


def test_parses_date_parts_and_counts(spark):
    rows = [
        {"row_id": n, "iday": text, "nkill": text}
        for n, (text, _, _) in enumerate(NUMBER_CASES)
    ]
    clean, rejects = ingest.split_rejects(
        make_df(spark, "csv_rows", rows), keep=["row_id"]
    )
    assert collect_sorted_tuples(clean, "row_id", "iday", "nkill") == [
        (n, date_part, count)
        for n, (_, date_part, count) in enumerate(NUMBER_CASES)
        if date_part is not None
    ]
    assert collect_sorted_tuples(rejects, "row_id", "bad_field", "bad_value") == [
        (n, "iday", text)
        for n, (text, date_part, _) in enumerate(NUMBER_CASES)
        if date_part is None
    ]


def test_rejected_rows_report_first_invalid_field(spark):
    raw = make_df(
        spark, "csv_rows", [{"iyear": "1999", "imonth": "May", "iday": "1st"}]
    )
    assert collect_sorted_tuples(
        ingest.rejected_rows(raw), "bad_field", "bad_value"
    ) == [("imonth", "May")]
    assert collect_sorted_tuples(
        ingest.rejected_rows(raw, need_id=True), "bad_field"
    ) == [("eventid",)]


def test_missing_columns_are_treated_as_empty(spark):
    raw = make_df(spark, "csv_rows", [{"eventid": " a "}]).select("eventid")
    assert collect_sorted_tuples(ingest.clean_incident_rows(raw)) == [
        (" a ", 0, 0, 0, "", "", "", 0, 0)
    ]


def test_coercion_loss_assigns_each_value_to_one_category(spark):
    texts = [
        None,
        "",
        "3",
        "9" * 12,
        "3.0",
        " +4.00\n",
        "-1",
        "2.5",
        "3.",
        "1234567890.0",
    ]
    raw = make_df(
        spark, "csv_rows", [{"source_file": "f", "nkill": text} for text in texts]
    )
    assert collect_sorted_tuples(quality.count_coercion_loss(raw)) == [
        ("f", "nkill", 2, 2, 2, 4, 7),
        ("f", "nwound", 10, 0, 0, 0, 0),
    ]


def test_timestamps_are_parsed_as_utc(spark):
    requests = make_df(
        spark, "index_requests", [{"timestamp": text} for text, _, _ in TIMESTAMP_CASES]
    )
    parsed = serving.parse_timestamps(requests, "timestamp")
    with_epoch_seconds = parsed.withColumn("parsed", unix_millis("parsed") / 1e3)
    assert collect_sorted_tuples(
        with_epoch_seconds, "timestamp", "parsed", "format_name"
    ) == sorted(TIMESTAMP_CASES)


def test_job_time_is_formatted_as_utc_with_microseconds():
    local_time = datetime(2024, 4, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert format_job_time(local_time) == "2024-04-01T00:00:00.000000"


def test_invalid_value_nulls_only_its_own_field(spark):
    request = {
        "nkill": " +3 ",
        "nwound": "3.0",
        "location": "90, -180",
        "success": "TRUE",
    }
    typed = serving.conform_to_serving_schema(
        make_df(spark, "index_requests", [request])
    )
    assert collect_sorted_tuples(typed, *request, "casualties") == [
        (3, None, (90, -180), None, None)
    ]


def test_missing_fields_become_typed_nulls(spark):
    typed = serving.conform_to_serving_schema(documents(spark, {}).select("eventid"))
    assert typed.schema.simpleString() == DOCUMENT_SCHEMA.simpleString()
    assert collect_sorted_tuples(typed) == [("e000", *[None] * 22)]


def test_severity_levels(spark):
    cases = [
        (0, 0, 0, "Low"),
        (1, 0, 1, "Medium"),
        (-2, 0, -2, "Medium"),
        (4, 6, 10, "Medium"),
        (5, 6, 11, "High"),
        (20, 30, 50, "High"),
        (21, 30, 51, "Critical"),
        (2**31 - 1, 1, 2**31, "Critical"),
        (None, 3, None, "Critical"),
    ]
    records = documents(
        spark, *[{"nkill": case[0], "nwound": case[1]} for case in cases]
    )
    enriched = enrich.enrich(records, now=datetime(1970, 1, 1, 0, 1, tzinfo=UTC))
    assert set(
        collect_sorted_tuples(
            enriched, "nkill", "nwound", "casualties", "severity_level"
        )
    ) == set(cases)
    assert collect_sorted_tuples(
        enriched.select(unix_seconds("processed_timestamp")).distinct()
    ) == [(60,)]


def test_null_counts_can_default_to_zero_or_get_unknown_severity(spark):
    records = documents(spark, {"nwound": 3})
    assert collect_sorted_tuples(
        enrich.with_casualties(records, nulls_as_zero=True), "casualties"
    ) == [(3,)]
    labelled = enrich.with_severity(
        enrich.with_casualties(records), unknown_label="Unknown"
    )
    assert collect_sorted_tuples(labelled, "severity_level") == [("Unknown",)]
