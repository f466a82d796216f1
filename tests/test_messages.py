"""Test message encoding and decoding. The corrupt payloads are synthetic."""

import json
from datetime import datetime

import pytest

from tests.builders import documents, make_log_entry, make_df, collect_sorted_tuples
from tocsin.operators import messages
from tocsin.schemas import INGEST_FIELDS, MESSAGE_FIELDS

# (payload, expected eventid, expected nkill, corrupt flag, dead-letter reason)
PAYLOAD_CASES = [
    (b'{"eventid": "a", "nkill": 3}', "a", 3, False, None),
    (b' {"nkill":-0,\n"eventid":" a"}\r\n', " a", 0, False, None),
    (b'{"eventid": "a}", "x": {"nkill": 9}}', "a}", None, False, None),
    (b'{"eventid": "a", "nkill": null, "x": {}}', "a", None, False, None),
    (b'{"eventid": "\\u00e9\xff"}', "é\ufffd", None, False, None),
    (b'{"eventid": 12}', "12", None, False, None),
    (b'{"eventid": 19830326000001.50}', "19830326000001.50", None, False, None),
    (b'{"eventid": 1e3}', "1e3", None, False, None),
    (b'{"eventid": 1e400}', "1e400", None, False, None),
    (b'{"eventid": -0}', "-0", None, False, None),
    (b'{"eventid": {"eventid":1}}', '{"eventid":1}', None, False, None),
    (b'{"eventid": [1,true]}', "[1,true]", None, False, None),
    (
        b'{"eventid": "a", "eventid": "b", "nkill": "x", "nkill": 2}',
        "b",
        2,
        False,
        None,
    ),
    (b'{"eventid": "a", "nkill": 2, "nkill": "x"}', "a", None, True, "bad_type"),
    (b'{"eventid": "a", "nkill": "3"}', "a", None, True, "bad_type"),
    (b'{"eventid": "a", "nkill": ""}', "a", None, True, "bad_type"),
    (b'{"eventid": "a", "nkill": 3.0}', "a", None, True, "bad_type"),
    (b'{"eventid": "a", "nkill": 3e0}', "a", None, True, "bad_type"),
    (b'{"eventid": "a", "nkill": true}', "a", None, True, "bad_type"),
    (b'{"nkill": 2147483648, "eventid": "a"}', "a", None, True, "bad_type"),
    (b'{"iday": {"nkill": 1}, "eventid": "a", "nkill": 2}', "a", 2, True, "bad_type"),
    (b'{"eventid": "", "nkill": "3"}', "", None, True, "missing_id"),
    (b'{"EventId": "a"}', None, None, False, "missing_id"),
    (b"{}", None, None, False, "missing_id"),
    (None, None, None, False, "empty"),
    (b"", None, None, False, "empty"),
    (b" \t\n", None, None, False, "empty"),
    *[
        (payload, None, None, True, "not_object")
        for payload in (
            b"not json",
            b"null",
            b"42",
            b'"text"',
            b'[{"eventid": "a"}]',
            b'{"eventid": "a", "nkill": 3',
            b'{"eventid": "a", "x": {}',
            b'{"eventid": "a",}',
            b'{"eventid": "a"} tail',
            b'{"eventid": "a"}}',
            b'{"eventid": "a"}]',
            b'{"eventid": "a"},{"eventid": "b"}',
            b'{"eventid": "a"}, "b": {}',
            b"{'eventid': 'a'}",
            b'{"eventid": 007}',
            b'{"eventid": "a", "x": NaN}',
        )
    ],
]


@pytest.fixture(scope="module")
def decoded(spark):
    messages_df = make_df(
        spark,
        "topic_messages",
        [make_log_entry(n, case[0]) for n, case in enumerate(PAYLOAD_CASES)],
    )
    validated_df = messages.decode_events(messages_df).select(
        "value",
        "eventid",
        "nkill",
        messages.is_corrupt(),
        messages.dead_letter_reason(),
    )
    return {row.value: tuple(row) for row in validated_df.collect()}


@pytest.mark.parametrize("case", PAYLOAD_CASES, ids=lambda case: repr(case[0]))
def test_decodes_and_validates_payload(decoded, case):
    assert decoded[case[0]] == case


def test_encode_decode_round_trip(spark):
    records = documents(
        spark,
        {
            "country_txt": 'a "b" \\ }\n\t\x00',
            "region_txt": "é \U0001f6a7",
            "nkill": -(2**31),
        },
        {"eventid": "1.50", "country_txt": ""},
    )
    encoded = messages.encode_events(
        messages.with_ingest_timestamp(records, datetime(2024, 4, 1))
    )
    round_tripped = messages.decode_events(encoded)
    assert collect_sorted_tuples(
        round_tripped, *INGEST_FIELDS
    ) == collect_sorted_tuples(records, *INGEST_FIELDS)
    for key, value in encoded.collect():
        assert b"\n" not in value
        assert tuple(json.loads(value)) == MESSAGE_FIELDS
        assert json.loads(value)["eventid"] == key.decode()
