"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupted messages. Keys are skewed (a third of each table
shares one key), every optional column has nulls, rows are shuffled, and broker timestamps do not
follow write order.
"""

import csv
import io
import json
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import START, make_point, write_data_folder
from tocsin.schemas import (
    COUNT_FIELDS,
    FLAG_FIELDS,
    INT_FIELDS,
    LABEL_FIELDS,
    MESSAGE_DATA_FIELDS,
    RAW_FIELDS,
)

_INT_MAX = 2**31 - 1
_NAMES = [
    "Alba",
    "alba",
    " Alba",
    "Br\xe9",
    "Bre\u0301",
    " Unknown ",
    "",
    "\U0001f6a7",
    "Ａ",
]
_WORDS = [
    "the",
    "of",
    "Port",
    "port",
    "market",
    "fire",
    "re-opened",
    "48",
    "étage",
    "霧谷",
    "?!",
]
_NUMBERS = [
    "7",
    "007",
    " 7 ",
    "+7",
    "-7",
    "7.0",
    "7\n",
    "1_0",
    " ",
    "",
    "3000000000",
    "٧",
    "x",
]
_TIMES = [
    "2024-03-01",
    "2024-02-30",
    "2024-03-01 08:15:00",
    "2024-03-01 24:00:00",
    "2024-03-01T08:15:00.5",
    "2024-02-27T23:59:59.999999",
    "2024-03-01T08:15:00Z",
    "1709251200000",
    "9223372036854775807",
    "",
]
_BASE_COORDINATES = [
    (40.0, 34.0),
    (-17.0, 179.99),
    (-17.0, -179.99),
    (89.99, 10.0),
    (0.0, 0.0),
]
_EDGE_CASE_POINTS = [
    (90.0, 180.0),
    (0.0, -180.0),
    (91.0, 0.0),
    (None, 1.0),
    (float("nan"), 1.0),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, default: object, alternatives: list) -> object:
        """Return ``default`` with probability 1/3, otherwise one of ``alternatives`` or None."""
        return (
            default
            if self.random.random() < 1 / 3
            else self.random.choice([*alternatives, None])
        )

    def rarely(self, default: object, alternatives: list) -> object:
        return (
            default
            if self.random.random() < 0.85
            else self.random.choice([*alternatives, None])
        )

    def eventid(self) -> str | None:
        return self.pick("7", [*map(str, range(0, 600, 15)), "", " 7", "ä"])

    def text(self, longest: int = 12) -> str | None:
        words = self.random.choices(_WORDS, k=self.random.randint(1, longest))
        return self.rarely(" ".join(words), ["", " ", 'a "quoted",\r\nbroken \\ line'])

    def location(self) -> dict | None:
        lat, lon = self.random.choice(_BASE_COORDINATES)
        jitter = self.random.choice([0, 0.02, 0.4])
        lat = min(lat + self.random.uniform(-jitter, jitter), 90.0)
        lon = (lon + self.random.uniform(-jitter, jitter) + 180) % 360 - 180
        return self.rarely(
            make_point(lat, lon), [make_point(*coords) for coords in _EDGE_CASE_POINTS]
        )

    def document(self, eventid: str | None) -> dict:
        return {
            "eventid": eventid,
            "iyear": self.rarely(2016, [0, 1900, 2015, 2020, 2023, 2100, _INT_MAX]),
            "imonth": self.rarely(
                self.random.choice([2, 2, 2, 3, 6]), [0, 13, -_INT_MAX - 1]
            ),
            "iday": self.rarely(
                self.random.choice([1, 2, 15, 16, 28, 29]), [0, 31, _INT_MAX]
            ),
            **{name: self.pick("Alba", _NAMES) for name in LABEL_FIELDS},
            **{
                name: self.pick(0, [1, 5, 6, 10, 45, -3, _INT_MAX])
                for name in COUNT_FIELDS
            },
            **{name: self.pick(True, [False]) for name in FLAG_FIELDS},
            "location": self.location(),
            "summary": self.text(),
        } | (
            dict.fromkeys(LABEL_FIELDS, "Alba") if self.random.random() < 1 / 3 else {}
        )

    def raw(self) -> dict:
        return {
            "eventid": self.eventid(),
            **{
                name: self.rarely(self.random.choice(["1", "40"]), _NUMBERS)
                for name in INT_FIELDS
            },
            **{name: self.pick("Alba", _NAMES) for name in LABEL_FIELDS},
            **{
                name: self.pick("1", ["0", "true", "false", "TRUE", "-9", ""])
                for name in FLAG_FIELDS
            },
            "latitude": self.pick(
                "12.5", ["-90", " +1.0 ", "90.1", "NaN", "12,5", "1e1", ""]
            ),
            "longitude": self.pick("180", ["-0.5", "180.5", "7\t", ""]),
            "location": self.pick(
                "1.5,2", ["90,-180", " +1 , 2.0 ", "91,0", "1,2,3", "1,", ""]
            ),
            "timestamp": self.pick(_TIMES[0], _TIMES),
            "summary": self.text(),
        }

    def export(self) -> str:
        header = self.random.sample(
            [*RAW_FIELDS, "desk\nnote"], self.random.randint(15, 21)
        )
        buffer = io.StringIO()
        records = [[self.raw().get(name) for name in header] for _ in range(15)]
        for row in [header, *records]:
            fuzzed_row = (
                self.rarely(row, [row[:4], [*row, "surplus"], [], header]) or []
            )
            writer = csv.writer(
                buffer, lineterminator=self.random.choice(["\n", "\r\n"])
            )
            writer.writerow(row if row is header else fuzzed_row)
        return buffer.getvalue()

    def payload(self) -> bytes | None:
        document = self.document(self.rarely(self.eventid(), [15]))
        fields = {name: document[name] for name in ("eventid", *MESSAGE_DATA_FIELDS)}
        fields["timestamp"] = self.pick(_TIMES[4], _TIMES)
        overrides = [
            {"nkill": "3"},
            {"iday": 3.0},
            {"iyear": True},
            {"more": {"nkill": [1]}},
        ]
        text = json.dumps(fields | (self.rarely({}, overrides) or {}))
        duplicate_payload = json.dumps(
            {"eventid": "7", "nkill": 1, "nwound": 1, "region_txt": "Alba"}
        )
        text = self.rarely(
            self.pick(duplicate_payload, [text] * 20),
            ["", " ", text[:-1], f"[{text}]", "4"],
        )
        return None if text is None else text.encode()

    def shuffled(self, rows: list[dict]) -> list[dict]:
        return self.random.sample(rows, len(rows))


def write_edge_case_dataset(folder: Path, seed: int = 1, size: int = 400) -> str:
    generator = _EdgeCaseGenerator(seed)
    path_prefixes = [
        "",
        "a/",
        "a b/ü+%41/",
        "_hidden/.too/",
        "x=1/[a]{b}*/",
        "a/old_",
        "a.b/",
        "c:d/",
    ]
    requests = [
        generator.raw() | {"request_seq": seq, "sent_at": START}
        for seq in range(-5, size)
    ]
    return write_data_folder(
        folder,
        csv_files=[
            {
                "file_path": f"{prefix}incidents.csv",
                "modified_at": START - timedelta(days=generator.random.randint(0, 900)),
                "content": generator.export(),
            }
            for prefix in path_prefixes
        ]
        + [{"file_path": "empty/incidents.csv", "modified_at": START, "content": ""}],
        csv_rows=generator.shuffled(
            [
                generator.raw()
                | {
                    "row_id": row_id,
                    "source_file": generator.random.choice(["a", "a", "b", ""]),
                }
                for row_id in range(-5, size)
            ]
        ),
        topic_messages=generator.shuffled(
            [
                {
                    "msg_seq": seq * abs(seq),
                    "topic_partition": generator.random.choice([0, 0, 1, 5]),
                    "topic_offset": generator.random.randint(-3, size // 2),
                    "broker_ts": START
                    + timedelta(minutes=5 * generator.random.randint(0, 400)),
                    "value": generator.payload(),
                }
                for seq in range(-5, size)
            ]
        ),
        index_requests=generator.shuffled(
            requests + generator.random.choices(requests, k=size // 5)
        ),
        incident_docs=generator.shuffled(
            [generator.document(str(i or "")) for i in range(size)]
        ),
        saved_searches=[
            {
                "search_id": search_id,
                "query_text": generator.text(longest=3),
                "year_from": generator.pick(None, [0, 2016]),
                "year_to": generator.pick(None, [2015, 2016]),
            }
            for search_id in range(20)
        ]
        + [{"search_id": -1, "query_text": "the ALBA Bré unknown", "year_from": 2016}],
        watch_areas=[
            (generator.location() or {})
            | {
                "area_id": area_id,
                "radius_km": generator.pick(5.0, [0.5, 40.0, -1.0, 3e4, float("nan")]),
            }
            for area_id in range(30)
        ]
        + [make_point(-60.0, -100.0) | {"area_id": -1, "radius_km": float("inf")}],
        stop_words=[{"word": "the"}, {"word": "of"}],
    )
