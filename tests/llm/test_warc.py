"""Tests for writing and reading WARC archives. All pages are synthetic."""

import hashlib
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import generate_text, table, with_clashing_columns
from tocsin.llm.queries import archived_pages
from tocsin.llm.warc import read_warc, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
MENU = "".join(
    f"<li><a href='/{word}'>{word}</a></li>"
    for word in generate_text("menu", 40).split()
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "web [archive] 100%"


def make_site_pages(spark, n_pages):
    rows = [
        (n, f"http://example.org/{n}", f"{MENU}<p>{generate_text(n, 10)}</p>")
        for n in range(n_pages)
    ]
    return table(spark, PAGE_SCHEMA, rows).coalesce(1)


def test_writes_dictionary_frame_then_one_frame_per_record(spark, folder):
    [file_stats] = write_warc(
        make_site_pages(spark, 300), str(folder), dictionary_bytes=8000
    ).collect()
    [file] = folder.iterdir()
    content = file.read_bytes()
    assert (file_stats.records, file_stats.bytes, file.suffixes) == (
        300,
        len(content),
        [".warc", ".zst"],
    )
    assert content[:4] == bytes.fromhex("5d2a4d18")
    dict_end = 8 + int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(content[8:dict_end])
    frames = content[dict_end:]
    records = []
    while frames:
        header = zstandard.get_frame_parameters(frames)
        assert header.has_checksum and header.dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        records.append(decompressor.decompress(frames))
        frames = decompressor.unused_data
    assert [record.count(b"WARC/1.1\r\n") for record in records] == [1] * 300
    assert len(content) < sum(len(zstandard.compress(record)) for record in records) / 2


def test_payloads_round_trip_byte_for_byte(spark, folder):
    bodies = [
        None,
        "",
        "é霧🙂\x00",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(1, 900_000),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: x",
        "http://example.org/霧",
        "x:y",
    ]
    pages = with_clashing_columns(
        table(spark, PAGE_SCHEMA, zip([None, 1, 2, 3, 4], urls, bodies))
    )
    write_warc(pages, str(folder), captured_at=datetime(2024, 3, 1, tzinfo=UTC))
    records = read_warc(spark, str(folder))
    payloads = [(body or "").encode() for body in bodies]
    assert collect_sorted_tuples(records, "page_id", "payload", "payload_digest") == [
        (page_id, payload, f"sha256:{hashlib.sha256(payload).hexdigest()}")
        for page_id, payload in zip([None, 1, 2, 3, 4], payloads)
    ]
    assert [url for _, url in collect_sorted_tuples(records, "page_id", "url")] == [
        *["about:blank"] * 2,
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
        *urls[3:],
    ]
    assert collect_sorted_tuples(
        records.selectExpr("unix_seconds(captured_at)").distinct()
    ) == [(1709251200,)]


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, tmp_path
):
    at_threshold, too_short = "é" * 50, "x" * 99
    ids_and_bodies = [
        (7, at_threshold),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (9, at_threshold),
    ]
    ids_and_bodies += [(1, too_short), (2, too_short), (4, None), (5, "")]
    rows = [(page_id, None, body) for page_id, body in ids_and_bodies]
    table(spark, PAGE_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result = archived_pages(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (None, 100, "revisit", 3),
        (1, 99, "response", None),
        (2, 99, "response", None),
        *[(3, 100, "response", None)] * 2,
        (4, 0, "response", None),
        (5, 0, "response", None),
        (7, 100, "revisit", 3),
        (9, 100, "revisit", 3),
    ]
    digests = result.filter("payload_bytes = 100").select("payload_digest").distinct()
    assert collect_sorted_tuples(digests) == [
        (hashlib.sha256(at_threshold.encode()).hexdigest(),)
    ]


def test_empty_input_writes_no_files(spark, folder):
    assert write_warc(table(spark, PAGE_SCHEMA, []), str(folder)).isEmpty()
    assert read_warc(spark, str(folder)).isEmpty()


def test_rejects_overwrite_and_detects_corruption(spark, folder):
    write_warc(make_site_pages(spark, 2), str(folder))
    with pytest.raises(FileExistsError):
        write_warc(make_site_pages(spark, 2), str(folder))
    [file] = folder.iterdir()
    content = file.read_bytes()
    # Deliberately corrupt: an invalid checksum, then a file truncated mid-record.
    for corrupt_content in (content[:-1] + bytes([content[-1] ^ 1]), content[:-30]):
        file.write_bytes(corrupt_content)
        with pytest.raises(PythonException, match="checksum|cut off"):
            read_warc(spark, str(folder)).collect()
