"""Read and write dictionary-compressed WARC archives of web pages.

Payloads are deduplicated: each is stored once, and its other captures become revisit records. Tasks
stream their files through PyArrow, so the folder must be on a file system that PyArrow can access
from every executor.
"""

import re
import uuid
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    when,
)

from tocsin.llm.batches import Batches, map_batches
from tocsin.llm.texts import bytes_or_empty, join_lookup
from tocsin.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    read_records,
    create_record_compressor,
    train_dictionary,
)
from tocsin.scratch import materialize
from tocsin.sources import files
from tocsin.sources.files import resolve_arrow_path

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
# The dictionary mainly helps at the start of a record; later bytes can reference the record itself.
_TRAINING_BYTES_PER_RECORD = 16 << 10
_READ_BATCH_BYTES = 4 << 20
_FIELD_BYTES = 512
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url or "about:blank")


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {_format_target_uri(page['url'])} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_capture(capture: dict, date: str) -> bytes:
    digest = capture["digest"]
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % capture["size"] + capture["payload"]
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each page's record data. Revisits have ``original`` set and an empty ``payload``."""
    payload = bytes_or_empty("html")
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    sort_key = struct(isnull("page_id"), "page_id", "url")
    originals = (
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
        .select("digest", "first.page_id", "first.url")
    )
    joined, match_col = join_lookup(
        captures, col("digest"), materialize(originals, "originals")
    )
    is_revisit = col(match_col) != struct("page_id", "url")
    return joined.withColumns(
        {
            "original": when(is_revisit, col(match_col)),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    ).drop(match_col)


def _sample_records(
    captures: DataFrame, fraction: float, limit: int, date: str
) -> list[bytes]:
    sample = captures.sample(min(fraction, 1.0), seed=0)
    truncated = sample.withColumn(
        "payload", substring("payload", 1, _TRAINING_BYTES_PER_RECORD)
    )
    return [
        _serialize_capture(row.asDict(recursive=True), date)
        for row in truncated.take(limit)
    ]


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_records: int = 2000,
    dictionary_bytes: int = 110 << 10,
    level: int = 6,
) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) as a WARC record, one file per partition.

    Returns each file's ``path``, ``records`` and ``bytes``. ``folder`` must be new or empty. The
    compression dictionary is trained on a sample of at most ``dictionary_records`` records and is
    omitted if there are too few. Records are timestamped ``captured_at``, which defaults to now.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    id becomes the response record and the others become revisits. Null ids sort last, and ties are
    broken by lowest URL; rows identical in all three columns produce identical records. Null
    ``html`` becomes an empty payload, a missing URL becomes ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored, pages are never split across
    records, and empty input produces no files.
    """
    spark = pages.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    location = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages, min_revisit_bytes)
    sample_fraction = dictionary_records / max(pages.count(), 1)
    sample = _sample_records(captures, sample_fraction, dictionary_records, date)
    dictionary = train_dictionary(sample, dictionary_bytes)

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        # Write to a temp file and rename when complete; a task retry overwrites it idempotently.
        file_system, root = resolve_arrow_path(location)
        file_name = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
        temp_path = f"{root}/_writing-{uuid.uuid4().hex}"
        compressor = create_record_compressor(dictionary, level)
        n_records = 0
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            n_bytes = file.write(build_dictionary_frame(dictionary))
            for capture in chain([first_row], rows):
                n_bytes += file.write(
                    compressor.compress(_serialize_capture(capture, date))
                )
                n_records += 1
        file_system.move(temp_path, f"{root}/{file_name}")
        file_stats = {
            "path": f"{location}/{file_name}",
            "records": n_records,
            "bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([file_stats])

    manifest = map_batches(
        captures, write_partition, "path string, records long, bytes long"
    )
    return materialize(manifest, "archives")


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    row = {column: fields.get(name) for column, name in _FIELD_COLUMNS.items()}
    return row | {"payload": block.partition(b"\r\n\r\n")[2] if is_http else block}


def _read_archive(location: str) -> Batches:
    schema = pa.schema(
        {**dict.fromkeys(_FIELD_COLUMNS, pa.string()), "payload": pa.binary()}
    )
    file_system, path = resolve_arrow_path(location)
    rows, batch_bytes = [], 0
    with file_system.open_input_stream(path, compression=None) as file:
        for fields, block in read_records(BufferedReader(file)):
            rows.append(_record_to_row(fields, block))
            batch_bytes += len(block) + _FIELD_BYTES
            if batch_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.warc.zst`` files under ``folder``, returning one row per record.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``refers_to``
    (a record id), ``payload_digest`` (as declared in the record header) and ``payload`` (empty for
    revisits). A frame checksum mismatch fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for location in batch["path"].to_pylist():
                yield from _read_archive(location)

    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}")
    paths = reader.load(files.literal_glob(folder), format="binaryFile").select("path")
    schema = ", ".join(
        [*(f"{column} string" for column in _FIELD_COLUMNS), "payload binary"]
    )
    return map_batches(paths, read_partition, schema).withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )
