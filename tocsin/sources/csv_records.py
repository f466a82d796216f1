"""A splittable CSV reader that applies the same parsing rules regardless of file size.

A record ends at LF or CRLF outside quotes, or at EOF. A cell is quoted only if its first character
is a quote, and a doubled quote inside it is an escaped quote. Everything else is literal text,
including a lone CR. Empty lines are skipped, and a file's first record is its header.

Spark's CSV reader cannot split a file with multiline cells, and applies one header to all files.
This reader splits every file into blocks, and a block owns the records that start in it. To find
whether a block starts inside quotes, the preceding blocks are scanned from both possible quote
states; one summary row per block then resolves the actual state. Python tasks only extract the
records; Spark splits them into cells.
"""

import codecs
import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from io import BufferedReader
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    isnull,
    last,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    split,
    transform,
    when,
)

from tocsin.session import CSV_BLOCK_BYTES, get_limit
from tocsin.sources.files import resolve_arrow_path

# Defect codes for unreadable parts of a file. Both are usually caused by an unclosed quote.
MALFORMED_HEADER = "header"
OVERSIZED_RECORD = "record"
MOST_RECORD_BYTES = 64 << 20

_IN_QUOTES = '(?:[^"]++|"")*+'
_COMMA_AND_CELL = f',((?:"{_IN_QUOTES}"?+)?+[^,]*+)'
_QUOTED_CELL = f'(?s)"({_IN_QUOTES})"?+(.*)'
_ENDS_IN_QUOTES = re.compile(
    f'(?:(?:"{_IN_QUOTES}"|(?!"))[^,]*+,)*+"{_IN_QUOTES}'.encode()
)

_RECORDS_PER_BATCH = 5000
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 256 << 10
_RECORDS_SCHEMA = "relative string, position bigint, indexes array<int>, record binary"


class _Record(NamedTuple):
    """A record's byte offset and raw text. ``text`` is None if the record is oversized."""

    position: int
    text: bytes | None
    is_closed: bool = True


def _ends_in_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in line:
        return starts_in_quotes
    return bool(_ENDS_IN_QUOTES.fullmatch(b'"' + line if starts_in_quotes else line))


def _iter_lines(
    file: BufferedReader, start: int, end: float
) -> Iterator[tuple[int, bytes]]:
    """Yield (byte offset, line) from the first line starting in ``[start, end)``, if any, to EOF.

    Lines that exceed the record size limit are truncated.
    """
    position = file.seek(max(start - 1, 0))
    if start:
        position += len(file.readline(end - position))
    if position >= end:
        return
    is_line_start = True
    while chunk := file.readline(MOST_RECORD_BYTES + len(codecs.BOM_UTF8) + 1):
        if is_line_start:
            yield position, chunk if position else chunk.removeprefix(codecs.BOM_UTF8)
        position = position + len(chunk)
        is_line_start = chunk.endswith(b"\n")


def _iter_records(
    file: BufferedReader, start: int, end: float, in_quotes: bool
) -> Iterator[_Record]:
    """Yield the records that start in a block.

    ``buffer`` is None while skipping a record that is oversized or belongs to an earlier block.
    """
    record_start, buffer = start, None
    for position, line in _iter_lines(file, start, end):
        if buffer is None and position >= end:
            return
        if not in_quotes:
            record_start, buffer = position, bytearray()
        in_quotes = _ends_in_quotes(line, in_quotes)
        if buffer is None:
            continue
        buffer += line
        if len(buffer) > MOST_RECORD_BYTES:
            yield _Record(record_start, None)
            buffer = None
        elif not in_quotes:
            if content := buffer.removesuffix(
                b"\r\n" if buffer.endswith(b"\r\n") else b"\n"
            ):
                yield _Record(record_start, bytes(content))
            buffer = None
    if buffer:
        yield _Record(record_start, bytes(buffer), is_closed=False)


def _field_indexes(header: bytes, fields: Sequence[str]) -> list[int | None]:
    """Return each field's header index, or None if absent. Duplicate names use the last index."""
    cells = re.findall(_COMMA_AND_CELL, f",{header.decode(errors='replace')}")
    names = (
        re.sub(_QUOTED_CELL, r"\1\2", cell) if cell[:1] == '"' else cell
        for cell in cells
    )
    index_by_name = {name: index for index, name in enumerate(names)}
    return [index_by_name.get(name) for name in fields]


def _open_blocks(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, BufferedReader]]:
    file_system, base_path = resolve_arrow_path(root)
    for batch in batches:
        for block in batch.to_pylist():
            with file_system.open_input_file(
                f"{base_path}/{block['relative']}"
            ) as file:
                yield block, BufferedReader(file, _FILE_OPEN_COST_BYTES)


def _scan_quote_states(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute whether each block ends inside quotes, for both possible start states."""
    for block, file in _open_blocks(root, batches):
        states = {"from_outside": False, "from_inside": True}
        for position, line in _iter_lines(file, block["start"], block["end"]):
            if position >= block["end"]:
                break
            states = {
                name: _ends_in_quotes(line, state) for name, state in states.items()
            }
        block_key = {"relative": block["relative"], "end": block["end"]}
        yield pa.RecordBatch.from_pylist([block_key | states])


def _split_records(
    root: str, fields: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's data records. A malformed header yields one row with null ``indexes``."""
    for block, file in _open_blocks(root, batches):
        if not (header := next(_iter_records(file, 0, math.inf, False), None)):
            continue
        indexes = None
        records = [] if block["start"] else [_Record(header.position, None)]
        if header.text and header.is_closed:
            indexes = _field_indexes(header.text, fields)
            block_records = _iter_records(
                file, block["start"], block["end"], block["starts_inside"]
            )
            records = (
                record for record in block_records if record.position > header.position
            )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.record_batch(
                {
                    "relative": pa.repeat(block["relative"], len(chunk)),
                    "position": [record.position for record in chunk],
                    "indexes": pa.repeat(
                        pa.scalar(indexes, pa.list_(pa.int32())), len(chunk)
                    ),
                    "record": pa.array([record.text for record in chunk], pa.binary()),
                }
            )


def _resolve_block_start_states(transitions_df: DataFrame) -> DataFrame:
    """Determine whether the block after each scanned block starts inside quotes.

    A block preserves the quote state, flips it, or resets it regardless of the previous state.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flipped = col("flipped")
    file_window = Window.partitionBy("relative").orderBy("end")
    base_state = last(
        when(from_outside == from_inside, from_outside != flipped), True
    ).over(file_window)
    flip_count = count_if(from_outside & ~from_inside).over(file_window)
    return transitions_df.withColumn("flipped", flip_count % 2 == 1).select(
        "relative",
        col("end").alias("start"),
        (coalesce(base_state, lit(False)) != flipped).alias("starts_inside"),
    )


def _plan_blocks(listing_df: DataFrame, root: str) -> DataFrame:
    """Split the listed files into blocks, partitioned into about one full block of work per task."""
    spark = listing_df.sparkSession
    length = col("length")
    block_bytes = get_limit(spark, CSV_BLOCK_BYTES)
    total_cost_bytes, max_file_bytes = listing_df.agg(
        F.sum(length + _FILE_OPEN_COST_BYTES), F.max(length)
    ).first()
    estimated_partitions = math.ceil(
        (total_cost_bytes or 0) / max(block_bytes, 64 * _FILE_OPEN_COST_BYTES)
    )
    n_partitions = max(estimated_partitions, spark.sparkContext.defaultParallelism)
    blocks_df = (
        listing_df.filter(length > 0)
        .withColumn("start", explode(sequence(lit(0), length - 1, lit(block_bytes))))
        .withColumn("end", col("start") + block_bytes)
        .repartition(n_partitions, "relative", "start")
    )
    if (max_file_bytes or 0) <= block_bytes:
        return blocks_df.withColumn("starts_inside", lit(False))
    transitions_schema = (
        "relative string, end bigint, from_outside boolean, from_inside boolean"
    )
    transitions_df = blocks_df.filter(col("end") < length).mapInArrow(
        partial(_scan_quote_states, root), transitions_schema
    )
    joined_df = blocks_df.join(
        _resolve_block_start_states(transitions_df), ["relative", "start"], "left"
    )
    return joined_df.fillna(False).repartition(n_partitions, "relative", "end")


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2)
    )
    is_empty = cell.isin("", '"', '""')
    text = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(is_empty, None).when(cell.startswith('"'), text).otherwise(cell)


def read_records(listing_df: DataFrame, root: str, fields: Sequence[str]) -> DataFrame:
    """Read the listed files (``relative``, ``length``) under ``root`` without shuffling records.

    Each row has its file path, its byte offset in ``position``, and ``fields`` as strings, null
    where empty or missing. A malformed header or a record larger than ``MOST_RECORD_BYTES``
    produces one row of null fields, with the cause in ``defect``.
    """
    records_df = _plan_blocks(listing_df, root).mapInArrow(
        partial(_split_records, root, fields), _RECORDS_SCHEMA
    )
    text = make_valid_utf8(col("record").cast("string"))
    quote_aware_cells = regexp_extract_all(
        concat(lit(","), "text"), lit(_COMMA_AND_CELL)
    )
    cells = when(col("text").contains('"'), quote_aware_cells).otherwise(
        split("text", ",")
    )
    defect = when(isnull("indexes"), MALFORMED_HEADER).when(
        isnull("text"), OVERSIZED_RECORD
    )
    values = transform("indexes", lambda index: _unquote(get("cells", index)))
    field_cols = [get("values", index).alias(name) for index, name in enumerate(fields)]
    return (
        records_df.withColumn("text", text)
        # Without the explode, Spark would inline this expression and repeat the split per field.
        .withColumn("cells", explode(array(cells)))
        .withColumn("values", values)
        .select("relative", "position", defect.alias("defect"), *field_cols)
    )
