"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

This has the same goal as Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022), but needs no full suffix array: after radix-sorting the suffixes up to the threshold length,
the groups that remain tied are exactly the repeated windows.

The most significant digit is a window's anchor (see ``suffix_sort``), and a Spark shuffle performs
that pass. Adjacent suffixes are therefore shuffled together as a segment, and segments in singleton
buckets are pruned before any text is shuffled. Tasks run the remaining passes on the actual bytes;
hashes are used only for partitioning, never for testing equality.

Skewed buckets are sorted in shards. Each shard forwards one window per group to the next level,
whose bucket keys cover more of the bytes around the anchor, and eventually the whole window.

Word-level passages are found by running the same sort on a 64-bit hash of each word.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tocsin.llm.arrays import counts_to_offsets, run_start_mask
from tocsin.llm.batches import Batches, batch_udf, map_batches, rebatch_by_group
from tocsin.llm.suffix_sort import (
    DIGIT_BYTES,
    Stretches,
    Windows,
    count_anchor_positions,
    compare_windows,
    find_segments,
)
from tocsin.llm.texts import bytes_or_empty, digest, join_first_copy_text, join_lookup
from tocsin.operators.skew import lookup_join, salt
from tocsin.scratch import materialize

_BLOCK_WINDOWS = 1 << 18
_SORT_BATCH_SIZE = 512
# Each level splits a bucket's range of anchor positions into this many subranges.
_FAN_OUT = 8
# An anchor is a quarter of a window and must contain at least one word.
_MIN_WORDS = 4

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SEGMENT_TYPE = pa.struct(dict.fromkeys(Stretches._fields, pa.int64()))
_SPANS_DDL = "array<struct<start: long, end: long>>"
_SEGMENT_DDL = "bucket long, start long, count long, lead long"
# Each sort level outputs span rows (``end`` is set) and segment rows (``data`` is set).
_SORT_OUTPUT_SCHEMA = pa.schema(
    [
        ("digest", pa.binary()),
        *_SEGMENT_TYPE,
        ("data", pa.binary()),
        ("end", pa.int64()),
    ]
)
_SORT_OUTPUT_DDL = f"digest binary, {_SEGMENT_DDL}, data binary, end long"


class _Alphabet(NamedTuple):
    """A function that encodes a text as symbols, and the dtype of those symbols."""

    spell: Callable[[bytes], np.ndarray]
    dtype: type


def _byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _word_symbols(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


_BYTE_ALPHABET = _Alphabet(_byte_symbols, np.uint8)
_WORD_ALPHABET = _Alphabet(_word_symbols, np.uint64)


def _rows(*columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(column.tolist() for column in columns))


def _segment_text(text: np.ndarray, depth: int) -> tuple[int, list[tuple], list[tuple]]:
    """Return a text's length, its segments, and the spans repeated within it.

    Resolving these repeats locally keeps a periodic text from emitting one segment per period.
    """
    segments, spans = [], []
    for offset in range(0, len(text) - depth + 1, _BLOCK_WINDOWS):
        block = text[offset : offset + _BLOCK_WINDOWS + depth - 1]
        block_segments = find_segments(block, depth)
        if len(set(block_segments.bucket.tolist())) < len(block_segments.bucket):
            windows = compare_windows(block, block_segments, depth)
            segment_idx, starts, ends = windows.repeated_ranges(depth)
            segment_starts = offset + block_segments.start[segment_idx]
            spans += _merge_spans(_rows(segment_starts + starts, segment_starts + ends))
            block_segments = block_segments.take(
                np.unique(windows.stretch[windows.is_first])
            )
        segments += _rows(*block_segments._replace(start=block_segments.start + offset))
    return len(text), segments, spans


def _merge_spans(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _segment_distinct_texts(
    texts: DataFrame, alphabet: _Alphabet, depth: int
) -> DataFrame:
    """Return one row per distinct text that is at least one window long.

    ``stretches`` holds its segments. ``spans`` holds its internal repeats, or covers the whole text
    if it has an exact duplicate.
    """

    def segment_batch(batch: pa.Array) -> pa.Array:
        fields = {
            "size": pa.int64(),
            "stretches": pa.list_(_SEGMENT_TYPE),
            "spans": pa.list_(_SPAN_TYPE),
        }
        segmented = [
            _segment_text(alphabet.spell(text), depth) for text in batch.to_pylist()
        ]
        return pa.array(segmented, pa.struct(fields))

    schema = f"size long, stretches array<struct<{_SEGMENT_DDL}>>, spans {_SPANS_DDL}"
    full_span = array(struct(lit(0).alias("start"), col("outline.size").alias("end")))
    spans = when(col("copies") > 1, full_span).otherwise(col("outline.spans"))
    return (
        texts.filter(length("text") >= depth)
        .withColumn(
            "outline", batch_udf(texts.sparkSession, segment_batch, schema)("text")
        )
        .filter(col("outline.size") >= depth)
        .groupBy("digest", "outline")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .select("digest", "first_id", "outline.stretches", spans.alias("spans"))
    )


def _filter_shared_buckets(stretches: DataFrame, shard_rows: int) -> DataFrame:
    """Drop segments in singleton buckets and add each bucket's shard count as ``shards``."""
    shared_buckets = (
        stretches.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .filter(col("n") > 1)
        .select("bucket", ceil(col("n") / shard_rows).alias("shards"))
    )
    shard_counts = materialize(shared_buckets, "buckets")
    return lookup_join(
        stretches, shard_counts, ["bucket"], spread_by=["digest", "start"]
    )


def _with_segment_data(
    stretches: DataFrame, texts: DataFrame, alphabet: _Alphabet, depth: int
) -> DataFrame:
    """Add each segment's symbols as ``data``, sliced from the first copy of its text."""

    def slice_segments(batches: Batches) -> Batches:
        for batch in batches:
            text_idx = batch["stretches"].value_parent_indices()
            rows = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
            symbols = [alphabet.spell(text) for text in batch["text"].to_pylist()]
            ranges = _rows(
                text_idx.to_numpy(), rows["start"].to_numpy(), rows["count"].to_numpy()
            )
            slices = (
                symbols[i][start : start + count + depth - 1]
                for i, start, count in ranges
            )
            data = [segment.tobytes() for segment in slices]
            rows = rows.append_column("digest", batch["digest"].take(text_idx))
            yield rows.append_column("data", pa.array(data, pa.binary()))

    segments = collect_list(struct(*Stretches._fields, "shards")).alias("stretches")
    per_text = materialize(
        stretches.groupBy("digest", "first_id").agg(segments), "stretches"
    )
    unique_texts = join_first_copy_text(texts, per_text.select("digest", "first_id"))
    schema = f"{_SEGMENT_DDL}, shards long, digest binary, data binary"
    return map_batches(
        unique_texts.join(per_text.drop("first_id"), "digest"), slice_segments, schema
    )


def _split_sharded_segments(
    batch: pa.RecordBatch, windows: Windows, dtype: type, depth: int, n_positions: int
) -> Iterator[dict]:
    """Split segments of sharded buckets into parts of at most ``n_positions`` anchor positions.

    A part's new bucket is a hash of the bytes common to all windows in its range of anchor
    positions. A part is emitted only if it contains the first window of a group.
    """
    forward_mask = windows.is_first & (batch["shards"].to_numpy() > 1)[windows.stretch]
    segment_idx = windows.stretch[forward_mask]
    min_leads = (
        (batch["lead"].to_numpy()[segment_idx] - windows.place[forward_mask])
        // n_positions
        * n_positions
    )
    is_part_start = run_start_mask(segment_idx * depth + min_leads)
    rows = batch.take(segment_idx[is_part_start]).to_pylist()
    for row, min_lead in zip(rows, min_leads[is_part_start].tolist()):
        last = row["lead"] - min_lead
        first = (
            row["lead"] - min(min_lead + n_positions, count_anchor_positions(depth)) + 1
        )
        symbols = np.frombuffer(row["data"], dtype)
        common_bytes = symbols[last : first + depth].tobytes()
        first = max(first, 0)
        last = min(last, row["count"] - 1)
        yield {
            "digest": row["digest"],
            "bucket": xxh3_64_intdigest(common_bytes, seed=min_lead) - (1 << 63),
            "start": row["start"] + first,
            "count": last - first + 1,
            "lead": row["lead"] - first,
            "data": symbols[first : last + depth].tobytes(),
        }


def _sort_level(
    stretches: DataFrame, dtype: type, depth: int, next_n_positions: int
) -> DataFrame:
    """Sort each shard's suffixes and return the repeated spans and the next level's segments."""

    def sort_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "shard", _SORT_BATCH_SIZE):
            symbols = [np.frombuffer(data, dtype) for data in batch["data"].to_pylist()]
            segments = Stretches(
                *(batch[name].to_numpy() for name in Stretches._fields)
            )
            rebased = segments._replace(
                start=counts_to_offsets([len(arr) for arr in symbols])[:-1]
            )
            windows = compare_windows(np.concatenate(symbols), rebased, depth)
            segment_idx, starts, ends = windows.repeated_ranges(depth)
            spans = {
                field.name: pa.nulls(len(segment_idx), field.type)
                for field in _SORT_OUTPUT_SCHEMA
            } | {
                "digest": batch["digest"].take(segment_idx),
                "start": segments.start[segment_idx] + starts,
                "end": segments.start[segment_idx] + ends,
            }
            yield pa.record_batch(spans)
            next_segments = list(
                _split_sharded_segments(batch, windows, dtype, depth, next_n_positions)
            )
            yield pa.RecordBatch.from_pylist(next_segments, _SORT_OUTPUT_SCHEMA)

    shard = xxhash64("bucket", salt(["digest", "start", "shards"], col("shards")))
    partitioned = (
        stretches.withColumn("shard", shard)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return materialize(
        map_batches(partitioned, sort_shards, _SORT_OUTPUT_DDL), "sorted"
    )


def _find_repeated_spans(
    texts: DataFrame, alphabet: _Alphabet, depth: int, shard_rows: int
) -> DataFrame:
    """Return the sorted, maximal ``spans`` covered by repeated windows for each ``digest``."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        merged = (
            _merge_spans(span.values() for span in row)
            for row in span_lists.to_pylist()
        )
        return pa.array(merged, pa.list_(_SPAN_TYPE))

    segmented = materialize(_segment_distinct_texts(texts, alphabet, depth), "outlines")
    span_dfs = [segmented.select("digest", inline("spans"))]
    exploded = segmented.select("digest", "first_id", inline("stretches"))
    segments = _with_segment_data(
        _filter_shared_buckets(exploded, shard_rows), texts, alphabet, depth
    )
    n_positions = count_anchor_positions(depth)
    while True:
        n_positions = math.ceil(n_positions / _FAN_OUT)
        level_output = _sort_level(segments, alphabet.dtype, depth, n_positions)
        span_dfs.append(
            level_output.filter(isnotnull("end")).select("digest", "start", "end")
        )
        next_segments = level_output.filter(isnull("end")).drop("end")
        if next_segments.isEmpty():
            break
        segments = _filter_shared_buckets(next_segments, shard_rows)
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    per_text = (
        reduce(DataFrame.union, span_dfs)
        .groupBy("digest")
        .agg(sorted_spans.alias("spans"))
    )
    return per_text.withColumn(
        "spans", batch_udf(texts.sparkSession, merge_batch, _SPANS_DDL)("spans")
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    cleaned = []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        cleaned.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.array(cleaned, pa.binary())


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    report_words: int | None = None,
    shard_rows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds ``removed``, the maximal spans (``start``,
    ``end``) of removed UTF-8 bytes, and ``kept``, the remaining bytes. ``kept`` is binary because
    a span boundary may fall inside a multi-byte character.

    A passage of many short words can be shorter than ``min_bytes``. Set ``report_words`` to detect
    these too. This adds ``repeated_words``: the maximal spans (``start``, ``end``, as zero-based
    word offsets) covered by repeated sequences of that many words. Words are split on any run of
    ASCII whitespace. This option does not affect what is removed.

    All input rows are returned. Null text is treated as empty, and texts shorter than ``min_bytes``
    are always kept. Identical rows count as duplicates of each other. Ids may be null or
    duplicated. ``shard_rows`` limits how many of a bucket's segments are sorted together and does
    not affect the result.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless their names collide with an added column.
    """
    if min_bytes < DIGIT_BYTES or shard_rows < 2:
        raise ValueError(
            f"min_bytes must be at least {DIGIT_BYTES}, and shard_rows at least 2"
        )
    if report_words is not None and report_words < _MIN_WORDS:
        raise ValueError(f"report_words must be at least {_MIN_WORDS}")
    text = bytes_or_empty(text_column)
    texts = docs.select(
        col(id_column).alias("id"), digest(text).alias("digest"), text.alias("text")
    )
    spans = materialize(
        _find_repeated_spans(texts, _BYTE_ALPHABET, min_bytes, shard_rows), "spans"
    )
    if report_words:
        word_spans = materialize(
            _find_repeated_spans(texts, _WORD_ALPHABET, report_words, shard_rows),
            "spans",
        )
        all_spans = spans.join(
            word_spans.withColumnRenamed("spans", "words"), "digest", "full"
        )
        spans = materialize(all_spans, "spans")
    joined, match_col = join_lookup(docs, digest(text), spans)
    removed_spans = coalesce(col(match_col)["spans"], array())
    kept_bytes = batch_udf(docs.sparkSession, _remove_spans, "binary")(
        text, removed_spans
    )
    new_columns = {"removed": removed_spans, "kept": kept_bytes}
    if report_words:
        new_columns["repeated_words"] = coalesce(col(match_col)["words"], array())
    return joined.withColumns(new_columns).drop(match_col)
