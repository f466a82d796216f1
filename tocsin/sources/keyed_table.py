"""A merge-on-read Parquet table with one current row per key.

Parquet cannot update rows in place, so each upsert writes a delta folder and reads resolve the
latest version of each key. The cost of an upsert depends on its own size, not the table's::

    location/0000000002/base-400               all rows as of the last compaction, in 400 buckets
    location/0000000002/0000000001-0000000016  sixteen upserts, merged into one delta
    location/0000000002/0000000017-0000000017  one upsert

The base is bucketed and sorted by key. Reads shuffle only the deltas, to match the base's
bucketing, and lookups read only the pages that contain the requested keys.

Only the last top-level folder, the current generation, is read. Folders are committed atomically
and are immutable, so readers see a consistent snapshot during writes. Superseded folders remain
until their owner deletes them. Concurrent writers are not supported.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    desc,
    flatten,
    get,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tocsin.frames import create_empty_df
from tocsin.operators.lookups import filter_by_keys
from tocsin.operators.ranking import latest_by_key, top_per_group
from tocsin.schemas import WIDE_SEQ_TYPE, struct_of
from tocsin.session import shuffle_partitions
from tocsin.sources import buckets, files

# Row version metadata: the upsert number (0 in the base), the sequence number within its feed, and
# each feed's high-water mark (the highest sequence number it is known to have written to the key).
_VERSION_SCHEMA = struct_of(
    write_no=LongType(),
    write_seq=WIDE_SEQ_TYPE,
    write_marks=ArrayType(struct_of(feed=StringType(), seq=WIDE_SEQ_TYPE)),
)
_BASE = "base"
_BUCKET_BYTES = 64 << 20

# Every COMPACT_AFTER upserts, compact if the deltas have reached COMPACTION_RATIO of the base size.
COMPACT_AFTER = 16
COMPACTION_RATIO = 0.1
# Otherwise, merge this many similarly sized deltas into one, so readers open fewer folders.
FOLD_AFTER = 16


class _Layout(NamedTuple):
    """A generation's folder, base bucket count (0 if empty) and active deltas' upsert ranges."""

    folder: str
    buckets: int
    spans: list[tuple[int, int]]

    @property
    def base(self) -> str:
        return f"{self.folder}/{_BASE}-{self.buckets}"

    @property
    def changes(self) -> list[str]:
        return [self.path(*span) for span in self.spans]

    @property
    def upserts(self) -> int:
        return self.spans[-1][1] if self.spans else 0

    def path(self, first: int, last: int) -> str:
        return f"{self.folder}/{first:010d}-{last:010d}"


def _parse_layout(folder: str, names: list[str]) -> _Layout:
    """Parse sorted folder ``names``, using the first base and the widest delta for each upsert."""
    if not (base := next((name for name in names if name.startswith(_BASE)), None)):
        raise ValueError(f"{folder} holds something other than a keyed table")
    delta_ranges = (map(int, name.split("-")) for name in names if name < base)
    end_by_start = dict(delta_ranges)
    spans = []
    start = 1
    while start in end_by_start:
        spans.append((start, end_by_start[start]))
        start = end_by_start[start] + 1
    return _Layout(folder, int(base.removeprefix(f"{_BASE}-")), spans)


def _is_superseded(mark: Column, marks: Column, or_matched: bool) -> Column:
    """Check ``marks`` for a higher sequence (or equal, if ``or_matched``) in ``mark``'s feed."""
    min_seq = mark["seq"] if or_matched else mark["seq"] + 1
    return F.exists(
        marks, lambda x: x["feed"].eqNullSafe(mark["feed"]) & (x["seq"] >= min_seq)
    )


def _resolve_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest row that is not stale within its feed, with a ``replaces`` flag."""
    newest_first = Window.partitionBy(*keys).orderBy(desc("write_no"))
    earlier_writes = newest_first.rowsBetween(1, Window.unboundedFollowing)
    with_history = versions.withColumns(
        {
            "earlier_marks": flatten(collect_list("write_marks").over(earlier_writes)),
            "replaces": lead("write_no").over(newest_first).isNotNull(),
        }
    )
    is_stale = _is_superseded(
        get("write_marks", 0), col("earlier_marks"), or_matched=True
    )
    marks = array_union("write_marks", "earlier_marks")
    high_water_marks = F.filter(
        marks, lambda mark: ~_is_superseded(mark, marks, or_matched=False)
    )
    latest = latest_by_key(with_history.filter(~is_stale), keys, ["write_no"])
    return latest.withColumn("write_marks", high_water_marks).drop("earlier_marks")


def _deduplicate_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the highest sequence per key and feed, or the latest write for rows without a feed."""
    feed = col("_feed")
    sort_key = when(feed.isNull(), col("write_no")).otherwise(col("write_seq"))
    with_feed = changes.withColumn("_feed", get("write_marks", 0)["feed"])
    latest = top_per_group(
        with_feed, [*keys, "_feed"], [sort_key.desc(), "write_no"], 1, "_best"
    )
    return latest.select(changes.columns)


def _is_sequenced_before(before: int | None) -> Column:
    return lit(True) if before is None else col("write_seq") < before


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table at ``location`` with the given ``schema``. ``keys`` must be non-null."""

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    _own: files.AtomicFolderManager = field(
        default_factory=files.AtomicFolderManager, init=False, compare=False
    )

    def exists(self) -> bool:
        return bool(self._generations())

    def reset(self, rows: DataFrame | None = None) -> None:
        """Reinitialise the table, either empty or with ``rows``, whose keys must be unique."""
        n_buckets = 0 if rows is None else shuffle_partitions(self.spark)
        rows = create_empty_df(self.spark, self.schema) if rows is None else rows
        self._start_generation(self._versioned(rows, 0, lit(None), None), n_buckets)

    def upsert(
        self, rows: DataFrame, order: Column, feed: str | None = None
    ) -> DataFrame:
        """Insert or fully replace rows, and return the written rows, deduplicated by key.

        A row is ignored if its ``feed`` has ever written an equal or higher ``order`` to its key,
        so replayed and out-of-order writes are safe even if other feeds wrote in between. Among
        the remaining rows, the latest upsert takes precedence. ``order`` must not be null.
        """
        layout = self._layout()
        write_no = layout.upserts + 1
        latest = latest_by_key(
            self._versioned(rows, write_no, order, feed), self.keys, ["write_seq"]
        )
        self._own.write(latest, layout.path(write_no, write_no))
        return self._scan([layout.path(write_no, write_no)]).select(*self.schema.names)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self.read_versioned().select(*self.schema.names)

    def read_versioned(self) -> DataFrame:
        """Return the current rows with ``write_seq`` (their upsert's order) and ``last_effect``.

        ``last_effect`` is what the most recent upsert did: ``inserted``, ``replaced`` or ``kept``.
        """
        layout = self._layout()
        is_last = (col("write_no") == layout.upserts) & (col("write_no") > 0)
        effect = (
            when(~is_last, "kept")
            .when(col("replaces"), "replaced")
            .otherwise("inserted")
        )
        return self._current(layout).select(
            *self.schema.names, "write_seq", effect.alias("last_effect")
        )

    def lookup(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the latest rows for ``keys`` with a sequence below ``before`` (one feed only)."""
        prior_versions = self._versions(self._layout()).filter(
            _is_sequenced_before(before)
        )
        matched = filter_by_keys(prior_versions, keys, self.keys)
        return latest_by_key(matched, self.keys, ["write_seq"]).select(
            *self.schema.names
        )

    def stored_schema(self) -> StructType:
        """Return the schema of the base files, excluding the version columns."""
        base_df = self.spark.read.parquet(files.literal_glob(self._layout().base))
        return base_df.drop(*_VERSION_SCHEMA.names).schema

    def compact(
        self,
        before: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Rewrite the current rows as the base of a new generation.

        Writes with a sequence of ``before`` or higher are excluded, as they will be replayed.
        ``verify`` is called with the written rows; if it raises, the table is left unchanged.
        """
        layout = self._layout()
        n_buckets = math.ceil(sum(self._sizes(layout)) / _BUCKET_BYTES)
        self._start_generation(self._current(layout, before), n_buckets, verify)

    def tidy(self, before: int | None = None) -> None:
        """Run a full compaction or merge only the recent deltas, if due. Call between upserts."""
        layout = self._layout()
        if layout.upserts and layout.upserts % COMPACT_AFTER == 0:
            base_bytes, delta_bytes = self._sizes(layout)
            if delta_bytes >= COMPACTION_RATIO * base_bytes:
                self.compact(before)
                return
        span_size = 1
        while layout.upserts and layout.upserts % (span_size * FOLD_AFTER) == 0:
            span_size *= FOLD_AFTER
        start = layout.upserts - span_size + 1
        recent_paths = [layout.path(*span) for span in layout.spans if span[0] >= start]
        if len(recent_paths) > 1:
            deltas = self._scan(recent_paths).filter(_is_sequenced_before(before))
            merged = _deduplicate_changes(deltas, self.keys)
            self._own.write(merged, layout.path(start, layout.upserts))

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer use, for a retention job to delete."""
        layout = self._layout()
        generations, subfolders = (
            [f"{parent}/{name}" for name in files.list_child_names(self.spark, parent)]
            for parent in (self.location, layout.folder)
        )
        old_generations = [folder for folder in generations if folder < layout.folder]
        return old_generations + sorted(
            set(subfolders) - {layout.base, *layout.changes}
        )

    def retire(self) -> None:
        """Delete superseded folders written by this instance. There must be no other readers."""
        layout = self._layout()
        self._own.keep_only(self.spark, [layout.base, *layout.changes])

    def _versioned(
        self, rows: DataFrame, write_no: int, order: Column, feed: str | None
    ) -> DataFrame:
        seq = order.cast(WIDE_SEQ_TYPE)
        marks = [struct(lit(feed), seq)] if feed else []
        version_columns = {
            "write_no": lit(write_no),
            "write_seq": seq,
            "write_marks": array(*marks).cast(_VERSION_SCHEMA["write_marks"].dataType),
        }
        return rows.withColumns(version_columns).to(self._file_schema())

    def _file_schema(self) -> StructType:
        return StructType([*self.schema, *_VERSION_SCHEMA]).toNullable()

    def _start_generation(
        self,
        rows: DataFrame,
        n_buckets: int,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        names = self._generations()
        folder = f"{self.location}/{int(names[-1]) + 1 if names else 1:010d}"
        layout = _Layout(
            folder, n_buckets and buckets.clamp_bucket_count(n_buckets), []
        )
        rows = rows.withColumn("write_no", lit(0)).to(self._file_schema())
        with self._own.appearing(self.spark, folder) as staging:
            base_path = layout._replace(folder=staging).base
            if layout.buckets:
                buckets.write_bucketed(rows, base_path, self.keys, layout.buckets)
            if not files.list_child_names(self.spark, base_path):
                # Empty buckets produce no files, so write an empty file to persist the schema.
                base_path = _Layout(staging, 0, []).base
                rows.limit(0).write.parquet(base_path)
            if verify:
                verify(self._scan([base_path]).select(*self.schema.names))

    def _current(self, layout: _Layout, before: int | None = None) -> DataFrame:
        if layout.upserts + bool(layout.buckets) <= 1:
            unique_rows = self._versions(layout).filter(_is_sequenced_before(before))
            return unique_rows.withColumn("replaces", lit(False))
        # Deltas larger than the base need more tasks than the base has buckets.
        base_bytes, delta_bytes = self._sizes(layout)
        versions = self._versions(
            layout, in_buckets=delta_bytes <= base_bytes + _BUCKET_BYTES
        )
        return _resolve_latest_versions(
            versions.filter(_is_sequenced_before(before)), self.keys
        )

    def _versions(self, layout: _Layout, in_buckets: bool = False) -> DataFrame:
        """Read all row versions. A union of co-partitioned inputs preserves their bucketing."""
        if not layout.buckets:
            return self._scan(layout.changes or [layout.base])
        schema = self._file_schema()
        dfs = [
            buckets.read_bucketed(
                self.spark, layout.base, schema, self.keys, layout.buckets
            )
        ]
        if layout.spans:
            deltas = self._scan(layout.changes)
            dfs.append(
                deltas.repartition(layout.buckets, *self.keys) if in_buckets else deltas
            )
        return reduce(DataFrame.union, dfs)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._file_schema())
        with files.limit_listing_parallelism(self.spark):
            return reader.parquet(*map(files.literal_glob, paths))

    def _sizes(self, layout: _Layout) -> tuple[int, int]:
        """Return the base size and the total delta size, in bytes."""
        base, *deltas = (
            files.total_bytes(self.spark, p) for p in (layout.base, *layout.changes)
        )
        return base, sum(deltas)

    def _layout(self) -> _Layout:
        if not (generations := self._generations()):
            raise FileNotFoundError(f"no table has been set up at {self.location}")
        folder = f"{self.location}/{generations[-1]}"
        return _parse_layout(folder, files.list_child_names(self.spark, folder))

    def _generations(self) -> list[str]:
        names = files.list_child_names(self.spark, self.location)
        if not all(name.isdigit() for name in names):
            raise ValueError(
                f"{self.location} holds something other than a keyed table"
            )
        return names
