"""An incrementally updated inverted index over all nine text fields.

Each write batch adds a segment with its documents' postings, sorted by term. A keyed table maps
each document to the segment with its current version; postings in other segments are ignored.
The segment is written before that table is updated, so each batch takes effect atomically.

The base segment, written when the index is built, is bucketed by document. Reads repartition the
version table and later segments to match, which avoids shuffling most of the postings.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from tocsin.frames import create_empty_df
from tocsin.operators.serving import get_latest_requests
from tocsin.operators.text_index import field_postings, estimate_index_partitions
from tocsin.schemas import struct_of
from tocsin.scratch import cached
from tocsin.session import INDEX_PART_BYTES, get_limit
from tocsin.sources import buckets, files
from tocsin.sources.keyed_table import KeyedTable

_VERSIONS_SCHEMA = struct_of(eventid=StringType(), segment=StringType())
_SEGMENT_SCHEMA = struct_of(
    eventid=StringType(),
    field=StringType(),
    term=StringType(),
    freq=LongType(),
    positions=ArrayType(IntegerType()),
    segment=StringType(),
)
# Separates the segment id from the bucket count in a base segment's folder name.
_BASE = "-base-"


@dataclass(frozen=True)
class LiveIndex:
    """An index at ``location``, analysed with ``stop_words``. Supports one writer at a time."""

    spark: SparkSession
    location: str
    stop_words: Sequence[str]

    def build(self, documents: DataFrame) -> None:
        """Build the index from scratch. Document ids must be unique."""
        self._versions().reset(self._add_segment(documents, as_base=True))

    def apply(self, requests: DataFrame) -> None:
        """Apply a batch of full-document writes, keeping the highest ``request_seq`` per id.

        Only the batch's documents are analysed. Batches may be replayed or arrive out of order.
        """
        with cached(get_latest_requests(requests)) as latest:
            self._versions().upsert(
                self._add_segment(latest), col("request_seq"), "requests"
            )

    def postings(self) -> DataFrame:
        """Return the current postings: ``field``, ``term``, ``eventid``, ``freq``, ``positions``.

        Filters on ``term`` are pushed down. The result is a snapshot, unaffected by later writes.
        """
        return self._current(files.list_child_names(self.spark, self._segments()))

    def written_postings(self) -> DataFrame:
        """Return only the current postings that were written after the index was built."""
        names = files.list_child_names(self.spark, self._segments())
        return self._current([name for name in names if _BASE not in name])

    def _current(self, names: list[str]) -> DataFrame:
        """Return the current postings in the named segments, partitioned by document."""
        versions = self._versions().read().toDF("id", "current")
        base, n_partitions = self._layout()
        dfs = [
            self._scan([n for n in names if n != base]).repartition(
                n_partitions, "eventid"
            )
        ]
        if base in names:
            path = f"{self._segments()}/{base}"
            dfs.append(
                buckets.read_bucketed(
                    self.spark, path, _SEGMENT_SCHEMA, ["eventid"], n_partitions
                )
            )
        # A union preserves bucketing only if the bucket column is not qualified by a table name.
        postings = reduce(
            DataFrame.union, [df.withColumnRenamed("eventid", "key") for df in dfs]
        )
        current_versions = (
            versions.repartition(n_partitions, "id").distinct().hint("shuffle_hash")
        )
        # Segment ids have a fixed length, so startswith tests equality. Using == would add a join
        # key and force a shuffle.
        is_current = (col("key") == col("id")) & col("segment").startswith(
            col("current")
        )
        live = postings.join(current_versions, is_current).drop(
            "segment", *versions.columns
        )
        return live.withColumnRenamed("key", "eventid")

    def _layout(self) -> tuple[str | None, int]:
        """Return the base segment whose bucketing is reusable, if any, and the partition count."""
        folder = self._segments()
        names = [
            name for name in files.list_child_names(self.spark, folder) if _BASE in name
        ]
        bucket_counts = {name: int(name.partition(_BASE)[2]) for name in names}
        # Stored postings are smaller than their source text, so the base has enough buckets until
        # the index outgrows it.
        total_bytes = files.total_bytes(self.spark, folder)
        required_partitions = math.ceil(
            total_bytes / get_limit(self.spark, INDEX_PART_BYTES)
        )
        base = max(bucket_counts, key=bucket_counts.get, default=None)
        if base and required_partitions <= 2 * bucket_counts[base]:
            return base, bucket_counts[base]
        return None, max(
            required_partitions, self.spark.sparkContext.defaultParallelism
        )

    def _segments(self) -> str:
        return f"{self.location}/segments"

    def _versions(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.location}/versions", _VERSIONS_SCHEMA, ["eventid"]
        )

    def _scan(self, names: list[str]) -> DataFrame:
        if not names:
            return create_empty_df(self.spark, _SEGMENT_SCHEMA)
        paths = [files.literal_glob(f"{self._segments()}/{name}") for name in names]
        with files.limit_listing_parallelism(self.spark):
            return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(*paths)

    def _add_segment(self, documents: DataFrame, as_base: bool = False) -> DataFrame:
        """Write the documents' postings, and return the documents with a ``segment`` column."""
        segment_id = uuid.uuid4().hex
        path = f"{self._segments()}/{segment_id}"
        n_partitions = buckets.clamp_bucket_count(estimate_index_partitions(documents))
        postings = field_postings(documents, self.stop_words, n_partitions).withColumn(
            "segment", lit(segment_id)
        )
        if as_base:
            with files.appearing_whole(
                self.spark, f"{path}{_BASE}{n_partitions}"
            ) as staging:
                buckets.write_prepartitioned(
                    postings, staging, ["eventid"], n_partitions
                )
        else:
            files.write_atomically(postings, path)
        return documents.withColumn("segment", lit(segment_id))
