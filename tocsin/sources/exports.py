"""Read and unpack CSV exports in a folder tree, each with its own header."""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_decode

from tocsin.schemas import RAW_FIELDS
from tocsin.scratch import create_scratch_folder
from tocsin.sources import files
from tocsin.sources.csv_records import read_records
from tocsin.sources.listing import list_files

EXPORT_NAME = "incidents.csv"


@dataclass(frozen=True)
class ExportFolder:
    """All files named ``file_name`` at any depth under ``root``, regardless of folder names.

    ``escaped`` indicates that the paths under ``root`` are percent-encoded.
    """

    spark: SparkSession
    root: str
    file_name: str = EXPORT_NAME
    escaped: bool = False

    def listing(self) -> DataFrame:
        """List the current export files, one row per file, without opening them."""
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no folder of exports at {self.root}")
        return list_files(
            self.spark, files.qualify_path(self.spark, self.root), self.file_name
        )

    def read(
        self, fields: Sequence[str] = RAW_FIELDS, listing_df: DataFrame | None = None
    ) -> DataFrame:
        """Read all exports, or only those in ``listing_df``, with ``fields`` as strings.

        ``file_path`` is relative to the root, and ``position`` increases within a file. An empty
        or missing field is null. ``defect`` marks a placeholder row for an unreadable header or
        record; other exports are unaffected.
        """
        listing_df = self.listing() if listing_df is None else listing_df
        records_df = read_records(
            listing_df, files.qualify_path(self.spark, self.root), fields
        )
        file_path = url_decode("relative") if self.escaped else col("relative")
        return records_df.select(
            file_path.alias("file_path"), "position", "defect", *fields
        )


def read_incident_csv(
    spark: SparkSession, root: str, file_name: str = EXPORT_NAME
) -> DataFrame:
    """Read all exports under ``root``, with every field as a string."""
    return ExportFolder(spark, root, file_name).read()


def new_export_folder(spark: SparkSession) -> ExportFolder:
    """Create an empty scratch folder as a destination for ``unpack_archive``."""
    return ExportFolder(spark, create_scratch_folder(spark, "exports"), escaped=True)


def unpack_archive(archive_df: DataFrame, folder: ExportFolder) -> ExportFolder:
    """Write each (``file_path``, ``content``) row as a file, in parallel.

    Paths are percent-encoded to prevent path traversal. Each file is written to a staging path
    and renamed once complete.
    """
    if not folder.escaped:
        raise ValueError(
            "an archive can only be unpacked into a folder with escaped names"
        )
    file_system, root = files.resolve_arrow_path(
        files.qualify_path(folder.spark, folder.root)
    )

    def write_file(file_path: str, content: bytes) -> None:
        relative_path = re.sub(r"(?<![^/])\.(?=\.?(/|$))", "%2E", quote(file_path))
        parent_dir = f"{root}/{relative_path}".rpartition("/")[0]
        staging_path = f"{parent_dir}/_writing-{uuid.uuid4().hex}"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(staging_path) as stream:
            stream.write(content)
        file_system.move(staging_path, f"{root}/{relative_path}")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                write_file(file_path.as_py(), content.as_buffer())
            yield batch.select(["file_path"])

    archive_df.select("file_path", "content").mapInArrow(
        write_files, "file_path string"
    ).count()
    return folder
