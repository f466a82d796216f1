"""Expose a data folder's archived exports and topic messages as job sources."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx

from tocsin.sources.exports import ExportFolder, new_export_folder, unpack_archive
from tocsin.sources.tables import load_table, table_path
from tocsin.sources.topic import FolderTopic

# Fixed timestamp for messages published from an archive, so that reruns are deterministic.
REPLAY_CLOCK = datetime(2024, 4, 1, tzinfo=UTC)

# Broker timestamps for when a late subscriber joins and when the archive's first day ends.
SUBSCRIBED_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)
END_OF_FIRST_DAY = datetime(2024, 3, 2, tzinfo=UTC)


def archived_exports(spark: SparkSession, data_dir: str) -> ExportFolder:
    """Unpack the ``csv_files`` table into a scratch export folder."""
    return unpack_archive(
        load_table(spark, data_dir, "csv_files"), new_export_folder(spark)
    )


def archived_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic that reads the ``topic_messages`` table in place."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def split_into_batches(
    df: DataFrame, order_col: Column, *quantiles: float
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches at approximate ``quantiles`` of ``order_col``.

    ``order_col`` must not contain nulls.
    """
    boundaries = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    lower_filters = [lit(True), *[order_col > boundary for boundary in boundaries]]
    upper_filters = [*[order_col <= boundary for boundary in boundaries], lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
