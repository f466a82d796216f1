"""Spark session creation and configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Library-specific tuning settings. They affect the execution strategy, never the results.
BROADCAST_BYTES = "spark.tocsin.broadcastBytes"
HOT_KEY_ROWS = "spark.tocsin.hotKeyRows"
CSV_BLOCK_BYTES = "spark.tocsin.csvBlockBytes"
INDEX_PART_BYTES = "spark.tocsin.indexPartBytes"
_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 << 20,
    HOT_KEY_ROWS: 100_000,
    CSV_BLOCK_BYTES: 64 << 20,
    INDEX_PART_BYTES: 8 << 20,
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming queries replan every micro-batch. These settings reduce that overhead: no call
    # sites are recorded for Python expressions, and generated code is compiled only once.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(app_name: str = "tocsin") -> SparkSession:
    """Get or create the session for a CLI job. Master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a library tuning setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
