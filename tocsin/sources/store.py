"""The incident store: one typed, current document per ``eventid``."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.schemas import DOCUMENT_SCHEMA
from tocsin.sources import files
from tocsin.sources.keyed_table import KeyedTable


def open_incident_store(spark: SparkSession, location: str) -> KeyedTable:
    """Return a handle to the store at ``location``, which need not exist yet."""
    return KeyedTable(spark, location, DOCUMENT_SCHEMA, keys=("eventid",))


def scan_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents from the live store or plain Parquet snapshot at ``location``."""
    if all(name.isdigit() for name in files.list_child_names(spark, location)):
        return open_incident_store(spark, location).read()
    return spark.read.parquet(location)
