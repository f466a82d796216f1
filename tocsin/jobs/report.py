"""Job that builds the store's exploration report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tocsin.frames import create_empty_df
from tocsin.operators.exploration import REPORT_SCHEMA, exploration_report
from tocsin.sources.store import scan_incidents

log = logging.getLogger(__name__)


def build_store_report(spark: SparkSession, location: str) -> DataFrame:
    """Build the exploration report for the store at ``location``.

    If the store is empty, log a warning and return an empty report.
    """
    documents_df = scan_incidents(spark, location)
    if documents_df.isEmpty():
        log.warning("the store at %s is empty: there is nothing to report", location)
        return create_empty_df(spark, REPORT_SCHEMA)
    return exploration_report(documents_df)
