"""Casualty totals and severity levels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit

from tocsin.functions.coercion import or_zero

# Severity levels in ascending order, and the inclusive casualty limits for Medium and High.
SEVERITY_LEVELS = ("Low", "Medium", "High", "Critical")
MEDIUM_MAX_CASUALTIES = 10
HIGH_MAX_CASUALTIES = 50


def casualties() -> Column:
    """Return killed plus wounded for streaming jobs, or null if either count is null."""
    return col("nkill").cast("bigint") + col("nwound")


def report_casualties() -> Column:
    """Return killed plus wounded for reports, treating null counts as 0."""
    return or_zero("nkill").cast("bigint") + or_zero("nwound")


def severity_rank(total: Column) -> Column:
    """Map a casualty total to an index into ``SEVERITY_LEVELS``.

    A null total gets the highest level so that it isn't overlooked.
    """
    checks = (total != 0, total > MEDIUM_MAX_CASUALTIES, total > HIGH_MAX_CASUALTIES)
    return coalesce(sum(check.cast("int") for check in checks), lit(len(checks)))


def severity_name(rank: Column) -> Column:
    return get(lit(list(SEVERITY_LEVELS)), rank)


def severity_level(total: Column) -> Column:
    """Return Low for 0, Medium up to 10, High up to 50, and Critical above that or for null."""
    return severity_name(severity_rank(total))
