"""Date expressions over ``iyear``, ``imonth`` and ``iday``, which may be missing or invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    floor,
    get,
    last_day,
    lit,
    make_date,
    when,
)

# Years outside these bounds are placeholders or typos.
MIN_YEAR = 1900
MAX_YEAR = 2100

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def has_year() -> Column:
    return col("iyear").between(MIN_YEAR, MAX_YEAR)


def has_month() -> Column:
    return has_year() & col("imonth").between(1, 12)


def known_year() -> Column:
    return when(has_year(), col("iyear"))


def month_index() -> Column:
    """Return the incident's month as an offset from January of year 0, or null if unknown."""
    return when(has_month(), col("iyear") * 12 + col("imonth") - 1)


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def incident_date() -> Column:
    """Return the incident date, or null if the year, month and day don't form a valid date."""
    first_day = month_start(month_index())
    day = when(col("iday").between(1, dayofmonth(last_day(first_day))), col("iday"))
    return date_add(first_day, day - 1)


def month_name(month: Column) -> Column:
    name = when(month.between(1, 12), get(lit(list(MONTH_NAMES)), month - 1))
    return coalesce(name, lit("Unknown"))
