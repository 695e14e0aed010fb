"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lpad,
    month,
    regexp_extract,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + month(date_col)


def is_year_out_of_range(date_col: Column) -> Column:
    """Return whether a date is outside years 1 to 9999. Supports Parquet predicate pushdown."""
    return (date_col < expr("DATE '0001-01-01'")) | (
        date_col > expr("DATE '9999-12-31'")
    )


def format_year(date_col: Column) -> Column:
    """Format the year as an ISO string: four digits, or signed expanded form outside 0 to 9999."""
    year = F.year(date_col)
    return when(year.between(0, 9999), lpad(year.cast("string"), 4, "0")).otherwise(
        regexp_extract(date_col.cast("string"), r"[+-]\d+", 0)
    )


def format_month(date_col: Column) -> Column:
    """Format the month as a zero-padded two-digit string."""
    return lpad(month(date_col).cast("string"), 2, "0")
