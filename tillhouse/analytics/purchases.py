"""Definitions of a purchase and the as-of date, shared by the customer reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, datediff, lit, unix_date

from tillhouse.functions.dates import utc_day


def get_as_of_date(facts: DataFrame) -> Column:
    """Return the UTC date of the latest load as a constant column.

    Order dates can be unreliable, so they are not used.
    """
    (epoch_day,) = facts.select(unix_date(utc_day(F.max("sys_imported_at")))).first()
    return date_from_unix_date(lit(epoch_day).cast("int"))


def get_customer_purchases(
    facts: DataFrame, as_of_date: Column | None = None
) -> DataFrame:
    """Return purchases by known customers before `as_of_date`, with `age` in days (at least 1)."""
    as_of_date = get_as_of_date(facts) if as_of_date is None else as_of_date
    return (
        facts.filter("customer_id IS NOT NULL AND quantity > 0")
        .filter(col("order_date") < as_of_date)
        .withColumn("age", datediff(as_of_date, "order_date"))
    )
