"""Bronze data quality checks: column profiling, cast losses and date recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.casts import lenient_cast, clean_date_string
from tillhouse.functions.dates import is_year_out_of_range
from tillhouse.functions.money import is_finite, sum_or_zero
from tillhouse.schemas import BUSINESS_TYPES

_SOURCE_COLUMN = "sys_imported_from"
_STANDARD_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d;*+\z"
_PLAUSIBLE_YEARS = (1900, 2099)


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each file and column: null, distinct and padded counts, max length and top value."""
    value, count = col("value"), col("count")
    frequency_sort_key = when(
        value.isNotNull(), struct((-count).alias("rarity"), value)
    )
    return (
        bronze.unpivot(_SOURCE_COLUMN, list(BUSINESS_TYPES), "column_name", "value")
        .groupBy(_SOURCE_COLUMN, "column_name", "value")
        .count()
        .groupBy(_SOURCE_COLUMN, "column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            sum_or_zero(when(value.isNull(), count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            sum_or_zero(when(value.rlike(r"\A[ \t]|[ \t]\z"), count)).alias("n_padded"),
            F.max(length(value)).alias("max_length"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
            zeroifnull(F.max(when(value.isNotNull(), count))).alias("top_count"),
        )
    )


def _is_distorted(raw_value: Column, typed_value: Column, dtype: str) -> Column:
    if dtype == "double":
        return ~is_finite(typed_value)
    if dtype == "date":
        return is_year_out_of_range(typed_value) | ~clean_date_string(raw_value).rlike(
            r"\d-\d++-"
        )
    return raw_value.contains(".") & raw_value.rlike(r"\.0*+[1-9]")


def profile_cast_losses(bronze: DataFrame) -> DataFrame:
    """Count values per file and column by cast outcome: missing, lost, distorted or good.

    A lost value casts to null. A distorted value casts but is unreliable: a truncated fraction, a
    non-finite price, or a date with no day or an out-of-range year.
    """
    outcomes = ("n_missing", "n_lost", "n_distorted", "n_good")
    typed = bronze.withColumns(
        {
            f"typed_{name}": lenient_cast(col(name), dtype)
            for name, dtype in BUSINESS_TYPES.items()
        }
    )

    def classify_cast(name: str, dtype: str) -> Column:
        raw_value = col(name)
        typed_value = col(f"typed_{name}")
        return (
            when(raw_value.isNull(), "n_missing")
            .when(typed_value.isNull(), "n_lost")
            .when(_is_distorted(raw_value, typed_value, dtype), "n_distorted")
            .otherwise("n_good")
            .alias(name)
        )

    return (
        typed.groupBy(
            _SOURCE_COLUMN, *(classify_cast(*field) for field in BUSINESS_TYPES.items())
        )
        .count()
        .unpivot([_SOURCE_COLUMN, "count"], list(BUSINESS_TYPES), "column_name", "fate")
        .groupBy(_SOURCE_COLUMN, "column_name")
        .agg(
            *(
                sum_or_zero(when(col("fate") == name, col("count"))).alias(name)
                for name in outcomes
            )
        )
    )


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from digit strings; return null if it is invalid or its year is implausible."""
    date_string = concat(year, lit("-"), month, lit("-"), day)
    date = when(date_string.rlike(r"\A\d{4}-\d\d?-\d\d?\z"), date_string).try_cast(
        "date"
    )
    return when(F.year(date).between(*_PLAUSIBLE_YEARS), date)


def recover_dates(bronze: DataFrame) -> DataFrame:
    """Report non-standard date strings per file and recover those that are unambiguous.

    The first three digit groups are parsed as year-month-day, day-month-year and
    month-day-year.
    """
    first, second, third = (get("digits", position) for position in range(3))
    candidate_dates = array(
        _calendar_date(first, second, third),
        _calendar_date(third, second, first),
        _calendar_date(third, first, second),
    )
    n_dates = size("dates")
    status = when(n_dates == 1, "recovered").when(n_dates == 2, "ambiguous")
    return (
        bronze.filter(~col("order_date").rlike(_STANDARD_DATE_PATTERN))
        .groupBy(_SOURCE_COLUMN, col("order_date").alias("raw_date"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("digits", regexp_extract_all("raw_date", lit(r"\d+"), 0))
        .withColumn("dates", array_distinct(array_compact(candidate_dates)))
        .select(
            _SOURCE_COLUMN,
            "raw_date",
            "n_rows",
            status.otherwise("unreadable").alias("verdict"),
            when(n_dates == 1, get("dates", 0)).alias("recovered_date"),
        )
    )
