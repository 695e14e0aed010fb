"""Lenient casts for raw strings. Unparseable values become null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Validate the format before casting, because the cast incurs an exception for each malformed value.
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_FRACTIONAL_PATTERN = r"\A\s*+([+-]?)(\d*+)\.\d*+\s*+\z"
_DOUBLE_PATTERN = r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?[df]?|nan|inf|infinity)\s*+\z"


def to_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse a signed integer, truncating any fraction: "-2.9" becomes -2 and ".5" becomes 0."""
    integer_part = regexp_replace(text, _FRACTIONAL_PATTERN, r"$1\0$2")
    return (
        when(text.rlike(_INTEGER_PATTERN), text)
        .when(text.rlike(_FRACTIONAL_PATTERN), integer_part)
        .try_cast(dtype)
    )


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation (with an optional d or f suffix), NaN or infinity."""
    return when(text.rlike(_DOUBLE_PATTERN), text).try_cast("double")


def clean_date_string(text: Column) -> Column:
    """Keep only digits and hyphens, which strips the trailing semicolons found on most lines."""
    return regexp_replace(text, "[^0-9-]+", "")


def to_clean_date(text: Column) -> Column:
    """Clean a string and parse it as year[-month[-day]]; a missing month or day defaults to 1.

    Other date formats are parsed incorrectly: "1/10/2025" becomes January 1 of the year 1102025.
    """
    return clean_date_string(text).try_cast("date")


def lenient_cast(text: Column, dtype: str) -> Column:
    """Cast a string to `dtype`: "date", "double" or one of the integer types."""
    if dtype == "date":
        return to_clean_date(text)
    if dtype == "double":
        return to_double(text)
    return to_integer(text, dtype)
