"""Line totals and monetary sums that are independent of row order.

A sum is a `CENTS_TYPE` struct. `exact` holds whole cents as a decimal. High-order digits (1e22 and
above), which could overflow it, are stored separately in the double `vast`. `value` combines both
in major currency units and is the first field, so the structs can be sorted and compared directly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

CENTS_TYPE = "struct<value: double, exact: decimal(38,0), vast: double>"

_DECIMAL_TYPE = "decimal(38,0)"
_MAX_LONG_CENTS_AMOUNT = 9e16
_MAX_DECIMAL_VALUE = 1e36


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(number) < float("inf")


def is_valid_price(price: Column) -> Column:
    """Return whether a price is positive and finite."""
    return (price > 0) & (price < float("inf"))


def line_total(quantity: Column, price: Column) -> Column:
    """Return quantity times price, rounded half away from zero to two decimal places."""
    return F.round(quantity * price, 2)


def sum_cents(amount: Column) -> Column:
    """Sum amounts after rounding each to whole cents. Null, NaN and infinity count as 0.

    Digit groups are summed as longs, which is several times faster than summing a wide decimal.
    This is exact for amounts that fit in a decimal; those of 1e36 or more are summed as doubles.
    """
    nearest_cents = rint(amount * 100)
    rounded_cents = when(
        nearest_cents / 100 == amount, nearest_cents.cast("bigint")
    ).otherwise((amount.cast("decimal(20,2)") * 100).cast("bigint"))
    magnitude = F.abs(amount)
    fits_long = magnitude < _MAX_LONG_CENTS_AMOUNT
    fits_decimal = magnitude < _MAX_DECIMAL_VALUE

    def drop_low_digits(number: Column, n_digits: int) -> Column:
        return call_function("div", number, expr(f"1{'0' * n_digits}"))

    def extract_digits(low: int, high: int) -> Column:
        return drop_low_digits(
            amount.cast(_DECIMAL_TYPE) % expr(f"1{'0' * high}BD"), low
        )

    def sum_digit_group(long_digits: Column | None, decimal_digits: Column) -> Column:
        return sum_or_zero(
            when(fits_long, long_digits).when(fits_decimal, decimal_digits)
        ).cast(_DECIMAL_TYPE)

    exact = (
        sum_digit_group(rounded_cents % 10**6, extract_digits(0, 4) * 100)
        + sum_digit_group(drop_low_digits(rounded_cents, 6), extract_digits(4, 13))
        * 10**6
        + sum_digit_group(None, extract_digits(13, 22)) * 10**15
    )
    upper_digits = (
        sum_digit_group(None, extract_digits(22, 29))
        + sum_digit_group(None, extract_digits(29, 37)) * 10**7
    )
    out_of_range_sum = sum_or_zero(when(~fits_decimal & is_finite(amount), amount))
    return make_cents_struct(
        exact, upper_digits.cast("double") * 1e22 + out_of_range_sum
    )


def make_cents_struct(exact: Column, overflow: Column) -> Column:
    """Build a `CENTS_TYPE` struct from exact cents and an overflow amount, stored as `vast`."""
    value = (exact.cast("double") / 100 + overflow).alias("value")
    return struct(
        value, exact.cast(_DECIMAL_TYPE).alias("exact"), overflow.alias("vast")
    )


def sum_cents_structs(cents: Column, window: WindowSpec | None = None) -> Column:
    """Sum `CENTS_TYPE` structs as an aggregate, or over `window` if given. An empty sum is 0."""
    field_sums = (F.sum(cents[field]) for field in ("exact", "vast"))
    return make_cents_struct(
        *(zeroifnull(total.over(window) if window else total) for total in field_sums)
    )


def subtract_cents(cents: Column, other: Column) -> Column:
    return make_cents_struct(
        cents["exact"] - other["exact"], cents["vast"] - other["vast"]
    )


def multiply_cents(cents: Column, factor: Column | int) -> Column:
    """Multiply a `CENTS_TYPE` struct by an integer, using a double if a decimal could overflow."""
    fits_decimal = F.abs(cents["exact"].cast("double") * factor) < _MAX_DECIMAL_VALUE
    exact = when(fits_decimal, cents["exact"]).otherwise(0)
    overflow = when(fits_decimal, cents["vast"]).otherwise(cents["value"])
    return make_cents_struct(exact * factor, overflow * factor)


def from_cents(cents: Column) -> Column:
    """Return a `CENTS_TYPE` struct's value as a double in major currency units."""
    return cents["value"]


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 when the input is empty or all null."""
    return coalesce(F.sum(number), lit(0))
