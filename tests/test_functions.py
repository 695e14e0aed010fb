import hashlib
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql.functions import col, trim

from tests.support import collect_rows, settings, table
from tillhouse.functions.casts import lenient_cast
from tillhouse.functions.csv_text import split_fields
from tillhouse.functions.dates import format_month, utc_day, format_year
from tillhouse.functions.money import from_cents, line_total, sum_cents
from tillhouse.plans.silver import to_silver
from tillhouse.schemas import BUSINESS_TYPES

HYPOTHESIS_SETTINGS = hypothesis.settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)

# Deliberately malformed synthetic inputs, mapped to their expected cast results.
CAST_CASES = {
    "int": {
        **dict.fromkeys(["7", "+7", " 7 ", "\t7", "007", "7.9", "7."], "7"),
        **{"-2.9": "-2", ".5": "0", ".": "0"},
        **dict.fromkeys(["abc", "", "1e3", "0x1F", "2.9x", "3000000000", "７", None]),
    },
    "bigint": {"3000000000": "3000000000", "9223372036854775808": None},
    "double": {
        **{
            "00.0": "0.0",
            "1e3": "1000.0",
            "1.5d": "1.5",
            "nan": "NaN",
            " inf": "Infinity",
        },
        **dict.fromkeys(["$5", "1,5", "", "."]),
    },
    "date": {
        **dict.fromkeys(
            ["2023-03-09;;;;;;;", "2023-3-9", "on 2023-03-09"], "2023-03-09"
        ),
        **{"2023-03": "2023-03-01", "2023": "2023-01-01"},
        **{"23/03/09": "+230309-01-01", "3/19/2023": "+3192023-01-01"},
        **dict.fromkeys(
            ["2023/03/09", "09-03-2023", "2023-02-30", "2023-03-09 10:15:00"]
        ),
    },
}


def create_text_df(spark, values):
    return table(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("dtype", CAST_CASES)
def test_lenient_casts(spark, dtype, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_col = lenient_cast(col("text"), dtype).cast("string")
        assert (
            dict(
                collect_rows(create_text_df(spark, CAST_CASES[dtype]), "text", cast_col)
            )
            == CAST_CASES[dtype]
        )


@HYPOTHESIS_SETTINGS
@hypothesis.given(
    strategies.lists(strategies.text("0019.+-ed \t", max_size=7), min_size=300)
)
def test_numeric_casts_match_spark_non_ansi_casts(spark, values):
    dtypes = ("int", "bigint", "double")
    actual = collect_rows(
        create_text_df(spark, values),
        *(lenient_cast(col("text"), dtype).alias(dtype) for dtype in dtypes),
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        expected = collect_rows(
            create_text_df(spark, values),
            *(trim("text").cast(dtype).alias(dtype) for dtype in dtypes),
        )
    assert actual == expected


def test_line_totals_round_half_away_from_zero(spark):
    lines_df = table(
        spark, "q int, p double", [(1, 1.005), (-1, 0.125), (-2, 0.0), (None, 4.5)]
    )
    totals = collect_rows(lines_df, line_total(col("q"), col("p")).cast("string"))
    assert totals == [("1.01",), ("-0.13",), ("0.0",), (None,)]


@HYPOTHESIS_SETTINGS
@hypothesis.given(
    strategies.lists(strategies.integers(-(10**15), 10**15), min_size=100)
)
def test_cents_are_summed_exactly(spark, thousandths):
    amounts = [value / 1000 for value in thousandths] + [1.005, -0.125, 8e16, 8e16]
    expected = sum((Decimal(repr(x)) * 100).quantize(1, ROUND_HALF_UP) for x in amounts)
    edge_cases = [None, float("nan"), float("inf"), -float("inf"), 1e18, -1e18]
    amounts_df = table(
        spark, "amount double", [(value,) for value in amounts + edge_cases]
    )
    assert collect_rows(amounts_df, sum_cents(col("amount"))["exact"]) == [(expected,)]


def test_large_amounts_are_summed_exactly_within_decimal_range(spark):
    amounts_by_total = {
        16.0: [1e30, 1e17 + 16, -1e30, -1e17],
        0.01: [1.2345678901234567e35, 0.01, -1.2345678901234567e35],
        -9.876543210987654e25: [9e35, -9.876543210987654e25, -9e35],
        1e40: [1e40, 5.0],
        9e38: [9e35] * 1000,
    }
    amounts_df = table(
        spark,
        "total double, x double",
        [(total, x) for total, amounts in amounts_by_total.items() for x in amounts],
    )
    actual = dict(
        collect_rows(amounts_df.groupBy("total").agg(from_cents(sum_cents(col("x")))))
    )
    assert actual == pytest.approx(
        {total: total for total in amounts_by_total}, rel=1e-15
    )


def test_row_hash_is_computed_from_typed_values(spark):
    equivalent_rows = [
        ("7", "8", "9", "2", "25", "2024-01-10;;;"),
        (" 7", "08", "9.0", "+2", "25.00", "2024-1-10"),
    ]
    bronze_df = table(
        spark, ", ".join(f"{name} string" for name in BUSINESS_TYPES), equivalent_rows
    )
    expected = hashlib.sha256(b"7,8,9,2,25.0,50.0,2024-01-10").hexdigest()
    assert collect_rows(to_silver(bronze_df, keep=()), "sys_hash") == [(expected,)] * 2


def test_utc_day_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = collect_rows(
            table(spark, "at timestamp", zip(timestamps)), utc_day("at")
        )
    assert days == [(date(2025, 1, 1),), (date(1969, 12, 31),)]


def test_partition_values_are_zero_padded(spark):
    date_col = col("text").cast("date")
    dates_df = create_text_df(spark, ["0099-01-05", "12345-12-01", None])
    expected = [("0099", "01"), ("+12345", "12"), (None, None)]
    assert (
        collect_rows(dates_df, format_year(date_col), format_month(date_col))
        == expected
    )


def test_split_fields_keeps_long_quoted_field_intact(spark):
    line = '1,"' + 'a, \\"b\\" ' * 20_000 + '",'
    ((fields,),) = collect_rows(
        create_text_df(spark, [line]), split_fields(col("text"))
    )
    assert fields == ["1", 'a, "b" ' * 20_000, ""]
