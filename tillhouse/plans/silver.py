"""Silver: typed sales lines with a line total and a fingerprint."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count, when, year

from tillhouse.errors import ReconciliationError
from tillhouse.functions.casts import lenient_cast
from tillhouse.functions.dates import is_year_out_of_range
from tillhouse.functions.fingerprints import sale_fingerprint
from tillhouse.functions.money import is_finite, line_total
from tillhouse.operators.columns import conform_to_schema, text_or_null
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import BUSINESS_TYPES, LINEAGE_COLUMNS, SALE_COLUMNS
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import BeforeSwap, Table


def to_silver(bronze: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Cast bronze rows to the silver schema. Unparseable values become null; no row is dropped."""
    return (
        conform_to_schema(bronze, BUSINESS_TYPES, keep)
        .withColumn("total_price", line_total(col("quantity"), col("price")))
        .select(*SALE_COLUMNS, sale_fingerprint().alias("sys_hash"), *keep)
    )


def load_silver(
    lake: Lake, bronze: DataFrame | None = None, before_swap: BeforeSwap = None
) -> int:
    """Overwrite silver with typed rows from `bronze`, which defaults to the lake's bronze table.

    Returns the number of rows dated outside the years 1 to 9999, a sign of misparsed dates.
    """
    typed = to_silver(lake.bronze.read() if bronze is None else bronze)
    observation = Observation()
    out_of_range_count = count(when(is_year_out_of_range(col("order_date")), 1)).alias(
        "misdated"
    )
    lake.silver.overwrite(
        typed.observe(observation, out_of_range_count), before_swap=before_swap
    )
    if not lake.silver.is_registered():
        lake.silver.register()
    return observation.get["misdated"]


def bad_columns(bronze: DataFrame) -> Column:
    """List a row's missing, unparseable or out-of-range columns, comma-separated; empty if none."""

    def is_valid(name: str, dtype: str) -> Column:
        value = lenient_cast(text_or_null(bronze, name), dtype)
        if dtype == "double":
            return is_finite(value)
        if dtype == "date":
            return year(value).between(1, 9999)
        return value.isNotNull()

    invalid_names = (
        when(is_valid(*field), None).otherwise(field[0])
        for field in BUSINESS_TYPES.items()
    )
    return concat_ws(",", *invalid_names)


def quarantine_table(lake: Lake) -> Table:
    """Return the table of raw rows rejected by the latest strict load, with their `bad_columns`."""
    return lake.table("silver", "tb_sales_quarantine")


def load_silver_strictly(
    lake: Lake, bronze: DataFrame | None = None
) -> tuple[int, int]:
    """Load valid rows and quarantine the rest; return the loaded and quarantined row counts."""
    bronze = lake.bronze.read() if bronze is None else bronze
    quarantine = quarantine_table(lake)
    validated = bronze.withColumn("bad_columns", bad_columns(bronze))
    valid_count, invalid_count, input_count = run_concurrently(
        lake.spark,
        [
            lambda: lake.silver.overwrite(
                to_silver(validated.filter("bad_columns = ''"))
            ),
            lambda: quarantine.overwrite(
                validated.filter("bad_columns != ''"), replace_schema=True
            ),
            bronze.count,
        ],
    )
    if valid_count + invalid_count != input_count:
        raise ReconciliationError(
            f"{valid_count} + {invalid_count} rows were stored, of {input_count}."
        )
    return valid_count, invalid_count
