"""Schemas of the sales tables, from the six source fields to the fact table."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY_COLUMNS = ("order_id", "customer_id", "product_id")
LINEAGE_COLUMNS = ("sys_imported_at", "sys_imported_from")
PARTITION_COLUMNS = ("sale_year", "sale_month")

# Columns required in every landing file, and their target types.
BUSINESS_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "price": "double",
    "order_date": "date",
}

# Columns that distinguish one sale from another, in the order used for the row hash.
SALE_COLUMNS = (*KEY_COLUMNS, "quantity", "price", "total_price", "order_date")

# Columns overwritten when an upsert matches an existing key.
UPDATABLE_COLUMNS = ("quantity", "price", "total_price", "order_date", "sys_hash")

_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (
        DateType(),
        DoubleType(),
        IntegerType(),
        LongType(),
        StringType(),
        TimestampType(),
    )
}


def columns(*fields: StructField, **types: str) -> StructType:
    """Build a schema from existing fields plus new ones. Unlike DDL parsing, needs no session."""
    return StructType(
        [*fields, *(StructField(name, _TYPES[dtype]) for name, dtype in types.items())]
    )


# One row per daily job run. The file name derives from `interval_end` unless `file_param` is set.
RUNS = columns(
    run_id="bigint",
    interval_end="timestamp",
    file_param="string",
    started_at="timestamp",
)

# Landing CSV files as tables: one header row per file, and data lines ordered by `line_id`.
LANDING_FILES = columns(
    file_name="string", header_text="string", arrived_at="timestamp"
)
LANDING_LINES = columns(line_id="bigint", file_name="string", line_text="string")

# Bronze schema for a file with only the standard fields; other files keep their own columns.
BRONZE = columns(
    **dict.fromkeys(BUSINESS_TYPES, "string"),
    sys_imported_at="timestamp",
    sys_imported_from="string",
)

SILVER = columns(
    order_id="bigint",
    customer_id="bigint",
    product_id="bigint",
    quantity="int",
    price="double",
    total_price="double",
    order_date="date",
    sys_hash="string",
    sys_imported_at="timestamp",
    sys_imported_from="string",
)

FACT = columns(
    *SILVER, sale_year="string", sale_month="string", sys_updated_at="timestamp"
)

CUSTOMER_SUMMARY = columns(
    customer_id="bigint",
    total_orders="bigint",
    avg_price="double",
    total_quantity="bigint",
    revenue="double",
    avg_items_per_order="double",
    avg_price_per_order="double",
    avg_price_per_product="double",
)

PRODUCT_SUMMARY = columns(
    product_id="bigint",
    total_orders="bigint",
    total_customers="bigint",
    total_quantity="bigint",
    avg_quantity="double",
    avg_price="double",
    avg_price_per_order="double",
    total_revenue="double",
    avg_revenue_per_order="double",
    avg_revenue_per_unit="double",
)
