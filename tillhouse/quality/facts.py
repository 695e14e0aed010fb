"""Fact table data quality checks: inconsistent derived columns and double-counted sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when

from tillhouse.functions.dates import format_month, format_year
from tillhouse.functions.fingerprints import sale_fingerprint
from tillhouse.functions.money import line_total, sum_or_zero
from tillhouse.operators.joins import (
    all_not_null,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from tillhouse.schemas import KEY_COLUMNS


def is_in_wrong_partition() -> Column:
    """Return a predicate for fact rows whose partition does not match their order date."""
    order_date = col("order_date")
    year_matches = col("sale_year").eqNullSafe(format_year(order_date))
    return ~(year_matches & col("sale_month").eqNullSafe(format_month(order_date)))


def find_integrity_violations(facts: DataFrame) -> DataFrame:
    """Find rows whose line total, fingerprint or partition differs from its recomputed value."""
    expected_total = line_total(col("quantity"), col("price"))
    return facts.select(
        *KEY_COLUMNS,
        "sys_hash",
        (~col("total_price").eqNullSafe(expected_total)).alias("bad_total"),
        (~col("sys_hash").eqNullSafe(sale_fingerprint())).alias("bad_hash"),
        is_in_wrong_partition().alias("misfiled"),
    ).filter("bad_total OR bad_hash OR misfiled")


def find_superseded_keys(facts: DataFrame) -> DataFrame:
    """Find stale rows whose order and product were assigned to another customer by a later load.

    The customer is part of the merge key, so such a correction inserts instead of updating.
    """
    line_keys = ["order_id", "product_id"]
    customer = col("customer_id")
    loaded_at = col("sys_imported_at")
    customer_version = struct(
        loaded_at.alias("corrected_at"), customer.alias("new_customer_id")
    )
    has_conflict = (F.min(customer) != F.max(customer)) | bool_or(customer.isNull())
    order_lines = facts.filter(all_not_null(*line_keys))
    latest_customers = (
        order_lines.groupBy(*line_keys)
        .agg(
            when(
                has_conflict, F.max(when(customer.isNotNull(), customer_version))
            ).alias("latest")
        )
        .filter(col("latest").isNotNull())
        .select(*line_keys, "latest.*")
    )
    return (
        lookup(
            order_lines,
            checkpoint_and_broadcast_if_small(latest_customers),
            line_keys,
            "inner",
        )
        .filter(
            ~customer.eqNullSafe(col("new_customer_id"))
            & (loaded_at < col("corrected_at"))
        )
        .groupBy(
            *line_keys,
            customer.alias("old_customer_id"),
            "new_customer_id",
            "corrected_at",
        )
        .agg(
            count("*").alias("stale_rows"),
            sum_or_zero("quantity").alias("stale_quantity"),
        )
    )
