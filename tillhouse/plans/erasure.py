"""Erase long-inactive customers' IDs from the gold layer while retaining their sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_date, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.fingerprints import sale_fingerprint
from tillhouse.operators.joins import (
    all_not_null,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from tillhouse.plans.facts import ERASURE_METADATA
from tillhouse.plans.maintenance import duplicates_table
from tillhouse.plans.summaries import store_customer_summary, store_product_summary
from tillhouse.runtime import checkpoint_with_metrics
from tillhouse.schemas import FACT
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import FILE_NUMBER, Table

MAX_IDLE_DAYS = 365

_CUSTOMER_KEY = ["customer_id"]


def erase_inactive_customers(
    lake: Lake, max_idle_days: int = MAX_IDLE_DAYS
) -> list[str]:
    """Erase customers whose last activity was more than `max_idle_days` before the latest load.

    A row's activity date is its order date, falling back to its UTC load date. Product returns
    count as activity. In the fact table and its duplicates archive, the customer ID is set to null
    and the row hash is recomputed, since the ID could be inferred from the old hash. Both summaries
    are then rebuilt. Rerunning completes an interrupted run and is otherwise a no-op.

    Returns the folders holding these tables' superseded files, which still contain the IDs until
    the lake's owner deletes them. Other layers, the star schema, the change feed and the undo log
    are not covered.
    """
    load_date = utc_day("sys_imported_at")
    last_date_aggs = (
        F.max(unix_date(coalesce("order_date", load_date))).alias("last_active"),
        F.max(unix_date(load_date)).alias("last_loaded"),
    )
    customers, metrics = checkpoint_with_metrics(
        lake.facts.read().groupBy(_CUSTOMER_KEY).agg(*last_date_aggs),
        today=F.max("last_loaded"),
    )
    is_inactive = col("last_active") < (metrics["today"] or 0) - max_idle_days
    inactive = checkpoint_and_broadcast_if_small(
        customers.filter(is_inactive).selectExpr(*_CUSTOMER_KEY, "true AS is_erased")
    )

    # To stay resumable, each step derives its remaining work from a table only later steps modify.
    sales_tables = [
        table for table in (duplicates_table(lake), lake.facts) if table.folder.exists()
    ]
    n_rewritten = sum(_erase_rows(table, inactive) for table in sales_tables)
    if n_rewritten or _is_summary_stale(
        lake.customer_summary, customers.filter(~is_inactive)
    ):
        store_product_summary(lake, lake.facts.read())
        store_customer_summary(lake, lake.facts.read())

    tables = (*sales_tables, lake.customer_summary, lake.product_summary)
    return [folder for table in tables if (folder := table.swaps.earlier_files())]


def _erase_rows(table: Table, inactive: DataFrame) -> int:
    """Rewrite the files containing inactive customers in one swap and return the file count."""
    matched = lookup(
        table.scan().select(*_CUSTOMER_KEY, FILE_NUMBER),
        inactive,
        _CUSTOMER_KEY,
        "semi",
    )
    file_numbers = [
        number for (number,) in matched.select(FILE_NUMBER).distinct().collect()
    ]
    if affected_files := table.files_numbered(file_numbers):
        is_retained = col("is_erased").isNull()
        rows = (
            lookup(
                table.scan(affected_files).select(FACT.names), inactive, _CUSTOMER_KEY
            )
            .withColumn("customer_id", when(is_retained, col("customer_id")))
            .withColumn(
                "sys_hash",
                when(is_retained, col("sys_hash")).otherwise(sale_fingerprint()),
            )
        )
        table.swap_in(table.stage(rows), affected_files, note=ERASURE_METADATA)
    return len(affected_files)


def _is_summary_stale(summary: Table, customers: DataFrame) -> bool:
    """Return whether the summary is missing or contains a customer ID not in `customers`."""
    if not summary.folder.exists():
        return True
    summary_customers = summary.read().filter(all_not_null(*_CUSTOMER_KEY))
    return not summary_customers.join(customers, _CUSTOMER_KEY, "anti").isEmpty()
