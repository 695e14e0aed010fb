"""Backfill the fact table from multiple landing files or another system's historical data."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
)

from tillhouse.errors import (
    AmbiguousMatchError,
    InvalidPartitionYearError,
    LoadRejected,
)
from tillhouse.functions.dates import is_year_out_of_range, utc_day
from tillhouse.operators.joins import fits_in_broadcast, lookup
from tillhouse.operators.upsert import BATCH
from tillhouse.plans.bronze import business_fields
from tillhouse.plans.daily import run_daily
from tillhouse.plans.facts import LAST_LOAD_WINS, to_facts
from tillhouse.plans.silver import to_silver
from tillhouse.runtime import literal_rows, materialize_as_parquet
from tillhouse.schemas import BUSINESS_TYPES, SALE_COLUMNS
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import FILE_NAME, LINEAGE_PREFIX, Landing
from tillhouse.sources.upserts import upsert_table

log = logging.getLogger(__name__)

# (arrival time in microseconds since the epoch, file name)
Arrival = tuple[int, str]

# Estimated size of a lineage row: two numbers plus a file name of at most 255 bytes.
_ARRIVAL_BYTES = 320


def sort_by_arrival(files: DataFrame) -> list[Arrival]:
    """Collect (`arrived_at`, `file_name`) pairs, sorted by arrival time and then by name."""
    return sorted(
        map(tuple, files.select(unix_micros("arrived_at"), "file_name").collect())
    )


def read_as_silver(
    landing: Landing, arrivals: Sequence[Arrival], paths: Sequence[str] | None = None
) -> tuple[DataFrame, dict[str, LoadRejected]]:
    """Read files as silver rows, using each file's arrival time as its load time.

    Returns the rows and the files rejected for invalid headers. `BATCH` is each file's index in
    `arrivals`. If `paths` is given, only those paths are read.
    """
    raw_sales, rejected_files = landing.read_many(
        paths or [name for _, name in arrivals],
        lambda df: df.select(*business_fields(df), FILE_NAME),
        required=BUSINESS_TYPES,
    )
    lineage = literal_rows(
        landing.spark,
        (
            {FILE_NAME: name, "micros": micros, BATCH: i}
            for i, (micros, name) in enumerate(arrivals)
        ),
        f"`{FILE_NAME}` string, micros bigint, {BATCH} bigint",
    )
    can_broadcast = fits_in_broadcast(len(arrivals), _ARRIVAL_BYTES)
    lineage = lineage.hint("broadcast" if can_broadcast else "merge")
    silver = lookup(
        to_silver(raw_sales, keep=[FILE_NAME]), lineage, [FILE_NAME]
    ).select(
        *SALE_COLUMNS,
        "sys_hash",
        timestamp_micros("micros").alias("sys_imported_at"),
        concat(lit(LINEAGE_PREFIX), col(FILE_NAME)).alias("sys_imported_from"),
        BATCH,
    )
    return silver, rejected_files


def backfill(lake: Lake, files: DataFrame) -> dict[str, str]:
    """Merge `files` in a single pass, one batch per file, in arrival order.

    If the lake has no facts, this rebuilds the fact table. Files that a daily run would reject are
    skipped. Returns a mapping from each skipped file to its rejection reason.
    """
    arrivals = sort_by_arrival(files)
    silver, rejected_files = read_as_silver(lake.landing, arrivals)
    silver = materialize_as_parquet(silver, "backfill")
    invalid_year_batches = (
        silver.filter(is_year_out_of_range(col("order_date"))).select(BATCH).distinct()
    )
    rejected_batches = {
        batch: InvalidPartitionYearError.outcome
        for (batch,) in invalid_year_batches.collect()
    }
    backlog = to_facts(silver.filter(~col(BATCH).isin(list(rejected_batches))))
    outcome = upsert_table(lake.facts, backlog, LAST_LOAD_WINS)
    rejected_batches.update(
        dict.fromkeys(outcome.rejected, AmbiguousMatchError.outcome)
    )

    skipped = {name: error.outcome for name, error in rejected_files.items()}
    for batch, reason in rejected_batches.items():
        _, name = arrivals[batch]
        log.warning("Left out %s: %s", name, reason)
        skipped[name] = reason
    return skipped


def sales_from_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one sales row per line item, with null order fields if no order matches."""
    is_timestamp = dict(orders.dtypes)["o_orderdate"] == "timestamp"
    order_headers = orders.select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
        (utc_day if is_timestamp else to_date)("o_orderdate").alias("order_date"),
    )
    order_lines = lineitem.select(
        col("l_orderkey").alias("order_id"),
        col("l_partkey").alias("product_id"),
        col("l_quantity").try_cast("int").alias("quantity"),
        col("l_extendedprice").alias("price"),
    )
    return lookup(order_lines, order_headers, ["order_id"]).select(*BUSINESS_TYPES)


def import_sales(lake: Lake, sales: DataFrame, file_name: str) -> None:
    """Write sales to the landing zone as a new multi-part CSV and run the daily job on it."""
    sales.write.csv(lake.landing.folder.path(file_name), header=True)
    run_daily(lake, datetime.now(UTC).date(), file_name)
