"""Streaming data quality checks for incoming sales: deduplication and price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from tillhouse.analytics.prices import classify_price_outlier
from tillhouse.functions.money import is_finite
from tillhouse.operators.joins import all_not_null, lookup
from tillhouse.schemas import KEY_COLUMNS, SALE_COLUMNS, SILVER, columns
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table
from tillhouse.sources.upserts import count_rows
from tillhouse.streaming.progress import (
    ROCKSDB_STATE_SETTINGS,
    STATE_PARTITIONS,
    idempotent_batch_writer,
    run_available_now,
    with_isolated_session,
)

# About three gigabytes of state on an executor's disk.
_SALES_PER_PARTITION = 30_000_000


def deduplicated_sales_table(lake: Lake) -> Table:
    """Return the table of distinct sales, each with its `first_seen_at` timestamp."""
    schema = columns(
        *(SILVER[name] for name in SALE_COLUMNS), first_seen_at="timestamp"
    )
    return lake.table("silver", "tb_first_sightings", schema=schema).create_if_absent()


def stream_deduplicated_sales(
    lake: Lake, silver_df: DataFrame, expected_sales: int = 0
) -> None:
    """Append the first occurrence of each sale, dropping duplicates however late they arrive.

    Uses an aggregation rather than `dropDuplicates`, which would shuffle every duplicate to one
    task and keep an arbitrary row. A sale is new if all its occurrences are in one micro-batch.
    State never expires, so it is stored in RocksDB. Its partition count is fixed on the first run,
    sized for the larger of `expected_sales` and ten times the fact table's row count.
    """
    expected_sales = max(expected_sales, 10 * count_rows(lake.facts))
    n_partitions = str(4 + expected_sales // _SALES_PER_PARTITION)
    silver_df = with_isolated_session(
        silver_df, {**ROCKSDB_STATE_SETTINGS, STATE_PARTITIONS: n_partitions}
    )
    target_table = deduplicated_sales_table(lake)
    deduplicated_df = (
        silver_df.withColumn("delivered_at", current_timestamp())
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.min("sys_imported_at").alias("first_seen_at"),
            (F.min("delivered_at") == F.max("delivered_at")).alias("is_new"),
        )
    )
    writer = (
        deduplicated_df.filter("is_new").drop("is_new").writeStream.outputMode("update")
    )
    append_batch = idempotent_batch_writer(target_table, target_table.append_once)
    run_available_now(writer.foreachBatch(append_batch), lake, "first_sightings")


def price_alerts(sales_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return sales whose price is non-finite, has no history or is an outlier for its product.

    Prices are compared with `usual_price` in `baseline_df`. Supports batch and streaming input.
    """
    alert = (
        when(~is_finite(col("price")), "not_finite")
        .when(col("usual_price").isNull(), "no_history")
        .otherwise(classify_price_outlier())
    )
    return (
        lookup(
            sales_df.filter(all_not_null("product_id", "price")),
            baseline_df,
            ["product_id"],
        )
        .select(
            *KEY_COLUMNS,
            "price",
            "sys_imported_at",
            "usual_price",
            alert.alias("alert"),
        )
        .filter(all_not_null("alert"))
    )


def price_alerts_table(lake: Lake) -> Table:
    """Return the table of all price alerts raised so far."""
    sale_fields = [SILVER[name] for name in (*KEY_COLUMNS, "price", "sys_imported_at")]
    schema = columns(*sale_fields, usual_price="double", alert="string")
    return lake.table("silver", "tb_price_alerts", schema=schema).create_if_absent()


def stream_price_alerts(
    lake: Lake, silver_df: DataFrame, baseline_df: DataFrame
) -> None:
    """Append `price_alerts` through Spark's file sink, which guarantees exactly-once writes."""
    writer = price_alerts(silver_df, baseline_df).writeStream.format("parquet")
    run_available_now(
        writer.option("path", price_alerts_table(lake).path), lake, "price_alerts"
    )
