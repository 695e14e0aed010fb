"""Streaming jobs as `(spark, data_dir)` entry points that replay an extract in a scratch lake.

The extract is split into chronological increments. The job runs after each one and stops once it
has caught up, so every run after the first resumes from a checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from tillhouse.analytics.prices import compute_median_prices
from tillhouse.plans.backfill import sort_by_arrival
from tillhouse.runtime import materialize_as_parquet
from tillhouse.sources.extracts import (
    create_lake_with_facts,
    read_extract,
    read_facts,
    read_silver,
    restore_landing,
)
from tillhouse.sources.lake import Lake
from tillhouse.streaming import ingest, screening, totals
from tillhouse.streaming.progress import read_silver_stream

NUM_DELIVERIES = 3


def _simulate_deliveries(lake: Lake, data_dir: str) -> Iterator[DataFrame]:
    """Move silver into an inbox in increments of whole batches, yielding the stream after each."""
    silver_df = read_silver(lake.spark, data_dir)
    imported_at = unix_micros("sys_imported_at")
    quantiles = [n / NUM_DELIVERIES for n in range(1, NUM_DELIVERIES)]
    (cutoffs,) = silver_df.select(percentile_approx(imported_at, quantiles)).first()
    delivery_index = sum(
        ((imported_at > cutoff).cast("int") for cutoff in cutoffs or ()), lit(0)
    )
    outbox_path = lake.folder.path("outbox")
    silver_df.withColumn("delivery", delivery_index).write.parquet(
        outbox_path, partitionBy="delivery"
    )
    for name in lake.folder.names("outbox"):
        lake.folder.move(f"outbox/{name}", f"inbox/{name.replace('=', '-')}")
        yield read_silver_stream(lake.spark, lake.folder.path("inbox"))


def stream_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing files in two runs and return the typed rows, with dates as strings."""
    lake = Lake.scratch(spark)
    restore_landing(lake, data_dir, folder="outbox")
    manifest_df = read_extract(spark, data_dir, "landing_files")
    file_names = [name for _, name in sort_by_arrival(manifest_df)]
    midpoint = len(file_names) // 2
    for file_group in (file_names[:midpoint], file_names[midpoint:]):
        for name in file_group:
            lake.folder.move(f"outbox/{name}", f"landing/{name}")
        ingest.stream_landing(lake, manifest_df)
    silver_df = ingest.streamed_silver_table(lake).read()
    return silver_df.withColumn("order_date", col("order_date").cast("string"))


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the silver stream into the fact table and return its contents."""
    lake = create_lake_with_facts(spark, data_dir)
    for silver_df in _simulate_deliveries(lake, data_dir):
        ingest.stream_into_facts(lake, silver_df)
    return lake.facts.read()


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the silver stream and return one row per distinct sale."""
    lake = Lake.scratch(spark)
    expected_sales = read_silver(spark, data_dir).count()
    for silver_df in _simulate_deliveries(lake, data_dir):
        screening.stream_deduplicated_sales(lake, silver_df, expected_sales)
    return screening.deduplicated_sales_table(lake).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late-arriving revenue per order date from the silver stream."""
    lake = Lake.scratch(spark)
    for silver_df in _simulate_deliveries(lake, data_dir):
        totals.stream_daily_revenue(lake, silver_df)
    return totals.daily_revenue_table(lake).read()


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product from the latest version of each streamed order line."""
    lake = Lake.scratch(spark)
    for silver_df in _simulate_deliveries(lake, data_dir):
        totals.stream_product_totals(lake, silver_df)
    return totals.product_totals(lake)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from checking the silver stream against the fact table's median prices."""
    lake = Lake.scratch(spark)
    median_prices_df = materialize_as_parquet(
        compute_median_prices(read_facts(spark, data_dir), ["product_id"]),
        "usual-prices",
    )
    for silver_df in _simulate_deliveries(lake, data_dir):
        screening.stream_price_alerts(lake, silver_df, median_prices_df)
    return screening.price_alerts_table(lake).read()
