"""The lake's jobs as `(spark, data_dir)` entry points that replay an extract in a scratch lake.

Each runs the real job against real files and returns its stored output. Several also exercise job
guarantees such as restartability or idempotency, so they double as smoke tests for a new cluster.
"""

import json
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, unix_micros

from tillhouse.errors import LoadRejected, PublishError, ReconciliationError
from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.plans import (
    backfill,
    bronze,
    erasure,
    facts,
    history,
    maintenance,
    silver,
    star,
)
from tillhouse.plans.turns import Turn, run_pipelined
from tillhouse.runtime import (
    checkpoint,
    run_concurrently,
    literal_rows,
    materialize_as_parquet,
)
from tillhouse.schemas import BRONZE, LINEAGE_COLUMNS, PARTITION_COLUMNS, SALE_COLUMNS
from tillhouse.sources.extracts import (
    create_lake_with_facts,
    read_bronze,
    read_extract,
    read_facts,
    read_silver,
    restore_landing,
)
from tillhouse.sources.lake import LAYERS, Lake
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import trial_warehouse

log = logging.getLogger(__name__)

# Keep retries short so that smoke tests fail fast during an outage.
_RETRY_SECONDS = 1.0

# Each task sorts this many rows in memory and writes a small file to every partition they span.
_ROWS_PER_FRAGMENTING_TASK = 1_000_000


def _prepare_initial_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    facts_df = read_facts(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: lake.facts.overwrite(facts_df),
            lambda: restore_landing(lake, data_dir),
        ],
    )
    return lake


def lake_layers_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables twice and return each layer's catalog metadata and counts."""
    lake = Lake.scratch(spark)
    tables = [lake.bronze, lake.silver, lake.facts]
    run_concurrently(
        spark,
        [
            lambda: lake.bronze.overwrite(read_bronze(spark, data_dir)),
            lambda: lake.silver.overwrite(read_silver(spark, data_dir)),
            lambda: lake.facts.overwrite(read_facts(spark, data_dir)),
        ],
    )
    for _ in range(2):
        lake.register_tables()

    def describe_table(layer: str, table: Table) -> DataFrame:
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {table.name} AS JSON").first()[0]
        )
        folder = metadata["location"].removeprefix(lake.folder.uri).strip("/")
        return spark.table(table.name).select(
            lit(layer).alias("layer"),
            lit(metadata["table_name"]).alias("table_name"),
            lit(folder).alias("table_folder"),
            lit(",".join(metadata.get("partition_columns", []))).alias(
                "partition_columns"
            ),
            lit(len(metadata["columns"])).alias("n_columns"),
            count("*").alias("n_rows"),
            count_distinct("sys_imported_at").alias("n_loads"),
        )

    return reduce(DataFrame.union, map(describe_table, LAYERS, tables))


def bronze_archive_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all landing files and return the archive table."""
    lake = Lake.scratch(spark)
    restore_landing(lake, data_dir)
    landing_files = (
        read_extract(spark, data_dir, "landing_files").select("file_name").collect()
    )
    bronze.archive_files(lake, [name for (name,) in landing_files])
    return bronze.archive_table(lake).read()


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and read it by name. Dates become strings, as some exceed Python's year range."""
    lake = Lake.scratch(spark)
    lake.create_layers()
    silver.load_silver(lake, read_bronze(spark, data_dir))
    return lake.silver.read_by_name().withColumn(
        "order_date", col("order_date").cast("string")
    )


def silver_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict silver load and return the quarantined rows."""
    lake = Lake.scratch(spark)
    silver.load_silver_strictly(lake, read_bronze(spark, data_dir))
    return silver.quarantine_table(lake).read()


def fact_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of silver into an empty lake as one batch and return the fact table."""
    lake = Lake.scratch(spark)
    lake.create_layers()
    facts.load_fact(lake, read_silver(spark, data_dir))
    return lake.facts.read_by_name()


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the silver batches and return the fact table."""
    lake = create_lake_with_facts(spark, data_dir)
    facts.merge_backlog(lake.facts, read_silver(spark, data_dir))
    return lake.facts.read()


def fact_catch_up_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catch-up merge twice and return the fact table; the rerun must be a no-op."""
    lake = create_lake_with_facts(spark, data_dir)
    facts.catch_up(lake, read_silver(spark, data_dir))
    rerun_result = facts.catch_up(lake, read_silver(spark, data_dir))
    if rerun_result.rows_inserted or rerun_result.rows_updated:
        raise ReconciliationError(
            f"Catching up a second time changed the table: {rerun_result}"
        )
    return lake.facts.read()


def fact_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the silver batches, roll back the last one applied and return the fact table."""
    lake = create_lake_with_facts(spark, data_dir)
    facts.merge_backlog_reversibly(lake.facts, read_silver(spark, data_dir))
    facts.roll_back_last_load(lake.facts)
    return lake.facts.read()


def fact_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all silver batches and return a snapshot of the fact table as of the middle batch."""
    lake = create_lake_with_facts(spark, data_dir)
    result = history.merge_with_undo_log(lake, read_silver(spark, data_dir))
    batch_times = sorted(result.applied + result.rejected)
    as_of = (
        facts.micros_to_datetime(batch_times[(len(batch_times) - 1) // 2])
        if batch_times
        else None
    )
    snapshot = history.facts_as_of(lake, as_of) if as_of else lake.facts.read()
    return snapshot.select(lit(as_of).cast("timestamp").alias("as_of"), "*")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimensions, merge the silver batches and read the sales through the star schema."""
    lake = create_lake_with_facts(spark, data_dir)
    pending = read_silver(spark, data_dir)
    star.extend_dimensions(lake, lake.facts.read())
    applied = facts.merge_backlog(lake.facts, pending).applied
    star.extend_dimensions(
        lake, pending.filter(unix_micros("sys_imported_at").isin(applied))
    )
    star.store_star_sales(lake)
    return star.read_star(lake)


def fact_rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the landing files alone and return it."""
    lake = Lake.scratch(spark)
    restore_landing(lake, data_dir)
    backfill.backfill(lake, read_extract(spark, data_dir, "landing_files"))
    return lake.facts.read()


def order_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import sales from `lineitem` and `orders` and return the product summary."""
    lake = Lake.scratch(spark)
    sales = backfill.sales_from_orders(
        read_extract(spark, data_dir, "lineitem"),
        read_extract(spark, data_dir, "orders"),
    )
    backfill.import_sales(lake, sales, "order_history.csv")
    return lake.product_summary.read()


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the silver batches and return the fact table's stored change feed."""
    lake = create_lake_with_facts(spark, data_dir)
    history.merge_with_change_feed(lake, read_silver(spark, data_dir))
    return history.changes_table(lake).read()


def merge_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver batch's row and revenue control totals by merge outcome."""
    return history.control_totals(
        read_facts(spark, data_dir), read_silver(spark, data_dir)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly row count and revenue restatements caused by each silver batch."""
    facts_df = read_facts(spark, data_dir)
    changes = history.pending_changes(facts_df, read_silver(spark, data_dir))
    return history.restatements(facts_df, changes)


def fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every sales line."""
    versions = history.version_history(
        read_facts(spark, data_dir), read_silver(spark, data_dir)
    )
    table = Lake.scratch(spark).table(
        "gold", "tb_fact_sales_history", schema=versions.schema
    )
    table.overwrite(versions)
    return table.read()


def fact_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows to the partition matching their order date and return the fact table."""
    lake = create_lake_with_facts(spark, data_dir)
    maintenance.repair_partitions(lake.facts)
    return lake.facts.read()


def fact_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table and return it with each row's original number of `copies`."""
    lake = create_lake_with_facts(spark, data_dir)
    duplicate_counts = maintenance.remove_duplicates(
        lake.facts, maintenance.duplicates_table(lake)
    )
    return lookup(
        lake.facts.read(), duplicate_counts, SALE_COLUMNS, match_nulls=True
    ).fillna(1, "copies")


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a deliberately fragmented table and return per-partition totals and file counts."""
    table = Lake.scratch(spark).facts
    facts_df = read_facts(spark, data_dir)
    fragmented = facts_df.repartition(
        4 + facts_df.count() // _ROWS_PER_FRAGMENTING_TASK
    )
    table.swap_in(table.stage(fragmented, spread=False))

    def count_files(alias: str) -> DataFrame:
        return (
            maintenance.file_inventory(table)
            .groupBy(*PARTITION_COLUMNS)
            .agg(count("*").alias(alias))
        )

    files_before = checkpoint(count_files("files_before"))
    maintenance.compact(table)
    by_partition = table.read().groupBy(*PARTITION_COLUMNS)
    report = by_partition.agg(
        count("*").alias("n_rows"),
        count_distinct("sys_hash").alias("n_hashes"),
        sum_or_zero("quantity").alias("total_quantity"),
    )
    for file_counts in (files_before, count_files("files_after")):
        report = lookup(report, file_counts, PARTITION_COLUMNS, match_nulls=True)
    return report


def _store_gold(lake: Lake, facts_df: DataFrame, *summary_writers) -> None:
    actions = [
        lambda writer=writer: writer(lake, facts_df) for writer in summary_writers
    ]
    run_concurrently(lake.spark, [lambda: lake.facts.overwrite(facts_df), *actions])
