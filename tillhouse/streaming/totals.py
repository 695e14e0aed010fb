"""Streaming aggregations: revenue per day, and units and revenue per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import (
    CENTS_TYPE,
    sum_cents_structs,
    from_cents,
    subtract_cents,
    sum_cents,
    sum_or_zero,
)
from tillhouse.operators.joins import all_not_null, prefilter_by_buckets
from tillhouse.runtime import checkpoint, checkpoint_with_metrics, run_concurrently
from tillhouse.schemas import KEY_COLUMNS, SILVER
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table, collect_scanned_files
from tillhouse.streaming.progress import (
    STATE_PARTITIONS,
    idempotent_batch_writer,
    run_available_now,
    with_isolated_session,
)

LATE_AFTER_DAYS = 7

# The latest version of an order line is the row that sorts highest by these columns.
_PRECEDENCE = ("sys_imported_at", "quantity", "total_price")


def daily_revenue(silver_df: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue per order date, reporting late-arriving rows separately.

    Supports batch and streaming input. Lateness is based on each row's own load time. A watermark
    would drop late rows instead, and one future-dated sale would make all others late.
    """
    is_late = datediff(utc_day("sys_imported_at"), "order_date") > LATE_AFTER_DAYS
    is_late = coalesce(is_late, lit(False))

    def sum_revenue(predicate: Column) -> Column:
        return from_cents(sum_cents(when(predicate, col("total_price"))))

    return silver_df.groupBy("order_date").agg(
        count_if(~is_late).alias("n_rows"),
        sum_revenue(~is_late).alias("revenue"),
        count_if(is_late).alias("late_rows"),
        sum_revenue(is_late).alias("late_revenue"),
    )


def daily_revenue_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        "order_date date, n_rows bigint, revenue double, late_rows bigint, late_revenue double"
    )
    return lake.table("gold", "tb_daily_revenue", schema=schema).create_if_absent()


def stream_daily_revenue(lake: Lake, silver_df: DataFrame) -> None:
    """Overwrite `daily_revenue_table` after each micro-batch. State is small: one row per day."""
    revenue_table = daily_revenue_table(lake)

    def overwrite_revenue(revenue_df: DataFrame, label: str) -> None:
        revenue_table.swap_all(revenue_table.stage(revenue_df), label)

    silver_df = with_isolated_session(silver_df, {STATE_PARTITIONS: "4"})
    writer = daily_revenue(silver_df).writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        idempotent_batch_writer(revenue_table, overwrite_revenue)
    )
    run_available_now(writer, lake, "daily_revenue")


def _lines_table(lake: Lake) -> Table:
    """Return the table of current order lines. Each file covers a narrow range of order IDs."""
    schema = StructType([SILVER[name] for name in (*KEY_COLUMNS, *_PRECEDENCE)])
    return lake.table(
        "silver", "tb_current_lines", schema=schema, sort_by=KEY_COLUMNS
    ).create_if_absent()


def _totals_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        f"product_id bigint, n_lines bigint, total_quantity bigint, cents {CENTS_TYPE},"
        " last_imported_at timestamp"
    )
    return lake.table("gold", "tb_product_totals", schema=schema).create_if_absent()


def product_totals(lake: Lake) -> DataFrame:
    """Read the totals written by `stream_product_totals`."""
    totals_df = _totals_table(lake).read().withColumnRenamed("cents", "revenue")
    return totals_df.withColumn("revenue", from_cents(col("revenue")))


def _compare_with_stored_lines(
    lines_table: Table, batch_df: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the files containing a micro-batch's orders, and a full outer join of both sides.

    Each order line has its stored version in `old` and its incoming version in `new`. For all
    other files, at most the order IDs are read.
    """
    line_version = struct(*_PRECEDENCE)
    incoming_df, bounds = checkpoint_with_metrics(
        batch_df.filter(all_not_null(*KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(line_version).alias("new")),
        lowest=F.min("order_id"),
        highest=F.max("order_id"),
    )
    in_range_df = lines_table.scan().filter(
        col("order_id").between(bounds["lowest"], bounds["highest"])
    )
    affected_files = collect_scanned_files(
        prefilter_by_buckets(in_range_df, incoming_df, "order_id")
    )
    existing_df = lines_table.scan(affected_files).select(
        *KEY_COLUMNS, line_version.alias("old")
    )
    return affected_files, checkpoint(
        incoming_df.join(existing_df, list(KEY_COLUMNS), "full")
    )


def _adjust_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    deltas_df = changes_df.groupBy("product_id").agg(
        count_if(col("old").isNull()),
        sum_or_zero("new.quantity") - sum_or_zero("old.quantity"),
        subtract_cents(
            sum_cents(col("new.total_price")), sum_cents(col("old.total_price"))
        ),
        F.max("new.sys_imported_at"),
    )
    return (
        totals_df.union(deltas_df)
        .groupBy("product_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "total_quantity")),
            sum_cents_structs(col("cents")).alias("cents"),
            F.max("last_imported_at").alias("last_imported_at"),
        )
    )


def stream_product_totals(lake: Lake, silver_df: DataFrame) -> None:
    """Maintain running totals per product, replacing the contribution of corrected order lines.

    Rows may arrive out of order. Amounts are stored in exact cents, so retractions cause no
    rounding error. Totals are committed before the order lines, so a micro-batch replayed after a
    failure between the two commits finds the same changes and skips the totals commit.
    """
    lines_table = _lines_table(lake)
    totals_table = _totals_table(lake)

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        affected_files, joined_df = _compare_with_stored_lines(lines_table, batch_df)
        changes_df = joined_df.filter("old IS NULL OR new > old")
        latest_df = joined_df.withColumn("row", greatest("old", "new")).select(
            *KEY_COLUMNS, "row.*"
        )
        staged_totals, staged_lines = run_concurrently(
            lake.spark,
            [
                lambda: totals_table.stage(
                    _adjust_totals(totals_table.read(), changes_df)
                ),
                lambda: lines_table.stage(latest_df.repartitionByRange(*KEY_COLUMNS)),
            ],
        )
        if not totals_table.swaps.find(label):
            totals_table.swap_all(staged_totals, label)
        lines_table.swap_in(staged_lines, affected_files, label)

    writer = silver_df.writeStream.foreachBatch(
        idempotent_batch_writer(lines_table, apply_batch)
    )
    run_available_now(writer, lake, "product_totals")
