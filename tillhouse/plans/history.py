"""Fact table history that merges would overwrite: change feed, past versions and restatements."""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    sum_cents_structs,
    from_cents,
    subtract_cents,
    sum_cents,
    sum_or_zero,
)
from tillhouse.operators.joins import (
    all_not_null,
    broadcast_if_small,
    lookup,
    anti_join_keys,
)
from tillhouse.operators.upsert import ACTION, BATCH, Merge, plan_merge
from tillhouse.plans.facts import LAST_LOAD_WINS, to_backlog, log_rejected_batches
from tillhouse.runtime import checkpoint_with_metrics
from tillhouse.schemas import UPDATABLE_COLUMNS, FACT, KEY_COLUMNS, columns
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table
from tillhouse.sources.upserts import (
    MergeOutcome,
    rows_to_rewrite,
    plan_table_merge,
    apply_merge,
)

_TRACKED = {"quantity": "int", "total_price": "double", "order_date": "date"}

CHANGES = columns(
    batch_at="timestamp",
    change_type="string",
    **dict.fromkeys(KEY_COLUMNS, "bigint"),
    **{
        f"{prefix}_{name}": dtype
        for name, dtype in _TRACKED.items()
        for prefix in ("old", "new")
    },
)


def _build_change_feed(merge: Merge, facts: DataFrame) -> DataFrame:
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("old.sys_hash").eqNullSafe(col("new.sys_hash")), "unchanged")
        .otherwise("update")
    )
    return merge.changes(facts).select(
        timestamp_micros(BATCH).alias("batch_at"),
        change_type.alias("change_type"),
        *KEY_COLUMNS,
        *(
            col(f"{prefix}.{name}").alias(f"{prefix}_{name}")
            for name in _TRACKED
            for prefix in ("old", "new")
        ),
    )


def pending_changes(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Preview the change feed for merging the silver batches, without modifying storage."""
    return _build_change_feed(
        plan_merge(facts, to_backlog(silver), LAST_LOAD_WINS), facts
    )


def control_totals(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Return row count, quantity and revenue per batch and merge outcome (`fate`).

    The totals add up to those of silver and reconcile the input with the fact table's growth.
    """
    outcome = (
        when(col(ACTION).isNull(), "rejected")
        .when(col(ACTION) == "update", "matched")
        .when(all_not_null(*KEY_COLUMNS), "inserted")
        .otherwise("inserted_without_key")
    )
    labelled = plan_merge(facts, to_backlog(silver), LAST_LOAD_WINS).labelled_source()
    return labelled.groupBy(
        col("sys_imported_at").alias("batch_at"), outcome.alias("fate")
    ).agg(
        count("*").alias("n_rows"),
        sum_or_zero("quantity").alias("total_quantity"),
        from_cents(sum_cents(col("total_price"))).alias("revenue"),
    )


def changes_table(lake: Lake) -> Table:
    """Return the change feed table: old and new values of each row a batch inserted or matched."""
    return lake.table(
        "gold", "tb_fact_sales_changes", schema=CHANGES, sort_by=["batch_at"]
    )


def _merge_with_log(
    lake: Lake,
    silver: DataFrame,
    label: str | None,
    log_table: Table,
    build_entries: Callable[[Merge, DataFrame], DataFrame],
) -> MergeOutcome:
    """Write the log, then merge. If interrupted in between, retry with the same `label`."""
    if previous_outcome := MergeOutcome.find(lake.facts, label):
        return previous_outcome
    label = label or uuid.uuid4().hex
    merge = plan_table_merge(lake.facts, to_backlog(silver), LAST_LOAD_WINS)
    log_rejected_batches(merge.rejected)
    log_table.append_once(
        build_entries(merge, rows_to_rewrite(lake.facts, merge)), label
    )
    return apply_merge(lake.facts, merge, label)


def merge_with_change_feed(
    lake: Lake, silver: DataFrame, label: str | None = None
) -> MergeOutcome:
    """Merge the silver batches and append their changes to `changes_table`, once per `label`."""
    return _merge_with_log(lake, silver, label, changes_table(lake), _build_change_feed)


def undo_log_table(lake: Lake) -> Table:
    """Return the undo log table, which holds full inserted rows and pre-images of updated rows."""
    schema = columns(*FACT, **{BATCH: "bigint", ACTION: "string"})
    return lake.table("gold", "tb_fact_sales_undo", schema=schema, sort_by=[BATCH])


def merge_with_undo_log(
    lake: Lake, silver: DataFrame, label: str | None = None
) -> MergeOutcome:
    """Merge the silver batches once per `label`, logging each for time travel via `facts_as_of`."""
    return _merge_with_log(lake, silver, label, undo_log_table(lake), Merge.undo_rows)


def facts_as_of(lake: Lake, load_time: datetime) -> DataFrame:
    """Reconstruct the fact table as it was just after the load at `load_time`.

    Only valid if all later changes were made by `merge_with_undo_log`. Keys modified since then
    are restored to their state before the first later load that modified them. Rows with a null
    key column are never updated, so only their later inserts are removed. Nothing is written.
    """
    facts = lake.facts.read()
    has_key = all_not_null(*KEY_COLUMNS)
    undo_log = undo_log_table(lake).create_if_absent().read()
    undo_log = undo_log.filter(col(BATCH) > unix_micros(lit(load_time)))
    first_changes, metrics = checkpoint_with_metrics(
        undo_log.filter(has_key).groupBy(*KEY_COLUMNS).agg(F.min(BATCH).alias(BATCH)),
        n=count("*"),
    )
    unchanged = anti_join_keys(
        facts.filter(has_key), first_changes.drop(BATCH), metrics["n"]
    )
    first_changes = broadcast_if_small(first_changes, metrics["n"])
    restored = lookup(
        undo_log.filter(col(ACTION) == "update"),
        first_changes,
        [*KEY_COLUMNS, BATCH],
        "semi",
    )
    null_key_rows = facts.filter(~has_key).exceptAll(
        undo_log.filter(~has_key).select(FACT.names)
    )
    return unchanged.union(restored.select(FACT.names)).union(null_key_rows)


def restatements(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order month's row count and revenue before and after each batch that affects it.

    `facts` is the table before any of the `changes` and is aggregated once as the opening balance.
    Each change then subtracts its old values from the old month and adds its new values to the new.
    """

    def build_delta(prefix: str, sign: int) -> Column:
        return struct(
            month_start(f"{prefix}_order_date").alias("order_month"),
            lit(sign).alias("rows"),
            (col(f"{prefix}_total_price") * sign).alias("amount"),
        )

    deltas = when(
        col("change_type") == "insert", array(build_delta("new", 1))
    ).otherwise(array(build_delta("old", -1), build_delta("new", 1)))
    opening_balance = facts.select(
        month_start("order_date").alias("order_month"),
        lit(1).alias("rows"),
        col("total_price").alias("amount"),
    )
    running_window = Window.partitionBy("order_month").orderBy(
        asc_nulls_first("batch_at")
    )
    rows_after = F.sum("rows").over(running_window)
    cents_after = sum_cents_structs(col("cents"), running_window)
    return (
        changes.select("batch_at", inline(deltas))
        .unionByName(opening_balance, allowMissingColumns=True)
        .groupBy("batch_at", "order_month")
        .agg(F.sum("rows").alias("rows"), sum_cents(col("amount")).alias("cents"))
        .select(
            "batch_at",
            "order_month",
            (rows_after - col("rows")).alias("rows_before"),
            rows_after.alias("rows_after"),
            from_cents(subtract_cents(cents_after, col("cents"))).alias(
                "revenue_before"
            ),
            from_cents(cents_after).alias("revenue_after"),
        )
        .filter(col("batch_at").isNotNull())
    )


def version_history(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per non-null key. The current version has a null `valid_to`.

    Existing facts and pending silver rows are combined, and each hash change starts a new version.
    Rows are first deduplicated by key and load time, which bounds the size of each key's window.
    """
    valid_from = coalesce("sys_updated_at", "sys_imported_at").alias("valid_from")
    max_record = F.max(
        struct("sys_hash", "quantity", "price", "total_price", "order_date")
    )
    version_window = Window.partitionBy(*KEY_COLUMNS).orderBy("valid_from")
    return (
        facts.select(*KEY_COLUMNS, *UPDATABLE_COLUMNS, valid_from)
        .union(silver.select(*KEY_COLUMNS, *UPDATABLE_COLUMNS, "sys_imported_at"))
        .filter(all_not_null(*KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS, "valid_from")
        .agg(max_record.alias("seen"))
        .select(*KEY_COLUMNS, "valid_from", "seen.*")
        .withColumn(
            "repeated", lag("sys_hash").over(version_window).eqNullSafe(col("sys_hash"))
        )
        .filter(~col("repeated"))
        .select(
            *KEY_COLUMNS,
            row_number().over(version_window).alias("version_no"),
            *UPDATABLE_COLUMNS,
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )
