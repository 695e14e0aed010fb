"""A star schema derived from the fact table, with customer, product and date dimensions.

Customers and products get surrogate keys starting at 1 in first-seen order, and date keys use the
yyyyMMdd format. Key 0 is the unknown member, which represents null. Keys never change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ReconciliationError
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import all_not_null, lookup
from tillhouse.operators.ranking import with_rank
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import FACT, columns
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table

# Maps each dimension's surrogate key to its natural key column in the fact table.
DIMENSIONS = {
    "customer_key": "customer_id",
    "product_key": "product_id",
    "date_key": "order_date",
}
MEASURES = ("quantity", "price", "total_price")


def dimension_table(lake: Lake, key: str) -> Table:
    schema = columns(FACT[DIMENSIONS[key]], **{key: "bigint"})
    name = f"tb_dim_{key.removesuffix('_key')}"
    return lake.table("gold", name, schema=schema).create_if_absent()


def sales_table(lake: Lake) -> Table:
    key_types = dict.fromkeys(DIMENSIONS, "bigint")
    schema = columns(*(FACT[name] for name in ("order_id", *MEASURES)), **key_types)
    return lake.table("gold", "tb_star_sales", schema=schema)


def extend_dimensions(lake: Lake, sales: DataFrame) -> None:
    """Append new members from `sales` to each dimension. This operation is idempotent."""
    run_concurrently(
        lake.spark, (partial(_extend_dimension, lake, sales, key) for key in DIMENSIONS)
    )


def _extend_dimension(lake: Lake, sales: DataFrame, key: str) -> None:
    dimension = dimension_table(lake, key)
    natural_key = DIMENSIONS[key]
    existing = dimension.read()
    (max_key,) = existing.agg(F.max(key)).first()
    by_member = sales.filter(all_not_null(natural_key)).groupBy(natural_key)
    new_members = by_member.agg(F.min("sys_imported_at").alias("arrived_at")).join(
        existing, natural_key, "anti"
    )
    if natural_key == "order_date":
        key_expr = (
            "year(order_date) * 10000L + month(order_date) * 100 + day(order_date)"
        )
    else:
        new_members = with_rank(new_members, ["arrived_at", natural_key], "rank")
        key_expr = f"rank + {max_key or 0}"
    inserts = new_members.selectExpr(natural_key, f"{key_expr} AS {key}")
    if max_key is None:
        inserts = inserts.union(lake.spark.sql("SELECT NULL, 0L"))
    dimension.swap_in(dimension.stage(inserts))


def store_star_sales(lake: Lake) -> None:
    """Rebuild the star's sales table; fail unless each fact matches one row in every dimension."""
    target = sales_table(lake).create_if_absent()
    facts = lake.facts.read()
    keyed_facts = facts
    for key, natural_key in DIMENSIONS.items():
        keyed_facts = lookup(
            keyed_facts,
            dimension_table(lake, key).read(),
            [natural_key],
            match_nulls=True,
        )
    staged = target.stage(keyed_facts, count={"unresolved": ~all_not_null(*DIMENSIONS)})
    staged_sales = target.read_staged(staged)
    checks = (partial(_count_resolved, lake, staged_sales, key) for key in DIMENSIONS)
    row_counts = {
        staged.counts["rows"],
        *run_concurrently(lake.spark, [facts.count, *checks]),
    }
    if staged.counts["unresolved"] or len(row_counts) > 1:
        raise ReconciliationError(
            "Some sales do not have exactly one row in each dimension."
        )
    target.swap_all(staged)


def _count_resolved(lake: Lake, sales: DataFrame, key: str) -> int:
    """Count sales whose `key` matches exactly one dimension row, shuffling only per-key counts."""
    unique_keys = (
        dimension_table(lake, key)
        .read()
        .groupBy(key)
        .count()
        .filter("count = 1")
        .select(key)
    )
    return (
        sales.groupBy(key)
        .count()
        .join(unique_keys, key)
        .agg(sum_or_zero("count"))
        .first()[0]
    )


def read_star(lake: Lake) -> DataFrame:
    """Return the stored sales joined to their dimensions, with both surrogate and natural keys."""
    sales = _join_dimensions(lake, sales_table(lake).read())
    return sales.select("order_id", *DIMENSIONS, *DIMENSIONS.values(), *MEASURES)


def _join_dimensions(lake: Lake, sales: DataFrame) -> DataFrame:
    for key in DIMENSIONS:
        sales = lookup(sales, dimension_table(lake, key).read(), [key], "inner")
    return sales
