"""Low-cost approximate aggregations for very large fact tables, using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import is_finite
from tillhouse.operators.joins import all_not_null

# 2^14 registers give a 0.8% standard error and use at most 16 KB (far less at low cardinality).
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 2000
ACTIVE_WINDOW_DAYS = (1, 7, 30)


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_product_reach(facts: DataFrame) -> DataFrame:
    """Count rows, units and approximate distinct orders and customers per product in one shuffle."""
    return facts.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        F.sum("quantity").alias("total_quantity"),
        hll_sketch_estimate(_hll_sketch("order_id")).alias("approx_orders"),
        hll_sketch_estimate(_hll_sketch("customer_id")).alias("approx_customers"),
    )


def build_daily_customer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of customer IDs for each day."""
    return (
        facts.filter(all_not_null("customer_id", "order_date"))
        .groupBy("order_date")
        .agg(count("*").alias("n_rows"), _hll_sketch("customer_id").alias("customers"))
    )


def estimate_rolling_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per sketch date over each trailing `ACTIVE_WINDOW_DAYS` window."""
    age = col("age")

    def estimate_active_customers(window_days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < window_days, col("customers")))
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{window_days}d")

    return (
        sketches.withColumn(
            "age", explode(expr(f"sequence(0, {max(ACTIVE_WINDOW_DAYS) - 1})"))
        )
        .groupBy(date_add("order_date", age).alias("order_date"))
        .agg(
            F.max(when(age == 0, col("n_rows"))).alias("n_rows"),
            *map(estimate_active_customers, ACTIVE_WINDOW_DAYS),
        )
        .filter(all_not_null("n_rows"))
    )


def estimate_line_total_quantiles(facts: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50, p90 and p99 of finite line totals per month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total_price", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        facts.filter(all_not_null("order_date") & is_finite(col("total_price")))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("n_rows"),
            F.min("total_price").alias("min_total"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("total_price").alias("max_total"),
        )
    )


def find_heavy_hitters(facts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find customers and products that appear in at least `min_percent` percent of all rows.

    The first pass finds candidates using a fixed number of counters, with possible false positives
    but no false negatives. The second counts each candidate and puts all other keys in one bucket.
    """
    columns = ["customer_id", "product_id"]
    candidates = facts.stat.freqItems(columns, support=min_percent / 200).first()
    candidate_columns = (
        when(col(column).isin([key for key in keys if key is not None]), col(column))
        for column, keys in zip(columns, candidates)
    )
    return (
        facts.select(*candidate_columns)
        .toDF(*columns)
        .unpivot([], columns, "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("key_column"))
        )
        .filter(
            f"key_value IS NOT NULL AND approx_rows * 100 >= total_rows * {min_percent}"
        )
    )
