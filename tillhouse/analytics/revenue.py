"""Revenue by month, order and product. Periods use the order date, never partition columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lit,
    month,
    row_number,
    unix_date,
    when,
    year,
    zeroifnull,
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
    checkpoint_and_broadcast_if_small,
)
from tillhouse.runtime import checkpoint, checkpoint_with_metrics

_MONTH_KEYS = ("order_year", "month_no")

# Spark sizes tasks by compressed input, but aggregation buffers need many times that in memory.
ROWS_PER_TASK = 1_000_000

# Monthly sales from a table or view named fact_sales. Totals of 1e24 or more have no cents and
# would overflow the decimal `amount`. They are summed separately as `vast`, using exact arithmetic
# for values that fit in a decimal.
MONTHLY_REVENUE_SQL = """
WITH months AS (
    SELECT
        trunc(order_date, 'MONTH') AS order_month,
        count(*) AS n_rows,
        count(DISTINCT order_id) AS n_orders,
        count(DISTINCT customer_id) AS n_customers,
        sum(CAST(if(size < 1e24, total_price, 0) AS DECIMAL(38, 2))) AS amount,
        1e8 * zeroifnull(sum(CAST(CAST(huge AS DECIMAL(36, 0)) / 100000000 AS DECIMAL(28, 0))))
            + sum(if(size >= 1e36 AND size < double('inf'), total_price, 0)) AS vast
    FROM (
        SELECT *, abs(total_price) AS size, if(size >= 1e24 AND size < 1e36, total_price, NULL) huge
        FROM fact_sales
    )
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    -- Each month reports to itself, to the next month and to the same month of the next year.
    SELECT
        add_months(order_month, age) AS order_month,
        max(n_rows) FILTER (WHERE age = 0) AS n_rows,
        max(n_orders) FILTER (WHERE age = 0) AS n_orders,
        max(n_customers) FILTER (WHERE age = 0) AS n_customers,
        max(amount) FILTER (WHERE age = 0) AS amount,
        max(amount) FILTER (WHERE age = 1) AS month_ago,
        max(amount) FILTER (WHERE age = 12) AS year_ago,
        max(vast) FILTER (WHERE age = 0) AS vast,
        max(vast) FILTER (WHERE age = 1) AS month_vast,
        max(vast) FILTER (WHERE age = 12) AS year_vast
    FROM (SELECT *, explode(array(0, 1, 12)) AS age FROM months)
    GROUP BY ALL
)
SELECT
    order_month,
    n_rows,
    n_orders,
    n_customers,
    amount + vast AS revenue,
    sum(amount) OVER this_year + sum(vast) OVER this_year AS revenue_ytd,
    try_divide(amount - month_ago + (vast - month_vast), greatest(month_ago + month_vast, 0))
        AS month_growth,
    try_divide(amount - year_ago + (vast - year_vast), greatest(year_ago + year_vast, 0))
        AS year_growth
FROM compared
WHERE n_rows IS NOT NULL
WINDOW this_year AS (PARTITION BY year(order_month) ORDER BY order_month)
"""


def _sum_revenue_cents() -> Column:
    return sum_cents(col("total_price")).alias("cents")


def order_totals(facts: DataFrame) -> DataFrame:
    """Return totals per order and customer, with that customer's average order value."""
    orders = checkpoint(
        facts.filter(all_not_null("order_id"))
        .groupBy("order_id", "customer_id")
        .agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("n_lines"),
            count_distinct("product_id").alias("n_products"),
            sum_or_zero("quantity").alias("total_quantity"),
            _sum_revenue_cents(),
        )
    )
    customer_averages = orders.groupBy("customer_id").agg(
        (from_cents(sum_cents_structs(col("cents"))) / count("*")).alias(
            "customer_avg_order"
        )
    )
    order_totals = orders.withColumn("revenue", from_cents(col("cents"))).drop("cents")
    return lookup(
        order_totals,
        checkpoint_and_broadcast_if_small(customer_averages),
        ["customer_id"],
        match_nulls=True,
    )


def _count_distinct_and_new_ids(
    dated_facts: DataFrame, id_col: str, measure: str
) -> DataFrame:
    """Count each month's distinct IDs, those first seen that year, and those first seen overall.

    Unlike distinct counts, first-seen counts are additive across months. Each ID's window
    partition holds one row per month.
    """
    id_window = Window.partitionBy(id_col).orderBy(*_MONTH_KEYS)
    is_first = row_number().over(id_window) == 1
    is_first_in_year = is_first | ~lag("order_year").over(id_window).eqNullSafe(
        col("order_year")
    )
    return (
        dated_facts.filter(all_not_null(id_col))
        .select(*_MONTH_KEYS, id_col)
        .distinct()
        .withColumns({"is_first": is_first, "opens_year": is_first_in_year})
        .groupBy(*_MONTH_KEYS)
        .agg(
            count("*").alias(f"{measure}_month"),
            count_if("opens_year").alias(f"{measure}_year"),
            count_if("is_first").alias(f"{measure}_all"),
        )
    )


def revenue_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate sales at product-month, month, year and grand-total level, labeled by `grain`.

    A rollup over the order lines would expand each row twelve times for its two distinct counts.
    The coarser grains are instead rolled up from a few rows per month. Distinct counts are computed
    separately from the sums; otherwise each distinct ID would hold an aggregation buffer for every
    sum in memory.
    """
    dated_facts = facts.withColumns(
        dict(zip(_MONTH_KEYS, (year("order_date"), month("order_date"))))
    )
    additive_aggs = [
        sum_or_zero(name).alias(name) for name in ("n_rows", "total_quantity")
    ]
    additive_aggs.append(sum_cents_structs(col("cents")).alias("cents"))
    group_keys = [*_MONTH_KEYS, "product_id"]
    id_cols = {"n_orders": "order_id", "n_customers": "customer_id"}

    def count_distinct_ids(measure: str) -> DataFrame:
        distinct_ids = (
            dated_facts.filter(all_not_null(id_cols[measure]))
            .select(*group_keys, id_cols[measure])
            .distinct()
        )
        return distinct_ids.groupBy(group_keys).agg(count("*").alias(measure))

    sums = dated_facts.groupBy(group_keys).agg(
        count("*").alias("n_rows"),
        sum_or_zero("quantity").alias("total_quantity"),
        _sum_revenue_cents(),
    )
    n_partitions = (
        facts.sparkSession.sparkContext.defaultParallelism
        + facts.count() // ROWS_PER_TASK
    )
    product_totals = checkpoint(
        _union_by_name(sums, *map(count_distinct_ids, id_cols))
        # Reverse the keys; in their original order, Spark may skip this shuffle as redundant.
        .repartition(n_partitions, *reversed(group_keys))
        .groupBy(group_keys)
        .agg(
            lit("product").alias("grain"),
            *additive_aggs,
            *(sum_or_zero(n).alias(n) for n in id_cols),
        )
    )
    monthly_metrics = _union_by_name(
        product_totals.groupBy(*_MONTH_KEYS).agg(*additive_aggs),
        _count_distinct_and_new_ids(dated_facts, "order_id", "n_orders"),
        _count_distinct_and_new_ids(dated_facts, "customer_id", "n_customers"),
    )
    monthly_metrics = checkpoint(monthly_metrics)

    def roll_up(grain: str, *keys: str) -> DataFrame:
        distinct_counts = (
            sum_or_zero(f"{n}_{grain}").alias(n) for n in ("n_orders", "n_customers")
        )
        return monthly_metrics.groupBy(*keys).agg(
            lit(grain).alias("grain"), *additive_aggs, *distinct_counts
        )

    all_grains = _union_by_name(
        product_totals,
        roll_up("month", *_MONTH_KEYS),
        roll_up("year", _MONTH_KEYS[0]),
        roll_up("all"),
    )
    count_cols = ("n_rows", "n_orders", "n_customers", "total_quantity")
    revenue = from_cents(col("cents")).alias("revenue")
    return all_grains.select("grain", *_MONTH_KEYS, "product_id", *count_cols, revenue)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_top_products(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` products by revenue, with revenue share and previous-month rank.

    Avoids a full sort of each month: the top products are selected before the shuffle, and the
    previous rank is one plus the number of products that ranked higher in the previous month.
    """
    monthly_revenue = checkpoint(
        facts.filter(all_not_null("product_id", "order_date"))
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(_sum_revenue_cents())
    )
    rank_window = Window.partitionBy("order_month").orderBy(desc("cents"), "product_id")
    ranked = monthly_revenue.withColumn("revenue_rank", row_number().over(rank_window))
    top_products, metrics = checkpoint_with_metrics(
        ranked.filter(col("revenue_rank") <= top_n), n=count("*")
    )
    month_totals = monthly_revenue.groupBy("order_month").agg(
        sum_cents_structs(col("cents")).alias("month_cents")
    )

    join_keys = ["order_month", "product_id"]
    previous_revenue = monthly_revenue.withColumn(
        "order_month", add_months("order_month", 1)
    )
    top_products_previous = lookup(
        previous_revenue,
        broadcast_if_small(top_products.select(join_keys), metrics["n"]),
        join_keys,
        "semi",
    )
    comparison_products = previous_revenue.toDF("order_month", "rival", "rival_cents")
    ranks_at_or_above = expr(
        "rival_cents > cents OR (rival_cents = cents AND rival <= product_id)"
    )
    previous_ranks = (
        lookup(
            comparison_products,
            broadcast_if_small(top_products_previous, metrics["n"]),
            ["order_month"],
            "inner",
        )
        .groupBy(join_keys)
        .agg(count_if(ranks_at_or_above).cast("int").alias("previous_rank"))
    )
    revenue = from_cents(col("cents"))
    month_revenue = from_cents(col("month_cents"))
    return lookup(
        lookup(top_products, month_totals, ["order_month"]), previous_ranks, join_keys
    ).select(
        "order_month",
        "revenue_rank",
        "product_id",
        revenue.alias("revenue"),
        when(month_revenue > 0, revenue / month_revenue).alias("revenue_share"),
        "previous_rank",
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute units and revenue per product and day, with trailing 7-day and 28-day totals.

    Each trailing total is the difference of two running totals, so its cost does not depend on the
    window length.
    """
    daily_sales = (
        facts.filter(all_not_null("product_id", "order_date"))
        .groupBy("product_id", "order_date")
        .agg(sum_or_zero("quantity").alias("units"), _sum_revenue_cents())
        .withColumn("day_no", unix_date("order_date"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day_no")

    def compute_running_totals(days_ago: int) -> tuple[Column, Column]:
        frame = product_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return zeroifnull(F.sum("units").over(frame)), sum_cents_structs(
            col("cents"), frame
        )

    (running_units, running_cents), trailing_cols = compute_running_totals(0), []
    for days in (7, 28):
        units_before, cents_before = compute_running_totals(days)
        trailing_cols.append((running_units - units_before).alias(f"units_{days}d"))
        trailing_cols.append(
            from_cents(subtract_cents(running_cents, cents_before)).alias(
                f"revenue_{days}d"
            )
        )
    return daily_sales.select(
        "product_id",
        "order_date",
        "units",
        from_cents(col("cents")).alias("revenue"),
        *trailing_cols,
        running_units.alias("units_to_date"),
    )
