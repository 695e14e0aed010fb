"""Product health metrics: return rates and sales gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lead,
    sqrt,
    when,
)

from tillhouse.analytics.purchases import get_as_of_date
from tillhouse.functions.money import from_cents, sum_cents, sum_or_zero
from tillhouse.operators.joins import all_not_null

_Z_95 = 1.96


def compute_return_rates(facts: DataFrame) -> DataFrame:
    """Compute units sold, units returned, refunds and the line-level return rate per product.

    `return_share_floor` is the lower bound of the rate's 95% Wilson score interval. Sorting by it
    keeps a product with one sale and one return from ranking first.
    """
    quantity = col("quantity")
    n = col("n_lines")
    return_rate = col("return_share")
    margin = _Z_95 * sqrt(return_rate * (1 - return_rate) / n + (_Z_95 / (2 * n)) ** 2)
    lower_bound = (return_rate + _Z_95**2 / (2 * n) - margin) / (1 + _Z_95**2 / n)
    return (
        facts.filter(all_not_null("product_id") & (quantity != 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            sum_or_zero(when(quantity > 0, quantity)).alias("units_sold"),
            (-sum_or_zero(when(quantity < 0, quantity))).alias("units_returned"),
            from_cents(sum_cents(when(quantity < 0, -col("total_price")))).alias(
                "refunded"
            ),
            (count_if(quantity < 0) / count("*")).alias("return_share"),
        )
        .withColumn(
            "return_share_floor", when(return_rate > 0, lower_bound).otherwise(0.0)
        )
    )


def find_sales_gaps(
    facts: DataFrame, gap_factor: int = 8, min_selling_days: int = 20
) -> DataFrame:
    """Find unusually long gaps in each product's sales, such as those caused by stockouts.

    A gap is reported if it is at least `gap_factor` times the product's mean interval between
    selling days. A gap that extends to the as-of date is `ongoing`. Each product's window
    partition holds one row per day.
    """
    as_of_date = get_as_of_date(facts)
    product_window = Window.partitionBy("product_id")
    next_sale_date = lead("order_date").over(product_window.orderBy("order_date"))
    gap_days = col("wait")
    span_days = col("span")
    selling_days = col("selling_days")
    return (
        facts.filter("product_id IS NOT NULL AND quantity > 0")
        .filter(col("order_date") < as_of_date)
        .select("product_id", "order_date")
        .distinct()
        .withColumns(
            {
                "wait": datediff(coalesce(next_sale_date, as_of_date), "order_date"),
                "span": datediff(as_of_date, F.min("order_date").over(product_window)),
                "selling_days": count("*").over(product_window),
                "ongoing": next_sale_date.isNull(),
            }
        )
        .filter(
            (selling_days >= min_selling_days)
            & (gap_days * selling_days >= gap_factor * span_days)
        )
        .select(
            "product_id",
            date_add("order_date", 1).alias("unsold_from"),
            (gap_days - 1).alias("unsold_days"),
            (span_days / selling_days).alias("usual_wait_days"),
            "ongoing",
        )
    )
