"""Price elasticity of order line quantity, estimated with one log-log regression per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tillhouse.functions.money import is_valid_price


def price_elasticities(
    facts: DataFrame, min_rows: int = 20, min_prices: int = 3
) -> DataFrame:
    """Regress ln(quantity) on ln(price) for each product with enough rows and distinct prices.

    The least-squares fit aggregates running moments, so a best seller's rows are never collected.
    """
    y, x = ln("quantity"), ln("price")
    is_constant = F.min("quantity") == F.max("quantity")
    return (
        facts.filter("product_id IS NOT NULL AND quantity > 0")
        .filter(is_valid_price(col("price")))
        .groupBy("product_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("price").alias("n_prices"),
            when(is_constant, 0.0).otherwise(regr_slope(y, x)).alias("elasticity"),
            when(is_constant, F.min(y))
            .otherwise(regr_intercept(y, x))
            .alias("intercept"),
            when(~is_constant, regr_r2(y, x)).alias("r_squared"),
        )
        .filter((col("n_rows") >= min_rows) & (col("n_prices") >= min_prices))
    )
