"""Price analytics: price history, imputation, outlier detection and price-volume analysis."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    from_cents,
    is_finite,
    is_valid_price,
    subtract_cents,
    sum_cents,
    multiply_cents,
)
from tillhouse.operators.joins import (
    all_not_null,
    as_of_join,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from tillhouse.operators.ranking import exact_quantiles
from tillhouse.runtime import checkpoint
from tillhouse.schemas import KEY_COLUMNS

OUTLIER_FACTOR = 4


def compute_daily_modal_prices(facts: DataFrame) -> DataFrame:
    """Return the most frequent valid `price` per product and day, breaking ties by lowest price."""
    return (
        facts.filter(
            all_not_null("product_id", "order_date") & is_valid_price(col("price"))
        )
        .groupBy("product_id", "order_date", "price")
        .count()
        .groupBy("product_id", "order_date")
        .agg(F.min(struct(-col("count"), "price"))["price"].alias("price"))
    )


def build_price_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's daily modal price.

    The current period has a null `valid_to`.
    """
    product_window = Window.partitionBy("product_id")
    ordered_window = product_window.orderBy("order_date")
    next_start = coalesce(lead("day_no").over(ordered_window), col("n_days") + 1)
    return (
        compute_daily_modal_prices(facts)
        .withColumns(
            {
                "previous_price": lag("price").over(ordered_window),
                "day_no": row_number().over(ordered_window),
                "n_days": count("*").over(product_window),
            }
        )
        .filter("NOT price <=> previous_price")
        .select(
            "product_id",
            col("order_date").alias("valid_from"),
            lead("order_date").over(ordered_window).alias("valid_to"),
            "price",
            "previous_price",
            (next_start - col("day_no")).alias("selling_days"),
        )
    )


def fill_missing_prices(facts: DataFrame) -> DataFrame:
    """As-of join each sale without a finite price to its product's latest daily modal price."""
    unpriced = facts.filter(col("price").isNull() | ~is_finite(col("price")))
    daily_prices = compute_daily_modal_prices(facts).selectExpr(
        "product_id", "order_date", "order_date AS price_date", "price AS filled_price"
    )
    sales = unpriced.select(*KEY_COLUMNS, "quantity", "order_date")
    return as_of_join(sales, daily_prices, ["product_id"], "order_date")


def compute_median_prices(sales: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the exact lower median (`usual_price`) and count of valid prices per group."""
    valid_sales = sales.filter(all_not_null(*group_by) & is_valid_price(col("price")))
    medians = exact_quantiles(
        valid_sales, group_by, "price", {"usual_price": Fraction(1, 2)}
    )
    return medians.withColumnRenamed("n_values", "n_prices")


def classify_price_outlier() -> Column:
    """Return "high" or "low" if `price` is an outlier relative to `usual_price`, otherwise null."""
    price = col("price")
    median_price = col("usual_price")
    upper_bound = median_price * OUTLIER_FACTOR
    lower_bound = median_price / OUTLIER_FACTOR
    return when(price > upper_bound, "high").when(price < lower_bound, "low")


def price_outliers(facts: DataFrame, min_prices: int = 5) -> DataFrame:
    """Find sales whose price is an outlier relative to the product's monthly median.

    Most product-months have too narrow a price range to contain an outlier, so their median is
    not computed.
    """
    group_keys = ["product_id", "order_month"]
    price = col("price")
    priced = facts.filter(is_finite(price)).select(
        *KEY_COLUMNS,
        "order_date",
        price,
        month_start("order_date").alias("order_month"),
    )
    has_min_prices = count_if(price > 0) >= min_prices
    is_candidate = has_min_prices & (F.max(price) >= F.min(price) * OUTLIER_FACTOR)
    candidate_groups = (
        priced.groupBy(group_keys)
        .agg(is_candidate.alias("is_wide"))
        .filter("is_wide")
        .select(group_keys)
    )
    sales = checkpoint(
        lookup(
            priced,
            checkpoint_and_broadcast_if_small(candidate_groups),
            group_keys,
            "semi",
        )
    )
    return (
        lookup(sales, compute_median_prices(sales, group_keys), group_keys, "inner")
        .withColumn("finding", classify_price_outlier())
        .filter(all_not_null("finding"))
        .select(
            *KEY_COLUMNS, "order_date", "price", "usual_price", "n_prices", "finding"
        )
    )


def price_volume_bridge(facts: DataFrame) -> DataFrame:
    """Decompose each product's month-over-month revenue change into volume and price effects."""
    is_valid_sale = (col("quantity") > 0) & is_finite(col("total_price"))
    monthly = (
        facts.filter(all_not_null("product_id", "order_date") & is_valid_sale)
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(
            F.sum("quantity").alias("units"),
            sum_cents(col("total_price")).alias("cents"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    with_prev_month = monthly.withColumns(
        {
            f"previous_{name}": lag(name).over(product_window)
            for name in monthly.columns[1:]
        }
    ).filter(add_months("previous_order_month", 1) == col("order_month"))
    units, cents = col("units"), col("cents")
    prev_units = col("previous_units")
    prev_cents = col("previous_cents")
    volume_numerator = from_cents(multiply_cents(prev_cents, units - prev_units))
    price_numerator = from_cents(
        subtract_cents(
            multiply_cents(cents, prev_units), multiply_cents(prev_cents, units)
        )
    )
    return with_prev_month.select(
        "product_id",
        "order_month",
        units,
        prev_units,
        from_cents(cents).alias("revenue"),
        from_cents(prev_cents).alias("previous_revenue"),
        (volume_numerator / prev_units).alias("volume_effect"),
        (price_numerator / prev_units).alias("price_effect"),
    )
