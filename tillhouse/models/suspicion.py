"""Order anomaly detection using the Mahalanobis distance from the mean order.

The distance accounts for correlations between features: a high unit count is expected for an order
with many lines, but is anomalous on a single line.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    ln,
    log1p,
    percentile_approx,
    when,
)

from tillhouse.functions.money import from_cents, is_valid_price, sum_cents
from tillhouse.operators.joins import (
    all_not_null,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from tillhouse.runtime import checkpoint

FEATURES = (
    "lines",
    "units",
    "value",
    "price",
    "unpriced_lines",
    "returns",
    "customer_history",
)

# Added to the correlation matrix's diagonal to keep it invertible when features are collinear.
_RIDGE = 0.05

# Features are logarithms or shares. Without a floor on the standard deviation, a rare but harmless
# issue such as a missing price would score as an extreme outlier and flood the review list.
_MIN_SPREAD = 0.25


def build_order_features(facts: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each order and customer.

    `price` is the largest deviation of a line's log price from its product's median.
    `customer_history` is the order's value relative to the mean of the customer's orders, so a
    first order is not anomalous.
    """
    log_price = when(is_valid_price(col("price")), ln("price"))
    lines = facts.filter(all_not_null("order_id")).withColumn("log_price", log_price)
    median = percentile_approx("log_price", 0.5, accuracy=100)
    product_medians = lines.groupBy("product_id").agg(median.alias("usual"))
    orders = checkpoint(
        lookup(
            lines, checkpoint_and_broadcast_if_small(product_medians), ["product_id"]
        )
        .groupBy("order_id", "customer_id")
        .agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("n_lines"),
            from_cents(sum_cents(col("total_price"))).alias("revenue"),
            expr("ln(count(*)) AS lines"),
            expr("log1p(coalesce(sum(abs(double(quantity))), 0)) AS units"),
            expr("coalesce(max(abs(log_price - usual)), 0) AS price"),
            expr("1 - count(log_price) / count(*) AS unpriced_lines"),
            expr("count_if(quantity < 0) / count(*) AS returns"),
        )
        .withColumn("value", log1p(F.abs("revenue")))
    )
    customer_means = orders.groupBy("customer_id").agg(avg("value").alias("habit"))
    deviation = coalesce(col("value") - col("habit"), lit(0.0))
    orders = lookup(
        orders, checkpoint_and_broadcast_if_small(customer_means), ["customer_id"]
    )
    return orders.withColumn("customer_history", deviation)


def score_order_anomalies(facts: DataFrame, review_fraction: float = 0.01) -> DataFrame:
    """Return each order's `score`, most extreme feature (`main_reason`) and `needs_review` flag."""
    pairs = list(combinations_with_replacement(FEATURES, 2))
    orders = build_order_features(facts)
    moments = orders.selectExpr(
        *(f"avg({feature}) AS {feature}" for feature in FEATURES),
        *(f"avg({a} * {b}) - avg({a}) * avg({b}) AS {a}_with_{b}" for a, b in pairs),
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for left, right in pairs:
        row, column = FEATURES.index(left), FEATURES.index(right)
        covariance[row, column] = covariance[column, row] = (
            moments[f"{left}_with_{right}"] or 0
        )
    np.fill_diagonal(covariance, covariance.diagonal().clip(min=_MIN_SPREAD**2))
    stddevs = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(stddevs, stddevs) + _RIDGE * np.eye(
        len(FEATURES)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))

    order_columns = ["order_id", "customer_id", "order_date", "n_lines", "revenue"]
    standardized = (
        f"({feature} - {moments[feature] or 0.0!r}D) / {stddev!r}D AS {feature}"
        for feature, stddev in zip(FEATURES, stddevs.tolist())
    )
    components = (
        " + ".join(f"{w!r}D * {name}" for w, name in zip(row, FEATURES))
        for row in whitening.tolist()
    )
    reasons = ", ".join(
        f"(abs({feature}) AS size, '{feature}' AS name)" for feature in FEATURES
    )
    scored = orders.selectExpr(*order_columns, *standardized).selectExpr(
        *order_columns,
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)}) AS score",
        f"greatest({reasons}).name AS main_reason",
    )
    threshold = scored.select(percentile_approx("score", 1 - review_fraction)).scalar()
    return scored.withColumn("needs_review", col("score") > threshold)
