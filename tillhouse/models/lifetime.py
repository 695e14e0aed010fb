"""Customer lifetime value from a buy-till-you-die (BTYD) model based on Fader et al. (2005).

Each active customer has buying days at a constant individual rate, and rates follow a gamma
distribution across customers. After each buying day a customer churns permanently with a fixed
probability. Long inactivity is therefore a strong churn signal for a frequent buyer and a weak one
for an infrequent buyer.
"""

from itertools import product
from math import dist, exp, lgamma, log
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, when

from tillhouse.analytics.purchases import get_as_of_date
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.runtime import checkpoint, checkpoint_with_metrics

# Prior weight, in buying days, for shrinking a customer's mean spend towards the typical spend.
_PRIOR_BUYING_DAYS = 2

# Starting point of the grid search. A very weak prior around it keeps the fit finite on sparse data.
_INITIAL_PARAMS = (0.0, log(60), -3.0)
_PRIOR_STDDEV = 10.0

# Log odds of having churned after the last buying day versus being active with no purchase since.
_CHURN_LOG_ODDS = "ln(dropout / (1 - dropout)) + (shape + repeats) * ln((scale + tenure) / (scale + span))"


class BuyingModel(NamedTuple):
    """Model parameters. Daily buying rates are gamma with `shape` and mean `shape / scale`."""

    shape: float
    scale: float
    dropout: float

    @classmethod
    def at(
        cls, log_shape: float, log_interval: float, dropout_logit: float
    ) -> "BuyingModel":
        """Build a model from search-space coordinates, which are nearly independent."""
        return cls(
            exp(log_shape), exp(log_shape + log_interval), 1 / (1 + exp(-dropout_logit))
        )

    def as_sql(self) -> str:
        fields = ", ".join(
            f"{value!r}D AS {name}" for name, value in self._asdict().items()
        )
        return f"struct({fields})"


def fit_buying_model(customers: DataFrame, tolerance: float = 0.02) -> BuyingModel:
    """Fit the model to customers' `repeats`, `span` and `tenure` by penalized maximum likelihood.

    Customers with the same three values are grouped. Each iteration then scores a grid of 125
    models in one aggregation and recenters on the best. The step halves when that is an interior
    point, until each parameter is known to within the relative `tolerance`.
    """
    patterns = checkpoint(customers.groupBy("repeats", "span", "tenure").count())
    repeat_counts = patterns.groupBy("repeats").sum("count").collect()
    log_likelihood = (
        "shape * ln(scale) + (repeats + 1) * ln(1 - dropout)"
        " - (shape + repeats) * ln(scale + tenure) + greatest(gone, 0) + log1p(exp(-abs(gone)))"
    )

    def sum_log_gamma_terms(shape: float) -> float:
        return sum(
            n * (lgamma(shape + repeats) - lgamma(shape))
            for repeats, n in repeat_counts
        )

    center, step_size = _INITIAL_PARAMS, 1.2
    while repeat_counts and step_size > tolerance:
        grid = list(
            product(
                *([coord + step_size * k for k in range(-2, 3)] for coord in center)
            )
        )
        models = [BuyingModel.at(*point) for point in grid]
        candidates = ", ".join(model.as_sql() for model in models)
        scores = dict(
            patterns.selectExpr(
                "*", f"posexplode(array({candidates})) AS (candidate, model)"
            )
            .select("*", "model.*")
            .selectExpr("*", f"{_CHURN_LOG_ODDS} AS gone")
            .groupBy("candidate")
            .agg(expr(f"sum(count * ({log_likelihood}))"))
            .collect()
        )
        for i, point in enumerate(grid):
            log_prior = -((dist(point, _INITIAL_PARAMS) / _PRIOR_STDDEV) ** 2) / 2
            scores[i] += sum_log_gamma_terms(models[i].shape) + log_prior
        best = grid[max(sorted(scores), key=scores.get)]
        is_interior = all(
            abs(new - old) < 1.5 * step_size for new, old in zip(best, center)
        )
        center, step_size = best, step_size / 2 if is_interior else step_size
    return BuyingModel.at(*center)


def lifetime_values(
    facts: DataFrame, yearly_discount: float = 0.1, horizon_days: int = 365
) -> DataFrame:
    """Estimate each customer's probability of being active and future revenue, net of returns.

    `expected_revenue` covers the next `horizon_days` and can be validated against held-out sales.
    `lifetime_value` covers the customer's remaining lifetime, discounted to the as-of date.
    """
    as_of_date = get_as_of_date(facts)
    purchase_age = when(col("quantity") > 0, datediff(as_of_date, "order_date"))
    customers, metrics = checkpoint_with_metrics(
        facts.filter(col("customer_id").isNotNull() & (col("order_date") < as_of_date))
        .groupBy("customer_id")
        .agg(
            (count_distinct(purchase_age) - 1).alias("repeats"),
            (F.max(purchase_age) - F.min(purchase_age)).alias("span"),
            F.max(purchase_age).alias("tenure"),
            from_cents(sum_cents(col("total_price"))).alias("revenue"),
        )
        .filter("repeats >= 0"),
        log_spend=expr("coalesce(avg(log1p(greatest(revenue, 0) / (repeats + 1))), 0)"),
    )
    model = fit_buying_model(customers)
    prior_spend = _PRIOR_BUYING_DAYS * (exp(metrics["log_spend"]) - 1)
    spend = f"(greatest(revenue, 0) + {prior_spend!r}D) / (repeats + 1 + {_PRIOR_BUYING_DAYS})"
    daily_discount = log(1 + yearly_discount) / 365
    estimates = (
        customers.selectExpr("*", f"{model.as_sql()} AS model")
        .select("*", "model.*")
        .selectExpr(
            "*",
            f"1 / (1 + exp({_CHURN_LOG_ODDS})) AS active",
            "(shape + repeats) / (scale + tenure) AS rate",
            f"{spend} AS spend",
            f"pow(1 + dropout * {horizon_days} / (scale + tenure), -shape - repeats) AS staying",
        )
    )
    return estimates.selectExpr(
        "customer_id",
        "repeats + 1 AS buying_days",
        "tenure - span AS recency_days",
        "revenue AS revenue_to_date",
        "active AS active_probability",
        "spend AS spend_per_buying_day",
        "active * spend * (1 - staying) / dropout AS expected_revenue",
        f"active * spend * rate / (dropout * rate + {daily_discount!r}D) AS lifetime_value",
    )
