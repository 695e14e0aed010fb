"""Customer churn prediction, trained on which customers lapsed in earlier periods."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    when,
)

from tillhouse.analytics.purchases import get_customer_purchases
from tillhouse.runtime import checkpoint_with_metrics

_TRAINING_PERIODS = 3

_FEATURES = (
    "ln(buying_days)",
    "ln(tenure_days)",
    "sqrt(recency_days)",
    "ln(1 + days_last_period)",
    "ln(1 + days_last_three_periods)",
    "ln(1 + recency_days * buying_days / tenure_days)",
)


def _build_customer_snapshots(
    facts: DataFrame, period_days: int, latest_cutoff: int
) -> DataFrame:
    """Build each customer's point-in-time features and `lapsed` label at several cutoffs.

    Cutoffs are given in days before the as-of date. Features use only purchases before the cutoff,
    and the label uses only the one period after it.
    """
    earliest_cutoff = latest_cutoff + _TRAINING_PERIODS * period_days
    days_before_cutoff = col("age") - col("cut_off")
    past_purchase_age = when(days_before_cutoff > 0, days_before_cutoff)
    return (
        get_customer_purchases(facts)
        .select("customer_id", "age")
        .distinct()
        .withColumn(
            "cut_off",
            explode(
                expr(f"sequence({latest_cutoff}, {earliest_cutoff}, {period_days})")
            ),
        )
        .filter(days_before_cutoff > -period_days)
        .groupBy("customer_id", "cut_off")
        .agg(
            count(past_purchase_age).alias("buying_days"),
            F.min(past_purchase_age).alias("recency_days"),
            F.max(past_purchase_age).alias("tenure_days"),
            count_if(past_purchase_age <= period_days).alias("days_last_period"),
            count_if(past_purchase_age <= 3 * period_days).alias(
                "days_last_three_periods"
            ),
            (F.min(days_before_cutoff) > 0).alias("lapsed"),
        )
        .filter("buying_days > 0")
    )


def lapse_scores(
    facts: DataFrame, period_days: int = 90, hold_out: bool = True
) -> DataFrame:
    """Predict each customer's probability of making no purchase for `period_days` after the cutoff.

    A logistic regression is trained on the periods before the cutoff. With `hold_out`, the cutoff
    is one period before the as-of date and `lapsed` holds the observed outcome. Otherwise the
    cutoff is the as-of date. If the training data has only one class, every customer gets the
    smoothed base rate.
    """
    latest_cutoff = period_days if hold_out else 0
    is_training = col("cut_off") > latest_cutoff
    snapshots, metrics = checkpoint_with_metrics(
        _build_customer_snapshots(facts, period_days, latest_cutoff),
        cases=count(when(is_training, 1)),
        lapses=count(when(is_training & col("lapsed"), 1)),
    )
    probability = lit((metrics["lapses"] + 1) / (metrics["cases"] + 2))
    if 0 < metrics["lapses"] < metrics["cases"]:
        features = [expr(feature) for feature in _FEATURES]
        training_data = snapshots.filter(is_training).select(
            array_to_vector(array(*features)).alias("features"),
            col("lapsed").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
        terms = (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return snapshots.filter(~is_training).select(
        "customer_id",
        "buying_days",
        "recency_days",
        when(lit(hold_out), col("lapsed")).alias("lapsed"),
        probability.alias("lapse_probability"),
    )
