"""Test the models against holdout sales and simple baselines, and on sparse data."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, to_date, when

from tests.support import connect_duckdb, table
from tillhouse.models.demand import forecast_demand, estimate_weekly_baseline
from tillhouse.models.lapse import lapse_scores
from tillhouse.models.lifetime import fit_buying_model, lifetime_values
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.sources.extracts import read_facts
from tillhouse.statements import duckdb_statement


@pytest.fixture(scope="module")
def extract(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def facts(spark, extract):
    return read_facts(spark, extract)


@pytest.fixture(scope="module")
def sales(extract):
    """Return the sales facts as a pandas DataFrame with `age` (in days) and `amount` columns."""
    columns = (
        "order_id, customer_id, product_id, quantity, age, amount::DOUBLE AS amount"
    )
    result = connect_duckdb(extract).sql(
        f"SELECT {columns} FROM ({duckdb_statement('aged_sales')})"
    )
    return result.to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def purchases(sales):
    return sales[sales.customer_id.notna() & (sales.quantity > 0) & (sales.age > 0)]


def to_indexed_pandas(df, *keys):
    return df.toArrow().to_pandas().set_index(list(keys)).sort_index()


def exclude_recent_sales(facts, days):
    """Exclude the last `days` days of sales by nulling `order_date`; keep load timestamps as is."""
    (as_of_date,) = facts.select(to_date(F.max("sys_imported_at"))).first()
    is_before_cutoff = datediff(lit(as_of_date), "order_date") > days
    return facts.withColumn("order_date", when(is_before_cutoff, col("order_date")))


def test_segments_are_compact_and_non_empty(facts, purchases):
    segments = to_indexed_pandas(segment_customers(facts), "customer_id")
    features = purchases.groupby("customer_id").agg(
        {"age": ["min", "nunique"], "quantity": "sum"}
    )
    assert np.array_equal(segments.drop(columns="segment"), features)

    points = np.log1p(features.to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_lapse_scores_beat_constant_baseline_without_leakage(facts, purchases):
    scores = to_indexed_pandas(lapse_scores(facts), "customer_id")
    train_ages = purchases[purchases.age > 90].groupby("customer_id").age
    assert np.array_equal(scores.buying_days, train_ages.nunique())
    assert np.array_equal(scores.recency_days, train_ages.min() - 90)
    is_retained = scores.index.isin(purchases[purchases.age <= 90].customer_id)
    assert np.array_equal(scores.lapsed, ~is_retained)

    lapsed = scores.lapsed.to_numpy(bool)
    probability = scores.lapse_probability.to_numpy()
    assert (probability[lapsed, None] > probability[~lapsed]).mean() >= 0.7
    assert ((probability - lapsed) ** 2).mean() < lapsed.var()
    train_only = to_indexed_pandas(
        lapse_scores(exclude_recent_sales(facts, 90)), "customer_id"
    )
    assert np.allclose(train_only.lapse_probability, probability)


def test_forecast_beats_four_week_average_without_leakage(facts, sales):
    result = to_indexed_pandas(forecast_demand(facts), "product_id", "week_no")
    sold = sales[sales.quantity > 0]
    assert set(result.index.levels[0]) == set(sold[sold.age > 28].product_id.dropna())
    weekly_units = sold.groupby(["product_id", (28 - sold.age) // 7 + 1]).quantity.sum()
    assert np.array_equal(
        result.actual_units, weekly_units.reindex(result.index, fill_value=0)
    )

    four_week_avg = (
        sold[sold.age.between(29, 56)].groupby("product_id").quantity.sum() / 4
    )
    naive = four_week_avg.reindex(
        result.index.get_level_values(0), fill_value=0
    ).to_numpy()
    forecasts = (result.forecast_units, naive, 0)
    model_sse, *baseline_sses = (
        ((result.actual_units - units) ** 2).sum() for units in forecasts
    )
    assert model_sse < min(baseline_sses)
    train_only = to_indexed_pandas(
        forecast_demand(exclude_recent_sales(facts, 28)), "product_id", "week_no"
    )
    assert np.allclose(train_only.forecast_units, result.forecast_units)


def test_weekly_baseline_ignores_promotion_spike():
    assert (
        estimate_weekly_baseline(Counter({0: 900, 1: 100, 2: 100, 3: 100, 4: 100}))
        == 100
    )
    assert estimate_weekly_baseline(Counter()) == 0


def test_recommendations_beat_popularity_baseline(facts, sales):
    sold = sales[sales.quantity > 0].dropna(subset=["customer_id", "product_id", "age"])
    train = sold[sold.age > 90]
    holdout = sold[sold.age <= 90]
    purchased = train.groupby("customer_id").product_id.agg(set)
    popular = list(
        train.groupby("product_id").customer_id.nunique().nlargest(len(train)).index
    )
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))

    result = to_indexed_pandas(recommend(facts), "customer_id", "slot").reset_index()
    assert set(result.customer_id) <= set(purchased.index)
    recs_by_customer = dict(list(result.groupby("customer_id")))
    baseline_hits = 0
    for customer, products in purchased.items():
        candidates = [product for product in popular if product not in products]
        recs = recs_by_customer.get(customer, result[:0])
        assert list(recs.slot) == list(range(1, min(10, len(candidates)) + 1))
        assert recs.product_id.is_unique and set(recs.product_id) <= set(candidates)
        assert recs.score.is_monotonic_decreasing
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in candidates[:10]
        )
    assert (
        len(holdout_pairs & set(zip(result.customer_id, result.product_id)))
        > baseline_hits
    )


def test_lifetime_model_predicts_the_next_half_year(facts, sales):
    days = 182
    backdated_df = facts.withColumn(
        "sys_imported_at", expr(f"sys_imported_at - INTERVAL {days} DAYS")
    )
    result = to_indexed_pandas(
        lifetime_values(backdated_df, horizon_days=days), "customer_id"
    )

    def sum_revenue(min_age, max_age):
        totals = (
            sales[sales.age.between(min_age, max_age)]
            .groupby("customer_id")
            .amount.sum()
        )
        return totals.reindex(result.index, fill_value=0)

    actual = sum_revenue(1, days)
    prior_period = sum_revenue(days + 1, 2 * days)
    assert result.expected_revenue.sum() == pytest.approx(actual.sum(), rel=0.25)
    ranks = actual.rank()
    assert result.expected_revenue.rank().corr(ranks) > prior_period.rank().corr(ranks)
    assert result.active_probability.between(0, 1).all()
    assert (result.lifetime_value >= 0.9 * result.expected_revenue).all()


def test_lifetime_fit_converges_from_poor_initial_guess(spark):
    # Simulate purchase rates a thousand times lower than the optimizer's initial guess.
    rng = np.random.default_rng(0)
    tenure = 600_000
    customers = []
    for rate in rng.gamma(2, 1 / 120_000, 3000):
        days = rng.exponential(1 / rate, rng.geometric(0.1) - 1).cumsum()
        days = days[days < tenure]
        customers.append((len(days), int(max(days, default=0)), tenure))
    model = fit_buying_model(
        table(spark, "repeats long, span long, tenure long", customers)
    )
    assert model == pytest.approx((2, 120_000, 0.1), rel=0.2)


CUSTOMER_MODELS = [segment_customers, lapse_scores, lifetime_values, recommend]
