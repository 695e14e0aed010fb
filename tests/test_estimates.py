"""Check that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, collect_rows
from tillhouse.analytics import queries
from tillhouse.statements import duckdb_statement


@pytest.fixture(params=["odd", "sf0.1"])
def extract(request, odd_extract, data_root):
    return odd_extract if request.param == "odd" else f"{data_root}/{request.param}"


def pair_estimates_with_exact(estimates_df, extract, sql):
    estimated = {key: metrics for key, *metrics in collect_rows(estimates_df)}
    exact = {
        key: metrics for key, *metrics in connect_duckdb(extract).sql(sql).fetchall()
    }
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def is_near(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 3 and (estimate == 0) == (exact == 0)


def test_product_reach(spark, extract):
    sql = """
        SELECT product_id, count(*), sum(quantity), count(DISTINCT order_id),
            count(DISTINCT customer_id)
        FROM fact_sales GROUP BY ALL
    """
    for estimated, exact in pair_estimates_with_exact(
        queries.product_reach_approx(spark, extract), extract, sql
    ):
        assert estimated[:2] == exact[:2]
        assert all(map(is_near, estimated[2:], exact[2:]))


def test_rolling_active_customers(spark, extract):
    sql = """
        WITH visits AS (SELECT * FROM fact_sales WHERE customer_id IS NOT NULL)
        SELECT day, count(*) FILTER (order_date = day),
            count(DISTINCT customer_id) FILTER (order_date = day),
            count(DISTINCT customer_id) FILTER (order_date > day - 7),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT order_date AS day FROM visits)
        JOIN visits ON order_date BETWEEN day - 29 AND day
        GROUP BY day
    """
    estimates_df = queries.rolling_active_customers_approx(spark, extract)
    for estimated, exact in pair_estimates_with_exact(estimates_df, extract, sql):
        assert estimated[0] == exact[0]
        assert all(map(is_near, estimated[1:], exact[1:]))


def test_copurchase_rank(spark, odd_extract):
    items_sql = duckdb_statement("basket_items")
    sql = f"""
        SELECT a.product_id, coalesce(list(b.product_id) FILTER (a.product_id <> b.product_id), [])
        FROM ({items_sql}) a JOIN ({items_sql}) b USING (order_id) GROUP BY a.product_id
    """
    adjacency = dict(connect_duckdb(odd_extract).sql(sql).fetchall())
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(200):
        previous_ranks = ranks
        ranks = dict.fromkeys(adjacency, 0.15 / len(adjacency))
        for product, score in previous_ranks.items():
            targets = adjacency[product] or adjacency
            for target in targets:
                ranks[target] += 0.85 * score / len(targets)

    actual = collect_rows(queries.product_copurchase_rank(spark, odd_extract))
    assert {row[:2] for row in actual} == {
        (key, len(set(neighbors))) for key, neighbors in adjacency.items()
    }
    assert {product: score for product, _, score in actual} == pytest.approx(
        ranks, rel=1e-3
    )


def test_line_total_quantiles(spark, extract):
    sql = """
        SELECT date_trunc('month', order_date)::DATE, list(total_price ORDER BY total_price)
        FROM fact_sales WHERE order_date IS NOT NULL AND isfinite(total_price) GROUP BY ALL
    """
    estimates_df = queries.line_total_quantiles_approx(spark, extract)
    for (n, min_total, *quantiles, max_total), (totals,) in pair_estimates_with_exact(
        estimates_df, extract, sql
    ):
        assert (n, min_total, max_total) == (len(totals), totals[0], totals[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert bisect_left(totals, value) <= (probability + 0.005) * n + 1
            assert bisect_right(totals, value) >= (probability - 0.005) * n - 1
