"""Analytics queries exposed as `(spark, data_dir)` entry points over an extract's fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, estimates, prices, products, revenue
from tillhouse.sources.extracts import read_facts
from tillhouse.sources.lake import Lake, query_tables


def monthly_revenue_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and growth rates using Spark SQL."""
    return query_tables(
        spark, revenue.MONTHLY_REVENUE_SQL, fact_sales=read_facts(spark, data_dir)
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order totals and each customer's average order value."""
    return revenue.order_totals(read_facts(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and month, with monthly, yearly and grand totals."""
    return revenue.revenue_rollup(read_facts(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month."""
    return revenue.get_top_products(read_facts(spark, data_dir))


def product_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing units and revenue per product."""
    return revenue.compute_daily_trend(read_facts(spark, data_dir))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and assign ABC classes."""
    return customers.rank_customers_by_revenue(read_facts(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores per customer."""
    return customers.compute_rfm_scores(read_facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(read_facts(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return customers.compute_growth_accounting(read_facts(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals per customer and flag overdue customers."""
    return customers.repurchase_intervals(read_facts(spark, data_dir))


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return customers.match_returns(read_facts(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of linked customer IDs."""
    return customers.find_linked_accounts(read_facts(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each product."""
    return products.compute_return_rates(read_facts(spark, data_dir))


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long gaps in each product's sales."""
    return products.find_sales_gaps(read_facts(spark, data_dir))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its sales."""
    return prices.build_price_history(read_facts(spark, data_dir))


def missing_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a price for each sale that is missing one."""
    return prices.fill_missing_prices(read_facts(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with outlier prices."""
    return prices.price_outliers(read_facts(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue changes into volume and price effects."""
    return prices.price_volume_bridge(read_facts(spark, data_dir))


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for co-purchased product pairs, with confidence and lift."""
    return baskets.mine_association_rules(read_facts(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent product itemsets of any size across orders."""
    return baskets.mine_frequent_itemsets(read_facts(spark, data_dir))


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with similar buyer sets. The current method has no false negatives."""
    return baskets.find_similar_products(read_facts(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(read_facts(spark, data_dir))


def product_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product with approximate distinct counts."""
    return estimates.estimate_product_reach(read_facts(spark, data_dir))


def rolling_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored daily sketches."""
    sketches = estimates.build_daily_customer_sketches(read_facts(spark, data_dir))
    sketch_table = Lake.scratch(spark).table(
        "gold", "tb_daily_customers", schema=sketches.schema
    )
    sketch_table.overwrite(sketches)
    return estimates.estimate_rolling_active_customers(sketch_table.read())


def line_total_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line totals per month."""
    return estimates.estimate_line_total_quantiles(read_facts(spark, data_dir))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer and product keys in the fact table."""
    return estimates.find_heavy_hitters(read_facts(spark, data_dir))
