"""`(spark, data_dir)` entry points that run each model on an extract's fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.demand import forecast_demand
from tillhouse.models.elasticity import price_elasticities
from tillhouse.models.lapse import lapse_scores
from tillhouse.models.lifetime import lifetime_values
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.models.suspicion import score_order_anomalies
from tillhouse.sources.extracts import read_facts


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments."""
    return segment_customers(read_facts(spark, data_dir))


def customer_lapse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and observed outcome for the last 90 days."""
    return lapse_scores(read_facts(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's remaining lifetime value."""
    return lifetime_values(read_facts(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last four weeks."""
    return forecast_demand(read_facts(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 90 days."""
    return recommend(read_facts(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity."""
    return price_elasticities(read_facts(spark, data_dir))


def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order."""
    return score_order_anomalies(read_facts(spark, data_dir))
