"""Market basket analysis. A basket is the set of distinct products purchased in one order."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tillhouse.operators.cooccurrence import Memberships
from tillhouse.operators.graph import page_rank
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.runtime import checkpoint, run_concurrently


def build_order_baskets(facts: DataFrame) -> Memberships:
    return Memberships(
        facts.filter("quantity > 0"), group="order_id", member="product_id"
    )


def build_customer_baskets(facts: DataFrame) -> Memberships:
    """Group purchased products by customer, so each product's groups are its buyers."""
    return Memberships(
        facts.filter("quantity > 0"), group="customer_id", member="product_id"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair from `Memberships.shared_groups` as both (a, b) and (b, a)."""
    return pairs.selectExpr(
        "stack(2, member_a, member_b, n_groups_a, n_groups_b,"
        " member_b, member_a, n_groups_b, n_groups_a)"
        " AS (member_a, member_b, n_groups_a, n_groups_b)",
        "shared",
    )


def mine_association_rules(facts: DataFrame, min_orders: int = 3) -> DataFrame:
    """Mine pairwise association rules in both directions, with support, confidence and lift."""
    baskets = build_order_baskets(facts)
    confidence = col("shared") / col("n_groups_a")
    return symmetrize_pairs(baskets.shared_groups(at_least=min_orders)).select(
        col("member_a").alias("product_id"),
        col("member_b").alias("also_product_id"),
        col("shared").alias("pair_orders"),
        (col("shared") / baskets.n_groups).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("n_groups_b") / baskets.n_groups)).alias("lift"),
    )


def mine_frequent_itemsets(
    facts: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_orders` and `min_support`."""
    baskets = build_order_baskets(facts)
    itemsets = frequent_itemsets(
        baskets, max(min_orders, ceil(min_support * baskets.n_groups))
    )
    return itemsets.select(
        array_join(col("members").cast("array<string>"), ",").alias("product_ids"),
        size("members").alias("n_products"),
        col("n_groups").alias("n_orders"),
        (col("n_groups") / baskets.n_groups).alias("support"),
    )


def find_similar_products(
    facts: DataFrame, min_similarity: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of `min_similarity` or more."""
    pairs = build_customer_baskets(facts).shared_groups(similarity=min_similarity)
    return pairs.selectExpr(
        "member_a AS product_a",
        "member_b AS product_b",
        "shared AS shared_buyers",
        "shared / (n_groups_a + n_groups_b - shared) AS similarity",
    )


def compute_copurchase_pagerank(facts: DataFrame) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    baskets = build_order_baskets(facts)
    degrees, scores = run_concurrently(
        facts.sparkSession,
        [lambda: checkpoint(baskets.partner_counts()), lambda: page_rank(baskets)],
    )
    return baskets.per_member(degrees, scores).toDF(
        "product_id", "n_neighbors", "score"
    )
