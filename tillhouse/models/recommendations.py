"""Recommend products that a customer has not purchased yet, based on product clusters.

Products are clustered by the label propagation of Barber and Clark (2009), which increases the
modularity of the purchase graph and determines the number of clusters automatically. A candidate's
score is the customer's purchase count in its cluster times its share of that cluster, plus its
share of all purchases. No step generates product pairs, so the cost stays linear even for accounts
that buy everything.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    row_number,
    zeroifnull,
)

from tillhouse.analytics.baskets import build_customer_baskets
from tillhouse.analytics.purchases import get_as_of_date
from tillhouse.operators.cooccurrence import Memberships
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.runtime import checkpoint, checkpoint_with_metrics

# Spark sizes tasks by their compressed input, a poor predictor of how many candidates they generate.
ROWS_PER_TASK = 1_000_000

_PLACES_PER_PAGE = 1024


def cluster_products(baskets: Memberships, tolerance: float = 0.005) -> DataFrame:
    """Return each product (`member`) with its cluster (`taste`) and number of buyers (`degree`).

    Every product starts in its own cluster. Customers and products are then alternately assigned to
    the cluster where their edge count most exceeds that expected by chance, until modularity
    improves by no more than `tolerance`.
    """
    edges = baskets.per_member(
        baskets.rows, baskets.members.select("member", "n_groups")
    )
    edges, metrics = checkpoint_with_metrics(edges, n=count("*"))
    n_edges = max(metrics["n"], 1)

    def assign_clusters(
        node_column: str, degree_column: str, neighbors: DataFrame, n_neighbors: int
    ) -> DataFrame:
        volumes = neighbors.groupBy("taste").agg(F.sum("degree").alias("volume"))
        labels = broadcast_if_small(neighbors.drop("degree", "gain"), n_neighbors)
        counts = (
            lookup(edges, labels, neighbors.columns[:1])
            .groupBy(node_column, degree_column, "taste")
            .count()
        )
        gain = f"count - {degree_column} * (volume / {n_edges}) AS gain"
        best = expr(
            f"max(struct({gain}, xxhash64({node_column}, taste) AS lot, taste)) AS best"
        )
        counts = lookup(counts, broadcast_if_small(volumes, n_neighbors), ["taste"])
        assignments = counts.groupBy(node_column, degree_column).agg(best)
        return assignments.selectExpr(
            node_column, "best.taste", f"{degree_column} AS degree", "best.gain"
        )

    products = baskets.members.selectExpr(
        "member", "member AS taste", "n_groups AS degree"
    )
    modularity, prev_modularity = 0.0, -1.0
    while modularity - prev_modularity > tolerance:
        customers = checkpoint(
            assign_clusters("group", "size", products, baskets.n_members)
        )
        products = assign_clusters("member", "n_groups", customers, baskets.n_groups)
        products, metrics = checkpoint_with_metrics(
            products, gain=zeroifnull(F.sum("gain"))
        )
        modularity, prev_modularity = metrics["gain"] / n_edges, modularity
    return products.drop("gain")


def _rank_products_by_cluster(products: DataFrame) -> DataFrame:
    """Compute each product's rank (`place`) and share in its cluster and overall (null `taste`)."""
    (n_edges,) = products.agg(F.sum("degree")).first()
    exploded = products.withColumn("taste", explode(array("taste", lit(None))))
    sums = {"place": lit(1), "buyers": col("degree")}
    return running_totals(
        exploded, [desc("degree"), "member"], sums, ["taste"]
    ).selectExpr(
        "member",
        "taste",
        "place",
        "if(taste IS NULL, 0, degree / buyers_total) AS share",
        f"degree / {n_edges or 1} AS overall_share",
    )


def _find_unpurchased_ranks(
    purchased_ranks: DataFrame, top_k: int, n_partitions: int
) -> DataFrame:
    """Return a superset of the `top_k` unpurchased ranks in each cluster a customer buys from.

    Each of those ranks is at most `top_k` after the start of the ranking or a purchased product,
    and is no greater than `top_k` plus the cluster's `n_owned`. Each gap ends at the next purchased
    rank, so there are no duplicates. A window partition holds one page of a ranking and the first
    ranks of the next page.
    """
    keys = ["group", "taste"]
    page_size = max(_PLACES_PER_PAGE, top_k)
    purchase_counts = purchased_ranks.groupBy(keys).agg(count("*").alias("n_owned"))
    gap_starts = lookup(
        purchased_ranks, purchase_counts, keys, "inner", match_nulls=True
    )
    gap_starts = gap_starts.filter(f"place <= n_owned + {top_k}")
    gap_starts = gap_starts.unionByName(purchase_counts.withColumn("place", lit(0)))
    pages = (
        f"sequence(greatest(place - {top_k}, 0) div {page_size}, place div {page_size})"
    )
    next_rank = lead("place").over(Window.partitionBy(*keys, "page").orderBy("place"))
    return (
        gap_starts.withColumn("page", explode(expr(pages)))
        .repartition(n_partitions, *keys, "page")
        .withColumn("last", least(next_rank - 1, least("place", "n_owned") + top_k))
        .filter(f"page = place div {page_size} AND place < last")
        .selectExpr(*keys, "n_owned", "explode(sequence(place + 1, last)) AS place")
    )


def recommend(facts: DataFrame, slots: int = 10, held_out_days: int = 90) -> DataFrame:
    """Return each customer's top `slots` unpurchased products, holding out the last `held_out_days`."""
    cutoff = date_sub(get_as_of_date(facts), held_out_days)
    baskets = build_customer_baskets(facts.filter(col("order_date") < cutoff))
    rankings = broadcast_if_small(
        checkpoint(_rank_products_by_cluster(cluster_products(baskets))),
        2 * baskets.n_members,
    )
    purchased_ranks = lookup(baskets.rows, rankings, ["member"], "inner").select(
        "group", "taste", "place"
    )
    n_cores = facts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, baskets.rows.count() * slots // ROWS_PER_TASK)
    unpurchased_ranks = _find_unpurchased_ranks(purchased_ranks, slots, n_partitions)
    candidates = lookup(
        unpurchased_ranks, rankings, ["taste", "place"], "inner", match_nulls=True
    )
    score_window = Window.partitionBy("group").orderBy(desc("score"), "member")
    return (
        candidates.repartition(n_partitions, "group", "member")
        .groupBy("group", "member")
        .agg(expr("max(n_owned * share + overall_share) AS score"))
        .withColumn("slot", row_number().over(score_window))
        .filter(col("slot") <= slots)
        .selectExpr("group AS customer_id", "slot", "member AS product_id", "score")
    )
