"""Frequent itemset mining that extends frequent pairs one member at a time, to any size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    sort_array,
)

from tillhouse.operators.cooccurrence import Memberships
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint, checkpoint_with_metrics


def frequent_itemsets(memberships: Memberships, min_groups: int) -> DataFrame:
    """Return each sorted itemset of two or more `members` with support `n_groups` >= `min_groups`.

    Each group is represented as a frequent prefix plus a tail of the members that extend it to
    another frequent itemset. Identical rows are merged and weighted. Only members of a frequent
    pair are collected, so array length is bounded by the result rather than by the group size.
    """
    pairs = checkpoint(memberships.shared_groups(at_least=min_groups))
    pair_members = pairs.select(
        explode(array("member_a", "member_b")).alias("member")
    ).distinct()
    groups = _extend_prefixes(
        memberships.per_member(
            memberships.rows.filter("size > 2"), pair_members, "semi"
        )
        .groupBy("group")
        .agg(sort_array(collect_list("member")).alias("tail"))
        .selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1 AS weight")
    )
    levels = [
        pairs.selectExpr("array(member_a) prefix", "member_b member", "shared n_groups")
    ]
    while True:
        groups, metrics = checkpoint_with_metrics(
            _prune_tails(groups, levels[-1]), n=count("*")
        )
        if not metrics["n"]:
            break
        groups = _extend_prefixes(groups)
        levels.append(
            groups.select("prefix", explode("tail").alias("member"), "weight")
            .groupBy("prefix", "member")
            .agg(F.sum("weight").alias("n_groups"))
            .filter(col("n_groups") >= min_groups)
        )
    itemsets = reduce(DataFrame.union, levels)
    return itemsets.selectExpr("array_append(prefix, member) AS members", "n_groups")


def _extend_prefixes(groups: DataFrame) -> DataFrame:
    """Explode each tail, appending one member to the prefix and keeping later ones as the tail."""
    return groups.selectExpr("*", "posexplode(tail) AS (position, member)").selectExpr(
        "array_append(prefix, member) AS prefix",
        "slice(tail, position + 2, size(tail)) AS tail",
        "weight",
    )


def _prune_tails(groups: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Prune each tail to its prefix's frequent extensions, dropping tails with fewer than two."""
    extensions = itemsets.groupBy("prefix").agg(
        collect_list("member").alias("extensions")
    )
    return (
        lookup(groups.filter("size(tail) > 1"), extensions, ["prefix"], "inner")
        .withColumn("tail", array_intersect("tail", "extensions"))
        .filter("size(tail) > 1")
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )
