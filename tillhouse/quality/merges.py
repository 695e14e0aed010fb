"""Merge dry runs that evaluate each pending batch independently against the current fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.columns import with_year_month
from tillhouse.operators.joins import (
    lookup,
    checkpoint_and_broadcast_if_small,
    prefilter_by_keys,
)
from tillhouse.runtime import checkpoint
from tillhouse.schemas import KEY_COLUMNS, PARTITION_COLUMNS


def find_ambiguous_batch_keys(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Find existing fact keys that are duplicated within a batch and would cause its rejection."""
    duplicate_keys = (
        silver.groupBy(col("sys_imported_at").alias("batch_at"), *KEY_COLUMNS)
        .agg(
            count("*").alias("batch_rows"),
            count_distinct("sys_hash").alias("distinct_hashes"),
        )
        .filter("batch_rows > 1")
    )
    return (
        lookup(
            facts.select(*KEY_COLUMNS),
            checkpoint_and_broadcast_if_small(duplicate_keys),
            KEY_COLUMNS,
            "inner",
        )
        .groupBy(*duplicate_keys.columns)
        .agg(count("*").alias("stored_rows"))
        .select(
            "batch_at", *KEY_COLUMNS, "batch_rows", "stored_rows", "distinct_hashes"
        )
    )


def partition_impact(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Count inserts and changed, unchanged and ambiguous matches per batch and partition."""
    silver = silver.withColumnRenamed("sys_imported_at", "batch_at")
    source_keys = silver.groupBy("batch_at", *KEY_COLUMNS).agg(
        count("*").alias("copies"), F.max("sys_hash").alias("new_hash")
    )
    effect = (
        when(col("copies") > 1, "n_ambiguous")
        .when(col("new_hash") != col("sys_hash"), "n_changed")
        .otherwise("n_unchanged")
    )
    target = prefilter_by_keys(facts, silver.select(*KEY_COLUMNS).distinct())
    matches = checkpoint(
        lookup(
            target.groupBy(*KEY_COLUMNS, *PARTITION_COLUMNS, "sys_hash").count(),
            source_keys,
            KEY_COLUMNS,
            "inner",
        )
        .groupBy("batch_at", *KEY_COLUMNS, *PARTITION_COLUMNS, effect.alias("effect"))
        .agg(F.sum("count").alias("count"))
    )
    source_counts = (
        with_year_month(silver)
        .groupBy("batch_at", *KEY_COLUMNS, *PARTITION_COLUMNS)
        .count()
    )
    inserts = lookup(
        source_counts, matches.select(*KEY_COLUMNS), KEY_COLUMNS, "anti"
    ).select("batch_at", *KEY_COLUMNS, *PARTITION_COLUMNS, lit("n_inserts"), "count")

    def count_rows_with_effect(name: str) -> Column:
        return sum_or_zero(when(col("effect") == name, col("count"))).alias(name)

    impact = (
        matches.union(inserts)
        .groupBy("batch_at", *PARTITION_COLUMNS)
        .agg(
            *map(
                count_rows_with_effect,
                ("n_inserts", "n_changed", "n_unchanged", "n_ambiguous"),
            )
        )
    )
    partition_sizes = facts.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("stored_rows")
    )
    return lookup(impact, partition_sizes, PARTITION_COLUMNS, match_nulls=True).fillna(
        0, "stored_rows"
    )
