"""Running totals, ranks and exact quantiles over data too large to sort in a single task."""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, zeroifnull

from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint, literal_rows


def running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_total` for each entry in `sums`.

    A plain window would process each group in a single task. Instead, the rows are range
    partitioned into roughly equal sizes, and each partition is summed independently and offset by
    the totals of the preceding ones. Range boundaries come from sampling, so the partitioning is
    checkpointed to keep it stable across retries. `order_by` should have no ties. Running totals
    include the current row.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*partition_by, *order_by).withColumns(
            {"_range": spark_partition_id(), **sums}
        )
    )
    range_keys = ["_range", *partition_by]
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    offsets = (
        _offsets_per_group(totals, sums, partition_by)
        if partition_by
        else _global_offsets(totals)
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup(partitioned, offsets, range_keys, "inner", match_nulls=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window) + col(f"_before_{name}")
                for name in sums
            }
        )
        .drop("_range", *(f"_before_{name}" for name in sums))
    )


def _offsets_per_group(
    totals: DataFrame, columns: Collection[str], keys: Sequence[str]
) -> DataFrame:
    """Compute each range's offset and its group's total. A group's window has one row per range."""
    group_window = Window.partitionBy(*keys).orderBy("_range")
    prior_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "_range",
        *keys,
        *(
            zeroifnull(F.sum(name).over(prior_ranges)).alias(f"_before_{name}")
            for name in columns
        ),
        *(F.sum(name).over(all_ranges).alias(f"{name}_total") for name in columns),
    )


def _global_offsets(totals: DataFrame) -> DataFrame:
    """Compute range offsets and grand totals on the driver, from one row per shuffle partition."""
    range_totals = sorted(totals.collect())
    offsets = [{"_range": row["_range"]} for row in range_totals]
    schema = ["_range int"]
    for name, dtype in totals.dtypes[1:]:
        *prefix_sums, total = accumulate(
            (row[name] or 0 for row in range_totals), initial=0
        )
        for offset, prefix_sum in zip(offsets, prefix_sums):
            offset.update({f"_before_{name}": prefix_sum, f"{name}_total": total})
        schema += [f"_before_{name} {dtype}", f"{name}_total {dtype}"]
    return literal_rows(totals.sparkSession, offsets, ", ".join(schema))


def with_rank(
    rows: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order."""
    return running_totals(rows, order_by, {rank_column: lit(1)}).drop(
        f"{rank_column}_total"
    )


def exact_quantiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return, per group, `n_values` and each quantile q: the value at ascending rank ceil(n * q).

    Duplicate values are aggregated into counts before sorting, and nulls are ignored.
    """
    counts = (
        rows.filter(col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .count()
    )
    ranked = running_totals(
        counts, [value_column], {"_position": col("count")}, group_by
    )

    def build_quantile_expr(q: Fraction) -> Column:
        scaled_rank = col("_position") * q.denominator
        return F.min(
            when(scaled_rank >= col("_position_total") * q.numerator, col(value_column))
        )

    return ranked.groupBy(*group_by).agg(
        F.max("_position_total").alias("n_values"),
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items()),
    )
