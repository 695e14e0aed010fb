"""Row-level diff of two large, mostly identical tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftright

from tillhouse.functions.fingerprints import row_checksum
from tillhouse.operators.joins import prefilter_by_keys

SURPLUS = "surplus"

_CHECKSUM_SLICES = 3
_SLICE_BITS = 21


def _find_mismatched_buckets(
    signed_rows: DataFrame, columns: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the buckets whose row count or checksum sum, weighted by `SURPLUS`, is nonzero.

    The checksum is summed in narrow bit slices, which cannot overflow below trillions of rows.
    """
    checksum = col("_checksum")
    slices = [
        shiftright(checksum, i * _SLICE_BITS).bitwiseAND(2**_SLICE_BITS - 1)
        for i in range(_CHECKSUM_SLICES)
    ]
    deltas = [F.abs(F.sum(term * col(SURPLUS))) for term in (lit(1), *slices)]
    return (
        signed_rows.select(
            bucket.alias("_bucket"), row_checksum(*columns).alias("_checksum"), SURPLUS
        )
        .groupBy("_bucket")
        .agg(greatest(*deltas).alias("_leftover"))
        .filter("_leftover > 0")
        .select("_bucket")
    )


def _signed_union(current: DataFrame, previous: DataFrame) -> DataFrame:
    return current.withColumn(SURPLUS, lit(1)).unionByName(
        previous.withColumn(SURPLUS, lit(-1))
    )


def table_diff(current: DataFrame, previous: DataFrame, bucket: Column) -> DataFrame:
    """Return each distinct row whose count differs, with `SURPLUS` as `current` minus `previous`.

    Null equals null and NaN equals NaN. Both tables are first aggregated to a checksum per
    `bucket`, which can be any numeric expression over a row, and only rows in mismatched buckets
    are shuffled. Bucketing by how changes cluster, such as by id range, minimizes the shuffle. If
    there are too many mismatched buckets to broadcast, all rows are compared.
    """
    signed_rows = _signed_union(current, previous)
    mismatched_buckets = _find_mismatched_buckets(signed_rows, current.columns, bucket)
    candidates = prefilter_by_keys(
        signed_rows.withColumn("_bucket", bucket), mismatched_buckets
    )
    net_counts = candidates.groupBy(*current.columns).agg(F.sum(SURPLUS).alias(SURPLUS))
    return net_counts.filter(col(SURPLUS) != 0)


def diff_reconciles(diff: DataFrame, current: DataFrame, previous: DataFrame) -> bool:
    """Return whether applying `diff` to `previous` gives `current`, by row count and checksum."""
    signed_rows = _signed_union(current, previous).unionByName(
        diff.withColumn(SURPLUS, -col(SURPLUS))
    )
    return _find_mismatched_buckets(signed_rows, current.columns, lit(True)).isEmpty()
