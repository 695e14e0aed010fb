"""Joins that tolerate arbitrary key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    last,
    lit,
    shiftright,
    struct,
)

from tillhouse.operators.columns import quoted
from tillhouse.runtime import checkpoint, checkpoint_with_metrics

# Broadcast threshold for a join side with a known row count.
BROADCAST_BYTES = 64 * 1024 * 1024

# These settings give the Bloom filter a false positive rate of about 0.5%.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 4
_BLOOM_WORD_BYTES = 48


def all_not_null(*columns: str) -> Column:
    """Build a predicate that no column is null. Unlike `dropna`, it keeps NaN and is pushed down."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _numeric_row_bytes(rows: DataFrame) -> int:
    return 16 * (len(rows.columns) + 1)


def fits_in_broadcast(n_rows: int, row_bytes: int) -> bool:
    return n_rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, n_rows: int, row_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint if `n_rows`, an upper bound on the row count, is small enough.

    Spark cannot estimate the size of an aggregate or a checkpoint, and by the time it detects a
    small one it has already shuffled the large side. Pass `row_bytes` if any column is non-numeric.
    """
    can_broadcast = fits_in_broadcast(n_rows, row_bytes or _numeric_row_bytes(rows))
    return broadcast(rows) if can_broadcast else rows


def checkpoint_and_broadcast_if_small(
    rows: DataFrame, row_bytes: int | None = None
) -> DataFrame:
    """Checkpoint and count a join side that is likely small, then apply `broadcast_if_small`."""
    rows, metrics = checkpoint_with_metrics(rows, n_rows=count("*"))
    return broadcast_if_small(rows, metrics["n_rows"], row_bytes)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, keeping the left side's key columns.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions. It
    can only split them when both sides were shuffled for the join itself, and a plain equi-join
    would reuse the shuffle that aggregated the lookup table. Null-safe equality hashes differently,
    so skew join optimization still applies. Null keys match only if `match_nulls` is set.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    renames = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in renames.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to the numeric `keys` if they can be broadcast; otherwise return all rows.

    This reduces a large table ahead of a shuffle and never adds a shuffle of its own.
    """
    keys, metrics = checkpoint_with_metrics(keys, n_rows=count("*"))
    if not fits_in_broadcast(metrics["n_rows"], _numeric_row_bytes(keys)):
        return rows
    return lookup(rows, broadcast(keys), keys.columns, "semi", match_nulls=True)


def _bucket_candidates(rows: DataFrame, key: str) -> list[Column]:
    """Return `_bucket` expressions over `key` for several bucket widths, narrowest first."""
    is_integer = dict(rows.dtypes)[key] in ("int", "bigint")
    numeric_key = F.expr(f"bigint(`{key}`)" if is_integer else f"xxhash64(`{key}`)")
    return [shiftright(numeric_key, bits).alias("_bucket") for bits in range(0, 64, 4)]


def prefilter_by_buckets(
    rows: DataFrame, target_keys: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose `key` shares a bucket with one of `target_keys`, a superset of the matches.

    Buckets are contiguous ranges of integer keys, or of hashes for any other type. Uses the
    narrowest width whose bucket list can be broadcast, which suits sequentially assigned ids.
    """
    bucket_exprs = _bucket_candidates(rows, key)
    estimates = target_keys.agg(*map(approx_count_distinct, bucket_exprs)).first()
    for bucket, n_buckets in zip(bucket_exprs, estimates):
        buckets = target_keys.select(bucket).distinct()
        if fits_in_broadcast(2 * n_buckets, _numeric_row_bytes(buckets)):
            return prefilter_by_keys(rows.select("*", bucket), buckets).drop("_bucket")
    return rows


def prefilter_by_bitmap(rows: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Prefilter like `prefilter_by_buckets`, for non-null keys, using one bit per bucket.

    This keeps buckets narrow, often one id wide, even when the target keys span the whole table.
    """
    bucket_exprs = _bucket_candidates(rows, key)
    estimates = target_keys.agg(
        *(approx_count_distinct(shiftright(expr, 6)) for expr in bucket_exprs)
    )
    word_index = shiftright("_bucket", 6)
    mask = F.expr("shiftleft(1L, int(_bucket & 63))")
    for bucket, n_words in zip(bucket_exprs, estimates.first()):
        if fits_in_broadcast(2 * n_words, _BLOOM_WORD_BYTES):
            by_word = target_keys.select(bucket).groupBy(word_index.alias("_word"))
            bitmap = checkpoint_and_broadcast_if_small(
                by_word.agg(bit_or(mask).alias("_bits")), _BLOOM_WORD_BYTES
            )
            is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
            return rows.select("*", bucket).join(bitmap, is_set, "semi").drop("_bucket")
    return rows


class BloomFilter:
    """A Bloom filter that finds the rows that may match one of `keys`, without a shuffle.

    It is stored as a table of 64-bit words that is always small enough to broadcast. Exceeding its
    capacity raises the false positive rate but never causes false negatives.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        n_words = min(
            n_keys // _BLOOM_KEYS_PER_WORD, BROADCAST_BYTES // _BLOOM_WORD_BYTES
        )
        key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
        offsets = range(0, 6 * _BLOOM_BITS_PER_KEY, 6)
        bits = (
            f"shiftleft(1L, int(({key_hash} >> {offset}) & 63))" for offset in offsets
        )
        word_index = F.expr(f"({key_hash} >>> {offsets.stop}) % {max(n_words, 1)}")
        mask = F.expr(" | ".join(bits))
        words = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        self._key_types = set(keys.dtypes)
        self._words = broadcast(checkpoint(words))
        self._passes = (word_index == col("_word")) & (
            mask.bitwiseAND(F.expr("~_bits")) == 0
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        # Equal values of different types hash differently.
        if not self._key_types <= set(rows.dtypes):
            return rows, rows.limit(0)
        candidates, rejected = (
            rows.join(self._words, self._passes, how) for how in ("semi", "anti")
        )
        return candidates, rejected


class ExactBloomFilter(BloomFilter):
    """A `BloomFilter` with no false positives, given the rows' other non-null keys (`other_keys`).

    It records the few of those keys that falsely pass the filter. No rows are shuffled as long as
    that list can be broadcast; beyond that, only rows that pass the filter are shuffled. The key
    columns must have the same types as in the rows.
    """

    def __init__(self, keys: DataFrame, n_keys: int, other_keys: DataFrame):
        super().__init__(keys, n_keys)
        false_positives, _ = super().split(other_keys)
        false_positives, metrics = checkpoint_with_metrics(
            false_positives.distinct(), n_rows=count("*")
        )
        self._names = keys.columns
        self._errs_rarely = fits_in_broadcast(
            metrics["n_rows"], _numeric_row_bytes(false_positives)
        )
        self._mistaken = broadcast_if_small(false_positives, metrics["n_rows"])

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those that match one of the keys and those that do not."""
        passes_filter = self._passes & all_not_null(*self._names)
        candidates, rejected = (
            rows.join(self._words, passes_filter, how) for how in ("semi", "anti")
        )
        matched = lookup(candidates, self._mistaken, self._names, "anti")
        if not self._errs_rarely:
            return matched, rejected.union(
                lookup(candidates, self._mistaken, self._names, "semi")
            )
        false_positives = self._mistaken.withColumn("_mistaken", lit(True))
        flagged = lookup(
            rows.join(self._words, passes_filter, "left"), false_positives, self._names
        )
        return matched, flagged.filter("_bits IS NULL OR _mistaken").drop(
            "_word", "_bits", "_mistaken"
        )


def anti_join_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti-join `rows` against the numeric `keys`, shuffling only the rows that may match."""
    if fits_in_broadcast(n_keys, _numeric_row_bytes(keys)):
        return lookup(rows, broadcast(keys), keys.columns, "anti")
    candidates, unmatched = BloomFilter(keys, n_keys).split(rows)
    return unmatched.union(lookup(candidates, keys, keys.columns, "anti"))


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join each row to the latest `history` row for its key on or before its `day`.

    `history` must have at most one row per key and day. Only the distinct requested days enter the
    window, so a partition's size is bounded by the date range however many rows the key has. Rows
    with a null key or day, or with no prior history, get nulls.
    """
    join_keys = [*keys, day]
    value_columns = [name for name in history.columns if name not in join_keys]
    versions = history.filter(all_not_null(*join_keys)).select(
        *join_keys, struct(*value_columns).alias("_known")
    )
    probes = rows.filter(all_not_null(*join_keys)).select(*join_keys).distinct()
    is_probe = col("_known").isNull()
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(day, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        versions.unionByName(probes, allowMissingColumns=True)
        .withColumn("_latest", last("_known", ignorenulls=True).over(as_of_window))
        .filter(is_probe)
        .select(*join_keys, "_latest.*")
    )
    return lookup(rows, as_of_values, join_keys)
