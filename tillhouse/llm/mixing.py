"""Mix sources by target weight, sampling each to its exact word budget.

Each source's documents are ordered pseudo-randomly by a hash. The hash's leading bits divide that
order into ranges that are sorted and summed in parallel, so even a large source is distributed
across all tasks. Documents are sampled in this order for as many epochs as the budget requires.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_substr,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    get_passthrough_columns,
    get_shuffle_partitions,
    text_or_empty,
    select_with_outputs,
)
from tillhouse.operators.ranking import running_totals, with_rank
from tillhouse.runtime import materialize_as_parquet

_OUTPUT_COLUMNS = ("size", "position", "source_size", "target", "taken")

# Ranges are hash-partitioned, so using several per partition reduces skew.
_RANGES_PER_PARTITION = 4


def allocate_mix(
    docs: DataFrame,
    weights: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the `keep` columns with the number of words to sample from each document.

    `weights` maps each `source` to a `weight`. The budget, `total_share` of the corpus word count,
    is split across sources by weight. Each source is capped at `max_epochs` times its `source_size`,
    and the excess is redistributed to the others. Each row has the document's `size` in words, its
    word offset within the source (`position`), the source's `target` and the words `taken` from the
    document, including repeats. Within a source, `taken` sums to the rounded target.

    Each input row produces one output row, and the result is deterministic for a given input and
    seed. Null or empty text has size 0. A null source is treated like any other, and sources without
    a positive weight contribute no words. Duplicate rows are separate documents at adjacent
    positions. Output columns replace `keep` columns of the same name.
    """
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    keyed_docs = docs.select(
        struct(*get_passthrough_columns(keep, _OUTPUT_COLUMNS)).alias("kept"),
        _source_key(),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    ).withColumn("range", shiftright("key", 64 - range_bits))

    ranges = keyed_docs.groupBy("source_key", "range").agg(F.sum("size").alias("size"))
    ranges = ranges.withColumn(
        "range_start", _sum_preceding_sizes(["source_key"], "range")
    )
    ranges = materialize_as_parquet(ranges, "mix-ranges")
    sources = ranges.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = _with_source_targets(sources, weights, total_share, max_epochs)
    ranges = materialize_as_parquet(
        ranges.drop("size").join(targets, "source_key"), "mix-targets"
    )

    position = col("range_start") + _sum_preceding_sizes(["source_key", "range"], "key")
    positioned_docs = keyed_docs.join(ranges, ["source_key", "range"]).withColumns(
        {"position": position, "budget": F.round("target").cast("long")}
    )
    full_epoch_words = "(budget div source_size) * size"
    partial_epoch_words = "least(size, greatest(budget % source_size - position, 0))"
    allocated_words = expr(
        f"if(size = 0, 0, {full_epoch_words} + {partial_epoch_words})"
    )
    return positioned_docs.withColumn("taken", allocated_words).select(
        "kept.*", *_OUTPUT_COLUMNS
    )


def repeat_documents(
    allocated_docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Expand allocations to one row per document and epoch, with `keep` columns, `epoch` and `text`.

    `allocated_docs` is the output of `allocate_mix` with `text` in `keep`. If a source's budget ends
    mid-document, that copy is truncated after its last allocated word. Documents with no words are
    omitted.
    """
    epochs = explode(expr("sequence(0, (taken - 1) div size)"))
    repeated_docs = allocated_docs.filter("taken > 0").withColumn("epoch", epochs)
    remaining_words = col("taken") - col("epoch") * col("size")
    prefix_pattern = concat(
        lit(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}){{"), remaining_words, lit("}+")
    )
    truncated_text = regexp_substr("text", prefix_pattern)
    text = when(remaining_words < col("size"), truncated_text).otherwise(col("text"))
    return select_with_outputs(repeated_docs, keep, epoch=col("epoch"), text=text)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    ranked_sources = with_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight_idx = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source", get(lit(list(weight_cycle)), weight_idx).alias("weight")
    )


def _source_key() -> Column:
    """Return a non-null source key, so that a join and the following window share one shuffle."""
    return coalesce(concat(lit("+"), "source"), lit("")).alias("source_key")


def _sum_preceding_sizes(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_source_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a shared scale, up to its cap.

    Sources reach their caps in ascending order of size-to-weight ratio. Each source yields a
    candidate scale by assuming that all preceding sources are capped. No candidate exceeds the true
    scale and one equals it, so the maximum is used.
    """
    weights = weights.filter("weight > 0").groupBy(_source_key()).sum("weight")
    weights = weights.toDF("source_key", "weight").withColumn(
        "weight", expr("double(weight)")
    )
    sources = materialize_as_parquet(
        sources.join(weights, "source_key", "left").fillna(0.0), "mix-sources"
    )
    cumulative_df = running_totals(
        sources,
        [try_divide("source_size", "weight").asc_nulls_last(), "source_key"],
        {"sizes": col("source_size"), "weights": col("weight")},
    )
    remaining_budget = total_share * col("sizes_total") - max_epochs * expr(
        "sizes - source_size"
    )
    candidate_scale = remaining_budget / expr(
        "greatest(weights_total - weights, 0) + weight"
    )
    scale = (
        cumulative_df.filter("weight > 0").agg(F.max(candidate_scale)).first()[0] or 0.0
    )
    return sources.select(
        "source_key",
        "source_size",
        least(scale * col("weight"), max_epochs * col("source_size")).alias("target"),
    )
