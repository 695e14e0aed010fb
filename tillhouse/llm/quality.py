"""Quality rules whose thresholds adapt to each language and source.

Each text metric is aggregated into one KLL quantile sketch per language and source. A document
fails a rule if it lies far outside its group's interquartile range (IQR). This rejects outliers
rather than a fixed fraction: a clean source loses no documents, and a language with long words is
not penalized.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    md5,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tillhouse.llm.batches import (
    WORD_BYTE_CLASSES,
    Tokens,
    build_byte_classes,
    flatten_bytes,
    map_arrow_slices,
    dictionary_encode,
    lengths_to_offsets,
)
from tillhouse.llm.expressions import (
    ASCII_WHITESPACE,
    get_passthrough_columns,
    text_or_empty,
)
from tillhouse.operators.joins import lookup, checkpoint_and_broadcast_if_small
from tillhouse.runtime import materialize_as_parquet

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"

_OUTPUT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "failed_rules", "kept")
_LINE_BYTE_CLASSES = build_byte_classes("\n")

# A sketch is exact up to this many documents. Beyond that it has a random rank error of up to about
# 0.3%, so the thresholds of a large group can differ slightly between runs.
_SKETCH_SIZE = 1024

# Quantile used to estimate a metric's spread when most documents have the same value.
_TAIL_QUANTILE = 0.975


@dataclass(frozen=True)
class QualityRule:
    """A SQL metric over `COUNT_COLUMNS`, and whether it has a lower and an upper bound.

    `least_spread` replaces the IQR when the IQR is smaller, for example when nearly all documents
    have the same value.

    A rare-event metric also has a `grain`, the SQL expression for the increment per event. For such
    metrics the length of the group's upper tail replaces `least_spread` if it is shorter; a longer
    tail may consist of the outliers themselves. Texts with only a few events are exempt from the
    tighter bound.
    """

    name: str
    measure: str
    least_spread: float
    low: bool = False
    high: bool = True
    grain: str | None = None


_ONE_WORD = "try_divide(1, n_words)"
_ONE_LINE = "try_divide(1, n_lines)"

QUALITY_RULES = (
    QualityRule("length", "ln(n_words)", 0.7, low=True, high=False),
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.4, low=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03, grain=_ONE_WORD),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12, grain=_ONE_LINE
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", 0.12, grain=_ONE_LINE
    ),
)


def evaluate_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    spreads: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the `keep` columns plus `COUNT_COLUMNS`, `base_failed`, `failed_rules` and `kept`.

    The base rules reject texts that are too short or mostly repetition, in any language. The
    remaining texts determine the thresholds and are kept if they pass every rule. Texts are read
    once and not shuffled.

    Returns one row per input row, and duplicate rows each count toward the thresholds. A null or
    empty text has no words and fails the base rules. A null language or source forms its own group.
    Thresholds are inclusive. Outputs replace passthrough columns of the same name.
    """
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    rows = docs.select(
        struct(*get_passthrough_columns(keep, _OUTPUT_COLUMNS)).alias("carried"),
        *GROUP_COLUMNS,
        "text",
    )
    counts = compute_text_counts(rows, ["carried", *GROUP_COLUMNS]).withColumn(
        "base_failed", base_failed
    )
    counts = materialize_as_parquet(counts, "text-counts")
    sketches = materialize_as_parquet(
        build_group_sketches(counts.filter(~col("base_failed")), rules), "sketches"
    )
    thresholds = compute_thresholds(sketches, rules, spreads, min_group_size)
    thresholds = thresholds.select(_group_key(), *(rule.name for rule in rules))
    with_thresholds = lookup(
        counts.withColumn("group", _group_key()),
        checkpoint_and_broadcast_if_small(thresholds, 64 * (len(rules) + 1)),
        ["group"],
    )

    def get_name_if_failed(rule: QualityRule) -> Column:
        value = expr(rule.measure)
        bounds = col(rule.name)
        too_high = value > bounds["high"]
        if rule.grain:
            increment = least(expr(rule.grain), lit(rule.least_spread))
            too_high &= F.round(value - spreads * increment, 12) > 0
        return when((value < bounds["low"]) | too_high, rule.name)

    return (
        with_thresholds.withColumn(
            "failed_rules", array_compact(array(*map(get_name_if_failed, rules)))
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select("carried.*", *_OUTPUT_COLUMNS)
    )


def compute_text_counts(
    docs: DataFrame, keep: Sequence[str] = ("doc_id", *GROUP_COLUMNS)
) -> DataFrame:
    """Return the `keep` columns and the `COUNT_COLUMNS` of each `text`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by trigrams that occur more than once.
    """
    output_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return map_arrow_slices(
        docs, keep, [text_or_empty()], _compute_batch_counts, output_schema
    )


def build_group_sketches(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Aggregate `n_docs` and one sketch per rule by group. Results can be merged across batches."""
    sketches = (
        kll_sketch_agg_double(zeroifnull(expr(rule.measure)), _SKETCH_SIZE).alias(
            rule.name
        )
        for rule in rules
    )
    return counts.groupBy(*GROUP_COLUMNS).agg(count("*").alias("n_docs"), *sketches)


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    spreads: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Compute each rule's `low` and `high` bounds per group, `spreads` IQRs beyond the quartiles.

    A group may have several rows of sketches. A group with fewer than `min_group_size` documents
    falls back to its language's bounds, or to the corpus bounds if the language is also too small.
    """

    def compute_bounds(rule: QualityRule) -> Column:
        q1, q3 = (
            kll_sketch_get_quantile_double(rule.name, lit(q)) for q in (0.25, 0.75)
        )
        min_iqr = lit(rule.least_spread)
        if rule.grain:
            tail_length = (
                kll_sketch_get_quantile_double(rule.name, lit(_TAIL_QUANTILE)) - q3
            )
            min_iqr = least(tail_length, min_iqr)
        margin = spreads * greatest(q3 - q1, min_iqr)
        return struct(
            when(lit(rule.low), q1 - margin).alias("low"),
            when(lit(rule.high), q3 + margin).alias("high"),
        ).alias(rule.name)

    def aggregate_thresholds(
        output_column: str, min_docs: int, *keys: str
    ) -> DataFrame:
        merged_sketches = (
            kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
            for rule in rules
        )
        groups = sketches.groupBy(*keys).agg(
            F.sum("n_docs").alias("n_docs"), *merged_sketches
        )
        thresholds = when(
            col("n_docs") >= min_docs, struct(*map(compute_bounds, rules))
        )
        return groups.select(*keys, thresholds.alias(output_column))

    sketches = sketches.withColumn("corpus", col("n_docs") > 0)
    groups = aggregate_thresholds("own", min_group_size, "corpus", *GROUP_COLUMNS)
    groups = lookup(
        groups,
        aggregate_thresholds("of_lang", min_group_size, "lang"),
        ["lang"],
        match_nulls=True,
    )
    groups = groups.join(
        broadcast(aggregate_thresholds("of_corpus", 1, "corpus")), "corpus"
    )
    effective_thresholds = coalesce("own", "of_lang", "of_corpus").alias("chosen")
    return groups.select(*GROUP_COLUMNS, effective_thresholds).select(
        *GROUP_COLUMNS, "chosen.*"
    )


def _group_key() -> Column:
    """Build a fixed-width join key, so the threshold table's size follows from its row count."""
    return md5(to_json(struct(*GROUP_COLUMNS))).alias("group")


def _compute_batch_counts(texts: pa.Array) -> list[np.ndarray]:
    words = Tokens(texts, WORD_BYTE_CLASSES)
    lines = Tokens(texts, _LINE_BYTE_CLASSES)

    def sum_per_text(tokens: Tokens, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[tokens.offsets])

    def count_bytes_per_token(
        tokens: Tokens, counted_bytes: Sequence[int]
    ) -> np.ndarray:
        data, offsets = flatten_bytes(tokens.vocabulary)
        is_counted = np.isin(np.arange(256), counted_bytes)
        return np.diff(lengths_to_offsets(is_counted[data])[offsets])[tokens.codes]

    has_word = (
        count_bytes_per_token(
            lines, [byte for byte in range(256) if chr(byte) not in ASCII_WHITESPACE]
        )
        > 0
    )
    is_duplicate = np.ones(len(lines.codes), bool)
    is_duplicate[
        np.unique(_encode_pairs(lines.owners, lines.codes), return_index=True)[1]
    ] = False
    return [
        np.diff(words.offsets),
        sum_per_text(
            words, count_bytes_per_token(words, [*range(0x80), *range(0xC0, 0x100)])
        ),
        sum_per_text(words, count_bytes_per_token(words, list(SYMBOLS))),
        sum_per_text(lines, has_word),
        sum_per_text(lines, has_word & is_duplicate),
        sum_per_text(words, _in_repeated_window(words)),
    ]


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode element-wise pairs, giving each distinct pair a small integer code."""
    return dictionary_encode(first << 32 | second)[0]


def _in_repeated_window(words: Tokens) -> np.ndarray:
    doc_word_codes = _encode_pairs(words.owners, words.codes)
    trigrams = _encode_pairs(
        _encode_pairs(doc_word_codes[:-2], doc_word_codes[1:-1]), doc_word_codes[2:]
    )
    # A trigram that crosses a text boundary mixes codes from different texts, so it is unique.
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_covered = np.zeros(len(doc_word_codes), bool)
    for shift in range(3):
        is_covered[repeat_starts + shift] = True
    return is_covered
