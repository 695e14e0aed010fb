"""Detect toxic passages as maximal scoring segments and use them to score documents.

Each word is scored by its log-odds between toxic and clean documents, with Dirichlet priors that
back off from word to stem to corpus. The linear-time algorithm of Ruzzo and Tompa (1999) finds all
maximal segments. Following Karlin and Altschul (1990), a clean text of n words has
about K n exp(-λ s) segments that score s or more. This E-value determines which passages
are significant, so long texts are not flagged by chance. The significant passages are combined
into the document score.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import (
    Tokens,
    build_byte_classes,
    hash_values,
    build_struct_lists,
    map_arrow_slices,
    dictionary_encode,
    lengths_to_offsets,
    splitmix64,
    is_run_start,
)
from tillhouse.llm.expressions import (
    ASCII_WHITESPACE,
    get_passthrough_columns,
    text_or_empty,
)
from tillhouse.operators.joins import lookup, checkpoint_and_broadcast_if_small
from tillhouse.runtime import checkpoint_with_metrics, materialize_as_parquet

_WORD_BYTES = build_byte_classes(ASCII_WHITESPACE + string.punctuation)
_STEM_LENGTH = 5

# Cross-validation folds. View f of the counts excludes fold f, so the model can be calibrated on
# held-out texts. The last view includes all folds.
_FOLDS = 4

# Counts per term and view: distinct contexts (toxic, total) and documents (toxic, total).
_COUNT_COLUMNS = ("n_toxic", "n", "toxic_docs", "docs")

# Salt each word's contexts into this many buckets to avoid partition skew from frequent words.
_CONTEXT_PARTS = 8

# Strength of the Dirichlet priors, as a pseudocount of word or stem occurrences.
_PRIOR_COUNT = 1.0

# Bit width of an example's group id, which encodes its fold and label.
_GROUP_BITS = (2 * _FOLDS - 1).bit_length()

# Per-word penalty. It keeps the expected score negative, so passages do not extend indefinitely.
_DRIFT = 0.25

# Bin width of the document evidence histogram used for calibration.
_EVIDENCE_STEP = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their log-odds per view (NaN if absent from the view)."""

    terms: np.ndarray
    log_odds: np.ndarray

    def look_up(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Return each word's log-odds per view, falling back to its stem's and then to 0."""
        scores = np.zeros((_FOLDS + 1, len(words)))
        for terms in (stems, words):
            matched_indices = np.flatnonzero(np.isin(terms, self.terms))
            values = self.log_odds[
                :, np.searchsorted(self.terms, terms[matched_indices])
            ]
            scores[:, matched_indices] = np.where(
                np.isnan(values), scores[:, matched_indices], values
            )
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, Karlin-Altschul K and λ for clean text, and logistic calibration parameters."""

    lexicon: Lexicon
    rate: float
    decay: float
    max_e_value: float
    intercept: float = -4.0
    slope: float = 1.0

    def passages(self) -> Column:
        significant = F.filter(
            "segments", lambda segment: self._is_significant(self._surprise(segment))
        )
        return transform(
            significant,
            lambda segment: segment.withField("e_value", exp(-self._surprise(segment))),
        )

    def evidence(self) -> Column:
        """Return the square root of -log(E-value) summed over the significant segments.

        Falls back to the best segment if none is significant.
        """
        neg_log_e_values = transform(
            "segments", lambda segment: self._surprise(segment)
        )
        significant = F.filter(neg_log_e_values, lambda x: self._is_significant(x))
        total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
        return sqrt(greatest(total, array_max(neg_log_e_values)))

    def _surprise(self, segment: Column) -> Column:
        """Return the negative log of the segment's E-value."""
        return self.decay * segment["score"] - log(self.rate * col("n_words"))

    def _is_significant(self, neg_log_e_value: Column) -> Column:
        return neg_log_e_value >= -math.log(self.max_e_value)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 1_000_000,
    significance: float = 4.5,
    min_log_odds: float = 2.0,
    min_share: float = 2e-6,
    max_e_value: float = 0.05,
) -> ToxicityModel:
    """Train a model on the text of the `docs` whose `doc_id` has a `toxic` label of 0 or 1.

    If there are more than `max_examples` labels, about that many are sampled by hash. Up to the
    default limit, the labels are small enough to broadcast, so the join does not shuffle any text.

    A word or stem is scored if its association with the toxic class exceeds both `significance`
    standard deviations and `min_log_odds`. These tests count a word at most once per document and
    once per context (its pair of neighbors), so duplicates of a toxic document do not inflate the
    scores of its harmless words.

    The term must also account for `min_share` of the words in toxic documents, by either document
    count, which admits fixed phrases, or context count, which is not diluted by duplicates of other
    texts. This bounds the lexicon at 6 / `min_share` entries per view.

    Null labels and ids are ignored, and a document with multiple labels takes the maximum. No word
    is scored unless there are both toxic and clean examples.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels, metrics = checkpoint_with_metrics(doc_labels, n=count("*"))
    sampled_labels = doc_labels.filter(
        pmod(xxhash64("doc_id"), max(metrics["n"], 1)) < max_examples
    )
    examples = lookup(
        docs.select("doc_id", "text"),
        checkpoint_and_broadcast_if_small(sampled_labels),
        ["doc_id"],
        "inner",
    )
    examples = examples.withColumn("fold", pmod(F.hash("text"), _FOLDS))
    lexicon = _fit_lexicon(examples, significance, min_log_odds, min_share)
    segments_df = materialize_as_parquet(
        _scan(examples, ["toxic"], lexicon, col("fold")), "toxic-segments"
    )

    # Peaks over threshold: model the segment scores of clean texts as exponential. Five
    # pseudo-observations of score 1 shrink λ towards 1, its value for true log-odds.
    total_score = aggregate(
        "segments", lit(0.0), lambda acc, segment: acc + segment["score"]
    )
    sum_exprs = (
        zeroifnull(F.sum(column))
        for column in ("n_words", size("segments"), total_score)
    )
    n_words, n_segments, score_sum = (
        segments_df.filter("toxic = 0").agg(*sum_exprs).first()
    )
    rate = (n_segments + 1) / (n_words + 1)
    decay = (n_segments + 5) / (score_sum + 5)
    model = ToxicityModel(lexicon, rate, round(decay, 6), max_e_value)

    evidence_bin = F.round(model.evidence() / _EVIDENCE_STEP) * _EVIDENCE_STEP
    histogram = (
        segments_df.groupBy(evidence_bin).agg(count("*"), F.sum("toxic")).collect()
    )
    return _calibrate(model, *np.array(sorted(histogram), float).reshape(-1, 3).T)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `passages`, `score` and `predicted` label of each `text`.

    Each passage has `start` and `end` offsets in code points, a `score` and an `e_value`. The
    document score is the estimated probability of toxicity; 0.5 or higher is predicted toxic.

    Each input row produces one output row regardless of text length, including duplicates and rows
    without an id. Null or empty text scores the same as text with no toxic words. Passages exclude
    prefixes and suffixes that add nothing to their score. Output columns overwrite `keep` columns
    of the same name.
    """
    passthrough = struct(
        *get_passthrough_columns(keep, ("passages", "score", "predicted"))
    ).alias("kept")
    segments_df = _scan(
        docs.select(passthrough, "text"), ["kept"], model.lexicon, lit(_FOLDS)
    )
    score = 1 / (1 + exp(-model.intercept - model.slope * model.evidence()))
    scored_df = segments_df.withColumns({"passages": model.passages(), "score": score})
    return scored_df.selectExpr(
        "kept.*", "passages", "score", "int(score >= 0.5) AS predicted"
    )


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal segment (Ruzzo-Tompa).

    `positive_scores` yields each position with a positive score, along with the cumulative score
    before and after it.
    """
    # Each entry points to the nearest earlier entry that starts at a lower cumulative score, which
    # keeps the search linear.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in positive_scores:
        first, prev_index = position, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= high:
                break
            merge_index = prev_index
            first, _, low, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, position, low, high, prev_index))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _hash_terms(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Hash the vocabulary's words and their stems after lowercasing and trimming punctuation."""
    words = pa.array(
        [word.decode(errors="replace") for word in tokens.vocabulary.to_numpy(False)]
    )
    words = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), "“”„‘’«»¿¡…–—\xa0")
    stem_codes, stems = dictionary_encode(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)
    )
    stems = splitmix64(hash_values(stems))[stem_codes]
    return hash_values(words).view(np.int64), stems.view(np.int64)


def _scan(
    docs: DataFrame, keep: Sequence[str], lexicon: Lexicon, view: Column
) -> DataFrame:
    """Compute each text's `n_words` and maximal `segments` using that row's lexicon view."""

    def scan_batch(texts: pa.Array, views: pa.Array) -> list:
        tokens = Tokens(texts, _WORD_BYTES)
        log_odds = lexicon.look_up(*_hash_terms(tokens))[
            views.to_numpy()[tokens.owners], tokens.codes
        ]
        prefix_sums = lengths_to_offsets(
            np.rint(1024 * (log_odds - _DRIFT)).astype(np.int64)
        )
        positions = np.flatnonzero(np.diff(prefix_sums) > 0)
        positive_scores = list(
            zip(
                positions.tolist(),
                prefix_sums[positions].tolist(),
                prefix_sums[positions + 1].tolist(),
            )
        )
        bounds = pairwise(
            [*np.flatnonzero(is_run_start(tokens.owners[positions])), len(positions)]
        )
        segments = [
            segment
            for start, end in bounds
            for segment in find_maximal_segments(positive_scores[start:end])
        ]
        first, last, scores = np.array(segments, np.int64).reshape(-1, 3).T
        start, end = tokens.spans(first, last)
        fields = {"start": start, "end": end, "score": scores / 1024}
        segments_per_text = build_struct_lists(
            tokens.owners[first], len(texts), **fields
        )
        return [np.diff(tokens.offsets), segments_per_text]

    output_schema = (
        "n_words long, segments array<struct<start: int, end: int, score: double>>"
    )
    return map_arrow_slices(
        docs, keep, [text_or_empty(), view], scan_batch, output_schema
    )


def _extract_word_contexts(texts: pa.Array, groups: pa.Array) -> list:
    """Return each text's distinct words, keyed by a hash of the first occurrence and its neighbors.

    The key's low bits hold the text's group id. Keys are deduplicated within the batch: only the
    first text with a key emits it, and `n_docs` counts the texts that share it.
    """
    tokens = Tokens(texts, _WORD_BYTES)
    words, stems = (terms[tokens.codes] for terms in _hash_terms(tokens))
    is_text_start = is_run_start(tokens.owners)
    prev_words = np.where(is_text_start, 0, np.roll(words, 1))
    next_words = np.where(np.roll(is_text_start, -1), 0, np.roll(words, -1))
    text_word_codes, _ = dictionary_encode(words + tokens.owners)
    first = np.flatnonzero(is_run_start(np.maximum.accumulate(text_word_codes)))
    context_hashes = splitmix64(
        3 * prev_words[first] + 5 * words[first] + 7 * next_words[first]
    )
    keys = (
        context_hashes.view(np.int64) << _GROUP_BITS
        | groups.to_numpy()[tokens.owners[first]]
    )
    key_codes, _ = dictionary_encode(keys)
    is_first_occurrence = is_run_start(np.maximum.accumulate(key_codes))
    first = first[is_first_occurrence]
    keys = keys[is_first_occurrence]
    n_docs = np.bincount(key_codes)
    fields = {"n_docs": n_docs, "word": words[first], "stem": stems[first], "key": keys}
    return [build_struct_lists(tokens.owners[first], len(texts), **fields)]


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute exact toxic and total counts of contexts and documents per word and view.

    A context that occurs under both labels is split in proportion to its document counts. Counting
    it once per label would make any common phrase look 50% toxic as the training set grows.
    """
    output_schema = (
        "mentions array<struct<n_docs: long, word: long, stem: long, key: long>>"
    )
    inputs = [text_or_empty(), expr("int(2 * fold + toxic)")]
    occurrences = map_arrow_slices(
        examples, [], inputs, _extract_word_contexts, output_schema
    )
    # Most contexts occur once, so shuffle them as narrow rows and unpack the key afterwards.
    context = shiftright("key", _GROUP_BITS)
    group = pmod("key", 1 << _GROUP_BITS)
    salt = pmod(context, _CONTEXT_PARTS)
    # Sort by word so the shuffled rows compress to little more than their context hashes.
    occurrences = occurrences.select(inline("mentions")).sortWithinPartitions("word")
    occurrences = occurrences.repartition("word", salt)
    occurrences = occurrences.withColumns(
        {
            "part": salt,
            "context": context,
            "fold": shiftright(group, 1),
            "toxic": group % 2,
        }
    )
    # Spark eliminates a sort below order-insensitive aggregates; using `first` preserves it.
    context_aggs, word_aggs = ["first(stem) stem"], []
    for view in range(_FOLDS + 1):
        context_aggs += [
            f"sum(if(fold != {view} AND toxic = 1, n_docs, 0)) toxic_docs_{view}",
            f"sum(if(fold != {view}, n_docs, 0)) docs_{view}",
        ]
        word_aggs += [
            f"sum(toxic_docs_{view} / greatest(docs_{view}, 1)) n_toxic_{view}",
            f"count_if(docs_{view} > 0) n_{view}",
            f"sum(toxic_docs_{view}) toxic_docs_{view}",
            f"sum(docs_{view}) docs_{view}",
        ]
    contexts = occurrences.groupBy("word", "part", "context").agg(
        *map(expr, context_aggs)
    )
    return contexts.groupBy("stem", "word").agg(*map(expr, word_aggs))


def _fit_lexicon(
    examples: DataFrame, significance: float, min_log_odds: float, min_share: float
) -> Lexicon:
    words = materialize_as_parquet(_count_words(examples), "toxic-words")
    # Each context includes its word, so word counts can be summed by stem without double counting.
    stem_aggs = (F.sum(name).alias(name) for name in words.drop("stem", "word").columns)
    words, stems = _explode_views(words), _explode_views(
        words.groupBy("stem").agg(*stem_aggs)
    )

    sums = (
        words.groupBy("view")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .collect()
    )
    totals_by_view = {row["view"]: row for row in sums}

    def get_view_total(name: str) -> Column:
        values = [
            float(totals_by_view[v][name]) if v in totals_by_view else 0.0
            for v in range(_FOLDS + 1)
        ]
        return get(lit(values), "view")

    def is_frequent(context_count_col: str, doc_count_col: str) -> Column:
        return (
            col(context_count_col) > min_share * get_view_total(context_count_col)
        ) | (col(doc_count_col) > min_share * get_view_total(doc_count_col))

    base_rate = (get_view_total("n_toxic") + 1) / (get_view_total("n") + 2)
    n_toxic = col("n_toxic")
    n = col("n")

    def deviance(observed: Column, expected: Column) -> Column:
        return 2 * zeroifnull(observed * log(observed / expected))

    def posterior(prior: Column) -> Column:
        return (n_toxic + _PRIOR_COUNT * prior) / (n + _PRIOR_COUNT)

    def log_odds(toxic_rate: Column) -> Column:
        odds = toxic_rate / greatest(1 - toxic_rate, lit(1e-12))
        value = least(log(odds * (1 - base_rate) / base_rate), lit(10.0))
        return when(value > min_log_odds, value).otherwise(0.0)

    g_statistic = deviance(n_toxic, n * base_rate) + deviance(
        n - n_toxic, n * (1 - base_rate)
    )
    is_toxic_term = (
        (n_toxic > n * base_rate)
        & (g_statistic > significance**2)
        & is_frequent("n_toxic", "toxic_docs")
    )
    # Each selected stem exceeds `min_share` of its view's toxic occurrences, which bounds the
    # broadcast size.
    stems = stems.filter(is_toxic_term).select(
        "view", "stem", posterior(base_rate).alias("share")
    )
    words = words.join(broadcast(stems), ["view", "stem"], "left")
    words = words.filter(
        is_toxic_term | (col("share").isNotNull() & is_frequent("n", "docs"))
    )
    entries = words.select(
        "view", "word", log_odds(posterior(coalesce("share", base_rate)))
    )
    entries = entries.union(
        stems.select("view", "stem", log_odds(col("share")))
    ).toArrow()

    views, hashes, values = (column.to_numpy() for column in entries.columns)
    terms, term_indices = np.unique(hashes, return_inverse=True)
    lexicon = Lexicon(terms, np.full((_FOLDS + 1, len(terms)), np.nan))
    lexicon.log_odds[views, term_indices] = values
    return lexicon


def _explode_views(counts_df: DataFrame) -> DataFrame:
    """Unpivot to one row of `_COUNT_COLUMNS` per term and `view` in which the term occurs."""
    rows = (
        f"{v}, " + ", ".join(f"{name}_{v}" for name in _COUNT_COLUMNS)
        for v in range(_FOLDS + 1)
    )
    stack_expr = (
        f"stack({_FOLDS + 1}, {', '.join(rows)}) AS (view, {', '.join(_COUNT_COLUMNS)})"
    )
    unpivoted_df = counts_df.selectExpr("*", stack_expr)
    return unpivoted_df.filter("n > 0")


def _calibrate(
    model: ToxicityModel, evidence: np.ndarray, n_docs: np.ndarray, n_toxic: np.ndarray
) -> ToxicityModel:
    """Fit the logistic calibration with Newton's method.

    A weak L2 penalty shrinks the intercept and slope towards the model's current values.
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior = coefficients = np.array([model.intercept, model.slope])
    l2_penalty = 0.1

    def loss(params: np.ndarray) -> float:
        log_loss = (
            n_docs @ np.logaddexp(0, features @ params) - n_toxic @ features @ params
        )
        return log_loss + l2_penalty / 2 * np.sum((params - prior) ** 2)

    while True:
        probability = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = features.T * (n_docs * probability * (1 - probability)) @ features
        neg_gradient = features.T @ (n_toxic - n_docs * probability) - l2_penalty * (
            coefficients - prior
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(2), neg_gradient)
        while loss(coefficients + step) >= loss(coefficients):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return replace(
                    model,
                    intercept=float(coefficients[0]),
                    slope=max(float(coefficients[1]), 0.0),
                )
        coefficients = coefficients + step
