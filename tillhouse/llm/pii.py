"""Find personal data by weak supervision, with built-in functions only.

Patterns propose candidate spans, on which regex, gazetteer and context labelers vote or abstain.
Expectation-maximisation (Raykar et al., 2010) estimates each labeler's reliability together with a
logistic classifier over the spans' traits, without a single true label. It works on the counts of
each combination of votes and traits, a table whose size does not depend on the corpus.

Well-formed email and IPv4 addresses, card numbers and international phone numbers are *base* spans
and are always reported. The classifier adds to them.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    concat,
    exp,
    explode,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    struct,
    transform,
    when,
)

from tillhouse.llm.expressions import (
    prefilter_text,
    bind_once,
    find_regex_matches,
    text_or_empty,
    select_with_outputs,
)
from tillhouse.llm.pii_labelers import (
    LABELERS,
    MIN_CARD_DIGITS,
    Labeler,
    count_digits,
    is_well_formed,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "name", "address")

# Quantifiers are possessive and a match starts only where a run of its characters does. That finds
# the same spans as the plain patterns, in linear time and without recursion.
_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
    r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_EXTENDED_PATTERNS = {
    "email": r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    "phone": r"(?=[(0-9])(?<![0-9+]|[0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])"
    r"[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
    "ssn": r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
    "address": r"[0-9](?<![0-9.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}",
}
_CONTEXT_CHARS = 32

# Each trait sorts a span into a few classes, numbered from 0.
_SPAN_FEATURES: Mapping[str, tuple[int, Callable[[Column], Column]]] = {
    "kind": (len(KINDS), lambda span: span["kind_number"]),
    "length": (5, lambda span: least(floor(log2(length(span["value"]))) - 1, lit(4))),
    "opens_sentence": (2, lambda span: span["before"].rlike(r"(?:^|[.!?] |\n)\z")),
    "follows_colon": (2, lambda span: span["before"].rlike(r": *\z")),
}

# The odds of a candidate before any evidence, and how strongly the traits are held back.
_PRIOR_LOG_ODDS = math.log(1 / 3)
_SHRINKAGE = 0.05

# A labeler's stated reliability is worth this many votes, and no estimate makes it infallible.
_PRIOR_VOTES = 20
_MAX_RELIABILITY = 0.99


@dataclass(frozen=True)
class SpanClassifier:
    """A span's log-odds: the weights of its traits, plus each vote times its labeler's log-odds."""

    labelers: Sequence[Labeler]
    reliabilities: Mapping[str, float]
    trait_weights: Mapping[str, Sequence[float]]

    def probability(self, span: Column) -> Column:
        log_odds = lit(_PRIOR_LOG_ODDS)
        for name, (_, trait) in _SPAN_FEATURES.items():
            log_odds += get(
                lit(list(self.trait_weights[name])), trait(span).cast("int")
            )
        for labeler in self.labelers:
            reliability = self.reliabilities[labeler.name]
            log_odds += labeler.vote(span) * math.log(reliability / (1 - reliability))
        return 1 / (1 + exp(-log_odds))


def fit_span_classifier(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, tolerance: float = 1e-5
) -> SpanClassifier:
    """Learn from the votes on every candidate in every `text`. With none, the priors stand."""
    found = docs.select(explode(_find_candidate_spans(text_or_empty())).alias("span"))
    span = col("span")
    evidence = [trait(span) for _, trait in _SPAN_FEATURES.values()] + [
        it.vote(span) for it in labelers
    ]
    combinations = found.groupBy(
        array(*(column.cast("int") for column in evidence))
    ).count()
    table = np.array(
        sorted([*combination, n] for combination, n in combinations.collect()), int
    )
    traits, votes, counts = np.hsplit(
        table.reshape(-1, len(evidence) + 1), [len(_SPAN_FEATURES), -1]
    )

    sizes = [size for size, _ in _SPAN_FEATURES.values()]
    features = np.hstack(
        [np.eye(size)[classes] for size, classes in zip(sizes, traits.T)]
    )
    reliabilities, weights = _fit_label_model(
        features, votes, counts[:, 0], labelers, tolerance
    )
    return SpanClassifier(
        labelers,
        {
            labeler.name: value
            for labeler, value in zip(labelers, reliabilities.tolist())
        },
        {
            name: part.tolist()
            for name, part in zip(_SPAN_FEATURES, np.split(weights, np.cumsum(sizes)))
        },
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    keep: Sequence[str] = ("doc_id",),
    min_probability: float = 0.5,
) -> DataFrame:
    """The columns in `keep`, and the `spans` of each `text`, without a shuffle.

    A span has its `kind`, `start` and `end` in code points, whether it `is_base`, and the
    classifier's `probability`. They are ordered as `KINDS`, then by start and end. Spans of
    different kinds may overlap.

    Every row gives one row, whatever its length and even if it is repeated or has no id. A null or
    empty text has no spans. The output replaces a kept column of the same name.
    """
    rated = transform(
        array_sort(_find_candidate_spans(text_or_empty())),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            _is_base_span(span).alias("is_base"),
            classifier.probability(span).alias("probability"),
        ),
    )
    spans = F.filter(
        rated, lambda span: span["is_base"] | (span["probability"] >= min_probability)
    )
    return select_with_outputs(docs, keep, spans=spans)


def _is_base_span(span: Column) -> Column:
    is_long_enough = (span["kind"] != "card") | (count_digits(span) >= 16)
    return span["by_base_pattern"] & is_long_enough & is_well_formed(span)


def _find_candidate_spans(text: Column) -> Column:
    def proposals(within: Column, kind: str, by_base_pattern: bool) -> Column:
        pattern = (_BASE_PATTERNS if by_base_pattern else _EXTENDED_PATTERNS)[kind]
        found = find_regex_matches(within, pattern, _CONTEXT_CHARS)
        if kind == "card":
            found = F.filter(found, lambda it: length(it["value"]) >= MIN_CARD_DIGITS)
        return transform(
            found,
            lambda match: struct(
                lit(KINDS.index(kind)).alias("kind_number"),
                *(
                    match[name].alias(name)
                    for name in ("start", "end", "value", "before", "after")
                ),
                lit(kind).alias("kind"),
                lit(by_base_pattern).alias("by_base_pattern"),
            ),
        )

    def everything(numeric: Column) -> Column:
        return concat(
            proposals(prefilter_text(text, "@"), "email", True),
            proposals(prefilter_text(text, "[at]", "(at)"), "email", False),
            proposals(text, "name", False),
            *(proposals(numeric, kind, True) for kind in ("ip", "card", "phone")),
            *(proposals(numeric, kind, False) for kind in ("phone", "ssn", "address")),
        )

    return bind_once(when(text.rlike("[0-9]"), text).otherwise(""), everything)


def _fit_label_model(
    features: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    labelers: Sequence[Labeler],
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The labelers' reliabilities and the features' weights, for rows that occur `counts` times."""

    def logistic(log_odds: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    stated, floors = np.array([(it.reliability, it.at_least) for it in labelers]).T
    penalties = 1 + _SHRINKAGE * (counts @ features)
    # A quarter bounds the logistic curvature, so each step raises the likelihood and EM converges.
    step = np.linalg.inv(features.T * counts @ features / 4 + np.diag(penalties))
    reliabilities = stated
    weights = np.zeros(features.shape[1])
    moved = math.inf
    while moved > tolerance:
        by_traits = _PRIOR_LOG_ODDS + features @ weights
        truth = logistic(
            by_traits + votes @ np.log(reliabilities / (1 - reliabilities))
        )
        n_right = (counts * truth) @ (votes > 0) + (counts * (1 - truth)) @ (votes < 0)
        updated = (n_right + _PRIOR_VOTES * stated) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        updated = np.maximum(floors, np.minimum(updated, _MAX_RELIABILITY))
        change = step @ (
            counts * (truth - logistic(by_traits)) @ features - penalties * weights
        )
        moved = np.abs(np.concatenate([change, updated - reliabilities])).max()
        reliabilities, weights = updated, weights + change
    return reliabilities, weights
