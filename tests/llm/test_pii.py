"""PII detection tests. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillhouse.llm.pii import detect_pii, fit_span_classifier
from tillhouse.llm.pii_labelers import LABELERS, Labeler

PII_EXAMPLES = [
    ("Please call me at {} today.", "phone", "(212) 555-0187"),
    ("She paid with the card {} again.", "card", "3782 822463 10005"),
    ("😀 His SSN is {}.", "ssn", "078-05-1120"),
    ("The letter was for {} in person.", "name", "Mary Johnson"),
    ("We met Dr. {} there.", "name", "Zorbo Quillfeather"),
    ("He lives at {} now.", "address", "12 Maple Street"),
    ("Write to {} soon.", "email", "pat [at] example [dot] org"),
]
NON_PII_EXAMPLES = [
    "Released under the General Public License, version 3.",
    "Your order 212-555-0187 has shipped.",
    "The code 1234567890123 is printed on the box.",
    "The number 4111111111111112 has the wrong checksum.",
    "In 2019 The Beatles were streamed a lot in the United Kingdom.",
    "Part 000-12-3456 is sold out. Host 999.1.1.1 is no host.",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = (n * (1 + i % 2) for i, n in enumerate(reversed(extract_digits(value))))
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


# Prefilter: the naive regexes take quadratic time to reject long runs without these characters.
REQUIRED_SUBSTRINGS = {"email": "@", "ip": "."}


def find_reference_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(
            pattern, text if REQUIRED_SUBSTRINGS.get(kind, "") in text else ""
        )
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def sample(spark):
    texts = [
        template.format(value) for template, _, value in PII_EXAMPLES
    ] + NON_PII_EXAMPLES
    return create_documents_df(spark, list(enumerate(texts * 30)))


@pytest.fixture(scope="module")
def classifier(sample):
    return fit_span_classifier(sample)


def test_base_spans_match_reference_regexes_on_edge_cases(spark, classifier):
    rng = random.Random(0)
    parts = [*"a@@.. -+()_1😀\n", "a@b.c", "255", "256", "007", "1.2.3.4"]
    parts += ["4111 1111 1111 1111", "+1 23"]
    rows = [
        (n, "".join(rng.choices(parts, k=n % 40))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    rows += [
        (1, "7" * 50_000),
        (2, "a@b" + ".c" * 20_000),
        (3, "é a@b.cd 1.1.1.1" * 3000),
    ]
    rows += [(4, "0" * 30 + "1.1.1.1 " + "9" * 30 + ".1.1.1")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual = collect_rows(detect_pii(docs, classifier, docs.columns), "text", "spans")
    assert Counter(text for text, _ in actual) == Counter(row[1] for row in rows)
    for text, spans in actual:
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ]
        assert base_spans == find_reference_base_spans(text or ""), text[:200]


def test_classifier_detects_additional_pii_without_false_positives(sample, classifier):
    detected = {
        (span["kind"], text[span["start"] : span["end"]], span["is_base"])
        for text, spans in collect_rows(detect_pii(sample, classifier, ["text"]))
        for span in spans
    }
    assert detected == {(kind, value, False) for _, kind, value in PII_EXAMPLES}


def test_downweights_contradicting_labeler(sample):
    (cue_labeler,) = (labeler for labeler in LABELERS if labeler.name == "context_cue")
    inverted = Labeler("contrary", 0.7, lambda span: -cue_labeler.vote(span))
    abstaining = Labeler("silent", 0.7, lambda span: lit(0))
    reliabilities = fit_span_classifier(
        sample, [*LABELERS, inverted, abstaining]
    ).reliabilities
    assert reliabilities["contrary"] < 0.6
    # Five of the six sentences with a context cue contain PII; the host example does not.
    assert reliabilities["context_cue"] == pytest.approx(5 / 6, abs=0.07)
    assert reliabilities["silent"] == pytest.approx(0.7)


def test_empty_input_preserves_priors_and_returns_no_spans(spark):
    classifier = fit_span_classifier(create_documents_df(spark, []))
    assert classifier.reliabilities == pytest.approx(
        {labeler.name: labeler.reliability for labeler in LABELERS}
    )
    assert collect_rows(detect_pii(create_documents_df(spark, []), classifier)) == []
