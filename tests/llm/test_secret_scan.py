"""Secret scanning tests. All keys and passwords are synthetic."""

import itertools
import random
import re
import string

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillhouse.llm.crf import compute_marginals, viterbi
from tillhouse.llm.secret_scan import find_secrets, fit_secret_tagger

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_key(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def tagger(spark):
    def generate_snippet(n):
        return [
            f"password={generate_key(n, '0123456789abcdef', 18)}",
            f'token = "{generate_key(n, "0123456789abcdef", 40)}"',
            f"AKIA{generate_key(n, string.ascii_uppercase + '234567', 16)}",
            generate_key(n, string.digits, 16),
            f"pat.{n}@mail{n % 9}.example.com",
            "",
        ][n % 6]

    rows = [
        (n, f"{generate_text(n, 30)} {generate_snippet(n)} {generate_text(-n, 30)}")
        for n in range(600)
    ]
    return fit_secret_tagger(
        with_conflicting_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS))
    )


def enumerate_paths(emissions, transitions):
    paths = list(itertools.product(range(3), repeat=len(emissions)))
    scores = [
        sum(
            transitions[a, b] + row[b] for a, b, row in zip((0, *path), path, emissions)
        )
        for path in paths
    ]
    return paths, np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, 1, *rng.integers(0, 7, seed)])
    emissions = rng.normal(size=(offsets[-1], 3))
    transitions = 2 * rng.normal(size=(3, 3))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence_emissions in np.split(emissions, offsets[1:-1]):
        paths, probs = enumerate_paths(sequence_emissions, transitions)
        best_tags += paths[probs.argmax()]
        marginals.append(
            sum(prob * np.eye(3)[list(path)] for path, prob in zip(paths, probs))
        )
        for path, prob in zip(paths, probs):
            for transition in zip((0, *path), path):
                transition_counts[transition] += prob
    assert viterbi(emissions, transitions, offsets).tolist() == best_tags
    actual_marginals, actual_transition_counts = compute_marginals(
        emissions, transitions, offsets
    )
    np.testing.assert_allclose(actual_marginals, np.vstack(marginals))
    np.testing.assert_allclose(actual_transition_counts, transition_counts)


def test_rule_spans_match_reference_regexes_on_edge_cases(spark, tagger):
    rng = random.Random(0)
    parts = [*" =:\"'é😀\n-", "PassWord", "api_key", "ſecret", "token="]
    parts += ["AKIA", "ABCDEFGH", "0123abcdef12"]
    rows = [
        (n, "".join(rng.choices(parts, k=n % 50))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    rows += [
        (1, "secret=abcdef é " * 5000),
        (2, "a" * 100_000),
        (3, "0" * 23 + "apikey:123456"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual = collect_rows(find_secrets(docs, tagger, docs.columns), "text", "spans")
    assert len(actual) == len(rows)
    for text, spans in actual:
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ]
        assert base_spans == find_reference_rule_spans(text)
        assert [span["start"] for span in spans] == sorted(
            span["start"] for span in spans
        )


def test_crf_detects_unseen_key_formats_without_false_positives(spark, tagger):
    keys = [
        generate_key(n, string.ascii_letters + string.digits, 32) for n in range(100)
    ]
    non_secrets = [generate_key(n, string.digits, 16) for n in range(50)]
    non_secrets += [
        "incomprehensibilities",
        "Uncharacteristically",
        "GRÖSSENÄNDERUNGEN",
        "",
    ] * 25
    rows = [
        (n, f"é {generate_text(900 + n, 40)} {value} {generate_text(n, 9)}")
        for n, value in enumerate(keys + non_secrets)
    ]
    detected = {
        text[span["start"] : span["end"]]
        for text, spans in collect_rows(
            find_secrets(create_documents_df(spark, rows), tagger, ["text"])
        )
        for span in spans
    }
    assert len(detected & set(keys)) >= 95
    assert all(any(key in span_text for key in keys) for span_text in detected)


def test_tagger_trained_on_empty_input_tags_nothing(spark):
    tagger = fit_secret_tagger(create_documents_df(spark, []))
    assert collect_rows(find_secrets(create_documents_df(spark, []), tagger)) == []
    assert collect_rows(
        find_secrets(create_documents_df(spark, [(1, "aB3dE5gH7jK9mN1p")]), tagger)
    ) == [(1, [])]
