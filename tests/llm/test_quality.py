import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts, collect_rows
from tillhouse.llm.quality import (
    COUNT_COLUMNS,
    QualityRule,
    evaluate_quality,
    build_group_sketches,
    compute_text_counts,
    compute_thresholds,
)


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    dup_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(dup_positions),
    )


def test_counts_and_base_rules_match_reference_on_edge_cases(spark):
    rng, parts = random.Random(0), [
        "a",
        "A",
        "é#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r",
        "\u00a0",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=n % 70))) for n in range(400)
    ] + EDGE_CASE_ROWS
    vocab = [f"w{n}" for n in range(90)]
    boundary_cases = [vocab[:49], vocab[:50], vocab + vocab[:30], vocab + vocab[:31]]
    rows += [(500 + n, " ".join(words)) for n, words in enumerate(boundary_cases)]
    expected = Counter()
    for doc_id, text, *_ in rows:
        counts = compute_reference_counts(text)
        expected[doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0]] += 1
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    evaluated = evaluate_quality(docs, docs.columns)
    assert (
        collect_row_counts(evaluated, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert evaluated.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_adapt_to_each_language_and_source(spark):
    def generate_markdown(seed):
        return generate_text(seed, 120, words_per_line=2).replace("\n", "\n* ")

    def generate_long_words(seed):
        return generate_text(seed, 600, words_per_line=5).replace(" ", "")

    rows = [(n, generate_text(n, 80 + n), "en", "web") for n in range(100)]
    rows += [(n, generate_markdown(n), "en", None) for n in range(100, 130)]
    rows += [(n, generate_long_words(n), "de", "web") for n in range(130, 160)]
    rows += [
        (200, generate_markdown(200), "en", "web"),
        (201, generate_long_words(201), "en", "web"),
    ]
    rows += [
        (202, generate_long_words(202), "de", "a rare source"),
        (203, generate_markdown(203), "xx", "web"),
    ]
    evaluated = evaluate_quality(create_documents_df(spark, rows))
    rejected = dict(
        collect_rows(evaluated.filter("NOT kept"), "doc_id", "failed_rules")
    )
    assert rejected == {200: ["symbols"], 201: ["word_length"], 203: ["symbols"]}


def test_bounds_use_group_tail_when_iqr_is_zero(spark):
    def generate_repetitive_text(seed, n_repeats, n_lines=60):
        width = 1200 // n_lines
        lines = generate_text(
            seed, width * (n_lines - n_repeats - 1), words_per_line=width
        )
        return lines + "\nrefrain" * (n_repeats + 1)

    rows = [
        (n, generate_repetitive_text(n, 0 if n % 10 else 1), "en", "news")
        for n in range(200)
    ]
    rows += [
        (n, generate_repetitive_text(n, 0 if n % 10 else 7), "en", "songs")
        for n in range(200, 400)
    ]
    rows += [
        (400, generate_repetitive_text(400, 20), "en", "news"),
        (401, generate_repetitive_text(401, 20), "en", "songs"),
    ]
    rows += [(402, generate_repetitive_text(402, 1, n_lines=5), "en", "news")]
    rejected = evaluate_quality(create_documents_df(spark, rows)).filter("NOT kept")
    assert collect_rows(rejected, "doc_id", "failed_rules") == [
        (400, ["duplicate_lines"])
    ]


def test_outlier_dominated_tail_does_not_widen_bounds(spark):
    rows = [
        (n, generate_text(n, 100) + ("" if n % 10 else "#" * 20)) for n in range(200)
    ]
    rejected = collect_rows(
        evaluate_quality(create_documents_df(spark, rows)).filter("NOT kept"), "doc_id"
    )
    assert sorted(rejected) == [(n,) for n in range(0, 200, 10)]


def test_merged_batch_sketches_yield_full_dataset_thresholds(spark):
    rules = [QualityRule("words", "double(n_words)", least_spread=1, low=True)]
    counts = compute_text_counts(
        create_documents_df(spark, [(n, "word " * n) for n in range(1, 101)])
    )
    sketches = [
        build_group_sketches(counts.filter(predicate), rules)
        for predicate in ("doc_id <= 30", "doc_id > 30")
    ]
    bounds = collect_rows(
        compute_thresholds(sketches[0].union(sketches[1]), rules, spreads=1), "words.*"
    )
    assert bounds == [pytest.approx((25 - 50, 75 + 50))]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "no usable text"])
def test_handles_input_without_usable_text(spark, rows):
    assert collect_rows(evaluate_quality(create_documents_df(spark, rows)), "kept") == [
        (False,)
    ] * len(rows)
