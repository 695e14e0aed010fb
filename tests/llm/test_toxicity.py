"""Toxicity model tests. The insults are nonsense words made up for the tests."""

import random
from itertools import accumulate
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table
from tests.test_volume import collect_shuffle_metrics
from tillhouse.llm import toxicity
from tillhouse.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity

INSULTS = [
    "grobnik",
    "zarfle",
    "snivqy",
    *(f"blargh{suffix}" for suffix in "abcdefghijklmnop"),
]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split(" ")
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(INSULTS[:3] * 4 + INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 100) if n % 6 else generate_toxic_text(n))
        for n in range(600)
    ]
    near_duplicates = [
        (n, f"the village bakery {generate_toxic_text(0)} {n}") for n in range(600, 700)
    ]
    labels = [(n, int(n % 6 == 0 or n >= 600)) for n in range(700)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        *((row[0], 0) for row in EDGE_CASE_ROWS[:4]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + near_duplicates + EDGE_CASE_ROWS)
    )
    return fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))


def compute_reference_segments(scores, offset=0):
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *compute_reference_segments(scores[:a], offset),
        (offset + a, offset + b - 1, sum(scores[a:b])),
        *compute_reference_segments(scores[b:], offset + b),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    gains = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(gains) == compute_reference_segments(scores)


def test_classifies_unseen_documents(spark, model):
    rows = [
        (n, generate_text(n, 100) if n % 2 else generate_toxic_text(n))
        for n in range(2000, 2200)
    ]
    predictions = dict(
        collect_rows(
            score_toxicity(create_documents_df(spark, rows), model),
            "doc_id",
            "predicted",
        )
    )
    assert predictions == {n: 1 - n % 2 for n, _ in rows}


def test_locates_every_toxic_passage_in_long_document(spark, model):
    passages = ["GROBNIK, you “zarfle” snivqy", "blarghest blarghish zarfle grobnik"]
    text = f"é😀 {generate_text(1, 30_000)} {passages[0]}! {generate_text(2, 30_000)} {passages[1]}"
    scored_df = score_toxicity(create_documents_df(spark, [(1, text)]), model)
    [(detected, predicted)] = collect_rows(scored_df, "passages", "predicted")
    assert [text[passage["start"] : passage["end"]] for passage in detected] == passages
    assert predicted == 1 and all(passage["e_value"] < 0.05 for passage in detected)


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, model):
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, "the village bakery")]), model
    )
    assert collect_rows(scored_df, "passages", "predicted") == [([], 0)]


def test_heavy_duplication_does_not_bias_words_with_many_contexts(spark):
    def make_text(n):
        return generate_toxic_text(n) if n % 10 == 0 else generate_text(n, 100)

    def insert_common_words(text, seed):
        rng = random.Random(f"everyday {seed}")
        words = text.split(" ")
        for word in rng.sample(common_words, 2):
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    common_words = "village bakery sells fresh bread every morning".split()
    rows = [(n, insert_common_words(make_text(n), n)) for n in range(20_000)]
    duplicate_text = " ".join([*common_words, *INSULTS[:3]])
    rows += [(n, duplicate_text) for n in range(20_000, 30_000)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n % 10 == 0 or n >= 20_000)) for n, _ in rows]
    )
    model = fit_toxicity(create_documents_df(spark, rows), labels_df)

    unseen_rows = [
        (n, f"{' '.join(common_words)} {make_text(n)}") for n in range(40_000, 40_200)
    ]
    predictions = collect_rows(
        score_toxicity(create_documents_df(spark, unseen_rows), model),
        "doc_id",
        "predicted",
    )
    assert [n for n, predicted in predictions if predicted != (n % 10 == 0)] == []
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, " ".join(common_words))]), model
    )
    assert collect_rows(scored_df, "passages", "predicted") == [([], 0)]


def test_contexts_are_counted_exactly_and_split_between_their_labels(spark):
    rows = [(f"left{n} word right", 1, 0) for n in range(1000)] * 2
    rows += [("a word apart", 1, 1)] * 100 + [("a word apart", 0, 2)] * 300
    word_counts_df = toxicity._count_words(
        table(spark, "text string, toxic int, fold int", rows)
    )
    top_word_df = toxicity._explode_views(
        word_counts_df.orderBy("n_4", ascending=False).limit(1)
    )
    assert sorted(collect_rows(top_word_df, "view", "n_toxic", "n")) == [
        (0, 0.25, 1),
        (1, 1000, 1001),
        (2, 1001, 1001),
        (3, 1000.25, 1001),
        (4, 1000.25, 1001),
    ]


def test_learns_insults_with_few_contexts_without_flagging_benign_phrases(spark):
    def make_text(n):
        insult = f"you{n // 20 % 12} wuzzock there" if n % 20 == 0 else ""
        rare_insult = f"a{n} drizzpot b{n}" if n % 60 == 0 else ""
        return f"{insult} {rare_insult} {generate_text(n, 40)} kind{n % 23} regards"

    # This min_share requires about 30 contexts, as the default does for half a million examples.
    rows = [(n, make_text(n)) for n in range(3000)] + [
        (n, make_text(20)) for n in range(3000, 3300)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n % 20 == 0 or n >= 3000)) for n, _ in rows]
    )
    model = fit_toxicity(create_documents_df(spark, rows), labels_df, min_share=0.006)
    test_df = create_documents_df(
        spark, enumerate(f"{word} " * 3 for word in ("wuzzock", "drizzpot", "regards"))
    )
    passages = dict(collect_rows(score_toxicity(test_df, model), "doc_id", "passages"))
    assert [len(passages[n]) for n in range(3)] == [1, 1, 0]


def test_edge_case_rows_are_not_toxic(spark, model):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    actual = collect_rows(
        score_toxicity(docs_df, model, docs_df.columns), "score", "predicted"
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(0 <= score < 0.1 and predicted == 0 for score, predicted in actual)


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert collect_rows(score_toxicity(create_documents_df(spark, []), model)) == []
    assert collect_rows(
        score_toxicity(create_documents_df(spark, [(1, "grobnik")]), model), "predicted"
    ) == [(0,)]


def test_max_examples_downsamples_training_data_without_losing_accuracy(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_text(n, 100) if n % 6 else generate_toxic_text(n))
            for n in range(3000)
        ],
    )
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 6 == 0)) for n in range(3000)])
    with mock.patch.object(
        toxicity, "_fit_lexicon", wraps=toxicity._fit_lexicon
    ) as fit_spy:
        model = fit_toxicity(docs_df, labels_df, max_examples=600)
    assert fit_spy.call_args.args[0].count() == pytest.approx(600, rel=0.15)
    assert (
        score_toxicity(docs_df, model)
        .filter("predicted != int(doc_id % 6 = 0)")
        .isEmpty()
    )


def test_shuffle_bytes_per_word_occurrence_are_bounded(spark):
    words = [f"{n}word" for n in range(4000)]
    rows = [
        (" ".join(random.Random(n).sample(words, 100)), n % 2, n % 4)
        for n in range(3000)
    ]
    examples_df = table(spark, "text string, toxic int, fold int", rows).coalesce(1)
    word_counts_df = toxicity._count_words(examples_df)
    assert max(
        collect_shuffle_metrics(word_counts_df, "shuffleBytesWritten")
    ) < 18 * 100 * len(rows)
