import random
from collections import Counter
from itertools import combinations
from unittest import mock

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts, collect_rows, settings
from tillhouse.llm import near_dedup
from tillhouse.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tillhouse.operators import joins


def get_shingles(text):
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, roots = [get_shingles(row[1]) for row in rows], list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            roots[a] != roots[b]
            and left
            and 7 * len(left & right) >= 3 * (len(left) + len(right))
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return Counter(
        (rows[i][0], len(shingle_sets[i]), rows[root][0], i == root)
        for i, root in enumerate(roots)
    )


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_shuffled_ids(texts):
    return list(zip(random.Random(0).sample(range(len(texts)), len(texts)), texts))


def collect_duplicate_groups(docs):
    return collect_row_counts(
        group_near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept"
    )


def test_groups_match_brute_force_on_chains_ties_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [numbered_words("c", start, start + 100) for start in range(0, 400, 10)]
    at_and_below_threshold = [
        numbered_words(p, 0, n) for p, n in zip("ttuu", (104, 79, 104, 78))
    ]
    short_texts = [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    variants = [
        apply_random_edits(
            numbered_words(f"f{base_id}-", 0, 120), rng.randrange(7), rng
        )
        for base_id in range(20)
        for _ in range(8)
    ]
    rows = (
        with_shuffled_ids(chain + at_and_below_threshold + short_texts + variants)
        + EDGE_CASE_ROWS
    )
    assert collect_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ) == brute_force_near_dedup(rows)


def test_skewed_buckets_find_all_duplicates_with_linear_comparisons(spark):
    rng = random.Random(2)
    passage = numbered_words("p", 0, 84)
    shared_prefix_texts = [
        f"{passage} {numbered_words(f'q{n}-', 0, 20)}" for n in range(300)
    ]
    edited_copies = [
        apply_random_edits(text, 2, rng) for text in shared_prefix_texts[:30]
    ]
    overlapping_clusters = [
        apply_random_edits(numbered_words("n", start, start + 200), 1, rng)
        for start in [0, 36] * 150
    ]
    near_misses = [
        apply_random_edits(numbered_words("m", 0, 200), 5, rng) for _ in range(400)
    ]
    skewed_texts = (
        shared_prefix_texts + edited_copies + overlapping_clusters + near_misses
    )
    rows = with_shuffled_ids(skewed_texts + ["the same text"] * 300)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(joins, "BROADCAST_BYTES", 0),
        mock.patch.object(
            near_dedup, "_verified", wraps=near_dedup._verified
        ) as verify_spy,
    ):
        assert collect_duplicate_groups(
            create_documents_df(spark, rows)
        ) == brute_force_near_dedup(rows)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 2 * len(
        skewed_texts
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_row_counts(deduped, "doc_id", "text", "lang", "source") == Counter(
        set(EDGE_CASE_ROWS[:-1])
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(group_near_duplicates(create_documents_df(spark, []))) == []
