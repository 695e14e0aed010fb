from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts, collect_rows, settings, table
from tillhouse.llm.mixing import (
    allocate_mix,
    assign_round_robin_weights,
    repeat_documents,
)

SOURCES = {"hot": 300, "Z": 2, "a": 40, "é": 60, "\uffff": 5, "😀": 30, None: 20}
ROWS = [
    (100 * n + source_index, generate_text(n, 1 + n * 7 % 90), "en", source)
    for source_index, (source, n_docs) in enumerate(SOURCES.items())
    for n in range(n_docs)
]


def compute_reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del uncapped[source]


def run_allocate_mix(docs, **options):
    return allocate_mix(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), docs.columns, **options
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS + EDGE_CASE_ROWS], ids=["plain", "odd"])
def test_allocation_matches_each_source_budget(spark, rows):
    mix = run_allocate_mix(with_conflicting_columns(create_documents_df(spark, rows)))
    sizes, targets = compute_reference_targets(rows)
    actual = mix.toArrow().to_pylist()
    by_source = defaultdict(list)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["size"] == len(split_words(row["text"]))
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        by_source[row["source"]].append(row)
    for source, group in by_source.items():
        assert abs(sum(row["taken"] for row in group) - targets[source]) <= 0.5
        assert sum(row["taken"] % row["size"] > 0 for row in group if row["size"]) <= 1
        end_offsets = {row["position"] + row["size"] for row in group}
        assert {row["position"] for row in group} | {sizes[source]} == end_offsets | {0}

    output_sizes = Counter()
    for source, text in collect_rows(
        repeat_documents(mix, mix.columns), "source", "text"
    ):
        output_sizes[source] += len(split_words(text))
    assert output_sizes == Counter(
        {s: sum(row["taken"] for row in group) for s, group in by_source.items()}
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = create_documents_df(spark, ROWS)
    baseline = collect_row_counts(run_allocate_mix(docs), "doc_id", "taken")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_row_counts(run_allocate_mix(docs.repartition(5)), "doc_id", "taken")
            == baseline
        )
    assert (
        collect_row_counts(run_allocate_mix(docs, seed=1), "doc_id", "taken")
        != baseline
    )


def test_excludes_unweighted_sources_and_caps_weighted_sources(spark):
    docs = create_documents_df(
        spark, [(1, "one two", "en", "a"), (2, generate_text(0, 100), "en", "b")]
    )
    weights = table(
        spark, "source string, weight double", [("a", 0.5), ("absent", 9.0)]
    )
    assert dict(collect_rows(allocate_mix(docs, weights), "doc_id", "taken")) == {
        1: 6,
        2: 0,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_rows(repeat_documents(run_allocate_mix(create_documents_df(spark, []))))
        == []
    )
