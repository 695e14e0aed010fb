"""Test the generic operators against brute force, with thresholds lowered to split small inputs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.support import collect_row_counts, collect_rows, settings, table
from tillhouse.operators import joins
from tillhouse.operators.cooccurrence import Memberships
from tillhouse.operators.diff import diff_reconciles, table_diff
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.ranking import exact_quantiles, running_totals

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_memberships(spark, groups, **options):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    dirty_rows = [*rows[:20], (None, 1), (1, None)]
    return Memberships(
        table(spark, "g long, m long", rows + dirty_rows), "g", "m", **options
    )


@pytest.fixture(scope="module")
def groups():
    """Return many small groups, some larger ones, two with almost all members, two singletons."""
    rng = random.Random(5)
    small = [set(rng.choices(range(25), k=rng.randint(1, 5))) for _ in range(120)]
    larger = [set(rng.sample(range(60), size)) for size in (7, 7, 8, 9, 12, 20, 58, 60)]
    return [*small, *larger, *[{1, 2, 3, 4, 5}] * 4, {100}, {101}]


@pytest.fixture(scope="module")
def memberships(spark, groups):
    return create_memberships(spark, groups, large=6)


def count_cooccurrences(groups):
    return Counter(pair for group in groups for pair in combinations(sorted(group), 2))


@pytest.mark.parametrize(
    "at_least, similarity", [(3, Fraction(0)), (1, Fraction(1, 5))]
)
def test_pruning_large_groups_preserves_all_pairs(
    groups, memberships, at_least, similarity
):
    counts = Counter(member for group in groups for member in group)
    expected = [
        (a, b, shared)
        for (a, b), shared in count_cooccurrences(groups).items()
        if shared >= at_least
        and Fraction(shared, counts[a] + counts[b] - shared) >= similarity
    ]
    pairs_df = memberships.shared_groups(at_least, similarity)
    assert collect_row_counts(pairs_df, "member_a", "member_b", "shared") == Counter(
        expected
    )


@pytest.mark.parametrize("large", [2, 6, 100])
def test_partner_counts(spark, groups, large):
    partners = defaultdict(set)
    for group in groups:
        for member in group:
            partners[member] |= group - {member}
    expected = Counter((member, len(others)) for member, others in partners.items())
    assert (
        collect_row_counts(
            create_memberships(spark, groups, large=large).partner_counts()
        )
        == expected
    )


def test_single_large_group_avoids_pair_explosion(spark):
    members_df = spark.range(200_000)
    df = members_df.selectExpr("explode(array(-1, id div 2)) AS g", "id AS m")
    skewed = Memberships(df, "g", "m")
    assert collect_rows(skewed.shared_groups(at_least=2).groupBy("shared").count()) == [
        (2, 100_000)
    ]
    assert collect_rows(skewed.partner_counts().groupBy("n_partners").count()) == [
        (199_999, 200_000)
    ]


def test_overlapping_large_groups_avoid_pair_explosion(spark):
    groups = "filter(array(0, 1, 2), g -> id BETWEEN g * 50000 AND g * 50000 + 199999)"
    df = spark.range(300_000).selectExpr(f"explode({groups}) AS g", "id AS m")
    counts_df = Memberships(df, "g", "m").partner_counts().groupBy("n_partners").count()
    assert dict(collect_rows(counts_df)) == {
        199_999: 100_000,
        249_999: 100_000,
        299_999: 100_000,
    }


def test_frequent_itemsets(groups, memberships):
    expected, frontier = Counter(), [(member,) for member in range(60)]
    while frontier:
        candidates = [
            (*items, item) for items in frontier for item in range(items[-1] + 1, 60)
        ]
        support = {
            items: sum(group >= set(items) for group in groups) for items in candidates
        }
        frontier = [items for items in candidates if support[items] >= 5]
        expected.update((items, support[items]) for items in frontier)
    assert max(len(items) for items, _ in expected) >= 5
    actual = collect_rows(frequent_itemsets(memberships, min_groups=5))
    assert Counter((tuple(items), n) for items, n in actual) == expected


def test_page_rank_matches_exact_solution(spark, groups):
    groups = [
        *groups,
        *({n, n + 1} for n in range(200, 230)),
        *({300, n} for n in range(301, 320)),
    ]
    members = sorted(set().union(*groups))
    n = len(members)
    weights = np.zeros((n, n))
    for pair, shared in count_cooccurrences(groups).items():
        a, b = map(members.index, pair)
        weights[a, b] = weights[b, a] = shared
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )

    scores = dict(collect_rows(page_rank(create_memberships(spark, groups))))
    assert scores == pytest.approx(dict(zip(members, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_connected_components_handles_long_chains(spark):
    members = random.Random(3).sample(range(-500, 500), 150)
    chain = members[:100]
    clique = members[100:149]
    singleton = members[149:]
    groups = [*zip(chain, chain[1:]), clique, singleton]
    expected = Counter(
        (node, min(nodes)) for nodes in (chain, clique, singleton) for node in nodes
    )
    assert (
        collect_row_counts(connected_components(create_memberships(spark, groups)))
        == expected
    )


@pytest.fixture(scope="module")
def values():
    rng = random.Random(9)
    return [
        (rng.choice([1, 1, 1, 2, None, n]), n, rng.randint(-50, 50)) for n in range(600)
    ]


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_running_totals_match_window_function(spark, values, partition_by):
    df = table(spark, "key int, id int, value int", values)
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*partition_by)
    total = F.sum("value")
    expected = collect_row_counts(
        df, "id", total.over(window.orderBy(*order_by)), total.over(window)
    )
    with settings(spark, NO_COALESCE_CONF):
        result_df = running_totals(df, order_by, {"so_far": col("value")}, partition_by)
        assert collect_row_counts(result_df, "id", "so_far", "so_far_total") == expected


def test_exact_quantiles_for_groups_spanning_range_partitions(spark, values):
    by_key = defaultdict(list)
    for key, _, value in values:
        by_key[key].append(value)
    quantiles = {"median": Fraction(1, 2), "high": Fraction(95, 100)}
    expected = Counter(
        (
            key,
            len(group),
            *(sorted(group)[ceil(len(group) * q) - 1] for q in quantiles.values()),
        )
        for key, group in by_key.items()
    )
    df = table(spark, "key int, id int, value int", [*values, (1, 0, None)])
    with settings(spark, NO_COALESCE_CONF):
        assert (
            collect_row_counts(exact_quantiles(df, ["key"], "value", quantiles))
            == expected
        )


def test_as_of_join_only_matches_backward(spark):
    history_df = table(
        spark, "key int, day int, price int", [(1, 2, 20), (1, 5, None), (None, 1, 9)]
    )
    rows = [(1, 1), (1, 2), (1, 4), (1, 4), (1, 6), (1, None), (None, 3), (2, 3)]
    joined_df = joins.as_of_join(
        table(spark, "key int, day int", rows), history_df, ["key"], "day"
    )
    expected_prices = {(1, 2): 20, (1, 4): 20}
    assert collect_row_counts(joined_df) == Counter(
        (*row, expected_prices.get(row)) for row in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_table_diff_counts_duplicates(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    common = [(1, float("nan"), None), (2, 1.0, 1.0), (2, 1.0, 1.0)]
    previous_df = table(
        spark, "id int, a double, b double", [*common, (None, 3.0, None)]
    )
    current_df = table(
        spark, previous_df.schema, [*common, *common[1:], (None, None, 3.0)]
    )
    diff_df = table_diff(current_df, previous_df, bucket=col("id"))
    assert collect_row_counts(diff_df) == {
        (2, 1.0, 1.0, 2): 1,
        (None, 3.0, None, -1): 1,
        (None, None, 3.0, 1): 1,
    }
    assert diff_reconciles(diff_df, current_df, previous_df)
    assert not diff_reconciles(diff_df.filter("id = 2"), current_df, previous_df)
