"""Test shuffle and write volume when a job's key set is too large to broadcast."""

import random

import pyarrow.parquet as pq
import pytest

from tests.support import collect_row_counts, settings, table
from tillhouse.models import recommendations
from tillhouse.operators import joins
from tillhouse.plans import facts, queries
from tillhouse.sources.table import Table

N_STORED = 24_000


def collect_shuffle_metrics(df, metric="shuffleRecordsWritten"):
    """Execute the DataFrame and return the given metric for each shuffle in its physical plan."""

    def walk(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if name.endswith("QueryStage"):
            return walk(node.plan())
        node_metrics = (
            [node.metrics().apply(metric).value()] if name == "Exchange" else []
        )
        return node_metrics + [
            m for i in range(children.size()) for m in walk(children.apply(i))
        ]

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return walk(execution.executedPlan())


@pytest.fixture
def small_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("broadcast_bytes, most_passed", [(2**20, 1400), (0, 20_000)])
def test_bloom_filter_has_no_false_negatives_or_row_loss(
    spark, monkeypatch, broadcast_bytes, most_passed
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(20_000).selectExpr(
        "id div 2 AS id", "nullif(id div 2 % 3, 0) AS `a.b`"
    )
    bloom_filter = joins.BloomFilter(df.filter("id % 20 = 0"), 500)
    matched_df, unmatched_df = bloom_filter.split(df)
    assert (
        unmatched_df.filter("id % 20 = 0").isEmpty()
        and matched_df.count() <= most_passed
    )
    assert collect_row_counts(matched_df) + collect_row_counts(
        unmatched_df
    ) == collect_row_counts(df)
    assert bloom_filter.split(df.selectExpr("int(id) AS id", "`a.b`"))[1].isEmpty()


def test_unpurchased_ranks_are_unique_and_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLACES_PER_PAGE", 16)
    purchased_ranks = {
        n: random.Random(n).sample(range(1, 120), 5 * n) for n in range(1, 20)
    }
    rows = [
        (group_id, None, rank)
        for group_id, ranks in purchased_ranks.items()
        for rank in ranks
    ]
    purchased_df = table(spark, "group long, taste long, place long", rows)
    unpurchased_df = recommendations._find_unpurchased_ranks(purchased_df, 10, 4)
    assert collect_row_counts(unpurchased_df, "group", "place") == {
        (group_id, rank): 1
        for group_id, ranks in purchased_ranks.items()
        for start in (0, *ranks)
        for rank in range(start + 1, min(start, len(ranks)) + 11)
        if rank not in ranks
    }
    assert max(collect_shuffle_metrics(unpurchased_df)) < 2 * len(rows)


@pytest.mark.parametrize("key", ["id - 3000", "int(id)", "xxhash64(id)", "string(id)"])
def test_bitmap_prefilter_has_no_false_negatives_or_duplicates(
    spark, small_broadcasts, key
):
    df = spark.range(6000).selectExpr("id", f"{key} AS key")
    keys_df = df.filter("id % 101 = 0")
    actual = collect_row_counts(
        joins.prefilter_by_bitmap(df, keys_df.union(keys_df), "key")
    )
    assert (
        collect_row_counts(keys_df) <= actual <= collect_row_counts(df)
        and actual.total() < 2000
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 4000, 0])
def test_exact_bloom_filter_matches_exactly_its_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(20_000).selectExpr(
        "id div 2 AS id", "nullif(id div 2 % 3, 0) AS `a.b`"
    )
    non_null_df = df.filter("`a.b` IS NOT NULL")
    keys_df = non_null_df.filter("id % 10 = 0")
    excluded_df = non_null_df.filter("id % 10 != 0")
    matched_df, unmatched_df = joins.ExactBloomFilter(keys_df, 700, excluded_df).split(
        df
    )
    assert collect_row_counts(matched_df) == collect_row_counts(keys_df)
    assert collect_row_counts(unmatched_df) == collect_row_counts(
        df
    ) - collect_row_counts(keys_df)


@pytest.mark.parametrize(
    "n_rows, n_parts, n_files", [(90_000, 3, 9), (900, 3, 3), (0, 3, 0)]
)
def test_gather_limits_output_file_count(spark, tmp_path, n_rows, n_parts, n_files):
    df = spark.range(n_rows).selectExpr("id", f"id % {n_parts} AS part")
    target = Table(
        spark, str(tmp_path / "parts"), schema=df.schema, partition_by=["part"]
    )
    staged = target.stage(target.gather(df.repartition(20, "id"), df), spread=False)
    assert (staged.counts["rows"], len(staged.files)) == (n_rows, n_files)
