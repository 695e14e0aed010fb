import random
from collections import Counter
from datetime import date

import pytest

from tests.support import collect_row_counts, table
from tillhouse.errors import AmbiguousMatchError
from tillhouse.operators import joins
from tillhouse.operators.upsert import (
    BATCH,
    MergeRule,
    find_ambiguous_keys,
    plan_merge,
    upsert,
)
from tillhouse.plans.facts import (
    catch_up,
    load_fact,
    merge_backlog_reversibly,
    roll_back_last_load,
)
from tillhouse.plans.maintenance import compact

MERGE_RULE = MergeRule(keys=["key"], assignments={"value": "value"})

FIRST_DAY = [
    (1, 10, 100, 1, 5.0, "2023-01-05"),
    (2, 10, 100, 2, 5.0, "2023-02-05"),
    (3, 10, 100, 3, 5.0, "2023-02-06"),
    (4, 10, 100, 1, 5.0, "2023-03-31"),
    (5, 10, 100, 1, 5.0, "2023-02-07"),
    (7, None, 100, 1, 5.0, "2023-02-08"),
    (9, 10, 100, 1, 5.0, "2023-02-01"),
    (9, 10, 100, 2, 5.0, "2023-02-02"),
    (10, 10, 100, 1, 5.0, None),
]
SECOND_DAY = [
    (2, 10, 100, 2, 5.0, "2023-02-05"),
    (3, 10, 100, 4, 6.0, "2023-02-06"),
    (4, 10, 100, 1, 5.0, "2024-04-01"),
    (5, 10, 100, 1, None, "2023-02-07"),
    (6, 10, 100, 1, 5.0, "2023-01-01"),
    (7, None, 100, 1, 5.0, "2023-02-08"),
    *[(8, 10, 100, 1, 5.0, "2023-05-02")] * 2,
    (9, 10, 100, 7, 1.0, "2023-02-09"),
    (10, 10, 100, 1, 5.0, "2023-06-01"),
]


def test_duplicate_source_keys_are_ambiguous_only_when_matched(spark):
    target_df = table(spark, "key int, value string", [(1, "a"), (1, "b"), (None, "c")])
    source_df = table(
        spark, target_df.schema, [(1, None), *[(2, "x"), (None, "y")] * 2]
    )
    expected = {(1, None): 2, (2, "x"): 2, (None, "c"): 1, (None, "y"): 2}
    assert collect_row_counts(upsert(target_df, source_df, MERGE_RULE)) == expected
    duplicated_df = source_df.union(source_df)
    assert collect_row_counts(
        find_ambiguous_keys(target_df, duplicated_df, ["key"])
    ) == {(1, 2): 1}
    with pytest.raises(AmbiguousMatchError):
        upsert(target_df, duplicated_df, MERGE_RULE)


def merge_row_by_row(rows, batches):
    rejected, changes = [], Counter()
    for batch_id, batch in enumerate(batches):
        target_keys = {key for key, _ in rows} - {None}
        if any(
            n > 1 and key in target_keys
            for key, n in Counter(key for key, _ in batch).items()
        ):
            rejected.append(batch_id)
            continue
        updates = {key: value for key, value in batch if key in target_keys}
        inserts = [(key, value) for key, value in batch if key not in target_keys]
        changes.update(
            (key, batch_id, old, updates[key]) for key, old in rows if key in updates
        )
        changes.update((key, batch_id, None, value) for key, value in inserts)
        rows = [(key, updates.get(key, value)) for key, value in rows] + inserts
    return Counter(rows), rejected, changes


@pytest.mark.parametrize("seed, broadcast_bytes", [(1, joins.BROADCAST_BYTES), (2, 0)])
def test_backlog_merge_matches_sequential_batch_merges(
    spark, monkeypatch, seed, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(seed)

    def generate_rows(n):
        return [
            (rng.choice([None, *range(150)]), rng.randrange(10**6)) for _ in range(n)
        ]

    target_rows = generate_rows(40)
    batches = [generate_rows(rng.randint(1, 25)) for _ in range(60)]
    expected_rows, expected_rejected, expected_changes = merge_row_by_row(
        target_rows, batches
    )
    assert 5 < len(expected_rejected) < 55

    target_df = table(spark, "key int, value int", target_rows)
    backlog = [
        (*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch
    ]
    plan = plan_merge(
        target_df,
        table(spark, f"key int, value int, {BATCH} long", backlog),
        MERGE_RULE,
    )
    assert plan.rejected == expected_rejected
    assert collect_row_counts(plan.result(target_df)) == expected_rows
    changes_df = plan.changes(target_df).selectExpr(
        "key", BATCH, "old.value AS old", "new.value AS new"
    )
    assert collect_row_counts(changes_df) == expected_changes
