import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    ASCII_WHITESPACE,
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import (
    SimulatedCrash,
    collect_row_counts,
    collect_rows,
    fail_on_nth_call,
)
from tillhouse.llm.line_dedup import LineIndex, drop_repeated_lines
from tillhouse.operators import joins

LINES = [
    "All rights reserved",
    " ALL rights reserved\r",
    "Élan of ten",
    "élan of ten",
    "nine char",
]
LINES += ["😀" * 9, "😀" * 10, "", "\u00a0All rights reserved"]
LINES += [f"line number {n}" for n in range(40)]


def brute_force_line_dedup(rows):
    first_doc_ids, expected = {}, Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [lower_ascii(line.strip(ASCII_WHITESPACE)) for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        deduped_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        expected[doc_id, text and deduped_text, len(lines), keep_mask.count(False)] += 1
    return expected


def generate_random_rows(doc_ids):
    rng = random.Random(doc_ids[0])
    return [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randint(1, 6))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize(
    "n_batches, broadcast_bytes", [(1, 0), (4, joins.BROADCAST_BYTES)]
)
def test_keeps_each_line_in_lowest_id_document(
    spark, monkeypatch, n_batches, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = (
        generate_random_rows(range(1007, 9000))
        + EDGE_CASE_ROWS
        + [(None, LINES[0]), (1006, LINES[0])]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped = drop_repeated_lines(docs, docs.columns, n_batches=n_batches)
    assert collect_row_counts(
        deduped, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows)


def test_keeps_lines_repeated_within_one_document(spark):
    docs = create_documents_df(
        spark, [(2, "a long refrain\na long refrain"), (3, "A long refrain \nshort")]
    )
    assert sorted(collect_rows(drop_repeated_lines(docs))) == [
        (2, "a long refrain\na long refrain", 2, 0),
        (3, "short", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_repeated_lines(create_documents_df(spark, []))) == []


def test_index_compacts_and_handles_crash_and_replay(spark, tmp_path):
    batches = [
        generate_random_rows(range(start, start + 5)) for start in range(0, 25, 5)
    ]

    def add_batch(batch_id):
        index = LineIndex(spark, str(tmp_path / "the line's index"), fanout=2)
        return (
            collect_row_counts(
                index.add(batch_id, create_documents_df(spark, batches[batch_id]))
            ),
            index.runs(),
        )

    first_result = add_batch(0)[0]
    with fail_on_nth_call(LineIndex, "_write", 2), pytest.raises(SimulatedCrash):
        add_batch(1)
    results = [add_batch(batch_id)[0] for batch_id in range(1, 5)]
    assert sum(results, first_result) == brute_force_line_dedup(sum(batches, []))

    replayed, runs = add_batch(2)
    assert replayed == results[1]
    assert [(run.first, run.last, run.level) for run in runs] == [(0, 3, 2), (4, 4, 0)]
    for file in Path(runs[0].path.removeprefix("file:")).glob("*.parquet"):
        hashes = pq.read_table(file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_index_rejects_out_of_order_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="Batch 0 is due"):
        LineIndex(spark, str(tmp_path)).add(1, create_documents_df(spark, []))
