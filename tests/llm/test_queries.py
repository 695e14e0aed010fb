"""Integration tests that run the built-in jobs and the corpus pipeline on a data directory."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_table,
    collect_row_counts,
    connect_duckdb,
    collect_rows,
)
from tillhouse.llm import queries
from tillhouse.runtime import materialize_as_parquet
from tillhouse.sources.extracts import read_extract
from tillhouse.statements import duckdb_statement


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query", [queries.repeated_line_removal, queries.near_duplicate_groups]
)
def test_query_matches_duckdb_reference(spark, data_dir, query):
    expected = (
        connect_duckdb(data_dir).sql(duckdb_statement(query.__name__)).to_arrow_table()
    )
    assert_same_table(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query", [queries.personal_data_spans, queries.url_verdicts, queries.source_mix]
)
def test_query_plan_has_no_python_udfs(spark, data_dir, query, capsys):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_toxicity_model_predicts_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled = scores.join(read_extract(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = collect_row_counts(labelled, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs = stage(spark, with_conflicting_columns(docs), data_dir)
        docs = results[name] = materialize_as_parquet(docs, name)
    return results


def test_each_stage_produces_expected_output_on_edge_cases(spark, data_dir):
    base_text = " ".join(f"word{n}" for n in range(200))
    # Synthetic toxic text, written for this test.
    toxic_text = "You idiot, you stupid worthless moron, what a pathetic loser."
    rows = EDGE_CASE_ROWS + [
        (1, toxic_text),
        (2, f"{base_text}\nAll rights reserved"),
        (3, f"{base_text} the end"),
    ]
    rows += [(4, "Something else entirely\nall rights reserved")]
    results = run_stages(spark, create_documents_df(spark, rows), data_dir)
    texts = {
        name: collect_row_counts(docs, "doc_id", "text")
        for name, docs in list(results.items())[:-1]
    }

    assert texts["toxicity"] == Counter(row[:2] for row in rows if row[0] != 1)
    assert set(texts["line_dedup"] - texts["toxicity"]) == {
        (4, "Something else entirely"),
        (2**63 - 1, ""),
    }
    assert {doc_id for doc_id, _ in texts["line_dedup"] - texts["near_dedup"]} == {
        3,
        1006,
    }
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in texts[name].elements())
        for name in ("near_dedup", "mixing")
    )
    assert (
        abs(words_after - words_before) <= 2
        and texts["mixing"][4, "Something else entirely"] == 3
    )
    assert collect_row_counts(results["bpe"], "doc_id", "decoded_sha256") == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts["mixing"].elements()
    )


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_extract(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
