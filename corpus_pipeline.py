"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return only the columns of the `documents` table. Handling of nulls, empty and very long
texts, duplicate rows and empty tables is defined by the operators in `tillhouse.llm`.

Usage: `python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import (
    allocate_mix,
    assign_round_robin_weights,
    repeat_documents,
)
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import (
    MIX_WEIGHTS,
    tokenize_with_digests,
    train_toxicity_model,
)
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.runtime import build_session, materialize_as_parquet
from tillhouse.sources.extracts import read_extract

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents predicted toxic by a model trained on `sf_dir` labels. Keep empty texts."""
    scored = score_toxicity(docs, train_toxicity_model(spark, sf_dir), DOCUMENT_COLUMNS)
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a lower-ID document. Keep all rows, even if left empty."""
    return _recompute_char_counts(drop_repeated_lines(docs, DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget. Texts with no words are dropped."""
    allocated = allocate_mix(
        docs, assign_round_robin_weights(docs, MIX_WEIGHTS), DOCUMENT_COLUMNS
    )
    return _recompute_char_counts(repeat_documents(allocated, DOCUMENT_COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs per row, with digests of the IDs and decoded text. Nulls yield no tokens."""
    return tokenize_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `sf_dir` documents, writing each result to the shared directory."""
    docs = read_extract(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
