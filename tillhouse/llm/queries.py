"""Predefined corpus jobs over a directory of `documents`, `labels` and `pages` Parquet tables.

Each job applies an operator to a whole table and reports long outputs as SHA-256 digests, which
makes runs easy to compare.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    regexp_extract,
    sha2,
    size,
)

from tillhouse.llm import (
    bpe,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    secret_scan,
    toxicity,
)
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.url_filter import UrlRule, classify_urls
from tillhouse.sources.extracts import read_extract

MIX_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the base spans."""
    docs = read_extract(spark, data_dir, "documents")
    return _build_span_report(
        pii.detect_pii(docs, pii.fit_span_classifier(docs)), pii.BASE_KINDS
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in lower-id documents, and report line counts and a digest of the rest."""
    cleaned = line_dedup.drop_repeated_lines(read_extract(spark, data_dir, "documents"))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_extract(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("passages").cast("long").alias("n_passages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its path template.

    A page's path ends in the id of its document. The page is labelled bad if that document is
    labelled toxic or low quality.
    """
    pages = read_extract(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    labels = read_extract(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS bad")
    labels = pages.select("page_id", doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(pages, labels, URL_RULES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(read_extract(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the id of the kept document."""
    groups = near_dedup.group_near_duplicates(
        read_extract(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based spans."""
    docs = read_extract(spark, data_dir, "documents")
    detections = secret_scan.find_secrets(docs, secret_scan.fit_secret_tagger(docs))
    return _build_span_report(detections, secret_scan.RULE_KINDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and failed rules."""
    return quality.evaluate_quality(read_extract(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation, assigning `MIX_WEIGHTS` to sources round-robin."""
    docs = read_extract(spark, data_dir, "documents")
    allocated = mixing.allocate_mix(
        docs, mixing.assign_round_robin_weights(docs, MIX_WEIGHTS)
    )
    return allocated.select("doc_id", "size", "source_size", "target", "taken")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on the labelled documents in `data_dir`, holding out 20% for testing."""
    labels = read_extract(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_extract(spark, data_dir, "documents"), labels)


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode packed `token_ids` using `TOKENIZER_FILE` from `tokenizer_dir` or $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = bpe.encode_documents(
        docs, bpe.BytePairCodec(path), packed=True, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans_column: str) -> Column:
        formatted = expr(
            f"transform({spans_column}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return array_join(formatted, ",")

    count_exprs = (
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) n_{kind}"
        for kind in base_kinds
    )
    return detections.withColumn("base", expr("filter(spans, s -> s.is_base)")).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
