"""Detect secrets with regex rules and a conditional random field (CRF) that generalizes from them.

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, its neighbors and
the file type. It is trained on corpus excerpts weakly labeled by the rules, which lets it detect
random-looking keys in formats and contexts that no rule covers.
"""

import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import (
    Tokens,
    build_byte_classes,
    flatten_bytes,
    hash_values,
    build_struct_lists,
    map_arrow_slices,
    lengths_to_offsets,
    offsets_of,
    offsets_to_segment_ids,
    splitmix64,
    is_run_start,
)
from tillhouse.llm.crf import fit_linear_chain_crf, viterbi
from tillhouse.llm.expressions import (
    ASCII_WHITESPACE,
    get_passthrough_columns,
    prefilter_text,
    find_regex_matches,
    text_or_empty,
)
from tillhouse.runtime import materialize_as_parquet

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "tagged")

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]++)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}+"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}+"

# Substrings that distinguish code and configuration files from prose.
_FILE_TYPE_MARKERS = ("=", "{", "://", "-----BEGIN")

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_WEIGHTS_SHAPE = (2**17, 3)
_TOKEN_BYTE_CLASSES = build_byte_classes(
    ASCII_WHITESPACE, second_class=string.punctuation
)
_CHARACTER_SETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_NON_ASCII_FLAG = 1 << len(_CHARACTER_SETS)

# Token attributes used as features, keyed by offset from the token being tagged.
_FEATURE_TEMPLATES = {
    -3: ("word",),
    -2: ("word", "shape"),
    -1: ("word", "shape"),
    0: ("word", "shape", "sets", "switches"),
    1: ("word", "shape"),
    2: ("switches",),
}

_EXCERPT_LEAD, _EXCERPT_LENGTH = 48, 176
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
)


@dataclass(frozen=True)
class SecretTagger:
    """CRF parameters: emission weights per hashed feature and tag, and tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


def fit_secret_tagger(docs: DataFrame, max_excerpts: int = 1500) -> SecretTagger:
    """Train the CRF on at most `max_excerpts` short excerpts, sampled by hash from all texts.

    The sample has three equal strata: around a secret, around a digit and at a random position.
    Excerpts containing secrets are augmented with a copy whose secrets are replaced by random
    characters. If the rules find no secrets, the returned model tags nothing.
    """
    excerpts = materialize_as_parquet(_extract_excerpts(docs), "secret-excerpts")
    max_per_stratum, examples = max_excerpts // 3, []
    for stratum, n_excerpts in sorted(excerpts.groupBy("place").count().collect()):
        sampled_df = excerpts.filter(
            f"place = {stratum} AND draw < {2 * max_per_stratum / n_excerpts}D"
        ).distinct()
        examples += (
            sampled_df.orderBy("draw", "text")
            .limit(max_per_stratum)
            .toArrow()
            .to_pylist()
        )
    rng = random.Random(0)
    examples += [
        _randomize_secrets(example, rng) for example in examples if example["secrets"]
    ]
    if not any(example["secrets"] for example in examples):
        return SecretTagger(np.zeros(_WEIGHTS_SHAPE, np.float32), np.zeros((3, 3)))

    batch = pa.RecordBatch.from_pylist(examples)
    tokens = Tokens(batch["text"], _TOKEN_BYTE_CLASSES)
    start, end = tokens.spans(*[np.arange(len(tokens.codes))] * 2)
    is_secret = _max_span_end(batch["secrets"], tokens.owners, end - 1) > start
    is_continuation = np.roll(is_secret, 1) & (np.roll(end, 1) == start)
    tags = np.where(is_secret, np.where(is_continuation, _INSIDE, _BEGIN), _OUTSIDE)
    features = np.vstack(
        [ids[:, codes] for ids, codes in _extract_features(tokens, batch["file_kind"])]
    )
    return SecretTagger(
        *fit_linear_chain_crf(features, tags, tokens.offsets, _WEIGHTS_SHAPE)
    )


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the secret `spans` detected in each `text`, without a shuffle.

    Each span has a `kind`, `start` and `end` offsets in code points, and an `is_base` flag that is
    true for rule matches. CRF spans are included unless a rule match contains them. Spans are
    sorted by start, with ties broken by the order of `KINDS`.

    Each input row produces one output row regardless of text length, including duplicates and rows
    without an id. Null or empty text has no spans. The output column overwrites a `keep` column of
    the same name.
    """

    def tag_batch(texts: pa.Array, file_types: pa.Array, rule_spans: pa.Array) -> list:
        tokens = Tokens(texts, _TOKEN_BYTE_CLASSES)
        emissions = sum(
            tagger.weights.take(ids, axis=0).sum(axis=0).take(codes, axis=0)
            for ids, codes in _extract_features(tokens, file_types)
        )
        tags = viterbi(emissions, tagger.transitions, tokens.offsets)
        is_continuation = (
            (tags == _INSIDE)
            & (np.roll(tags, 1) != _OUTSIDE)
            & ~is_run_start(tokens.owners)
        )
        first = np.flatnonzero((tags != _OUTSIDE) & ~is_continuation)
        last = np.flatnonzero((tags != _OUTSIDE) & ~np.roll(is_continuation, -1))
        text_indices, (start, end) = tokens.owners[first], tokens.spans(first, last)
        is_new = _max_span_end(rule_spans, text_indices, start) < end
        return [
            build_struct_lists(
                text_indices[is_new], len(texts), start=start[is_new], end=end[is_new]
            )
        ]

    passthrough = struct(*get_passthrough_columns(keep, ["spans"])).alias("kept")
    spans_df = docs.select(
        passthrough, "text", _find_rule_spans(text_or_empty()).alias("ruled")
    )
    inputs = [text_or_empty(), _infer_file_type(text_or_empty()), col("ruled")]
    output_schema = "tagged array<struct<start: int, end: int>>"
    spans_df = map_arrow_slices(
        spans_df, ["kept", "ruled"], inputs, tag_batch, output_schema
    )
    crf_spans = transform(
        "tagged", lambda span: _make_span(span, "tagged", span["start"])
    )
    spans = transform(
        array_sort(concat("ruled", crf_spans)),
        lambda span: struct(
            get(lit(list(KINDS)), span["kind_number"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (span["kind_number"] < len(RULE_KINDS)).alias("is_base"),
        ),
    )
    return spans_df.withColumn("spans", spans).select("kept.*", "spans")


def _make_span(match: Column, kind: str, key_start: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(KINDS.index(kind)).alias("kind_number"),
        match["end"].alias("end"),
        key_start.alias("key_start"),
    )


def _find_rule_spans(text: Column) -> Column:
    def make_assignment_span(match: Column) -> Column:
        assigned_value = regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 1)
        return _make_span(match, "assign", match["end"] - length(assigned_value))

    def find_key_spans(search_text: Column, pattern: str, kind: str) -> Column:
        return transform(
            find_regex_matches(search_text, pattern),
            lambda match: _make_span(match, kind, match["start"]),
        )

    assignments = transform(
        find_regex_matches(prefilter_text(text, ":", "="), _ASSIGNMENT_PATTERN),
        make_assignment_span,
    )
    return array_sort(
        concat(
            F.filter(
                assignments,
                lambda span: span["end"] - span["key_start"]
                >= _MIN_ASSIGNED_VALUE_LENGTH,
            ),
            find_key_spans(prefilter_text(text, "AKIA"), _ACCESS_KEY_PATTERN, "access"),
            find_key_spans(text, _HEX_KEY_PATTERN, "hex"),
        )
    )


def _infer_file_type(text: Column) -> Column:
    return sum(
        text.contains(marker).cast("int") * 2**bit
        for bit, marker in enumerate(_FILE_TYPE_MARKERS)
    )


def _extract_excerpts(docs: DataFrame) -> DataFrame:
    """Extract up to three excerpts per text, with `secrets` and a sampling key `draw` in [0, 1)."""
    texts = docs.select(text_or_empty().alias("text"))
    texts = texts.withColumns(
        {"ruled": _find_rule_spans(col("text")), "dice": xxhash64("text")}
    )
    anchors = expr("""posexplode(array(
            get(ruled, int(pmod(dice, greatest(size(ruled), 1)))).key_start,
            nullif(regexp_instr(text, '[0-9]'), 0),
            int(pmod(dice, greatest(length(text), 1)))))""")
    anchors_df = texts.withColumn("file_kind", _infer_file_type(col("text")))
    anchors_df = anchors_df.select("*", anchors.alias("place", "anchor")).filter(
        "anchor IS NOT NULL"
    )
    excerpt_start = greatest(col("anchor") - _EXCERPT_LEAD, lit(0))
    secrets = transform(
        "ruled",
        lambda span: struct(
            greatest(span["key_start"] - excerpt_start, lit(0)).alias("start"),
            least(span["end"] - excerpt_start, lit(_EXCERPT_LENGTH)).alias("end"),
        ),
    )
    return anchors_df.select(
        "place",
        "file_kind",
        (shiftrightunsigned(xxhash64("dice", "place"), 11) / 2**53).alias("draw"),
        substring("text", excerpt_start + 1, lit(_EXCERPT_LENGTH)).alias("text"),
        F.filter(secrets, lambda span: span["start"] < span["end"]).alias("secrets"),
    )


def _randomize_secrets(example: dict, rng: random.Random) -> dict:
    characters = list(example["text"])
    for secret in example["secrets"]:
        key = rng.choices(rng.choice(_KEY_ALPHABETS), k=secret["end"] - secret["start"])
        characters[secret["start"] : secret["end"]] = key
    return {**example, "text": "".join(characters)}


def _max_span_end(
    spans: pa.Array, text_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the maximum end offset of a text's spans that start at or before each position.

    Spans must be sorted by start. The result is negative where no such span exists.
    """
    flat_spans = spans.flatten()
    base_offsets = offsets_to_segment_ids(offsets_of(spans)) << 32
    ends = np.maximum.accumulate(
        np.append(-1, base_offsets + flat_spans.field("end").to_numpy())
    )
    starts = base_offsets + flat_spans.field("start").to_numpy()
    return ends[np.searchsorted(starts, (text_indices << 32) + positions, "right")] - (
        text_indices << 32
    )


def _compute_token_attributes(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute each distinct token's character set mask, binned switch count, shape and word hash.

    A switch is a change of character set between adjacent bytes. Keys are ASCII, so switches in
    tokens with non-ASCII characters carry no signal and are not counted.
    """
    data, offsets = flatten_bytes(vocabulary)
    charset_by_byte = np.full(256, _NON_ASCII_FLAG, np.uint8)
    for bit, characters in enumerate(_CHARACTER_SETS):
        charset_by_byte[list(characters.encode())] = 1 << bit
    charset_masks = np.bitwise_or.reduceat(charset_by_byte[data], offsets[:-1]).astype(
        np.int64
    )
    cumulative_runs = lengths_to_offsets(is_run_start(charset_by_byte[data]))
    switches = np.digitize(
        cumulative_runs[offsets[1:]] - cumulative_runs[offsets[:-1] + 1],
        (1, 2, 3, 5, 8),
    )
    switches[charset_masks >= _NON_ASCII_FLAG] = 0
    shape = (
        16 * charset_masks
        + 8 * (switches > 1)
        + np.digitize(np.diff(offsets), (2, 4, 8, 12, 16))
    )
    lowercase_hashes = hash_values(pc.ascii_lower(vocabulary.view(pa.large_string())))
    word_hashes = np.where(switches < 2, lowercase_hashes, 0)
    return {
        "sets": charset_masks,
        "switches": switches,
        "shape": shape,
        "word": word_hashes,
    }


def _extract_features(
    tokens: Tokens, file_types: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature id lookup tables (one row per template) with each token's column index."""

    def hash_features(name: str, values: np.ndarray) -> np.ndarray:
        salted = values.astype(np.uint64) + hash_values(pa.array([name]))
        return (splitmix64(salted) & np.uint64(_WEIGHTS_SHAPE[0] - 1)).view(np.int64)

    padding_code = len(tokens.vocabulary)
    attributes = {
        name: np.append(values.astype(np.uint64), np.uint64(2**32))
        for name, values in _compute_token_attributes(tokens.vocabulary).items()
    }
    positions = np.arange(len(tokens.codes)) - tokens.offsets[tokens.owners]
    sequence_lengths = np.diff(tokens.offsets)[tokens.owners]
    for offset, names in _FEATURE_TEMPLATES.items():
        in_bounds = (positions >= -offset) & (positions < sequence_lengths - offset)
        neighbors = np.where(in_bounds, np.roll(tokens.codes, -offset), padding_code)
        yield np.stack(
            [hash_features(f"{name} {offset}", attributes[name]) for name in names]
        ), neighbors
    yield hash_features("file", file_types.to_numpy())[None], tokens.owners
