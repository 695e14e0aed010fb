"""Group near-duplicate documents using MinHash LSH with tensored banding.

Two collections of m half-keys, each made of r MinHash values, combine into m * m table keys of 2r
values (Christiani, 2019). This needs 2mr hash functions; independent tables need m times as many.
Two sets with similarity s share a table key with probability (1 - (1 - s**r)**m)**2.

Buckets are never expanded into all pairs, so skew from duplicates and boilerplate is safe:

1. Documents with identical shingle sets are collapsed into one node.
2. The most central node of each bucket is its leader, and each node is verified against its most
   frequent leader. This connects most of each group with one comparison per node.
3. Nodes that still share half-keys with another group are resolved exactly with prefix filtering
   (Xiao et al., 2008). Shingles are sorted by ascending frequency, and two nodes from different
   groups are verified only if enough shingles remain from their first shared one onward. A passage
   quoted by thousands of documents sorts last, so it generates no candidate pairs. Shingle parity
   bitmaps give a lower bound on the symmetric difference (Sandes et al., 2020), which prunes most
   near misses.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    WORD_BYTE_CLASSES,
    Tokens,
    hash_values,
    map_arrow_slices,
    lengths_to_offsets,
    splitmix64,
)
from tillhouse.llm.expressions import text_or_empty
from tillhouse.operators.graph import contract_to_stars
from tillhouse.operators.joins import lookup, checkpoint_and_broadcast_if_small
from tillhouse.runtime import materialize_as_parquet

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_PARITY_LONGS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose `n_words`-word shingles have a Jaccard similarity of at least `percent`.

    With the default half-keys, the false negative rate is 1 in 29,000 for pairs at exactly 75%
    similarity, and 1 in 850,000 at 80%.
    """

    n_words: int = 5
    percent: int = 75
    n_half_keys: int = 20
    hashes_per_half_key: int = 3


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` flag.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. A text shorter than a
    shingle counts as one shingle. Matches are verified on the full sets of 64-bit shingle hashes. A
    group is identified by its smallest id, and exactly one row, which has that id, is kept.

    Returns one row per input row, regardless of text length. A text that is null or has no words
    matches nothing and is kept. Identical rows are treated like any other duplicates, sharing an id
    does not by itself link rows, and null ids sort last. The similarity threshold is inclusive.
    Other columns are ignored.
    """
    sketches = materialize_as_parquet(
        _compute_minhash_sketches(docs, similarity), "minhash-sketches"
    )
    sort_key = struct(
        isnull("doc_id").alias("nameless"), *_ROW_KEY_COLUMNS, col("row").alias("node")
    )
    nodes = sketches.filter("n_shingles > 0").groupBy("set_hash")
    nodes = nodes.agg(F.min(sort_key).alias("first")).withColumn(
        "node", col("first.node")
    )
    nodes = materialize_as_parquet(nodes, "minhash-nodes")

    signatures = sketches.selectExpr("row AS node", "row AS component", "half_keys")
    candidates = _filter_candidate_nodes(signatures.join(nodes, "node", "semi"))
    texts = _materialize_node_texts(nodes.join(candidates, "node", "semi"), docs)
    stars = contract_to_stars(
        _verified(_pair_with_bucket_leaders(candidates), texts, similarity)
    )

    unresolved = _filter_candidate_nodes(_with_components(candidates, stars)).select(
        "node", "component"
    )
    sets = _compute_shingles_and_parity(
        lookup(texts, checkpoint_and_broadcast_if_small(unresolved), ["node"], "inner"),
        similarity,
    )
    remaining_pairs = _find_cross_component_pairs(sets, similarity.percent)
    stars = contract_to_stars(
        stars.union(_verified(remaining_pairs, texts, similarity))
    )

    nodes = _with_components(nodes, stars)
    representatives = nodes.groupBy("component").agg(F.min("first").alias("head"))
    representatives = lookup(nodes, representatives, ["component"]).select(
        "set_hash", "head"
    )
    return lookup(sketches, representatives, ["set_hash"]).selectExpr(
        *_ROW_KEY_COLUMNS,
        "n_shingles",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "coalesce(head.node = row, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with all their columns."""
    keep_flags = group_near_duplicates(docs, similarity).groupBy(*_ROW_KEY_COLUMNS)
    keep_flags = keep_flags.agg(
        F.min("kept").alias("all_stay"), F.max("kept").alias("one_stays")
    )
    duplicate_keys = checkpoint_and_broadcast_if_small(
        keep_flags.filter("NOT all_stay")
    )
    rows = docs.select(
        struct("*").alias("doc"), "doc_id", xxhash64("text").alias("text_hash")
    )
    unaffected_rows = lookup(
        rows, duplicate_keys, _ROW_KEY_COLUMNS, "anti", match_nulls=True
    )
    duplicate_rows = lookup(
        rows,
        checkpoint_and_broadcast_if_small(duplicate_keys.filter("one_stays")),
        _ROW_KEY_COLUMNS,
        "semi",
        match_nulls=True,
    )
    return unaffected_rows.unionByName(
        duplicate_rows.dropDuplicates(_ROW_KEY_COLUMNS)
    ).select("doc.*")


def _compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    tokens = Tokens(pc.ascii_lower(texts), WORD_BYTE_CLASSES)
    # Zero-pad each text so that a short text's only shingle does not run into the next text.
    padded_offsets = tokens.offsets + n_words * np.arange(len(texts) + 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    positions = np.arange(len(tokens.codes)) + n_words * tokens.owners
    word_hashes[positions] = hash_values(tokens.vocabulary)[tokens.codes]
    shingles = word_hashes
    for shift in range(1, n_words):
        shingles = splitmix64(shingles[:-1]) + word_hashes[shift:]
    sets = []
    for start, size in zip(padded_offsets.tolist(), np.diff(tokens.offsets).tolist()):
        hashes = np.sort(
            shingles[start : start + max(size - n_words + 1, min(size, 1))]
        )
        sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return sets


def _compute_minhash_sketches(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `set_hash` and `half_keys` per `row`. A half-key's low bit encodes its collection."""
    shape = (2 * similarity.n_half_keys, similarity.hashes_per_half_key)
    multipliers = (splitmix64(np.arange(np.prod(shape))) | np.uint64(1)).reshape(shape)

    def sketch_batch(texts: pa.Array) -> list:
        sets = _compute_shingle_sets(texts, similarity.n_words)
        sizes = np.array([len(hashes) for hashes in sets])
        shingles = splitmix64(np.concatenate(sets))
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        half_keys = np.zeros((len(multipliers), len(starts)), np.uint64)
        for half_key, key_multipliers in zip(half_keys, multipliers):
            for multiplier in key_multipliers:
                half_key += splitmix64(
                    np.minimum.reduceat(shingles * multiplier, starts)
                )
        half_keys = half_keys.T.view(np.int64) << 1 | np.arange(len(multipliers)) % 2
        offsets = lengths_to_offsets((sizes > 0) * len(multipliers))
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        )
        return [sizes, digests, pa.ListArray.from_arrays(offsets, half_keys.ravel())]

    rows = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    output_schema = "n_shingles long, set_hash binary, half_keys array<long>"
    sketches = map_arrow_slices(
        rows, _ROW_KEY_COLUMNS, [text_or_empty()], sketch_batch, output_schema
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _filter_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Keep the nodes that share `half_keys` from both collections with other components.

    Unshared half-keys are dropped, as they cannot form a table key that collides with another
    component. `centrality` is the total frequency of the half-keys plus a fractional tiebreaker.
    """
    half_keys = nodes.select("node", "component", explode("half_keys").alias("half"))
    shared_half_keys = lookup(
        half_keys, _find_shared_keys(half_keys, "half"), ["half"], "inner"
    )
    candidates = shared_half_keys.groupBy("node", "component").agg(
        collect_list("half").alias("half_keys"),
        (F.sum("n_holders") + xxhash64("node") / 2.0**64).alias("centrality"),
    )
    has_both_collections = "exists(half_keys, half -> half & 1 = 0) AND exists(half_keys, half -> half & 1 = 1)"
    return materialize_as_parquet(
        candidates.filter(has_both_collections), "minhash-half-keys"
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values found in multiple components, with their row count as `n_holders`."""
    is_shared = (F.min("component") < F.max("component")).alias("is_contested")
    key_counts = df.groupBy(key).agg(count("*").alias("n_holders"), is_shared)
    return key_counts.filter("is_contested").drop("is_contested")


def _materialize_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_keys = checkpoint_and_broadcast_if_small(
        nodes.select("node", "first.doc_id", "first.text_hash")
    )
    rows = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    texts = lookup(rows, node_keys, _ROW_KEY_COLUMNS, "inner", match_nulls=True).select(
        "node", "text"
    )
    return materialize_as_parquet(texts.dropDuplicates(["node"]), "minhash-texts")


def _with_components(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    joined = nodes.join(stars.toDF("node", "root"), "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with its most frequent bucket leader (`other`), excluding itself."""
    members = (
        nodes.selectExpr("*", "filter(half_keys, half -> half & 1 = 1) AS seconds")
        .selectExpr("*", "explode(filter(half_keys, half -> half & 1 = 0)) AS first")
        .selectExpr("node", "centrality", "first", "explode(seconds) AS second")
        .selectExpr("node", "centrality", "xxhash64(first, second) AS table_key")
    )
    buckets = members.groupBy("table_key").agg(
        max_by("node", "centrality").alias("other"), count("*").alias("n_members")
    )
    with_leaders = lookup(
        members, buckets.filter("n_members > 1"), ["table_key"], "inner"
    )
    pair_counts = with_leaders.filter("node != other").groupBy("node", "other").count()
    return pair_counts.groupBy("node").agg(
        expr("max_by(other, (count, other)) AS other")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`high`, `low`) edges for the (`node`, `other`) pairs that meet the threshold."""

    def verify_batch(left_texts: pa.Array, right_texts: pa.Array) -> list:
        sets = _compute_shingle_sets(
            pa.concat_arrays([left_texts, right_texts]), similarity.n_words
        )
        is_linked = []
        for left, right in zip(sets[: len(left_texts)], sets[len(left_texts) :]):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            union_size = len(left) + len(right) - intersection_size
            is_linked.append(100 * intersection_size >= similarity.percent * union_size)
        return [is_linked]

    pairs = lookup(pairs, texts, ["node"], "inner")
    pairs = lookup(pairs, texts.toDF("other", "other_text"), ["other"], "inner")
    inputs = [col("text"), col("other_text")]
    compared = map_arrow_slices(
        pairs, ["node", "other"], inputs, verify_batch, "is_linked boolean"
    )
    edge_exprs = ("greatest(node, other) AS high", "least(node, other) AS low")
    return compared.filter("is_linked").selectExpr(*edge_exprs)


def _compute_shingles_and_parity(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each node's `shingles` and `parity` bitmap (shingles hashed to each bit, mod 2)."""

    def shingle_batch(batch_texts: pa.Array) -> list:
        sets = _compute_shingle_sets(batch_texts, similarity.n_words)
        n_bits = 64 * _PARITY_LONGS
        offsets = lengths_to_offsets(np.array([len(hashes) for hashes in sets]))
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(sets).view(np.int64)
        )
        histograms = (
            np.bincount(hashes.view(np.int64) % n_bits, minlength=n_bits)
            for hashes in sets
        )
        return [
            shingles,
            [np.packbits(counts % 2).view(np.int64) for counts in histograms],
        ]

    output_schema = "shingles array<long>, parity array<long>"
    sets = map_arrow_slices(
        texts, ["node", "component"], [col("text")], shingle_batch, output_schema
    )
    return materialize_as_parquet(sets, "minhash-sets")


def _compute_shingle_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each node's prefix: its rarest shingles that also occur in other components.

    The prefix covers every shingle that could be the first one shared with a matching node. Only
    shingles from that position onward can overlap, which caps the other node's size at `reach`.
    """
    shingles = sets.selectExpr(
        "node", "component", "bigint(size(shingles)) AS size", "shingles"
    )
    shingles = shingles.withColumn("shingle", explode("shingles")).drop("shingles")
    frequency_window = Window.partitionBy("node").orderBy(desc("n_holders"), "shingle")
    entries = (
        lookup(shingles, _find_shared_keys(shingles, "shingle"), ["shingle"], "inner")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {percent} * size")
        .selectExpr(
            *shingles.columns, f"rest * {100 + percent} div {percent} - size AS reach"
        )
    )
    return materialize_as_parquet(entries, "minhash-prefixes")


def _find_cross_component_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Find cross-component (`node`, `other`) pairs whose sizes are within each other's `reach`.

    The smaller node's `reach` must also cover its own size, which prunes the shingles of long
    quoted passages. Nodes in a shingle's most frequent component are never joined with each other.
    """
    prefixes = _compute_shingle_prefixes(sets, percent)
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("n_holders"), F.min("size").alias("smallest")
    )
    buckets = component_stats.groupBy("shingle").agg(
        max_by("component", struct("n_holders", "component")).alias("main"),
        F.min("smallest").alias("smallest"),
        count("*").alias("n_components"),
    )
    entries = lookup(prefixes, buckets.filter("n_components > 1"), ["shingle"], "inner")
    entries = entries.filter("reach >= smallest").withColumn(
        "is_main", expr("component = main")
    )
    entries = entries.select(*prefixes.columns, "is_main").join(
        sets["node", "parity"], "node"
    )
    entries = materialize_as_parquet(entries, "minhash-entries")
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(_PARITY_LONGS)
    )

    # The smaller node's `is_main` flag is part of the join key, so nodes outside the main component
    # are replicated for both values.
    smaller = (
        entries.filter("reach >= size").withColumnRenamed("is_main", "side").alias("a")
    )
    sides = explode(expr("if(is_main, array(false), array(false, true))"))
    return (
        smaller.join(entries.withColumn("side", sides).alias("b"), ["shingle", "side"])
        .filter("a.component != b.component AND (a.size, a.node) < (b.size, b.node)")
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .filter(
            f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"
        )
        .selectExpr("a.node", "b.node AS other")
        .distinct()
    )
