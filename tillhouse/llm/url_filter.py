"""Classify URLs with static rules, falling back to a learned tree of path templates per host.

Segments that look like identifiers, or that are rare at their depth, become wildcards. Sibling
branches with statistically indistinguishable labels are merged, along with their subtrees. A
template is blocked if its share of bad pages, smoothed towards the host and global shares, is high.

Pages are aggregated by host and path shape before the tree is built. The tree is a table, and each
pass over it processes all levels of all hosts at once, so no host has to fit into one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sign,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import lower_ascii, prefix_sums, text_or_empty
from tillhouse.operators.joins import lookup, checkpoint_and_broadcast_if_small
from tillhouse.runtime import materialize_as_parquet

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Patterns for the variable parts of a path, mapped to their wildcards and applied in order.
_WILDCARD_PATTERNS = {
    r"(?<!\p{Alnum})\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}(?!\p{Alnum})": "{id}",
    r"(?<!\p{Alnum})(?=[0-9]*+\p{Alpha})(?=\p{Alpha}*+[0-9])\p{Alnum}{12,}+": "{id}",
    r"(?<![\p{Alnum}%])[0-9]++(?!\p{Alpha})": "{n}",
}


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_support: int = 3,
    z_threshold: float = 2.0,
    smoothing: float = 5.0,
    max_bad_share: float = 0.5,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `bad_share`.

    `labels` holds a `bad` flag for a subset of `page_id` values. The longest matching rule applies,
    with ties going to the first. If none matches, the verdict is "block" when the template's
    smoothed `bad_share` exceeds `max_bad_share`, else "allow". A segment needs `min_support` pages
    to stay literal, and a branch must differ from its parent by `z_threshold` standard errors to
    stay separate. `smoothing` is the weight of the host-level prior, as a pseudo-count of labels.

    Returns one row per input row, without deduplication. A URL that is null or lacks "://" has an
    empty host and path. Labels with a null flag or id are ignored, a page with several labels is
    bad if any of them is, and without labels no template is blocked. Other columns are ignored.
    """
    url = text_or_empty("url")
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("shape", _mask_variable_parts(col("path")))
    page_labels = labels.groupBy("page_id").agg(
        F.max(col("bad").cast("int")).alias("bad")
    )
    shapes = (
        lookup(
            parsed_pages, checkpoint_and_broadcast_if_small(page_labels), ["page_id"]
        )
        .groupBy("host", "shape")
        .agg(
            count("*").alias("n_pages"),
            count("bad").alias("n_labelled"),
            count_if(col("bad") == 1).alias("n_bad"),
        )
    )
    shapes = materialize_as_parquet(
        shapes.withColumn("shape_id", _shape_id()), "url-shapes"
    )
    paths = shapes.withColumn("segments", split("shape", "/")).drop("shape")
    paths = materialize_as_parquet(
        _generalize_rare_segments(paths, min_support), "url-paths"
    )
    templates = _with_bad_share(_merge_similar_branches(paths, z_threshold), smoothing)

    scored_pages = lookup(
        parsed_pages.withColumn("shape_id", _shape_id()), templates, ["shape_id"]
    )
    learned_verdict = when(col("bad_share") > max_bad_share, "block").otherwise("allow")
    return scored_pages.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", learned_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _mask_variable_parts(path: Column) -> Column:
    for pattern, wildcard in _WILDCARD_PATTERNS.items():
        path = regexp_replace(path, pattern, wildcard)
    return path


def _shape_id() -> Column:
    return md5(concat("host", "shape"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def _sum_labels(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_labelled").alias(f"{prefix}_labelled"),
        F.sum("n_bad").alias(f"{prefix}_bad"),
    )


def _collect_path_arrays(
    paths: DataFrame, steps: DataFrame, **columns: Column
) -> DataFrame:
    """Collect each of `columns` from `steps` into one array per path, ordered by `depth`."""
    step = struct("depth", *(column.alias(name) for name, column in columns.items()))
    collected = steps.groupBy("shape_id").agg(
        array_sort(collect_list(step)).alias("steps")
    )
    arrays = collected.select("shape_id", *(f"steps.{name}" for name in columns))
    return paths.drop(*columns).join(arrays, "shape_id")


def _generalize_rare_segments(paths: DataFrame, min_support: int) -> DataFrame:
    keys = ["host", "depth", "segment"]
    steps = paths.select(
        "shape_id", "host", "n_pages", posexplode("segments").alias(*keys[1:])
    )
    support = steps.groupBy(*keys).agg(F.sum("n_pages").alias("support"))
    is_rare = (col("support") < min_support) & (col("segment") != "")
    segment = when(is_rare, "*").otherwise(col("segment"))
    return _collect_path_arrays(paths, lookup(steps, support, keys), segments=segment)


def _merge_similar_branches(paths: DataFrame, z_threshold: float) -> DataFrame:
    """Add each path's `template`, equivalent to merging siblings level by level from the root.

    The first pass assumes that all siblings merge, and each later pass starts from the previous
    pass's bands. A level is correct once those above it are, so the passes converge to the top-down
    result. Another pass runs only when labels have split branches, so depth alone adds none.
    """
    paths = paths.withColumn("bands", array_repeat(lit(0), size("segments")))
    while True:
        paths = paths.withColumn("presumed", col("bands"))
        paths = materialize_as_parquet(_with_bands(paths, z_threshold), "url-bands")
        if paths.filter("bands != presumed").isEmpty():
            return paths.withColumn("template", array_join("names", "/"))


def _with_bands(paths: DataFrame, z_threshold: float) -> DataFrame:
    """Group the children of each `presumed` node into `bands` and add the bands' `names`.

    Children that do not differ significantly from their parent form the band `*`. Those that
    deviate in the same direction, with a bad share in the same 25% bucket, are named after the
    first, as in `{ads|...}`. A single-member band keeps its segment's name, and rare segments that
    deviate on their own become `{rare}`.
    """
    # A node is identified by its host and the sum of the hashes of the bands that lead to it.
    hashes = transform(
        "presumed", lambda band, i: xxhash64(i, band).cast("decimal(38)")
    )
    steps = paths.withColumn("nodes", prefix_sums(hashes)).select(
        *("shape_id", "host", "n_labelled", "n_bad"),
        posexplode(arrays_zip("segments", "presumed", "nodes")).alias("depth", "step"),
    )
    steps = steps.withColumn("segment", col("step.segments")).withColumn(
        "parent", col("step.nodes") - xxhash64("depth", "step.presumed")
    )
    parent_keys = ["host", "parent"]
    child_keys = ["host", "parent", "segment"]
    children = materialize_as_parquet(_sum_labels(steps, child_keys, "n"), "url-nodes")
    children = lookup(
        children, _sum_labels(children, parent_keys, "parent"), parent_keys
    )

    parent_share = try_divide("parent_bad", "parent_labelled")
    residual = col("n_bad") - col("n_labelled") * parent_share
    is_significant = F.abs(residual) > z_threshold * sqrt(
        col("n_labelled") * parent_share * (1 - parent_share)
    )
    bucket = greatest(ceil(4 * try_divide("n_bad", "n_labelled")), lit(1))
    band = when(is_significant, sign(residual) * bucket).otherwise(0)
    children = children.withColumn("band", band.cast("int"))
    first_segment = F.min("segment")
    is_singleton = count("*") == 1
    band_name = (
        when(col("band") == 0, when(is_singleton, first_segment).otherwise("*"))
        .when(
            is_singleton, when(first_segment == "*", "{rare}").otherwise(first_segment)
        )
        .otherwise(concat(lit("{"), first_segment, lit("|...}")))
    )
    bands = children.groupBy(*parent_keys, "band").agg(band_name.alias("name"))
    child_bands = lookup(children, bands, [*parent_keys, "band"]).select(
        *child_keys, "band", "name"
    )
    steps = lookup(steps, child_bands, child_keys)
    return _collect_path_arrays(paths, steps, bands=col("band"), names=col("name"))


def _with_bad_share(paths: DataFrame, smoothing: float) -> DataFrame:
    """Return each `shape_id` with its `template` and that template's smoothed `bad_share`."""

    def smooth_share(n_bad: str, n_labelled: str, prior: Column) -> Column:
        return (expr(n_bad) + smoothing * prior) / (expr(n_labelled) + smoothing)

    n_labelled, n_bad = _sum_labels(paths, [], "all").first()
    global_prior = lit(n_bad / n_labelled if n_labelled else 0.0)
    host_prior = smooth_share(
        "host_bad - own_bad", "host_labelled - own_labelled", global_prior
    )
    bad_share = smooth_share("own_bad", "own_labelled", host_prior)
    with_counts = paths
    for prefix, keys in {"host": ["host"], "own": ["host", "template"]}.items():
        with_counts = lookup(with_counts, _sum_labels(paths, keys, prefix), keys)
    return with_counts.select("shape_id", "template", bad_share.alias("bad_share"))
