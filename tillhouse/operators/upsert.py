"""Upsert a single batch, or a backlog of batches in one pass.

Rows match when all their key columns are equal and non-null. Matched target rows are updated with
the assigned values, including nulls. Unmatched source rows are inserted, including duplicates. No
rows are deleted. If two rows in a batch match the same target row, the whole batch is rejected.

Accepted batches do not need to be applied sequentially. The final rows for a key are its existing
target rows or, if there are none, its rows in the first batch that contains it. Their values come
from the last batch that contains it. A backlog therefore needs the same joins as a single batch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    inline_outer,
    lag,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.errors import AmbiguousMatchError
from tillhouse.operators.columns import quoted
from tillhouse.operators.joins import (
    ExactBloomFilter,
    BloomFilter,
    all_not_null,
    broadcast_if_small,
    fits_in_broadcast,
    lookup,
    prefilter_by_bitmap,
)
from tillhouse.runtime import checkpoint_with_metrics

# Integer batch ID, increasing from oldest to newest. A source with this column is a backlog.
BATCH = "_batch"

# The merge action applied to a row: "insert", "update" or null.
ACTION = "_action"

# Splits a DataFrame into (matching, non-matching) rows.
_Split = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class MergeRule:
    """The join keys and update rules for a merge.

    `assignments` maps each target column to update to its source column. If `only_if_differs` is
    set, a matched row is updated only when that column differs between source and target.
    """

    keys: Sequence[str]
    assignments: Mapping[str, str]
    only_if_differs: str | None = None


class MergedRows(NamedTuple):
    """The target rows after a merge, each labelled with its `ACTION`.

    `stored` and `added` keep their input partitioning, while `shuffled` does not. When rows are
    shuffled, `unshuffled` holds them before the update, where they are cheap to count.
    """

    stored: DataFrame
    added: DataFrame
    shuffled: DataFrame
    unshuffled: DataFrame | None = None


@dataclass(frozen=True)
class Merge:
    """A validated merge plan: the accepted batches and the rows they produce.

    `contested` holds, per batch, the keys that exist in the target or occur in multiple `batches`.
    These are usually few enough to broadcast, so neither source nor target is shuffled. Otherwise,
    Bloom filters select the rows to update and their new values, and only those are shuffled. This
    uses `uncontested`, the remaining source keys, which is None if all source keys fit in a
    broadcast. `contested` has `n_contested` rows and at most `n_keys` distinct keys.
    `update_bytes` is an upper bound on the size of one key's new values.
    """

    source: DataFrame
    rule: MergeRule
    applied: list[int]
    rejected: list[int]
    contested: DataFrame
    uncontested: DataFrame | None
    n_contested: int
    n_keys: int
    update_bytes: int

    @cached_property
    def places(self) -> list[int]:
        """The target locations, such as file numbers, that contain rows to update."""
        if not self.n_contested:
            return []
        update_keys = self.contested.filter(
            f"updates AND array_contains({self._applied}, {BATCH})"
        )
        return sorted(
            place for (place,) in update_keys.select("place").distinct().collect()
        )

    @property
    def leaves_target_in_place(self) -> bool:
        """Whether `updated` can run without shuffling the target."""
        return fits_in_broadcast(self.n_keys, self.update_bytes)

    @property
    def _leaves_source_in_place(self) -> bool:
        return fits_in_broadcast(self.n_contested, 16 * (len(self.rule.keys) + 2))

    @cached_property
    def _stored_sieve(self) -> BloomFilter:
        existing_keys = self.contested.filter("place IS NOT NULL")
        return BloomFilter(
            existing_keys.select(*map(quoted, self.rule.keys)), self.n_keys
        )

    @property
    def _accepted(self) -> DataFrame:
        return self.source.filter(f"array_contains({self._applied}, {BATCH})")

    @property
    def _applied(self) -> str:
        return f"CAST(array({', '.join(map(str, self.applied))}) AS array<bigint>)"

    @property
    def _peers(self) -> str:
        return f"array_intersect(batches, {self._applied})"

    @property
    def _is_held(self) -> str:
        return f"(place IS NOT NULL OR {BATCH} > array_min({self._peers}))"

    def _contested_where(self, condition: str) -> DataFrame:
        filtered = self.contested.filter(condition if self.n_contested else "false")
        return filtered.selectExpr(*map(quoted, self.rule.keys), BATCH)

    def _split_by(self, condition: str) -> _Split:
        """Split accepted rows on whether their (key, batch) is contested and meets `condition`."""
        matching_keys = self._contested_where(condition)
        if self._leaves_source_in_place or self.uncontested is None:
            keys = broadcast_if_small(matching_keys, self.n_contested)
            return lambda df: tuple(
                lookup(df, keys, keys.columns, how) for how in ("semi", "anti")
            )
        other_keys = self.uncontested.select(*map(quoted, matching_keys.columns))
        other_keys = other_keys.union(self._contested_where(f"NOT ({condition})"))
        return ExactBloomFilter(matching_keys, self.n_contested, other_keys).split

    @cached_property
    def _split_held(self) -> _Split:
        """Split out rows whose key already exists when their batch is applied."""
        return self._split_by(self._is_held)

    @cached_property
    def _split_last(self) -> _Split:
        """Split out updates that no later batch overwrites."""
        if len(self.applied) < 2:
            return self._split_held
        return self._split_by(f"{self._is_held} AND {BATCH} = array_max({self._peers})")

    @cached_property
    def _split_overwritten(self) -> _Split:
        """Split out inserts that a later batch updates."""
        if len(self.applied) < 2:
            return lambda df: (df.limit(0), df)
        return self._split_by(
            f"NOT {self._is_held} AND {BATCH} < array_max({self._peers})"
        )

    @property
    def _fresh(self) -> DataFrame:
        """The accepted rows to insert, with their original source values."""
        _, inserts = self._split_held(self._accepted)
        return inserts

    def labelled_source(self) -> DataFrame:
        """Return every source row with its `ACTION`, which is null for rejected batches."""
        matched_keys = self._contested_where(self._is_held).distinct()
        labels = broadcast_if_small(
            matched_keys.withColumn(ACTION, lit("update")), self.n_contested
        )
        action = f"if(array_contains({self._applied}, {BATCH}), ifnull({ACTION}, 'insert'), NULL)"
        return lookup(self.source, labels, matched_keys.columns).withColumn(
            ACTION, expr(action)
        )

    def _updates(self, only_last: bool = False) -> DataFrame:
        """Return the `_new` values per key and batch. Validation guarantees one row for each."""
        fields = (
            f"{quoted(src)} AS {quoted(dst)}"
            for dst, src in self.rule.assignments.items()
        )
        matched, _ = (self._split_last if only_last else self._split_held)(
            self._accepted
        )
        return matched.selectExpr(
            *map(quoted, self.rule.keys), BATCH, f"struct({', '.join(fields)}) AS _new"
        )

    @cached_property
    def _final_values(self) -> DataFrame:
        values = self._updates(only_last=True).drop(BATCH)
        return broadcast_if_small(values, self.n_keys, self.update_bytes)

    def updated(self, target: DataFrame) -> DataFrame:
        """Apply the final values to the target, or any subset of it, and add an `ACTION` column."""
        should_update = "_new IS NOT NULL"
        if self.rule.only_if_differs:
            compare_col = quoted(self.rule.only_if_differs)
            should_update += f" AND NOT {compare_col} <=> _new.{compare_col}"

        def build_update_expr(name: str) -> str:
            column = quoted(name)
            if name not in self.rule.assignments:
                return column
            return f"if({should_update}, _new.{column}, {column}) AS {column}"

        return lookup(target, self._final_values, self.rule.keys).selectExpr(
            *map(build_update_expr, target.columns),
            f"if({should_update}, 'update', NULL) AS {ACTION}",
        )

    def merged(self, target: DataFrame) -> MergedRows:
        """Return the target, or any subset of it, after the merge, plus all inserted rows."""
        columns = [quoted(name) for name in target.columns]
        if self.leaves_target_in_place:
            empty = target.limit(0).withColumn(ACTION, lit("update"))
            inserts = self._fresh.selectExpr(*columns)
            inserts = self.updated(inserts) if len(self.applied) > 1 else inserts
            inserts = inserts.withColumn(ACTION, lit("insert"))
            return MergedRows(self.updated(target), inserts, empty)
        candidates, unmatched = self._stored_sieve.split(target)
        overwritten, final_inserts = self._split_overwritten(self._fresh)
        # Null out values that are guaranteed to be overwritten to reduce shuffle size.
        null_cols = {
            name: lit(None)
            for name in self.rule.assignments
            if name not in self.rule.keys
        }
        rows_to_update = candidates.selectExpr(*columns, "false AS _is_added").union(
            overwritten.withColumns(null_cols).selectExpr(*columns, "true AS _is_added")
        )
        action = f"if(_is_added, 'insert', {ACTION}) AS {ACTION}"
        return MergedRows(
            unmatched.withColumn(ACTION, lit(None).cast("string")),
            final_inserts.selectExpr(*columns, f"'insert' AS {ACTION}"),
            self.updated(rows_to_update.hint("merge")).selectExpr(*columns, action),
            rows_to_update,
        )

    def result(self, target: DataFrame) -> DataFrame:
        """Return the full target after the merge."""
        existing, inserts, shuffled, _ = self.merged(target)
        return existing.union(inserts).union(shuffled).drop(ACTION)

    def _matched(self, target: DataFrame) -> DataFrame:
        """Return existing and inserted rows once per matching batch, with `_old` and `_new` values.

        Each key's window has at most one row per batch in the backlog.
        """
        batch_window = Window.partitionBy(*self.rule.keys).orderBy(BATCH)
        updates = self._updates().withColumn("_old", lag("_new").over(batch_window))
        updates = broadcast_if_small(updates, self.n_contested, 2 * self.update_bytes)
        inserts = self._fresh
        if not fits_in_broadcast(self.n_contested, 2 * self.update_bytes):
            target, _ = self._stored_sieve.split(target)
            inserts, _ = self._split_overwritten(inserts)
        candidates = target.union(inserts.select(*map(quoted, target.columns)))
        matched = lookup(candidates, updates, self.rule.keys, "inner")
        return matched.withColumn(
            "_old", coalesce("_old", struct(*self.rule.assignments))
        )

    def changes(self, target: DataFrame) -> DataFrame:
        """Return one change record for each row that an applied batch inserts or matches.

        Each record has the keys, `BATCH`, and the assigned columns as structs `old` and `new`.
        `old` is null for inserts.
        """
        keys = list(self.rule.keys)
        update_cols = list(self.rule.assignments)
        inserts = self._fresh
        matched = self._matched(target.select(keys + update_cols))
        return matched.selectExpr(
            *map(quoted, keys), BATCH, "_old old", "_new new"
        ).unionByName(
            inserts.select(*keys, BATCH, struct(*update_cols).alias("new")),
            allowMissingColumns=True,
        )

    def undo_rows(self, target: DataFrame) -> DataFrame:
        """Return inserted rows and pre-images of updated rows, each with `BATCH` and `ACTION`."""
        inserts = self._fresh.select(*target.columns, BATCH)
        matched = self._matched(target)
        matched = matched.withColumns(
            {name: col("_old")[name] for name in self.rule.assignments}
        )
        updates = matched.select(*inserts.columns, lit("update").alias(ACTION))
        return updates.union(inserts.withColumn(ACTION, lit("insert")))


def _summarize_source_keys(source: DataFrame, rule: MergeRule) -> DataFrame:
    """Compute a duplicate flag (`repeated`) and maximum text size per non-null key and batch."""
    dtypes = dict(source.dtypes)
    source_cols = (*rule.keys, *rule.assignments.values())
    text_cols = [name for name in source_cols if dtypes[name] in ("string", "binary")]
    text_bytes = " + ".join(
        f"ifnull(octet_length({quoted(name)}), 0)" for name in text_cols
    )
    max_text_bytes = expr(f"max({text_bytes or 0}) AS text_bytes")
    compare_cols = (
        [first(rule.only_if_differs).alias("_arriving")] if rule.only_if_differs else []
    )
    return (
        source.filter(all_not_null(*rule.keys))
        .groupBy(*rule.keys, BATCH)
        .agg(expr("count(*) > 1 AS repeated"), max_text_bytes, *compare_cols)
    )


def _locate_source_keys(
    target: DataFrame,
    source_keys: DataFrame,
    n_batches: int,
    can_broadcast: bool,
    rule: MergeRule,
    place: str | None,
) -> DataFrame:
    """Return source keys per target location (`place`), with their `batches` and `updates` flag.

    If the keys can be broadcast, only contested keys are returned. Otherwise all keys are returned,
    with a null `place` for those missing from the target, and a single shuffle both collects each
    key's batches and finds its locations.

    When the keys are too large to broadcast, the target is prefiltered with a bitmap of the first
    key column, and duplicate keys are aggregated before the shuffle. Rows that include a comparison
    column are wide enough to justify a Bloom filter on the full key instead.
    """
    keys = [quoted(key) for key in rule.keys]
    compare_cols = (
        [f"{quoted(rule.only_if_differs)} AS _held"] if rule.only_if_differs else []
    )
    target_cols = [f"{quoted(place) if place else 0} AS place", *compare_cols]
    batches = collect_list(BATCH).over(Window.partitionBy(*rule.keys))
    key_batches = source_keys.withColumn(
        "batches", batches if n_batches > 1 else array(BATCH)
    )
    if can_broadcast:
        joined = lookup(
            target.selectExpr(*keys, *target_cols),
            broadcast(key_batches),
            rule.keys,
            "inner",
        )
    else:
        if compare_cols:
            candidates, _ = BloomFilter(
                source_keys.select(*keys), source_keys.count()
            ).split(target)
        else:
            candidates = prefilter_by_bitmap(target, source_keys, rule.keys[0])
        locations = expr(f"collect_set(struct({', '.join(target_cols)})) AS _found")
        target_keys = candidates.groupBy(*keys).agg(locations)
        joined = key_batches.join(target_keys, list(rule.keys), "left").select(
            "*", inline_outer("_found")
        )
    should_update = expr(
        "place IS NOT NULL" + (" AND NOT _held <=> _arriving" if compare_cols else "")
    )
    joined = joined.withColumn("updates", should_update).drop(
        "_found", "_held", "_arriving"
    )
    joined = joined.distinct() if can_broadcast or compare_cols else joined
    if can_broadcast and n_batches > 1:
        return joined.unionByName(
            key_batches.filter("size(batches) > 1"), allowMissingColumns=True
        )
    return joined


def _resolve_accepted_batches(
    contested: DataFrame, batches: Sequence[int]
) -> list[int]:
    """Return the accepted batch IDs. Acceptance can depend on which earlier batches were accepted."""
    earlier_expr = (
        f"explode_outer(filter(batches, other -> other < {BATCH})) AS earlier"
    )
    batches_with_duplicates = (
        contested.filter("repeated")
        .selectExpr(BATCH, "place IS NOT NULL AS is_stored", earlier_expr)
        .groupBy(BATCH)
        .agg(F.max("is_stored"), collect_set("earlier"))
    )
    accepted = set(batches)
    for batch, exists_in_target, earlier_batches in sorted(
        batches_with_duplicates.collect()
    ):
        if exists_in_target or not accepted.isdisjoint(earlier_batches):
            accepted.remove(batch)
    return sorted(accepted)


def plan_merge(
    target: DataFrame | None,
    source: DataFrame,
    rule: MergeRule,
    place: str | None = None,
) -> Merge:
    """Validate batches with one scan of the target's keys. A None target is treated as empty.

    A batch is rejected if it has duplicates of a key in the target or in an earlier accepted batch.
    `place` names a coarse numeric target column, such as a file number, used to locate updates.
    """
    is_backlog = BATCH in source.columns
    if is_backlog and rule.only_if_differs:
        raise ValueError("A rule that skips unchanged rows takes one batch at a time.")
    batches = (
        [batch for (batch,) in source.select(BATCH).distinct().collect()]
        if is_backlog
        else [0]
    )
    source = source if is_backlog else source.withColumn(BATCH, expr("0L"))
    may_match = target is not None or len(batches) > 1
    if target is None:
        target, place = source.limit(0), None

    first_key = col(quoted(rule.keys[0]))
    source_keys, source_metrics = checkpoint_with_metrics(
        _summarize_source_keys(source if may_match else source.limit(0), rule),
        n=count("*"),
        text_bytes=zeroifnull(F.max("text_bytes")),
        lowest=F.min(first_key),
        highest=F.max(first_key),
    )
    update_bytes = (
        16 * (len(rule.keys) + len(rule.assignments)) + source_metrics["text_bytes"]
    )
    can_broadcast = fits_in_broadcast(
        source_metrics["n"], update_bytes + 8 * len(batches)
    )
    in_range = all_not_null(*rule.keys) & first_key.between(
        source_metrics["lowest"], source_metrics["highest"]
    )
    is_contested = "(place IS NOT NULL OR size(batches) > 1)"
    located_keys, match_metrics = checkpoint_with_metrics(
        _locate_source_keys(
            target.filter(in_range),
            source_keys,
            len(batches),
            can_broadcast,
            rule,
            place,
        ),
        n=expr(f"count(if({is_contested}, 1, NULL))"),
        n_keys=expr(
            f"count(if({is_contested} AND {BATCH} = array_max(batches), 1, NULL))"
        ),
        any_repeated=expr(f"max({is_contested} AND repeated)"),
    )
    contested = located_keys.filter(is_contested)
    uncontested = None if can_broadcast else located_keys.filter(f"NOT {is_contested}")
    applied = (
        _resolve_accepted_batches(contested, batches)
        if match_metrics["any_repeated"]
        else sorted(batches)
    )
    rejected = sorted(set(batches) - set(applied))
    sizes = match_metrics["n"], match_metrics["n_keys"], update_bytes
    return Merge(source, rule, applied, rejected, contested, uncontested, *sizes)


def find_ambiguous_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a batch's duplicate keys that exist in the target, with counts in `batch_rows`."""
    duplicates = (
        source.groupBy(*keys)
        .agg(count("*").alias("batch_rows"))
        .filter("batch_rows > 1")
    )
    return lookup(target.select(*keys), duplicates, keys, "inner").distinct()


def upsert(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return `source` merged into `target`. Raise `AmbiguousMatchError` if a batch is rejected."""
    merge = plan_merge(target, source, rule)
    if merge.rejected:
        raise AmbiguousMatchError("Several source rows match the same target row.")
    return merge.result(target)
