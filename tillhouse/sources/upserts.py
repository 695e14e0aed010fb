"""Copy-on-write upserts that rewrite only the files containing updated rows."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillhouse.operators.columns import quoted
from tillhouse.operators.joins import BloomFilter, all_not_null, prefilter_by_bitmap
from tillhouse.operators.upsert import ACTION, Merge, MergeRule, plan_merge
from tillhouse.runtime import checkpoint_with_metrics
from tillhouse.sources.swaps import Swap
from tillhouse.sources.table import (
    FILE_NUMBER,
    MIN_FILE_ROWS,
    BeforeSwap,
    Table,
    get_input_files,
)


@dataclass(frozen=True)
class MergeOutcome:
    """The result of an upsert: applied and rejected batches, and insert and update counts."""

    applied: list[int]
    rejected: list[int]
    rows_inserted: int = 0
    rows_updated: int = 0

    @classmethod
    def of(cls, swap: Swap | None) -> "MergeOutcome | None":
        """Return the outcome stored in a swap's metadata, or None if it was not an upsert."""
        return cls(**swap.note["merge"]) if swap and "merge" in swap.note else None

    @classmethod
    def find(cls, table: Table, label: str | None) -> "MergeOutcome | None":
        """Return the outcome of the upsert committed under `label`, if any."""
        return cls.of(table.swaps.find(label)) if label else None


def plan_table_merge(table: Table, source_df: DataFrame, rule: MergeRule) -> Merge:
    """Plan a merge into a table, creating it if absent and tracking matches by file.

    Partitions cannot be pruned by merge key, so the key columns of all files are scanned. Only
    row groups outside the range of the source's first key column are skipped.
    """
    has_files = table.create_if_absent().swaps.version() or table.folder.names()
    return plan_merge(
        table.scan() if has_files else None, source_df, rule, place=FILE_NUMBER
    )


def rows_to_rewrite(table: Table, merge: Merge) -> DataFrame:
    """Read all rows of the files that a merge from `plan_table_merge` updates."""
    files = table.files_numbered(merge.places)
    return table.scan(files).selectExpr(*map(quoted, table.schema.names))


def apply_merge(
    table: Table, merge: Merge, label: str | None = None, before_swap: BeforeSwap = None
) -> MergeOutcome:
    """Execute a merge from `plan_table_merge`: rewrite files with updates and append inserts."""
    if not merge.applied:
        return MergeOutcome([], merge.rejected)
    rewrite_df = rows_to_rewrite(table, merge)
    existing_df, inserts_df, shuffled_df, unshuffled_df = merge.merged(rewrite_df)
    merged_df = existing_df.union(
        table.spread_if_scattered(inserts_df, read_from=merge.source)
    )
    if unshuffled_df is not None:
        merged_df = merged_df.union(table.gather(shuffled_df, unshuffled_df))
    predicates = {
        action: expr(f"{ACTION} = '{action}'") for action in ("insert", "update")
    }
    staged = table.stage(merged_df, count=predicates, spread=False)
    outcome = MergeOutcome(
        merge.applied, merge.rejected, *map(staged.counts.get, predicates)
    )
    if before_swap:
        before_swap()
    table.swap_in(
        staged, get_input_files(rewrite_df), label, {"merge": asdict(outcome)}
    )
    return outcome


def upsert_table(
    table: Table, source_df: DataFrame, rule: MergeRule, label: str | None = None
) -> MergeOutcome:
    """Upsert one or more batches into a table in a single commit, skipping ambiguous batches.

    A `label` makes the merge idempotent: once it is committed, later calls only return its outcome.
    """
    previous_outcome = MergeOutcome.find(table, label)
    return previous_outcome or apply_merge(
        table, plan_table_merge(table, source_df, rule), label
    )


def isolate_matched_rows(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> None:
    """Move target rows that match the source into separate files, without changing any data.

    This reduces write amplification when the source is then merged batch by batch. Files that are
    small, or in which at least half the rows match, are not worth splitting.
    """
    target_df = table.create_if_absent().scan()
    row_counts = dict(
        target_df.groupBy(FILE_NUMBER)
        .count()
        .filter(f"count > {MIN_FILE_ROWS}")
        .collect()
    )
    if not row_counts:
        return
    key_cols = [quoted(key) for key in keys]
    has_key = all_not_null(*keys)
    source_keys_df = source_df.filter(has_key).select(*key_cols)
    candidates_df = prefilter_by_bitmap(
        target_df.filter(has_key), source_keys_df, keys[0]
    )
    key_counts_df = candidates_df.groupBy(*key_cols, FILE_NUMBER).agg(
        count("*").alias("_rows")
    )
    matched_df, metrics = checkpoint_with_metrics(
        key_counts_df.join(source_keys_df.distinct(), list(keys)), n=count("*")
    )
    match_counts = matched_df.groupBy(FILE_NUMBER).sum("_rows").collect()
    files = table.files_numbered(
        [
            checksum
            for checksum, n in match_counts
            if 2 * n < row_counts.get(checksum, 0)
        ]
    )
    if files:
        rewrite_df = table.scan(files).selectExpr(*map(quoted, table.schema.names))
        maybe_matched_df, unmatched_df = BloomFilter(
            matched_df.select(*key_cols), metrics["n"]
        ).split(rewrite_df)
        table.swap_in(
            table.stage(
                unmatched_df.union(table.spread(maybe_matched_df)), spread=False
            ),
            files,
        )


def count_rows(table: Table) -> int:
    """Return the row count, cached per table version and updated after a merge without a scan."""
    version = table.create_if_absent().swaps.version()
    current_path, previous_path = (
        f"_counts/{number}.json" for number in (version, version - 1)
    )
    if cached := table.folder.read_record(current_path):
        return cached["rows"]
    cached = table.folder.read_record(previous_path)
    last_swap = next(table.swaps.standing(), None)
    if (
        cached
        and (outcome := MergeOutcome.of(last_swap))
        and last_swap.number == version - 1
    ):
        n_rows = cached["rows"] + outcome.rows_inserted
    else:
        n_rows = table.read().count()
    # Another thread may have cached the count for this version concurrently.
    with suppress(FileExistsError):
        table.folder.write_record(current_path, {"rows": n_rows})
    return n_rows
