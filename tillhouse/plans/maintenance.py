"""Fact table maintenance. Each job rewrites only the affected files, in a single swap."""

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, xxhash64

from tillhouse.errors import ReconciliationError
from tillhouse.operators.columns import with_year_month
from tillhouse.operators.joins import (
    broadcast_if_small,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from tillhouse.operators.ranking import with_rank
from tillhouse.quality.facts import is_in_wrong_partition
from tillhouse.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    materialize_as_parquet,
)
from tillhouse.schemas import FACT, PARTITION_COLUMNS, SALE_COLUMNS
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import (
    FILE,
    FILE_BYTES,
    POSITION,
    Table,
    collect_scanned_files,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Deduplication keeps the row that sorts first by these columns.
_DEDUP_ORDER = (
    "sys_imported_at",
    "sys_hash",
    "sys_imported_from",
    *PARTITION_COLUMNS,
    "sys_updated_at",
)


def repair_partitions(facts: Table) -> int:
    """Move rows with corrected dates to the right partition; return the rewritten file count."""
    affected_files = collect_scanned_files(facts.scan().filter(is_in_wrong_partition()))
    if affected_files:
        facts.swap_in(
            facts.stage(with_year_month(facts.scan(affected_files))), affected_files
        )
    return len(affected_files)


def duplicates_table(lake: Lake) -> Table:
    """Return the archive table for rows removed by deduplication."""
    return lake.table("gold", "tb_fact_sales_duplicates", schema=FACT)


def remove_duplicates(facts: Table, archive: Table) -> DataFrame:
    """Deduplicate on all sale columns, keeping the earliest loaded row and archiving the rest.

    Returns the duplicated sales with their number of `copies`. Rows are identified by file and
    position, so even a heavily duplicated sale is never shuffled into a single partition.
    """
    scanned = facts.scan()
    row_id = [FILE, POSITION]
    duplicate_counts = materialize_as_parquet(
        scanned.groupBy(*SALE_COLUMNS)
        .agg(count("*").alias("copies"))
        .filter("copies > 1"),
        "repeated",
    )
    candidates = checkpoint(
        lookup(scanned, duplicate_counts, SALE_COLUMNS, "semi", match_nulls=True)
    )
    first_rows = candidates.groupBy(*SALE_COLUMNS).agg(
        F.min(struct(*_DEDUP_ORDER, *row_id)).alias("senior")
    )
    duplicates = lookup(
        candidates, first_rows.select("senior.*").select(row_id), row_id, "anti"
    )
    rows_to_remove, metrics = checkpoint_with_metrics(duplicates, n=count("*"))
    affected_files = collect_scanned_files(rows_to_remove)
    if affected_files:
        row_id_bytes = 32 + max(map(len, affected_files))
        ids_to_remove = broadcast_if_small(
            rows_to_remove.select(row_id), metrics["n"], row_id_bytes
        )
        deduplicated = lookup(facts.scan(affected_files), ids_to_remove, row_id, "anti")
        staged_archive, staged_facts = run_concurrently(
            facts.spark,
            [lambda: archive.stage(rows_to_remove), lambda: facts.stage(deduplicated)],
        )
        # Derive the label from the affected files so that archiving is idempotent on retry.
        label = hashlib.sha256("\n".join(affected_files).encode()).hexdigest()
        if not archive.swaps.find(label):
            archive.swap_in(staged_archive, label=label)
        facts.swap_in(staged_facts, affected_files)
    return duplicate_counts


def file_inventory(table: Table) -> DataFrame:
    """Return one row per data file with its partition, `FILE`, `FILE_BYTES` and `n_rows`."""
    by_file = table.scan().groupBy(*table.partition_by, FILE, FILE_BYTES)
    return by_file.agg(count("*").alias("n_rows"))


def _plan_compaction(table: Table, target_bytes: int) -> DataFrame:
    """Group the small files in `file_inventory` into bundles of two or more.

    Each partition's small files are sorted by size and binned by cumulative starting offset, in
    bins of `target_bytes`. Each bin with multiple files gets a zero-based `_bundle` ID.
    """
    size_window = Window.partitionBy(*table.partition_by).orderBy(FILE_BYTES, FILE)
    start_offset = F.sum(FILE_BYTES).over(size_window) - col(FILE_BYTES)
    small_files = file_inventory(table).filter(col(FILE_BYTES) < target_bytes)
    small_files = checkpoint(
        small_files.withColumn("_stretch", floor(start_offset / target_bytes))
    )
    bin_keys = [*table.partition_by, "_stretch"]
    bundles = with_rank(
        small_files.groupBy(bin_keys).count().filter("count > 1"), bin_keys, "_rank"
    )
    bundles = bundles.selectExpr(*bin_keys, "int(_rank - 1) AS _bundle")
    return lookup(small_files, bundles, bin_keys, "inner", match_nulls=True)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each partition's small files to about `target_bytes`; return the number replaced.

    Each output file is written by its own task, and files that are already large enough are
    skipped. Nothing is replaced unless the old and new row counts match in every partition.
    """
    plan, metrics = checkpoint_with_metrics(
        _plan_compaction(table, target_bytes), last=F.max("_bundle")
    )
    if metrics["last"] is None:
        return 0
    input_files = collect_scanned_files(plan)
    file_hash = xxhash64(FILE).alias("_file_hash")
    df = table.scan(input_files).select(*table.read().columns, file_hash)
    df = lookup(
        df,
        checkpoint_and_broadcast_if_small(plan.select(file_hash, "_bundle")),
        ["_file_hash"],
        "inner",
    )
    repartitioned = df.repartitionById(metrics["last"] + 1, "_bundle")
    staged = table.stage(repartitioned.drop("_file_hash", "_bundle"), spread=False)

    staged_deltas = table.read_staged(staged).select(*table.partition_by, lit(-1))
    count_diffs = plan.select(*table.partition_by, "n_rows").union(staged_deltas)
    count_diffs = count_diffs.groupBy(*table.partition_by).agg(
        F.sum("n_rows").alias("missing")
    )
    if not count_diffs.filter("missing != 0").isEmpty():
        raise ReconciliationError(
            f"Compacting {table.path} would change its row counts."
        )
    table.swap_in(staged, input_files)
    return len(input_files)
