"""Merge silver data into the gold fact table and roll back loads.

Updates preserve a row's lineage and partition even when its order date changes, so time filters
should use `order_date`. A row with a null in any key column never matches and is inserted every
time it is received.
"""

import logging
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from tillhouse.errors import AmbiguousMatchError, Irreversible
from tillhouse.operators.columns import with_update_marker, with_year_month
from tillhouse.operators.joins import all_not_null
from tillhouse.operators.upsert import BATCH, MergeRule, plan_merge
from tillhouse.runtime import checkpoint, run_concurrently
from tillhouse.schemas import UPDATABLE_COLUMNS, KEY_COLUMNS, SILVER
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import BeforeSwap, Table
from tillhouse.sources.upserts import (
    MergeOutcome,
    plan_table_merge,
    apply_merge,
    upsert_table,
)

log = logging.getLogger(__name__)

# Metadata that marks a swap as a customer erasure.
ERASURE_METADATA = {"erases": True}

LAST_LOAD_WINS = MergeRule(
    keys=KEY_COLUMNS,
    assignments={
        **{name: name for name in UPDATABLE_COLUMNS},
        "sys_updated_at": "sys_imported_at",
    },
)
CHANGES_ONLY = replace(LAST_LOAD_WINS, only_if_differs="sys_hash")


def micros_to_datetime(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def to_facts(silver: DataFrame) -> DataFrame:
    """Convert silver rows to fact rows ready for insertion."""
    return with_update_marker(with_year_month(silver))


def to_backlog(silver: DataFrame) -> DataFrame:
    """Apply `to_facts` and assign one batch ID per load timestamp."""
    return to_facts(silver).withColumn(BATCH, unix_micros("sys_imported_at"))


def log_rejected_batches(batches: list[int]) -> None:
    """Log a warning for each rejected batch in a backlog."""
    for batch in batches:
        log.warning(
            "Rejected the batch of %s: two of its rows match one sale.",
            micros_to_datetime(batch),
        )


def load_fact(
    lake: Lake,
    silver: DataFrame | None = None,
    label: str | None = None,
    before_swap: BeforeSwap = None,
) -> MergeOutcome:
    """Merge `silver` (default: the lake's silver table) into the fact table as one batch.

    A rejected batch changes nothing. If `label` was already merged, only the catalog is updated.
    """
    if previous_outcome := MergeOutcome.find(lake.facts, label):
        lake.facts.register()
        return previous_outcome
    silver = lake.silver.read() if silver is None else silver
    if not lake.facts.is_registered():
        lake.facts.create_if_absent().register()
    merge = plan_table_merge(lake.facts, to_facts(silver), LAST_LOAD_WINS)
    if merge.rejected:
        raise AmbiguousMatchError("Two rows of the batch match the same stored sale.")
    return apply_merge(lake.facts, merge, label, before_swap)


def merge_backlog(
    facts: Table, silver: DataFrame, label: str | None = None
) -> MergeOutcome:
    """Merge all silver batches, oldest first, using a single scan and a single rewrite."""
    outcome = upsert_table(facts, to_backlog(silver), LAST_LOAD_WINS, label)
    log_rejected_batches(outcome.rejected)
    return outcome


def merge_backlog_reversibly(
    facts: Table, silver: DataFrame, n_reversible: int = 1
) -> None:
    """Merge a backlog so the last `n_reversible` applied batches can be rolled back one by one."""
    backlog = to_backlog(silver)
    merge = plan_table_merge(facts, backlog, LAST_LOAD_WINS)
    log_rejected_batches(merge.rejected)
    split_index = max(len(merge.applied) - n_reversible, 0)
    apply_merge(facts, replace(merge, applied=merge.applied[:split_index]))
    for batch in merge.applied[split_index:]:
        upsert_table(facts, backlog.filter(col(BATCH) == batch), LAST_LOAD_WINS)


def roll_back_last_load(facts: Table) -> MergeOutcome | None:
    """Roll back the latest load and return its outcome, or None if there is no load.

    The replaced files are moved back without reading any rows. Later maintenance is also undone
    and can be rerun. The load's label remains recorded, so resuming its run does not reapply it.
    Raises `Irreversible` if the load predates an erasure, as erased IDs would be restored.
    """
    if not any(map(MergeOutcome.of, facts.swaps.standing())):
        return None
    later_swaps = takewhile(
        lambda swap: not MergeOutcome.of(swap), facts.swaps.standing()
    )
    if any(swap.note == ERASURE_METADATA for swap in later_swaps):
        raise Irreversible(
            "Customers were erased since the newest load, so it has to stay."
        )
    rolled_back = None
    while rolled_back is None:
        rolled_back = MergeOutcome.of(facts.swaps.undo_last())
    facts.refresh()
    return rolled_back


def preview_merge(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the fact table that `merge_backlog` would produce, without modifying storage."""
    return plan_merge(facts, to_backlog(silver), LAST_LOAD_WINS).result(facts)


def latest_per_key(silver: DataFrame) -> DataFrame:
    """Return the latest loaded row per non-null key, breaking ties by highest hash, then values."""
    order_cols = ("sys_imported_at", "sys_hash")
    sort_key = struct(
        *order_cols,
        *(name for name in SILVER.names if name not in (*order_cols, *KEY_COLUMNS)),
    )
    return (
        silver.filter(all_not_null(*KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(sort_key).alias("winner"))
        .select(*KEY_COLUMNS, "winner.*")
    )


def incomplete_keys_table(lake: Lake) -> Table:
    """Return the table where `catch_up` quarantines silver rows with a null key column."""
    return lake.table("silver", "tb_sales_incomplete_keys", schema=SILVER)


def catch_up(lake: Lake, silver: DataFrame) -> MergeOutcome:
    """Apply a backlog idempotently.

    Unlike the daily merge, this accepts every batch, deduplicates by key, skips rows whose hash is
    unchanged, and quarantines rows with a null key column. Each such row is appended until the
    quarantine table has as many copies of it as the backlog.
    """
    quarantine = incomplete_keys_table(lake).create_if_absent()
    null_key_rows = (
        silver.filter(~all_not_null(*KEY_COLUMNS))
        .select(SILVER.names)
        .exceptAll(quarantine.read())
    )

    def upsert_latest() -> MergeOutcome:
        latest_rows = to_facts(checkpoint(latest_per_key(silver)))
        return upsert_table(lake.facts, latest_rows, CHANGES_ONLY)

    outcome, _ = run_concurrently(
        lake.spark,
        [upsert_latest, lambda: quarantine.swap_in(quarantine.stage(null_key_rows))],
    )
    return outcome
