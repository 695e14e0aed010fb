"""Streaming ingestion: landing files into silver, and silver into the fact table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from tillhouse.operators.upsert import BATCH
from tillhouse.plans.backfill import sort_by_arrival, read_as_silver
from tillhouse.plans.facts import micros_to_datetime, merge_backlog
from tillhouse.schemas import SILVER
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import get_landing_file_name
from tillhouse.sources.table import Table
from tillhouse.sources.upserts import MergeOutcome
from tillhouse.streaming.progress import (
    FILE_SOURCE_OPTIONS,
    is_micro_batch_label,
    idempotent_batch_writer,
    run_available_now,
)

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def streamed_silver_table(lake: Lake) -> Table:
    """Return the table of typed rows from all landing files. The daily run's silver holds one."""
    return lake.table("silver", "tb_sales_streamed", schema=SILVER).create_if_absent()


def get_rejected_files(lake: Lake) -> dict[str, str]:
    """Map each landing file rejected by `stream_landing` to its rejection reason."""
    notes = (swap.note for swap in streamed_silver_table(lake).swaps.standing())
    return {
        name: reason
        for note in notes
        for name, reason in note.get("left_out", {}).items()
    }


def _load_parts(
    lake: Lake, part_files: list[str], arrival_times: dict[str, int], label: str
) -> None:
    silver_table = streamed_silver_table(lake)
    arrivals = sorted((arrived_at, name) for name, arrived_at in arrival_times.items())
    silver_df, rejected_files = read_as_silver(lake.landing, arrivals, part_files)
    reasons = {name: rejection.outcome for name, rejection in rejected_files.items()}
    silver_table.swap_in(
        silver_table.stage(silver_df.drop(BATCH)),
        label=label,
        note={"left_out": reasons},
    )


def stream_landing(lake: Lake, manifest: DataFrame | None = None) -> None:
    """Append the rows of each new landing file to `streamed_silver_table`.

    A CSV stream would need one schema for all files, so this streams the directory listing and
    parses each file with its own header. A file's load time is its `arrived_at` in the `manifest`,
    falling back to its modification time. Files starting with `_` or a dot are treated as
    incomplete uploads unless the manifest lists them as arrived.
    """
    silver_table = streamed_silver_table(lake)
    landing_dir = lake.landing.folder

    def get_manifest_arrivals(predicate: Column) -> dict[str, int]:
        arrivals = (
            [] if manifest is None else sort_by_arrival(manifest.filter(predicate))
        )
        return {name: arrived_at for arrived_at, name in arrivals}

    def load_batch(listing_df: DataFrame, label: str) -> None:
        new_files = listing_df.select(unix_micros("modificationTime"), "path").collect()
        part_mtimes = {
            path.removeprefix(landing_dir.path("")): mtime
            for mtime, path in sorted(new_files)
        }
        arrival_times = {
            get_landing_file_name(part): mtime for part, mtime in part_mtimes.items()
        }
        arrival_times |= get_manifest_arrivals(
            col("file_name").isin(list(arrival_times))
        )
        _load_parts(lake, list(part_mtimes), arrival_times, label)

    landing_dir.make()
    files_df = lake.spark.readStream.load(
        landing_dir.uri, "binaryFile", _BINARY_FILE_SCHEMA, **FILE_SOURCE_OPTIONS
    )
    writer = files_df.select("path", "modificationTime").writeStream
    run_available_now(
        writer.foreachBatch(idempotent_batch_writer(silver_table, load_batch)),
        lake,
        "landing",
    )
    for name, arrived_at in get_manifest_arrivals(
        col("file_name").rlike("^[_.]")
    ).items():
        if landing_dir.exists(name) and not silver_table.swaps.find(f"file-{name}"):
            _load_parts(lake, [name], {name: arrived_at}, f"file-{name}")


def stream_into_facts(lake: Lake, silver_df: DataFrame) -> None:
    """Upsert a stream of complete import batches, which must arrive in order, into the fact table.

    A batch no newer than the last one streamed is skipped, even if it arrives in new files, and is
    logged unless it replays an applied batch. Ambiguous batches are also reported and skipped
    without failing the stream.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        stream_swaps = (
            swap
            for swap in lake.facts.swaps.standing()
            if is_micro_batch_label(swap.label)
        )
        outcomes = map(MergeOutcome.of, stream_swaps)
        if previous := next(outcomes, None):
            imported_at = unix_micros("sys_imported_at")
            is_stale = imported_at <= max(previous.applied)
            unapplied = {
                ts
                for (ts,) in batch_df.filter(is_stale)
                .select(imported_at)
                .distinct()
                .collect()
            }
            while unapplied and previous:
                unapplied -= set(previous.applied)
                previous = next(outcomes, None)
            for ts in sorted(unapplied):
                log.warning(
                    "Passed over the batch of %s: a newer one came first.",
                    micros_to_datetime(ts),
                )
            batch_df = batch_df.filter(~is_stale)
        merge_backlog(lake.facts, batch_df, label)

    writer = silver_df.writeStream.foreachBatch(
        idempotent_batch_writer(lake.facts, upsert_batch)
    )
    run_available_now(writer, lake, "facts")
