"""Deduplicate lines across documents using an LSM-style index of sorted runs of line hashes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The first document to
contain a key owns it and keeps all its lines with that key; other documents have them removed.

Documents are processed in batches. Each batch's distinct keys are sort-merge anti-joined against
the existing runs, and the new keys are written as a new run. Runs are Parquet directories, bucketed
and sorted by a 128-bit hash of the key so that joins do not shuffle them. A full level is compacted
into one run at the next level, which keeps the run count logarithmic in the number of batches.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.expressions import (
    ASCII_WHITESPACE,
    get_passthrough_columns,
    bind_once,
    lower_ascii,
    get_shuffle_partitions,
    text_or_empty,
)
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.runtime import (
    checkpoint_with_metrics,
    scratch_folder,
    materialize_as_parquet,
)
from tillhouse.sources.folder import Folder

_HASH_COLUMNS = ["hash_high", "hash_low"]
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-(\d+)-level(\d+)-buckets(\d+)-\w+")
_OUTPUT_COLUMNS = ("text", "n_lines", "n_dropped")


@dataclass(frozen=True)
class IndexRun:
    """A sorted run of the keys added by batches `first` to `last`, each with its owner and batch."""

    first: int
    last: int
    level: int
    n_buckets: int
    path: str


class LineIndex:
    """Persistent index of the line keys from all batches so far. Supports one writer at a time.

    A run is active from when it is fully written until a compacted run supersedes it, so a job can
    safely fail at any point. Inactive runs are left for a retention policy to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_key_length: int = 10,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("A level must hold at least two runs.")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._min_key_length = min_key_length
        self._fanout = fanout

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        committed_runs = [
            IndexRun(*map(int, match.groups()), self._folder.path(name))
            for name in self._folder.names()
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
            and self._folder.exists(f"{name}/_SUCCESS")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(
        self, batch_id: int, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Index a batch and return its deduplicated documents, as in `drop_repeated_lines`.

        Batch ids start at 0. Adding the same batch again is idempotent and returns the same result.
        """
        lines = materialize_as_parquet(
            _hash_lines(docs, self._min_key_length), "line-hashes"
        )
        self.claim(batch_id, lines)
        return _drop_non_owned_lines(
            docs, lines, self.owners().filter(f"batch = {batch_id}"), keep
        )

    def claim(self, batch_id: int, lines: DataFrame) -> None:
        """Insert the line hashes not yet in the index, assigning each to its smallest `doc_id`."""
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(f"Batch {next_batch_id} is due, not batch {batch_id}.")
        if batch_id == next_batch_id:
            n_buckets = (
                runs[0].n_buckets if runs else get_shuffle_partitions(self._spark)
            )
            new_keys = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            new_keys = new_keys.repartition(n_buckets, *_HASH_COLUMNS)
            for run in runs:
                new_keys = new_keys.join(
                    self._read(run).hint("merge"), _HASH_COLUMNS, "anti"
                )
            self._write(
                new_keys.withColumn("batch", lit(batch_id)),
                batch_id,
                batch_id,
                0,
                n_buckets,
            )
        self._compact()

    def owners(self) -> DataFrame:
        """Return each key's hash, the `doc_id` that owns it and the `batch` that added it."""
        return reduce(DataFrame.union, map(self._read, self.runs()))

    def _compact(self) -> None:
        while len(candidate_runs := self.runs()[-self._fanout :]) == self._fanout:
            oldest = candidate_runs[0]
            newest = candidate_runs[-1]
            if oldest.level != newest.level:
                break
            keys = self._spark.read.schema(self._read(oldest).schema)
            keys = keys.parquet(*(run.path for run in candidate_runs)).repartition(
                oldest.n_buckets, *_HASH_COLUMNS
            )
            self._write(
                keys, oldest.first, newest.last, oldest.level + 1, oldest.n_buckets
            )

    # Spark stores bucketing metadata only in the catalog, so a run is registered as an external
    # table just long enough to write it or plan a read. Dropping an external table keeps its files.

    def _write(
        self,
        keys: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        n_buckets: int,
    ) -> None:
        attempt_id = uuid.uuid4().hex
        path = self._folder.path(
            f"run-{first_batch}-{last_batch}-level{level}-buckets{n_buckets}-{attempt_id}"
        )
        writer = (
            keys.write.bucketBy(n_buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
            .option("path", path)
        )
        writer.saveAsTable(f"line_run_{attempt_id}", "parquet")
        self._spark.sql(f"DROP TABLE line_run_{attempt_id}")

    def _read(self, run: IndexRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        bucket_columns = ", ".join(_HASH_COLUMNS)
        location = re.sub(r"(['\\])", r"\\\1", run.path)
        self._spark.sql(
            f"""CREATE TABLE {table} (hash_high long, hash_low long, doc_id long, batch int)
            USING parquet CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns})
            INTO {run.n_buckets} BUCKETS LOCATION '{location}'"""
        )
        keys = self._spark.table(table).select("*")
        self._spark.sql(f"DROP TABLE {table}")
        return keys


def drop_repeated_lines(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    min_key_length: int = 10,
    n_batches: int = 4,
) -> DataFrame:
    """Return the `keep` columns, the deduplicated `text`, the original `n_lines` and `n_dropped`.

    The corpus is loaded into a new `LineIndex` in up to `n_batches` ascending `doc_id` ranges, so
    the smallest id owns each key regardless of the batch count. Lines with keys shorter than
    `min_key_length` code points are never dropped.

    Each input row produces one output row, even if all its lines are dropped. Null or empty text
    counts as one empty line and is returned unchanged. Rows with the same id are treated as one
    document, as are rows with a null id, which sort last. Output columns replace `keep` columns of
    the same name.
    """
    spark = docs.sparkSession
    lines = materialize_as_parquet(_hash_lines(docs, min_key_length), "line-hashes")
    quantiles = [batch_id / n_batches for batch_id in range(1, n_batches)]
    boundaries = (
        lines.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    index = LineIndex(spark, scratch_folder(spark, "line-index"), min_key_length)
    doc_id, remaining_lines = col("doc_id"), lines
    for batch_id, upper_bound in enumerate(boundaries := sorted(set(boundaries or ()))):
        index.claim(batch_id, remaining_lines.filter(doc_id <= upper_bound))
        remaining_lines = lines.filter((doc_id > upper_bound) | doc_id.isNull())
    index.claim(len(boundaries), remaining_lines)
    return _drop_non_owned_lines(docs, lines, index.owners(), keep)


def _row_key() -> list[Column]:
    """Return a composite key that distinguishes rows with the same id but different text."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    lines = docs.select(
        *_row_key(), posexplode(split(text_or_empty(), "\n")).alias("at", "line")
    )
    trimmed_line = btrim("line", lit(ASCII_WHITESPACE))
    keys = lines.filter(length(trimmed_line) >= min_key_length)
    keys = keys.withColumn("key", lower_ascii(trimmed_line))
    hash_exprs = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keys.select(*_ROW_KEY_COLUMNS, "at", *hash_exprs)


def _drop_non_owned_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame, keep: Sequence[str]
) -> DataFrame:
    # `doc_id` is part of the join key, so very common lines do not cause partition skew.
    duplicate_lines = lookup(
        lines,
        owners.drop("batch"),
        [*_HASH_COLUMNS, "doc_id"],
        "anti",
        match_nulls=True,
    )
    dropped_positions, metrics = checkpoint_with_metrics(
        duplicate_lines.groupBy(*_ROW_KEY_COLUMNS).agg(
            collect_set("at").alias("dropped")
        ),
        n_bytes=F.sum(96 + 4 * size("dropped").cast("long")),
    )
    df = docs.select(
        struct(*get_passthrough_columns(keep, _OUTPUT_COLUMNS)).alias("kept"),
        *_row_key(),
        "text",
    )
    dropped_positions = broadcast_if_small(
        dropped_positions, metrics["n_bytes"] or 0, row_bytes=1
    )
    df = lookup(df, dropped_positions, _ROW_KEY_COLUMNS, match_nulls=True)

    def rebuild_text(all_lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), "dropped"
        )
        return array_join(transform(retained_positions, lambda i: all_lines[i]), "\n")

    text = when(col("dropped").isNull(), col("text"))
    return df.select(
        "kept",
        text.otherwise(bind_once(split("text", "\n"), rebuild_text)).alias("text"),
        size(split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
    ).select("kept.*", *_OUTPUT_COLUMNS)
