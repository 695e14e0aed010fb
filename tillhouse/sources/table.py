"""A Parquet table at a path, optionally partitioned and optionally registered in the catalog."""

import uuid
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, spark_partition_id, when
from pyspark.sql.types import DataType, StructType

from tillhouse.errors import SchemaMismatchError
from tillhouse.operators.columns import quoted
from tillhouse.sources.folder import Folder, escape_glob
from tillhouse.sources.swaps import Swap, Swaps

# Metadata columns added by `Table.scan`: the file path, a checksum of the relative path (cheaper
# to shuffle), the file size, and the row index within the file.
FILE = "_file"
FILE_NUMBER = "_file_number"
FILE_BYTES = "_file_bytes"
POSITION = "_position"

# Skip the shuffle if output files would already average at least this many rows.
MIN_FILE_ROWS = 10_000

# A task can write `MIN_FILE_ROWS` rows to each of this many partitions and still sort in memory.
_MAX_PARTITIONS_PER_TASK = 100

# With Snappy, Spark's default, hexadecimal hashes take twice the space they need.
_COMPRESSION = "zstd"

# Hook called once new files are staged, to wait for readers of the old files to finish.
BeforeSwap = Callable[[], None] | None


def sql_string_literal(text: str) -> str:
    """Escape text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema.toNullable()}


@dataclass(frozen=True)
class StagedFiles:
    """Files written to staging but not yet committed to the table, with their row counts."""

    folder: str
    files: list[str]
    counts: Mapping[str, int]


@dataclass(frozen=True)
class Table:
    """A table backed by a directory of Parquet files.

    A partitioned table needs an explicit `schema`, or the month "01" would be inferred as 1.
    Files are sorted by `sort_by`, so that readers can skip row groups on those columns.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def swaps(self) -> Swaps:
        return Swaps(self.folder)

    def create_if_absent(self) -> "Table":
        """Create the directory if missing. With a declared schema, it reads as an empty table."""
        self.folder.make()
        return self

    def _files(self, file_uris: Sequence[str] | None = None) -> DataFrame:
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        self.swaps.finish_pending()
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        if file_uris is None:
            return reader.parquet(escape_glob(self.path))
        paths = (escape_glob(unquote(uri)) for uri in file_uris)
        return reader.option("basePath", self.folder.uri).parquet(*paths)

    def _columns(self) -> list[str]:
        return (
            ["*"]
            if self.schema is None
            else [quoted(name) for name in self.schema.names]
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._files().selectExpr(*self._columns())

    def scan(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given `FILE` paths, with the four file metadata columns."""
        relative_path = f"substring_index(_metadata.file_path, '/', -{self._depth})"
        return self._files(files).selectExpr(
            *self._columns(),
            f"_metadata.file_path AS {FILE}",
            f"crc32({relative_path}) AS {FILE_NUMBER}",
            f"_metadata.file_size AS {FILE_BYTES}",
            f"_metadata.row_index AS {POSITION}",
        )

    def files_numbered(self, checksums: Collection[int]) -> list[str]:
        """Resolve `FILE_NUMBER` checksums to `FILE` paths. Checksums occasionally collide."""
        if not checksums:
            return []
        files_by_checksum = {}
        for uri in get_input_files(self._files()):
            relative_path = "/".join(uri.split("/")[-self._depth :])
            files_by_checksum.setdefault(zlib.crc32(relative_path.encode()), []).append(
                uri
            )
        return sorted(
            uri for checksum in checksums for uri in files_by_checksum[checksum]
        )

    @property
    def _depth(self) -> int:
        return len(self.partition_by) + 1

    def spread(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files. Spark splits skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def spread_if_scattered(
        self, df: DataFrame, read_from: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance with `spread` only if the current partitioning would produce small files.

        File sizes are estimated by scanning the partition columns of `read_from`, if given, or of
        `df`. The estimate affects only the file layout, never which rows are written.
        """
        if not self.partition_by:
            return df
        probe_df = df if read_from is None else read_from
        layout_df = probe_df.select(
            *self.partition_by, spark_partition_id().alias("_task")
        )
        (rows_per_file,) = (
            layout_df.groupBy(layout_df.columns).count().agg(avg("count")).first()
        )
        return df if (rows_per_file or 0) >= MIN_FILE_ROWS else self.spread(df)

    def gather(self, shuffled_df: DataFrame, unshuffled_df: DataFrame) -> DataFrame:
        """Coalesce already shuffled rows to avoid a second shuffle, falling back to `spread`.

        Uses as many tasks as can each write large files, estimated from the partition columns of
        `unshuffled_df`, the same rows before the shuffle. Requires many rows in few partitions.
        """
        if not self.partition_by:
            return shuffled_df
        sizes_df = unshuffled_df.groupBy(*self.partition_by).count()
        n_partitions, mean_rows = sizes_df.agg(F.count("*"), avg("count")).first()
        n_tasks = int(mean_rows or 0) // MIN_FILE_ROWS
        if n_tasks and n_partitions <= _MAX_PARTITIONS_PER_TASK:
            return shuffled_df.coalesce(n_tasks)
        return self.spread(shuffled_df)

    def overwrite(
        self,
        df: DataFrame,
        replace_schema: bool = False,
        before_swap: BeforeSwap = None,
    ) -> int:
        """Overwrite the table and return the row count. A failed write leaves the old data intact.

        A mismatch in column names or types is rejected unless `replace_schema` is set.
        """
        if not replace_schema:
            self._require_same_schema(df)
        if not (before_swap or self.folder.exists()):
            return self._write(self.spread_if_scattered(df), "", {})["rows"]
        self.swaps.finish_pending()
        staging_dir = self.swaps.new_staging()
        counts = self._write(self.spread_if_scattered(df), staging_dir, {})
        if before_swap:
            before_swap()
        self.swap_all(StagedFiles(staging_dir, self._data_files(staging_dir), counts))
        return counts["rows"]

    def stage(
        self,
        df: DataFrame,
        count: Mapping[str, Column] | None = None,
        spread: bool = True,
    ) -> StagedFiles:
        """Write `df` to staging, counting all rows and those matching each predicate in `count`.

        Predicates may use columns outside the declared schema, which are not written. Pass
        `spread=False` if the data is already partitioned for writing.
        """
        self._require_same_schema(df.selectExpr(*self._columns()))
        staging_dir = self.swaps.new_staging()
        counts = self._write(
            self.spread(df) if spread else df, staging_dir, count or {}
        )
        return StagedFiles(
            staging_dir, self._data_files(staging_dir) if counts["rows"] else [], counts
        )

    def read_staged(self, staged: StagedFiles) -> DataFrame:
        """Read staged files back so they can be validated before the commit."""
        return replace(self, path=self.folder.path(staged.folder), name=None).read()

    def swap_in(
        self,
        staged: StagedFiles,
        replacing: Sequence[str] = (),
        label: str | None = None,
        note: dict[str, Any] | None = None,
    ) -> Swap:
        """Atomically add the staged files and remove the `FILE` paths in `replacing`."""
        replaced_paths = [
            "/".join(unquote(uri).split("/")[-self._depth :]) for uri in replacing
        ]
        swap = self.swaps.swap(
            label or uuid.uuid4().hex,
            staged.folder,
            staged.files,
            replaced_paths,
            note or {},
        )
        self.refresh(partitions=swap.moves_folders())
        return swap

    def swap_all(self, staged: StagedFiles, label: str | None = None) -> None:
        """Replace all of the table's data files with the staged files."""
        self.swap_in(staged, [quote(file) for file in self._data_files("")], label)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append `df` idempotently, skipping the write if `label` is already committed."""
        if not self.swaps.find(label):
            self.swap_in(self.stage(df), label=label)

    def register(self, schema: StructType | None = None) -> None:
        """Register the table in the catalog as an external table.

        An existing entry is refreshed, and recreated only if its schema is out of date. Pass
        `schema`, if known, to avoid inferring it from the files.
        """
        schema = schema or self.schema or self.read().schema
        catalog = self.spark.catalog
        registered = self.is_registered()
        if registered and not self._is_registered_as(schema):
            if catalog.getTable(self.name).tableType != "EXTERNAL":
                raise SchemaMismatchError(
                    f"{self.name} names a table that is not ours to redefine."
                )
            self.spark.sql(f"DROP TABLE {self.name}")
            registered = False
        if not registered:
            columns = ", ".join(
                f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
            )
            partitions = ", ".join(map(quoted, self.partition_by))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                + (f"PARTITIONED BY ({partitions}) " if partitions else "")
                + f"LOCATION {sql_string_literal(self.folder.uri)}"
            )
        if self.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        catalog.refreshTable(self.name)

    def is_registered(self) -> bool:
        return self.name is not None and self.spark.catalog.tableExists(self.name)

    def refresh(self, partitions: bool = True) -> None:
        """Refresh the catalog entry, if any, after the table's files or partitions change."""
        if not self.is_registered():
            return
        if partitions:
            self.register()
        else:
            self.spark.catalog.refreshTable(self.name)

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, with its columns in declared order."""
        return self.spark.table(self.name).selectExpr(*self._columns())

    def _is_registered_as(self, schema: StructType) -> bool:
        def get_data_columns(columns: StructType) -> list[tuple[str, DataType]]:
            return [
                item
                for item in _column_types(columns).items()
                if item[0] not in self.partition_by
            ]

        return get_data_columns(self.spark.table(self.name).schema) == get_data_columns(
            schema
        )

    def _require_same_schema(self, df: DataFrame) -> None:
        expected = self.schema or (self.read().schema if self._data_files("") else None)
        if expected and _column_types(df.schema) != _column_types(expected):
            raise SchemaMismatchError(
                f"{self.path} holds {expected.simpleString()}, not {df.schema.simpleString()}."
            )

    def _data_files(self, folder: str) -> list[str]:
        return self.folder.leaves(folder, len(self.partition_by))

    def _write(
        self, df: DataFrame, folder: str, count: Mapping[str, Column]
    ) -> dict[str, int]:
        """Write to a new directory and return observed row counts. Retried tasks count once."""
        observation = Observation()
        metrics = (
            F.count(when(predicate, 1)).alias(name) for name, predicate in count.items()
        )
        df = df.observe(observation, expr("count(*) AS rows"), *metrics).selectExpr(
            *self._columns()
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option("compression", _COMPRESSION)
        writer.parquet(self.folder.path(folder), partitionBy=list(self.partition_by))
        return observation.get


def collect_scanned_files(scanned_df: DataFrame) -> list[str]:
    """Collect a scan's distinct `FILE` paths. The result is bounded by Spark's own file listing."""
    return sorted(row[FILE] for row in scanned_df.select(FILE).distinct().collect())


def get_input_files(df: DataFrame) -> list[str]:
    """Return `df.inputFiles()` in a single call to the JVM, instead of one call per file."""
    array_seq = getattr(df.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return array_seq.unsafeWrapArray(df._jdf.inputFiles()).mkString("\n").splitlines()
