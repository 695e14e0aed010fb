"""Read CSV files from the landing folder, where each file has its own header.

A large delivery may be a folder of part files, each with the header; it is treated as one file.
Parsing is permissive: blank lines are skipped, short lines are padded with nulls, any number of
extra fields are dropped, and empty fields become null.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    nullif,
    octet_length,
    replace,
    split,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import (
    LoadRejected,
    MissingColumnError,
    MissingFileError,
    ColumnNameCollisionError,
)
from tillhouse.operators.columns import clean_columns, clean_names, require_columns
from tillhouse.runtime import run_concurrently
from tillhouse.sources.folder import Folder, escape_glob

log = logging.getLogger(__name__)

# Daily files are named <prefix>YYYYMMDD<suffix>.
DAILY_PREFIX = "sales_data_"
DAILY_SUFFIX = ".csv"

# Lineage paths are relative to the lake root so they stay valid if the lake is moved.
LINEAGE_PREFIX = "landing/"

# Source file column for multi-file reads. Cleaned names contain no spaces, so it cannot collide.
FILE_NAME = "file name"

# Spark's CSV parser allocates four bytes per field up to `maxColumns` and fails on wider lines.
# Allocating this many fields is cheap enough to do without measuring the lines first.
_UNMEASURED_FIELDS = 4_000_000


def resolve_file_name(run_date: date, file_name: str | None = None) -> str:
    """Return `file_name` if given, otherwise the daily file name for `run_date`."""
    return file_name or f"{DAILY_PREFIX}{run_date:%Y%m%d}{DAILY_SUFFIX}"


def resolve_file_name_column(run_date: Column, file_name: Column) -> Column:
    """Build the column expression equivalent of `resolve_file_name`."""
    daily_name = concat(
        lit(DAILY_PREFIX), date_format(run_date, "yyyyMMdd"), lit(DAILY_SUFFIX)
    )
    return coalesce(nullif(file_name, lit("")), daily_name)


def get_landing_file_name(entry: str) -> str:
    """Return the landing file name for the relative path of a file or one of its part files."""
    return entry.split("/")[0]


class Landing:
    """Reader for the CSV files in a landing folder."""

    def __init__(self, spark: SparkSession, path: str, separator: str = ","):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.separator = separator
        self._known_headers: dict[str, StructType] = {}

    def _scan(
        self, entries: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the entries as CSV. Without a `schema`, use the result only for its column names."""
        paths = [escape_glob(self.folder.path(entry)) for entry in entries]
        max_separators = min(sum(map(self.folder.size, entries)), _UNMEASURED_FIELDS)
        if schema and max_separators == _UNMEASURED_FIELDS:
            long_lines = self.spark.read.text(paths).filter(
                octet_length("value") > max_separators
            )
            non_separator_bytes = octet_length(replace("value", lit(self.separator)))
            (observed_max,) = long_lines.agg(
                F.max(octet_length("value") - non_separator_bytes)
            ).first()
            max_separators = max(max_separators, observed_max or 0)
        max_columns = max_separators + 1 + len(schema or ())
        return self.spark.read.csv(
            paths, schema, sep=self.separator, header=True, maxColumns=max_columns
        )

    def _header(self, entry: str) -> StructType:
        """Return the schema Spark derives from a file's header. Cached headers avoid a job."""
        is_unsafe_path = not {"", ".", ".."}.isdisjoint(entry.split("/"))
        if is_unsafe_path or not self.folder.exists(entry):
            raise MissingFileError(f"The landing folder has no file {entry}.")
        parts = [] if self.folder.is_file(entry) else self.folder.names(entry)
        header_line = self.folder.first_line("/".join([entry, *parts[:1]]))
        if header_line in self._known_headers:
            return self._known_headers[header_line]
        try:
            schema = self._scan([entry]).schema
        except AnalysisException as error:
            if error.getCondition() == "COLUMN_ALREADY_EXISTS":
                raise ColumnNameCollisionError(
                    f"Several columns of {entry} share a name."
                ) from error
            raise
        if not schema.names:
            raise MissingColumnError(f"{entry} has no header.")
        if header_line and header_line.isprintable() and self.separator in header_line:
            self._known_headers[header_line] = schema
        return schema

    def read(self, file_name: str) -> DataFrame:
        """Read one file with all columns as strings and cleaned column names."""
        return clean_columns(self._scan([file_name], self._header(file_name)))

    def read_many(
        self,
        entries: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        required: Collection[str] = (),
    ) -> tuple[DataFrame, dict[str, LoadRejected]]:
        """Union files or part files with differing headers; also return rejections by file name.

        Entries with the same header are read in one scan. `transform` receives each scan with a
        `FILE_NAME` column added and must return the same columns for all of them.
        """

        def validate_header(entry: str) -> StructType | LoadRejected:
            try:
                header = self._header(entry)
                require_columns(clean_names(header.names), required)
            except LoadRejected as error:
                log.warning("Left out %s: %s", entry, error)
                return error
            return header

        rejected = {}
        entries_by_header = defaultdict(list)
        headers = run_concurrently(
            self.spark, (partial(validate_header, entry) for entry in entries)
        )
        for entry, header in zip(entries, headers):
            if isinstance(header, LoadRejected):
                rejected[get_landing_file_name(entry)] = header
            else:
                entries_by_header[tuple(header.names)].append(entry)
        scans = [
            self._read_alike(group, column_names)
            for column_names, group in entries_by_header.items()
        ]
        transformed = map(
            transform, scans or [self._read_alike([], [*required, "none"])]
        )
        return reduce(DataFrame.unionByName, transformed), rejected

    def _read_alike(
        self, entries: Sequence[str], column_names: Sequence[str]
    ) -> DataFrame:
        df = self._scan(
            entries,
            StructType([StructField(name, StringType()) for name in column_names]),
        )
        if len(entries) == 1:
            file_name = lit(get_landing_file_name(entries[0]))
        else:
            depth = len(re.split("/+", self.folder.uri))
            encoded_name = split(df.metadataColumn("_metadata")["file_path"], "/+")[
                depth
            ]
            file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
        return df.select("*", file_name).toDF(*clean_names(column_names), FILE_NAME)
