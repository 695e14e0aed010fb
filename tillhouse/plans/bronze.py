"""Bronze layer: ingest landing files as raw strings, normalizing only the column names."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, nullif
from pyspark.sql.types import StructType

from tillhouse.errors import LoadRejected
from tillhouse.operators.columns import quoted, text_or_null, with_lineage
from tillhouse.schemas import BUSINESS_TYPES, columns
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import FILE_NAME, LINEAGE_PREFIX, resolve_file_name
from tillhouse.sources.table import BeforeSwap, Table, collect_scanned_files

ARCHIVE = columns(
    **dict.fromkeys(("file_name", *BUSINESS_TYPES, "extra_fields"), "string")
)


def business_fields(rows: DataFrame) -> list[Column]:
    """Return the six sales columns, matched case-insensitively. Missing columns are null."""
    return [text_or_null(rows, name).alias(name) for name in BUSINESS_TYPES]


class BronzeLoad(NamedTuple):
    """A loaded file's row count and normalized column names, and the resulting bronze schema."""

    n_rows: int
    column_names: list[str]
    schema: StructType


def load_bronze(
    lake: Lake,
    run_date: date,
    file_name: str | None = None,
    at: datetime | None = None,
    before_swap: BeforeSwap = None,
) -> BronzeLoad:
    """Overwrite the bronze table's data and schema with one landing file.

    Raises before writing anything if the file is missing or its column names collide.
    """
    file_name = resolve_file_name(run_date, file_name)
    raw_rows = lake.landing.read(file_name)
    rows = with_lineage(raw_rows, LINEAGE_PREFIX + file_name, at)
    n_rows = lake.bronze.overwrite(rows, replace_schema=True, before_swap=before_swap)
    lake.bronze.register(rows.schema)
    return BronzeLoad(n_rows, raw_rows.columns, rows.schema)


def archive_table(lake: Lake) -> Table:
    """Return the permanent archive of raw rows, partitioned by source file."""
    return lake.table(
        "bronze", "tb_sales_archive", schema=ARCHIVE, partition_by=["file_name"]
    )


def _to_archive_rows(rows: DataFrame) -> DataFrame:
    extra_cols = [
        name
        for name in rows.columns
        if name.lower() not in (*BUSINESS_TYPES, FILE_NAME)
    ]
    extra_pairs = [concat(lit(f"{name}="), col(quoted(name))) for name in extra_cols]
    return rows.select(
        col(FILE_NAME).alias("file_name"),
        *business_fields(rows),
        nullif(concat_ws("|", *extra_pairs), lit("")).alias("extra_fields"),
    )


def archive_files(
    lake: Lake, file_names: Sequence[str] | None = None
) -> dict[str, LoadRejected]:
    """Archive the given landing files (default: all) and return rejected files with their errors.

    Columns other than the sales fields are stored as `name=value` pairs. Re-archiving a file
    replaces only that file's rows.
    """
    file_names = lake.landing.folder.names() if file_names is None else file_names
    rows, rejected_files = lake.landing.read_many(file_names, _to_archive_rows)
    archive = archive_table(lake).create_if_absent()
    should_replace = col("file_name").isin(
        [name for name in file_names if name not in rejected_files]
    )
    archive.swap_in(
        archive.stage(rows),
        replacing=collect_scanned_files(archive.scan().filter(should_replace)),
    )
    return rejected_files
