"""Row-level transformations between layers. None of them shuffles, adds or drops rows."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tillhouse.errors import MissingColumnError, ColumnNameCollisionError
from tillhouse.functions.casts import lenient_cast
from tillhouse.functions.csv_text import INVALID_COLUMN_NAME_CHARS
from tillhouse.functions.dates import format_month, format_year

_FORBIDDEN_CHARS_TABLE = str.maketrans("", "", INVALID_COLUMN_NAME_CHARS)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling any dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def clean_names(names: Iterable[str]) -> list[str]:
    """Remove invalid characters from column names, raising on case-insensitive collisions."""
    cleaned = [name.translate(_FORBIDDEN_CHARS_TABLE) for name in names]
    duplicates = [name for name, n in Counter(map(str.lower, cleaned)).items() if n > 1]
    if duplicates:
        raise ColumnNameCollisionError(
            f"Several columns are named {', '.join(duplicates)} once cleaned."
        )
    return cleaned


def clean_columns(df: DataFrame) -> DataFrame:
    """Rename all columns using `clean_names`."""
    return df.toDF(*clean_names(df.columns))


def text_or_null(df: DataFrame, name: str) -> Column:
    """Return the string column matching `name` case-insensitively, or null if there is none."""
    actual_name = next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )
    return lit(None).cast("string") if actual_name is None else col(quoted(actual_name))


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise `MissingColumnError` if any required column is missing, ignoring case."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnError(f"No column is named {', '.join(missing)}.")


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the string columns named in `types`, keep `passthrough` and drop the rest."""
    require_columns(df.columns, types)
    return df.select(
        *(
            lenient_cast(text_or_null(df, name), types[name]).alias(name)
            for name in types
        ),
        *passthrough,
    )


def with_lineage(
    df: DataFrame, source: str, imported_at: datetime | None = None
) -> DataFrame:
    """Add lineage columns for the batch's source and import time, which defaults to now."""
    return df.drop("sys_imported_at", "sys_imported_from").withColumns(
        {
            "sys_imported_at": (
                current_timestamp() if imported_at is None else lit(imported_at)
            ),
            "sys_imported_from": lit(source),
        }
    )


def with_year_month(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Add or replace the year and month partition columns, as strings. A null date gives nulls."""
    sale_date = col(date_column)
    return df.withColumns(
        {"sale_year": format_year(sale_date), "sale_month": format_month(sale_date)}
    )


def with_update_marker(df: DataFrame) -> DataFrame:
    """Add a null `sys_updated_at`, indicating that no later load has matched these rows."""
    return df.withColumn("sys_updated_at", lit(None).cast("timestamp"))
