"""Column expressions that parse CSV lines and headers, for auditing raw text.

They use the landing reader's dialect: commas delimit fields except inside enclosing double quotes,
where a backslash escapes a quote.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)

# Characters that are not allowed in stored column names.
INVALID_COLUMN_NAME_CHARS = " ,;{}()\n\t="

_CSV_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only ASCII whitespace."""
    return line.rlike(r"\A\s*+\z")


def _unquote(field: Column) -> Column:
    is_quoted = field.like('"%"')
    inner = substring(field, lit(2), length(field) - 2)
    return when(is_quoted, regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Empty fields are preserved as empty strings."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_header_names(header: Column) -> Column:
    """Parse a header line into the file's bronze column names.

    As in Spark's CSV reader, an empty name becomes `_c` plus its index and duplicate names get
    their index appended. Invalid characters are then removed.
    """
    fields = split_fields(header)

    def normalize_name(name: Column, index: Column) -> Column:
        is_duplicate = (
            size(F.filter(fields, lambda other: lower(other) == lower(name))) > 1
        )
        suffix = index.cast("string")
        unique_name = (
            when(name == "", concat(lit("_c"), suffix))
            .when(is_duplicate, concat(name, suffix))
            .otherwise(name)
        )
        return translate(unique_name, INVALID_COLUMN_NAME_CHARS, "")

    return transform(fields, normalize_name)
