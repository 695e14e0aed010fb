"""String and array column expressions that run in roughly linear time in the row length."""

import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]++"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the cumulative sums of an array in O(log n) passes."""

    def add_shifted(acc: Column, bit: Column) -> Column:
        shift = F.pow(2, bit).cast("int")
        return transform(acc, lambda value, i: value + zeroifnull(get(acc, i - shift)))

    def scan(values: Column) -> Column:
        highest_bit = ceil(log2(greatest(size(values), lit(2)))) - 1
        return aggregate(sequence(lit(0), highest_bit), values, add_shifted)

    return bind_once(numbers, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match is a struct with `start` and `end` offsets in code points, the matched `value`, and
    up to `context_chars` characters `before` and `after` it. Context never overlaps another match.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_sums(strides),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind_once(
            gaps, lambda bound_gaps: build_match_structs(values, bound_gaps)
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def prefilter_text(text: Column, *substrings: str) -> Column:
    """Return `text` if it contains any of `substrings`, else an empty string to avoid a regex scan."""
    has_substring = array_contains(
        array(*(text.contains(substring) for substring in substrings)), True
    )
    return when(has_substring, text).otherwise("")


def get_passthrough_columns(
    keep: Sequence[str], output_names: Iterable[str]
) -> list[Column]:
    """Return the `keep` columns, excluding any that match an output name (case-insensitive)."""
    reserved_names = {name.lower() for name in output_names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in keep
        if name.lower() not in reserved_names
    ]


def select_with_outputs(
    df: DataFrame, keep: Sequence[str], **outputs: Column
) -> DataFrame:
    """Select the `keep` columns, followed by the output columns."""
    output_columns = (column.alias(name) for name, column in outputs.items())
    return df.select(*get_passthrough_columns(keep, outputs), *output_columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
