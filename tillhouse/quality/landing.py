"""Data quality checks for landing files, based on tables of their headers and raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from tillhouse.functions.csv_text import parse_header_names, is_blank, split_fields
from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.schemas import BUSINESS_TYPES
from tillhouse.sources.landing import resolve_file_name_column


def audit_deliveries(runs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Flag requested or delivered files that are missing, never loaded, late, reloaded or empty."""
    requested_files = runs.select(
        resolve_file_name_column(utc_day("interval_end"), col("file_param")).alias(
            "file_name"
        ),
        "started_at",
    )
    finding = (
        when(col("arrived_at").isNull(), "missing")
        .when(col("n_runs") == 0, "never_loaded")
        .when(col("arrived_at") > col("first_run_at"), "late")
        .when(col("n_runs") > 1, "reloaded")
        .when(col("n_lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        lines.select("file_name", lit(1).alias("n_lines"))
        .unionByName(files.select("file_name", "arrived_at"), allowMissingColumns=True)
        .unionByName(requested_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            sum_or_zero("n_lines").alias("n_lines"),
            count("started_at").alias("n_runs"),
            F.min("started_at").alias("first_run_at"),
        )
        .withColumn("finding", finding)
    )


def detect_schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify header columns as expected, extra, colliding or missing; count non-empty cells."""
    headers = files.select(
        "file_name", parse_header_names(col("header_text")).alias("names")
    )
    headers = headers.withColumn("folded", transform("names", lambda name: lower(name)))
    lowercase_name = lower("column_name")
    name_count = size(F.filter("folded", lambda name: name == lowercase_name))
    present_columns = headers.select(
        "file_name",
        "folded",
        posexplode("names").alias("column_position", "column_name"),
    ).withColumn(
        "finding",
        when(name_count > 1, "collision")
        .when(lowercase_name.isin(*BUSINESS_TYPES), "expected")
        .otherwise("extra"),
    )
    missing_columns = headers.select(
        "file_name",
        explode(array_except(lit(list(BUSINESS_TYPES)), "folded")).alias("column_name"),
        lit("missing").alias("finding"),
    )
    line = col("line_text")
    non_empty_counts = (
        lines.filter(~is_blank(line))
        .select(
            "file_name",
            posexplode(split_fields(line)).alias("column_position", "field"),
        )
        .filter(col("field") != "")
        .groupBy("file_name", "column_position")
        .count()
    )
    return (
        lookup(present_columns, non_empty_counts, ["file_name", "column_position"])
        .withColumn("filled_cells", zeroifnull("count"))
        .drop("folded", "count")
        .unionByName(missing_columns, allowMissingColumns=True)
    )


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find lines a permissive read would skip, pad, truncate or misread as data, with reasons."""
    headers = files.select(
        "file_name",
        "header_text",
        size(split_fields(col("header_text"))).alias("expected_fields"),
    )
    line = col("line_text")
    actual_count = col("n_fields")
    expected_count = col("expected_fields")
    problem = (
        when(expected_count.isNull(), "unknown_file")
        .when(actual_count == 0, "blank")
        .when(line == col("header_text"), "repeated_header")
        .when(actual_count < expected_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    lines_with_counts = lines.withColumn(
        "n_fields", when(is_blank(line), 0).otherwise(size(split_fields(line)))
    )
    return (
        lookup(lines_with_counts, headers, ["file_name"])
        .filter(~actual_count.eqNullSafe(expected_count) | (line == col("header_text")))
        .select(
            "line_id",
            "file_name",
            line,
            problem.alias("problem"),
            actual_count,
            expected_count,
        )
    )
