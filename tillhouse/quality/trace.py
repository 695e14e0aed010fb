"""Row-level lineage of landing lines, derived from the daily runs without executing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    lower,
    struct,
    transform,
    when,
)

from tillhouse.functions.casts import lenient_cast
from tillhouse.functions.csv_text import parse_header_names, is_blank, split_fields
from tillhouse.functions.dates import is_year_out_of_range, utc_day
from tillhouse.operators.joins import all_not_null, lookup
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.upsert import BATCH, MergeRule, plan_merge
from tillhouse.runtime import materialize_as_parquet
from tillhouse.schemas import BUSINESS_TYPES, KEY_COLUMNS
from tillhouse.sources.landing import resolve_file_name_column


def trace_lines(
    runs: DataFrame, files: DataFrame, lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each line's final status (`fate`) and the runs that loaded and overwrote it.

    Lines that are not loaded are `blank`, `not_selected` (no run requested the file) or
    `run_stopped` (every run of the file failed). Loaded lines are `keyless` (a key column is null),
    `overwritten` (a later run loaded the same key) or `current`.
    """
    file_name = resolve_file_name_column(
        utc_day("interval_end"), col("file_param")
    ).alias("file_name")
    runs = with_rank(runs, ["started_at", "run_id"], BATCH).select(
        BATCH, "run_id", file_name
    )
    runs = materialize_as_parquet(runs, "runs")
    parsed = materialize_as_parquet(_parse_lines(files, lines), "typed-lines")
    file_validity = parsed.groupBy("file_name").agg(
        bool_and("is_sound").alias("is_sound")
    )
    valid_runs = materialize_as_parquet(
        runs.join(file_validity.filter("is_sound"), "file_name", "semi"), "sound-runs"
    )
    batch_keys = lookup(parsed, valid_runs, ["file_name"], "inner").select(
        *KEY_COLUMNS, BATCH
    )
    merge_plan = plan_merge(facts, batch_keys, MergeRule(KEY_COLUMNS, {}))

    is_applied = col(BATCH).isin(merge_plan.applied)
    load_stats = runs.groupBy("file_name").agg(
        count_if(is_applied).alias("times_loaded"),
        F.max(when(is_applied, struct(BATCH, "run_id"))).alias("last"),
    )
    multi_batch_keys = (
        merge_plan.contested.filter("size(batches) > 1")
        .select(*KEY_COLUMNS, "batches")
        .distinct()
    )
    traced = lookup(
        lookup(parsed, materialize_as_parquet(load_stats, "loads"), ["file_name"]),
        multi_batch_keys,
        KEY_COLUMNS,
    )
    later_batches = F.filter(
        "batches",
        lambda batch: batch.isin(merge_plan.applied) & (batch > col("last")[BATCH]),
    )
    overwriting_batch = array_min(later_batches)
    traced = lookup(
        traced.withColumn(BATCH, overwriting_batch), runs.drop("file_name"), [BATCH]
    )

    is_loaded = ~col("is_blank") & (col("times_loaded") > 0)
    status = (
        when(col("is_blank"), "blank")
        .when(col("times_loaded").isNull(), "not_selected")
        .when(~is_loaded, "run_stopped")
        .when(~all_not_null(*KEY_COLUMNS), "keyless")
        .when(col("run_id").isNotNull(), "overwritten")
        .otherwise("current")
    )
    return traced.select(
        "line_id",
        "file_name",
        status.alias("fate"),
        *(when(is_loaded, col(name)).alias(name) for name in KEY_COLUMNS),
        when(is_loaded, col("times_loaded")).otherwise(0).alias("times_loaded"),
        when(is_loaded, col("last.run_id")).alias("last_run_id"),
        col("run_id").alias("overwritten_by"),
    )


def _parse_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each line's typed key and flag it `is_blank` and `is_sound` (would not fail a run)."""
    header_names = transform(
        parse_header_names(col("header_text")), lambda name: lower(name)
    )
    positions = {
        name: array_position("names", name).cast("int") for name in BUSINESS_TYPES
    }
    is_valid_header = (least(*positions.values()) > 0) & (
        array_distinct("names") == col("names")
    )
    headers = (
        files.select("file_name", header_names.alias("names"))
        .filter(is_valid_header)
        .withColumns(positions)
    )

    def cast_column(name: str) -> Column:
        return lenient_cast(col(name), BUSINESS_TYPES[name])

    line = col("line_text")
    split_lines = lookup(lines, headers, ["file_name"]).withColumn(
        "fields", split_fields(line)
    )
    raw_values = split_lines.withColumns(
        {name: get("fields", col(name) - 1) for name in BUSINESS_TYPES}
    )
    is_date_out_of_range = coalesce(
        is_year_out_of_range(cast_column("order_date")), lit(False)
    )
    return raw_values.select(
        "line_id",
        "file_name",
        *(cast_column(name).alias(name) for name in KEY_COLUMNS),
        is_blank(line).alias("is_blank"),
        (col("names").isNotNull() & ~is_date_out_of_range).alias("is_sound"),
    )
