"""Read and restore extracts: lake tables exported to one folder as `<name>.parquet`.

Reports read an extract directly. Jobs that write data first restore their inputs into a scratch
lake, so the extract is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_first,
    col,
    count,
    expr,
    lit,
    md5,
    xxhash64,
)

from tillhouse import schemas
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.runtime import checkpoint_with_metrics
from tillhouse.sources.folder import escape_glob
from tillhouse.sources.lake import Lake

EXTRACT_TABLES = {
    "load_runs": schemas.RUNS,
    "landing_files": schemas.LANDING_FILES,
    "landing_lines": schemas.LANDING_LINES,
    "bronze_sales": schemas.BRONZE,
    "silver_sales": schemas.SILVER,
    "fact_sales": schemas.FACT,
}

PART_BYTES = 128 * 1024 * 1024

_LINES_PER_BLOCK = 1024

# Estimated row size for broadcasting blocks: two numbers and a file name of at most 255 bytes.
_BLOCK_BYTES = 320


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from an extract, applying its schema if known."""
    reader = (
        spark.read.schema(EXTRACT_TABLES[name])
        if name in EXTRACT_TABLES
        else spark.read
    )
    return reader.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "fact_sales")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "silver_sales")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "bronze_sales")


def create_lake_with_facts(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake seeded with the extract's fact table."""
    lake = Lake.scratch(spark)
    lake.facts.overwrite(read_facts(spark, data_dir))
    return lake


def restore_landing(lake: Lake, data_dir: str, folder: str = "landing") -> None:
    """Restore the extract's landing files to a folder in the lake."""
    files = read_extract(lake.spark, data_dir, "landing_files")
    lines = read_extract(lake.spark, data_dir, "landing_lines")
    write_text_files(lake, folder, files, lines)


def write_text_files(
    lake: Lake,
    folder: str,
    files: DataFrame,
    lines: DataFrame,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each of `files` verbatim: its `header_text`, then its `lines` ordered by `line_id`.

    Each file is written as a folder of part files of about `part_bytes`, each starting with the
    header, so no single task has to write an entire large file.
    """
    headers = files.selectExpr("file_name", "header_text AS line_text")
    lines = lines.withColumn("block", expr(f"line_id div {_LINES_PER_BLOCK}"))
    blocks = running_totals(
        lines.groupBy("file_name", "block").agg(
            expr("sum(octet_length(line_text) + 1) bytes")
        ),
        order_by=["block"],
        sums={"bytes_through": col("bytes")},
        partition_by=["file_name"],
    ).selectExpr(
        "file_name", "block", f"(bytes_through - bytes) div {part_bytes} AS part"
    )
    blocks, metrics = checkpoint_with_metrics(
        blocks,
        n=count("*"),
        n_parts=approx_count_distinct(xxhash64("file_name", "part")),
    )
    parts = blocks.drop("block").union(headers.select("file_name", lit(0))).distinct()
    staging_dir = f"_restoring_{folder}"
    (
        lookup(
            lines,
            broadcast_if_small(blocks, metrics["n"], _BLOCK_BYTES),
            ["file_name", "block"],
        )
        .unionByName(
            lookup(parts, headers, ["file_name"], "inner"), allowMissingColumns=True
        )
        .withColumn("file", md5("file_name"))
        .repartition(metrics["n_parts"] + 1, "file", "part")
        .sortWithinPartitions("file", "part", asc_nulls_first("line_id"))
        .select("file", "part", "line_text")
        .write.partitionBy("file", "part")
        .text(lake.folder.path(staging_dir))
    )
    for file_name, digest in files.select("file_name", md5("file_name")).collect():
        partition_dir = f"{staging_dir}/file={digest}"
        for part_path in lake.folder.leaves(partition_dir, depth=1):
            part_number = int(part_path.split("/")[0].removeprefix("part="))
            lake.folder.move(
                f"{partition_dir}/{part_path}",
                f"{folder}/{file_name}/part-{part_number:07d}.csv",
            )
