"""Data quality audits exposed as `(spark, data_dir)` entry points over an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import bronze, facts, landing, loads, merges, trace
from tillhouse.sources.extracts import (
    read_bronze,
    read_extract,
    read_facts,
    read_silver,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table


def _read_landing_extracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_extract(spark, data_dir, name)
        for name in ("landing_files", "landing_lines")
    ]


def landing_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files expected by load runs with the files delivered."""
    runs = read_extract(spark, data_dir, "load_runs")
    return landing.audit_deliveries(runs, *_read_landing_extracts(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each file's header and the sales schema."""
    return landing.detect_schema_drift(*_read_landing_extracts(spark, data_dir))


def landing_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed CSV lines to a quarantine folder and return the quarantined rows."""
    malformed_lines = landing.find_malformed_lines(
        *_read_landing_extracts(spark, data_dir)
    )
    path = Lake.scratch(spark).path("quarantine", "landing_lines")
    quarantine = Table(spark, path, schema=malformed_lines.schema)
    quarantine.overwrite(malformed_lines)
    return quarantine.read()


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every loaded file."""
    return bronze.column_profile(read_bronze(spark, data_dir))


def silver_cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values lost or altered by lenient casts, per file and column."""
    return bronze.profile_cast_losses(read_bronze(spark, data_dir))


def order_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover order dates written in nonstandard formats."""
    return bronze.recover_dates(read_bronze(spark, data_dir))


def resent_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that fully or partially duplicate an earlier batch."""
    return loads.batch_overlap(read_silver(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of sales by load month."""
    return loads.late_arrivals(read_facts(spark, data_dir))


def load_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a missed load or with anomalous volume or completeness."""
    return loads.load_drift(read_facts(spark, data_dir))


def merge_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous merge keys that would cause a pending batch to be rejected."""
    return merges.find_ambiguous_batch_keys(
        read_facts(spark, data_dir), read_silver(spark, data_dir)
    )


def merge_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging each pending batch would affect each partition."""
    return merges.partition_impact(
        read_facts(spark, data_dir), read_silver(spark, data_dir)
    )


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with an incorrect total, row hash or partition."""
    return facts.find_integrity_violations(read_facts(spark, data_dir))


def fact_superseded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated in the fact table by a customer ID correction."""
    return facts.find_superseded_keys(read_facts(spark, data_dir))


def landing_line_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace whether each landing line is loaded, by which run, and which run overwrites it."""
    table_names = ("load_runs", "landing_files", "landing_lines", "fact_sales")
    return trace.trace_lines(
        *(read_extract(spark, data_dir, name) for name in table_names)
    )
