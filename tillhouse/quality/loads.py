"""Data quality checks across loads: resent batches, late-arriving sales and daily anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import month_start, utc_day
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import all_not_null, lookup
from tillhouse.runtime import checkpoint
from tillhouse.schemas import BUSINESS_TYPES

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7


def batch_overlap(silver: DataFrame) -> DataFrame:
    """Return batch pairs that share fingerprints, with the resent fraction of the later batch.

    Fingerprints with identical per-batch counts are pre-aggregated, so batch pairs are generated
    once per occurrence pattern rather than once per fingerprint.
    """
    patterns = checkpoint(
        silver.groupBy("sys_hash", col("sys_imported_at").alias("at"))
        .agg(F.count("*").alias("copies"))
        .groupBy("sys_hash")
        .agg(sort_array(collect_list(struct("at", "copies"))).alias("batches"))
        .groupBy("batches")
        .agg(F.count("*").alias("hashes"))
    )
    exploded = patterns.select("*", posexplode("batches").alias("position", "later"))
    hash_counts = exploded.groupBy("later.at").agg(F.sum("hashes"))
    counts_match = col("earlier.copies") == col("later.copies")
    pairs = (
        exploded.withColumn("earlier", explode(F.slice("batches", 1, col("position"))))
        .groupBy(
            col("earlier.at").alias("earlier_at"), col("later.at").alias("later_at")
        )
        .agg(
            F.sum("hashes").alias("shared_hashes"),
            sum_or_zero(when(counts_match, col("hashes"))).alias("alike"),
        )
    )
    for side in ("earlier", "later"):
        pairs = lookup(
            pairs, hash_counts.toDF(f"{side}_at", f"{side}_hashes"), [f"{side}_at"]
        )
    return pairs.select(
        "earlier_at",
        "later_at",
        "shared_hashes",
        "later_hashes",
        (col("shared_hashes") / col("later_hashes")).alias("resent_share"),
        (col("alike") == greatest("earlier_hashes", "later_hashes")).alias("identical"),
    )


def late_arrivals(facts: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag in days from order date to load, per import month.

    Percentiles come from a histogram by month and lag, which stays small because lags are in days.
    """
    load_date = utc_day("sys_imported_at")
    lag, count = col("lag"), col("n_rows")
    lag_histogram = facts.groupBy(
        month_start(load_date).alias("import_month"),
        datediff(load_date, "order_date").alias("lag"),
    ).agg(
        F.count("*").alias("n_rows"),
        count_if(col("order_date") < month_start(load_date)).alias("n_earlier_month"),
        F.count("sys_updated_at").alias("n_updated"),
    )
    month_window = Window.partitionBy("import_month")
    valid_lag_count = F.sum(when(lag >= 0, count))
    cumulative_counts = lag_histogram.withColumns(
        {
            "position": valid_lag_count.over(month_window.orderBy(lag)),
            "n_lags": valid_lag_count.over(month_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = col("position") * 100 >= col("n_lags") * percent
        return F.min(when(meets_threshold, lag))

    return cumulative_counts.groupBy("import_month").agg(
        F.sum(count).alias("n_rows"),
        sum_or_zero(when(lag.isNull(), count)).alias("n_undated"),
        sum_or_zero(when(lag < 0, count)).alias("n_future"),
        F.sum("n_earlier_month").alias("n_earlier_month"),
        F.sum("n_updated").alias("n_updated"),
        *(
            compute_percentile(percent).alias(f"lag_p{percent}")
            for percent in (50, 95, 99)
        ),
        compute_percentile(100).alias("lag_max"),
    )


def load_drift(facts: DataFrame) -> DataFrame:
    """Compare each day from the first load to the last against a trailing four-week baseline."""
    daily_counts = checkpoint(
        facts.groupBy(utc_day("sys_imported_at").alias("day")).agg(
            F.count("*").alias("rows"),
            count_if(~all_not_null(*BUSINESS_TYPES)).alias("incomplete"),
        )
    )
    date_spine = daily_counts.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("load_day"), lit(True).alias("reported"))
    day_offset = col("age")
    exploded = daily_counts.withColumn(
        "age", explode(lit(list(range(BASELINE_DAYS + 1))))
    )
    daily_metrics = (
        exploded.withColumn("load_day", date_add("day", day_offset))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("load_day")
        .agg(
            sum_or_zero(when(day_offset == 0, col("rows"))).alias("n_rows"),
            sum_or_zero(when(day_offset == 0, col("incomplete"))).alias("n_incomplete"),
            count_if(day_offset > 0).cast("int").alias("base_days"),
            sum_or_zero(when(day_offset > 0, col("rows"))).alias("base_rows"),
            sum_or_zero(when(day_offset > 0, col("incomplete"))).alias(
                "base_incomplete"
            ),
            F.max("reported").alias("reported"),
        )
    )
    # Cast to decimal because the product of two row counts can overflow 64 bits on a large table.
    n_rows, n_incomplete = (
        col(name).cast("decimal(19,0)") for name in ("n_rows", "n_incomplete")
    )
    baseline_days = col("base_days")
    baseline_rows = col("base_rows")
    alert = (
        when(n_rows == 0, "no_load")
        .when(baseline_days < MIN_BASELINE_DAYS, "no_baseline")
        .when(
            n_incomplete * baseline_rows > 3 * col("base_incomplete") * n_rows,
            "incomplete",
        )
        .when(n_rows * baseline_days > 2 * baseline_rows, "high_volume")
        .when(2 * n_rows * baseline_days < baseline_rows, "low_volume")
        .otherwise("ok")
    )
    return daily_metrics.filter("reported").drop("reported").withColumn("alert", alert)
