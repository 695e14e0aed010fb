"""Helpers for running streams incrementally with idempotent micro-batch writes.

Each job processes the available data, checkpoints in the lake and stops, so it can be scheduled
at any frequency. After a crash Spark replays the last micro-batch; the table's swap log shows
whether it was already committed.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import SILVER
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table

# By default Spark ignores new files modified more than a week before the newest file.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Sets the number of state store partitions, which is fixed when a stream first starts.
STATE_PARTITIONS = "spark.sql.shuffle.partitions"

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_silver_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream silver rows from Parquet files in `input_path`, including its subdirectories."""
    return (
        spark.readStream.schema(SILVER)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(input_path)
    )


def with_isolated_session(
    stream_df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind a stream to a new session with the original configuration plus `conf_overrides`."""
    spark = stream_df.sparkSession
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf_overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    view = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_available_now(writer: DataStreamWriter, lake: Lake, job_name: str) -> None:
    """Process all new data since the job's last checkpoint in this lake, then stop."""
    writer = writer.option("checkpointLocation", lake.path("progress", job_name))
    writer.trigger(availableNow=True).start().awaitTermination()


def is_micro_batch_label(label: str) -> bool:
    """Return whether a swap label was generated by `idempotent_batch_writer`."""
    return label.startswith("delivery-")


def idempotent_batch_writer(
    table: Table, write_batch: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that skips micro-batches already committed.

    `write_batch` must finish by committing a swap to `table` under the label it is given.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"delivery-{query_id}-{batch_id}"
        if table.swaps.find(label):
            # A stateful query only commits its state when the micro-batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, label)

    return process_batch
