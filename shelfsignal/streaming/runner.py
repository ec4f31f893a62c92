"""Run streaming queries that end each micro-batch with a single table commit."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.schema import TABLE_SCHEMAS
from shelfsignal.session import default_settings
from shelfsignal.sources.commits import AppendTable
from shelfsignal.sources.scratch import scratch_scope

BATCH_BYTES = 64 << 30
# State grows with the number of readers and requests, so use RocksDB to keep it on executor disk instead of the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def small_files_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap listing parallelism for small files. Otherwise Spark starts a task per file to get its size."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    file_format: str = "parquet",
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream files from ``landing_dir``, oldest first, using the declared schema of ``table_name``.

    A backlog is processed in micro-batches of about ``batch_bytes``, or in a single batch if that is None.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.format(file_format)
        .schema(TABLE_SCHEMAS[table_name])
        .load(landing_dir, **options)
    )


def start(
    stream_df: DataFrame,
    table: AppendTable,
    batch_handler: Callable[[int, DataFrame], None] | None = None,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``.

    The handler's last step must be to commit that batch ID to ``table``. By default the batch is committed unchanged.
    ``every`` is the trigger interval; without it, the query stops after processing all available data. The checkpoint
    is stored in the table directory so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The query stopped after committing but before checkpointing. Consume the batch to restore its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            (batch_handler or table.commit)(batch_id, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # The query copies the session config on start, so it keeps these settings after the block exits.
    with default_settings(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        return writer.option("checkpointLocation", f"{table.path}/_checkpoint").start()
