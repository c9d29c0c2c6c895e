"""Run a stream for one trigger and publish its output to tables exactly once.

The stream writes to a journal through Spark's file sink, which together with the checkpoint
prevents lost or duplicate rows. Each row is tagged with its trigger ID. Each table records the last
trigger it processed in the same commit as the rows, so if a run is interrupted at any step, the
next trigger completes it.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.lake import Lake
from matchlake.sources.table import LoadResult, Progress, Table
from matchlake.sources.workspace import run_concurrently

# Takes the new rows and the progress marker, and must commit both to its table atomically.
Publisher = Callable[[DataFrame, Progress], LoadResult]

# Without a watermark, state outgrows the heap, so use RocksDB unless the session sets a provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join opens one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_settings_lock = threading.Lock()


def append_available_rows(
    lake: Lake, name: str, stream: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Append all available rows of ``stream`` to its output directory and return the full output."""
    output_path = f"{lake.root}/streams/{name}/output"
    writer = stream.writeStream.options(**lake.options).trigger(availableNow=True)
    with _use_rocksdb_state_store(lake.spark):
        query = writer.start(
            output_path,
            format="parquet",
            partitionBy=partition_by,
            checkpointLocation=f"{lake.root}/streams/{name}/checkpoint",
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        lake.spark.read.options(**lake.options)
        .schema(stream.schema)
        .parquet(output_path)
    )


def run_trigger(
    lake: Lake, name: str, stream: DataFrame, *outputs: tuple[Table, Publisher]
) -> None:
    """Process all available rows of ``stream`` as one batch and publish it to each output table."""
    last_trigger_ids = [table.state().progress.get(name, 0) for table, _ in outputs]
    trigger_id = max(last_trigger_ids) + 1
    journal = append_available_rows(
        lake, name, stream.withColumn("trigger", F.lit(trigger_id)), "trigger"
    )

    def publish_pending_rows(publish: Publisher, last_id: int) -> None:
        pending_df = journal.filter(F.col("trigger") > last_id).drop("trigger")
        # Always publish the first batch, even if empty, so that the table is created.
        if not last_id or not pending_df.isEmpty():
            publish(pending_df, {name: trigger_id})

    tasks = (
        partial(publish_pending_rows, publish, last_id)
        for (_, publish), last_id in zip(outputs, last_trigger_ids)
    )
    run_concurrently(lake.spark, *tasks)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB settings only during query startup, when the session config is copied."""
    with _settings_lock:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        applied_keys = unset_keys if _STATE_STORE_PROVIDER_KEY in unset_keys else []
        for key in applied_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
