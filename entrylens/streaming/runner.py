"""Helpers for reading a table as a file stream and processing each micro-batch with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from entrylens import settings
from entrylens.sources import filesystem
from entrylens.sources.archive import Archive

# If unset, a job processes the available files and returns. If set to a trigger interval such as "30 seconds", it polls
# for new files until stopped. Either way, the next run with the same output directory resumes from the checkpoint.
INTERVAL_SETTING = "spark.entrylens.stream.interval"
FILES_PER_BATCH_SETTING = "spark.entrylens.stream.filesPerBatch"

# Unbounded deduplication state would exhaust the heap, so use RocksDB unless the session configures another provider.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def has_files(archive: Archive, table: str) -> bool:
    """Return whether ``table`` has any data files yet."""
    names = filesystem.list_children(archive.spark, f"{archive.folder}/{table}.parquet")
    return any(not name.startswith(("_", ".")) for name in names)


def read_stream(archive: Archive, table: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files of ``table`` as they arrive."""
    spark = archive.spark
    path = f"{archive.folder}/{table}.parquet"
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, "1000")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    is_file = filesystem.exists(spark, path) and not filesystem.is_folder(spark, path)
    return reader.parquet(f"{archive.folder}/{{{table}.parquet}}" if is_file else path)


def run_batches(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
    spark = stream_df.sparkSession
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with settings.overridden(
        spark,
        {
            _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, None)
            or _ROCKSDB_PROVIDER
        },
    ):
        query = writer.start(checkpointLocation=f"{job_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
