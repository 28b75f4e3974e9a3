"""Shared plumbing of the streaming jobs: event source, idempotent sink, compaction.

The client log arrives as files in arrival order.  Each job keeps one
aggregate row per key in the state store (no time window, so no watermark
can evict it) and emits changed keys in ``update`` mode.  The sink writes every
micro-batch to its own folder named by batch id with ``overwrite``, so a
batch replayed after a failure replaces its earlier attempt instead of adding
to it.  Readers merge the batch folders by key (merge on read); because the
aggregates are maxima, merging is order-independent and repeat-safe.

A file source never reads a path twice, so it would pass over a log file that was
replaced. Each job therefore records the files that it reads and starts a new
generation of its state once one of them has changed or gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackframe import schemas
from trackframe.session import path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream with its declared schema.

    ``path`` is a folder that receives log files, or one file, which is then
    read from its folder through a file-name filter (the file source watches
    folders).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Files keep their times when they are copied, so an old one may still be new here.
    reader = spark.readStream.schema(schemas.APP_EVENTS).format("parquet").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())
    return reader.load(path)


def generation_dir(spark: SparkSession, base: str, log: str) -> str:
    """The folder under ``base`` for state built from the log's files as they are now.

    It is the latest one while all files that it was built from are still there
    unchanged. Added files belong to it and are read by the next run.
    """
    now = spark.read.format("binaryFile").load(log).select("path", "length", "modificationTime")
    n = 0
    while path_exists(spark, f"{base}/generation={n + 1}"):
        n += 1
    folder = f"{base}/generation={n}"
    if path_exists(spark, f"{folder}/log_files"):
        known = spark.read.parquet(f"{folder}/log_files")
        if known.join(now, now.columns, "left_anti").isEmpty():
            now = now.join(known, now.columns, "left_anti")
        else:
            folder = f"{base}/generation={n + 1}"
    now.write.mode("append").parquet(f"{folder}/log_files")
    return folder


def batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``target/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def run_update_stream(
    aggregated: DataFrame, target: str, checkpoint: str, available_now: bool = True, use_rocksdb: bool = True
) -> StreamingQuery:
    """Start an update-mode aggregation into the idempotent batch sink."""
    spark = aggregated.sparkSession
    if use_rocksdb and spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    """All micro-batch outputs written so far (empty when none)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/batch=*")
