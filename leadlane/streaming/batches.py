"""Parquet folders that a stream adds one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def stream_parquet(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a Parquet table stored as one file or as a folder of part files."""
    spark = SparkSession.active()
    p, fs = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A stream watches a folder, so a single file is picked by its name.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store a micro-batch in a folder of its own; a batch repeated after a failure replaces what it left."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all batches so far, or None before the first."""
    return spark.read.parquet(path).drop("batch") if path_exists(spark, path) else None


def run_batches(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
):
    """Start a stream that hands each micro-batch to ``process``; progress is checkpointed."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/state")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
