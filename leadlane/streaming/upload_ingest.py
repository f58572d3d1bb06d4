"""Parse uploaded CSV lines as they land, writing accepted and quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlane.config import ORDER_UPLOAD_SCHEMA
from leadlane.operators.uploads import upload_lines_parse, upload_quarantine
from leadlane.streaming.batches import read_batches, run_batches, stream_parquet, write_batch

UPLOAD_COLUMNS = ("upload_id", "file_name", "line_no", "line", "received_at")


def upload_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The upload line files of a table read as a stream."""
    reader = spark.readStream.schema(ORDER_UPLOAD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return stream_parquet(reader, path).select(*UPLOAD_COLUMNS)


def _each_line_once(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["upload_id", "line_no"])


def _last_parse(rows: DataFrame) -> DataFrame:
    """The rows of each file's last parse; a file has at most some thousands of lines."""
    last = F.max("_parse").over(Window.partitionBy("upload_id"))
    return rows.withColumn("_last", last).where(F.col("_parse") == F.col("_last")).drop("_last")


def _parsed(rows: DataFrame, files: DataFrame, number: int) -> DataFrame:
    """Rows of one parse, with a row of its own for each file, as a file may yield none."""
    rows = rows.withColumn("_is_file", F.lit(False))
    marks = files.withColumn("_is_file", F.lit(True))
    return rows.unionByName(marks, allowMissingColumns=True).withColumn("_parse", F.lit(number).cast("bigint"))


def run_upload_ingest(
    spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Process everything available; return the accepted and the quarantined lines.

    Lines of a file may arrive over several batches and a file may land
    twice. Each batch therefore parses the files it touches again, from all
    their landed lines, and that parse replaces the one before.
    """
    landed = f"{out_dir}/landed_upload_lines"
    outputs = {f"{out_dir}/upload_lines": upload_lines_parse, f"{out_dir}/upload_quarantine": upload_quarantine}

    def process(batch: DataFrame, number: int) -> None:
        write_batch(_each_line_once(batch), landed, number)
        files = batch.select("upload_id").distinct()
        lines = _each_line_once(read_batches(spark, landed).join(files, "upload_id", "left_semi"))
        for path, parse in outputs.items():
            write_batch(_parsed(parse(lines), files, number), path, number)

    run_batches(stream, process, checkpoint).awaitTermination()
    results = []
    for path, parse in outputs.items():
        rows = read_batches(spark, path)
        if rows is None:
            results.append(parse(spark.createDataFrame([], stream.schema)))
        else:
            results.append(_last_parse(rows).where(~F.col("_is_file")).drop("_is_file", "_parse"))
    return results[0], results[1]
