"""Reading the input tables and writing job outputs as Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadlane.config import ORDER_LINE_COLUMNS

TABLE_NAMES = ("order_lines", "order_uploads", "ship_sites", "factories", "assignments")


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line landing log with its columns in table order."""
    return read_table(spark, data_dir, "order_lines").select(*ORDER_LINE_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table, replacing what the path held, and return it read back.

    Spark's file committer only publishes the files of a job that finished,
    so a stopped run leaves no partial table behind its _SUCCESS marker and a
    rerun simply replaces it. Reading the table back cuts the lineage.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
