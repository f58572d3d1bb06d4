"""Numbering the values of each group in order, without one task that sees a whole group."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlane.session import shared_dir
from leadlane.sources.tables import write_table


def with_place(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add each row's place, from 0, among its group's rows in ascending order of a value.

    Rows are dealt into ranges of group and value, sorted there and written
    once. A range then starts where the group's ranges before it end, which
    takes one count per group and range. No group may be null. Equal values get places in any
    order.
    """
    low = (1 << 33) - 1  # the bits of a monotonic id that count within a partition
    sorted_rows = rows.repartitionByRange(group, value).sortWithinPartitions(group, value)
    at = F.monotonically_increasing_id().bitwiseAND(low)
    path = os.path.join(shared_dir(rows.sparkSession), "leadlane", f"ranked-{uuid.uuid4().hex}")
    placed = write_table(sorted_rows.select("*", F.spark_partition_id().alias("_range"), at.alias("_at")), path)
    ranges = placed.groupBy(group, "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start")
    )
    return placed.join(starts, [group, "_range"]).withColumn(name, F.col("_start") + F.col("_at")).select(*rows.columns, name)
